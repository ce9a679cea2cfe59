"""The four raw file kinds and their source-to-canonical column mappings."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from tuneloom.schema import (
    FLAG_COLUMN,
    GENRE,
    NUMERIC_COLUMNS,
    SHARED_DESCRIPTORS,
    TRACK_COLUMNS,
)


@dataclass(frozen=True, eq=False)
class FileKind:
    """The layout of one kind of raw file or table."""

    name: str
    plain_columns: Sequence[str]
    """Columns that are read without renaming."""
    aliases: Mapping[str, Sequence[str]] = field(default_factory=dict)
    """Candidate source names for other columns. The first match is used, even if it has no data."""
    required: Sequence[str] = ()
    """Columns that must be present for the file to be loaded."""
    header_depth: int = 1
    """Number of CSV header records. Ignored if the header starts with ``track_id``."""

    @property
    def file_name(self) -> str:
        """The file name for this kind within a delivery."""
        return f"{self.name}.csv"

    @property
    def candidates(self) -> dict[str, Sequence[str]]:
        """The candidate source names for each canonical column."""
        return {**{name: (name,) for name in self.plain_columns}, **self.aliases}

    def resolve(self, columns: Collection[str]) -> dict[str, str]:
        """Map canonical columns to their source names in ``columns``, omitting unmatched ones."""
        matches = {
            target: [name for name in names if name in columns]
            for target, names in self.candidates.items()
        }
        return {target: names[0] for target, names in matches.items() if names}


# Known column names in each source's exports.
PRIMARY = FileKind("spotify_tracks", TRACK_COLUMNS, required=TRACK_COLUMNS)

ARCHIVE_METADATA = FileKind(
    "fma_tracks",
    ["track_id"],
    aliases={
        GENRE: ("track_genre_top", "track_genre", "genre_top", "genre"),
        "track_name": ("track_title", "title"),
        "artists": ("artist_name",),
        "album_name": ("album_title",),
    },
    required=["track_id", GENRE],
    header_depth=2,
)

ARCHIVE_FEATURES = FileKind(
    "fma_echonest",
    ["track_id"],
    aliases={
        name: (f"echonest_audio_features_{name}", f"audio_features_{name}", name)
        for name in SHARED_DESCRIPTORS
    },
    header_depth=3,
)

CLIPS = FileKind(
    "gtzan_features",
    ["track_id", "filename", FLAG_COLUMN, *NUMERIC_COLUMNS],
    aliases={
        GENRE: ("track_genre", "genre", "label", "class"),
        "artists": ("artist",),
        "album_name": ("album",),
    },
    required=[GENRE],
)

FILE_KINDS = (PRIMARY, ARCHIVE_METADATA, ARCHIVE_FEATURES, CLIPS)
