"""Column, source and split names shared by all pipeline stages."""

ROW_NO = "row_no"
META_ROW_NO = "meta_row_no"
SOURCE = "source_dataset"
GENRE = "track_genre"
FAMILY = "genre_family"
SPLIT = "split_name"

PRIMARY_SOURCE = "spotify"
ARCHIVE_SOURCE = "fma"
CLIP_SOURCE = "gtzan"
SOURCES = (PRIMARY_SOURCE, ARCHIVE_SOURCE, CLIP_SOURCE)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
EXTERNAL = "external"
SPLITS = (TRAIN, VALIDATION, TEST, EXTERNAL)

# Listing columns in schema order. All are required in the primary source.
TRACK_COLUMNS = (
    "track_id",
    "track_name",
    "artists",
    "album_name",
    "popularity",
    "duration_ms",
    "explicit",
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
    "track_genre",
)
CANONICAL_COLUMNS = (*TRACK_COLUMNS, SOURCE)
CLEANED_COLUMNS = (*CANONICAL_COLUMNS, FAMILY)

# The ID comes first because Spark's sorter compares a prefix of the first key before whole rows.
TRACK_KEY = ("track_id", SOURCE)

METADATA_COLUMNS = ("track_name", "artists", "album_name", GENRE)
TEXT_COLUMNS = ("track_id", *METADATA_COLUMNS)
FLAG_COLUMN = "explicit"
NUMERIC_COLUMNS = tuple(
    c for c in TRACK_COLUMNS if c not in (*TEXT_COLUMNS, FLAG_COLUMN)
)

# Numeric audio descriptors, and the subset with values in the range [0, 1].
AUDIO_DESCRIPTORS = tuple(
    c for c in NUMERIC_COLUMNS if c not in ("popularity", "duration_ms")
)
UNIT_DESCRIPTORS = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)

# Descriptors present in both the external archive and the primary source.
SHARED_DESCRIPTORS = tuple(sorted((*UNIT_DESCRIPTORS, "tempo")))
