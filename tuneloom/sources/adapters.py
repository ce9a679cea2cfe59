"""Source-specific transformations to the canonical listing schema, applied after column renaming.

Adapters take *resolved* rows from either tables or CSV files. These contain ``row_no``,
``delivery_id``, one column for each of the file kind's candidates, and a ``supplied`` array naming
those present in the row's source file. Defaults apply only to missing columns, not empty values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

from tuneloom.operators.columns import canonicalize, project
from tuneloom.operators.integration import PAIR_KEY, Archive
from tuneloom.operators.ordering import number_rows
from tuneloom.schema import (
    ARCHIVE_SOURCE,
    CLIP_SOURCE,
    META_ROW_NO,
    METADATA_COLUMNS,
    PRIMARY_SOURCE,
    ROW_NO,
)

DELIVERY = "delivery_id"
SUPPLIED = "supplied"

# Defaults for clip metadata columns missing from the source file.
CLIP_ID_PREFIX = "gtzan_"
CLIP_ARTIST = "unknown"
CLIP_ALBUM = "GTZAN"


def adapt_primary(df: DataFrame, source_name: str = PRIMARY_SOURCE) -> DataFrame:
    """Cast the primary catalogue to the canonical schema and tag each row with its source."""
    return canonicalize(df, source_name, [ROW_NO, DELIVERY])


def adapt_archive(features: DataFrame, metadata: DataFrame) -> Archive:
    """Build an archive with a delivery and track ID join key on its features and metadata.

    A text column missing from the metadata defaults to an empty string on every listing, matched
    or not, so ``supplied`` on the feature side must also include the metadata's columns.
    """
    join_key = expr(f"concat(string({DELIVERY}), '/', string(track_id))")
    fields = {name: _if_supplied(name, lit("")) for name in METADATA_COLUMNS}
    unmatched_defaults = {
        name: when(~_is_supplied(name), "") for name in METADATA_COLUMNS
    }
    return Archive(
        features=canonicalize(
            features.withColumns({PAIR_KEY: join_key, **unmatched_defaults}),
            ARCHIVE_SOURCE,
            [ROW_NO, DELIVERY, PAIR_KEY],
        ),
        metadata=project(
            metadata, [], {META_ROW_NO: col(ROW_NO), PAIR_KEY: join_key, **fields}
        ),
    )


def adapt_clips(df: DataFrame) -> DataFrame:
    """Convert clips to canonical listings, filling in missing ID, title, artist and album columns.

    The ID is the source ``track_id`` if supplied. Otherwise it is derived from ``filename``,
    falling back to the clip's position among all clips that have neither column.
    """
    has_identifier = _is_supplied("track_id") | _is_supplied("filename")
    clips_without_id = df.filter(~has_identifier)
    clips = df.filter(has_identifier).withColumn("position", lit(None).cast("long"))
    if not clips_without_id.isEmpty():
        clips = clips.unionByName(number_rows(clips_without_id, [ROW_NO], "position"))

    id_suffix = _if_supplied("filename", col("position").cast("string"))
    track_id = _if_supplied("track_id", concat(lit(CLIP_ID_PREFIX), id_suffix))
    clips_with_metadata = clips.withColumns(
        {
            "track_id": track_id,
            "track_name": _if_supplied("filename", track_id),
            "artists": _if_supplied("artists", lit(CLIP_ARTIST)),
            "album_name": _if_supplied("album_name", lit(CLIP_ALBUM)),
        }
    )
    return canonicalize(clips_with_metadata, CLIP_SOURCE, [ROW_NO, DELIVERY])


def _is_supplied(name: str) -> Column:
    return expr(f"array_contains({SUPPLIED}, '{name}')")


def _if_supplied(name: str, default: Column) -> Column:
    return when(_is_supplied(name), expr(f"string({name})")).otherwise(default)
