"""Raw sources that are already tables with named, typed columns."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tuneloom.functions.literals import constant, sql_name
from tuneloom.operators.columns import project, require_columns
from tuneloom.operators.integration import Archive
from tuneloom.operators.ordering import number_rows
from tuneloom.schema import PRIMARY_SOURCE, ROW_NO
from tuneloom.sources.adapters import (
    DELIVERY,
    SUPPLIED,
    adapt_archive,
    adapt_clips,
    adapt_primary,
)
from tuneloom.sources.kinds import (
    ARCHIVE_FEATURES,
    ARCHIVE_METADATA,
    CLIPS,
    PRIMARY,
    FileKind,
)

logger = logging.getLogger(__name__)


def read_ordered_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table. If it has no ``row_no``, number its rows in their stored order."""
    df = spark.read.parquet(path)
    if ROW_NO in df.columns:
        return df
    indexed_df = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    return number_rows(indexed_df, ["_file", "_index"], ROW_NO).drop("_file", "_index")


def build_primary_listings(
    df: DataFrame, source_name: str = PRIMARY_SOURCE
) -> DataFrame:
    """Build canonical listings from the primary table, which must have every track column."""
    require_columns(df, PRIMARY.required, f"The {source_name} source")
    return adapt_primary(_project_canonical_columns(df, PRIMARY), source_name)


def build_archive_listings(features: DataFrame, metadata: DataFrame) -> Archive | None:
    """Build the archive from its two tables. Warn and return ``None`` if it lacks required columns.

    If the features have no ``track_id`` column, the 0-based row position is used as the ID.
    """
    if not _has_required_columns(metadata, ARCHIVE_METADATA):
        return None
    if "track_id" not in features.columns:
        features = number_rows(features, [ROW_NO], "track_id")
    return adapt_archive(
        _project_canonical_columns(
            features, ARCHIVE_FEATURES, ARCHIVE_METADATA.resolve(metadata.columns)
        ),
        _project_canonical_columns(metadata, ARCHIVE_METADATA),
    )


def build_clip_listings(df: DataFrame) -> DataFrame | None:
    """Build canonical clip listings. Warn and return ``None`` if there is no genre column."""
    return (
        adapt_clips(_project_canonical_columns(df, CLIPS))
        if _has_required_columns(df, CLIPS)
        else None
    )


def _has_required_columns(df: DataFrame, kind: FileKind) -> bool:
    column_mapping = kind.resolve(df.columns)
    missing = [name for name in kind.required if name not in column_mapping]
    if missing:
        logger.warning(
            "Skipping %s: it has no column for %s.", kind.name, ", ".join(missing)
        )
    return not missing


def _project_canonical_columns(
    df: DataFrame, kind: FileKind, extra_supplied: Iterable[str] = ()
) -> DataFrame:
    column_mapping = kind.resolve(df.columns)
    columns = {
        target: expr(
            sql_name(column_mapping[target])
            if target in column_mapping
            else "string(NULL)"
        )
        for target in kind.candidates
    }
    supplied = constant([*column_mapping, *extra_supplied], "array<string>")
    return project(df, [ROW_NO], {DELIVERY: expr("0L"), SUPPLIED: supplied, **columns})
