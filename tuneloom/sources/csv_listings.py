"""Build canonical listings from CSV deliveries, logging and skipping invalid files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_union, bool_or, col, expr

from tuneloom.operators.integration import Archive
from tuneloom.operators.joins import settle
from tuneloom.schema import PRIMARY_SOURCE
from tuneloom.sources.adapters import (
    DELIVERY,
    SUPPLIED,
    adapt_archive,
    adapt_clips,
    adapt_primary,
)
from tuneloom.sources.csv_records import FILE_KEY, CsvFiles
from tuneloom.sources.kinds import (
    ARCHIVE_FEATURES,
    ARCHIVE_METADATA,
    CLIPS,
    PRIMARY,
    FileKind,
)

logger = logging.getLogger(__name__)

MAX_WARNINGS = 100


def primary_listings(files: CsvFiles, source_name: str = PRIMARY_SOURCE) -> DataFrame:
    """Return listings from all primary files that have every required column."""
    return adapt_primary(
        files.resolve(PRIMARY, _filter_valid_layouts(files, PRIMARY)), source_name
    )


def archive_listings(files: CsvFiles) -> Archive:
    """Build the archive from deliveries with both feature and metadata files and a genre column."""
    metadata = _filter_valid_layouts(files, ARCHIVE_METADATA)
    metadata_columns = metadata.select(DELIVERY, col(SUPPLIED).alias("in_metadata"))
    features = settle(
        files.layouts(ARCHIVE_FEATURES)
        .join(metadata_columns, DELIVERY)
        .withColumn(SUPPLIED, array_union(SUPPLIED, "in_metadata"))
    )
    _warn_about_missing_files(files, ARCHIVE_FEATURES)
    return adapt_archive(
        files.resolve(ARCHIVE_FEATURES, features),
        files.resolve(ARCHIVE_METADATA, metadata),
    )


def clip_listings(files: CsvFiles) -> DataFrame:
    """Return listings from all clip files that have a genre column."""
    return adapt_clips(files.resolve(CLIPS, _filter_valid_layouts(files, CLIPS)))


def report_rejected_records(rejected: DataFrame) -> None:
    """Log warnings for files that contain rejected records."""
    per_file = rejected.groupBy(*FILE_KEY).agg(
        expr("count(*) AS n"), expr("min(record_id) AS id")
    )
    log_row_warnings(
        per_file.select("n", "file_name", DELIVERY, "id"),
        "Rejected %d records of %s in delivery %s, first record %d.",
    )


def log_row_warnings(df: DataFrame, message: str) -> None:
    """Log ``message`` with each row's values, up to ``MAX_WARNINGS``, plus a total if truncated."""
    rows = df.head(MAX_WARNINGS + 1)
    for row in rows[:MAX_WARNINGS]:
        logger.warning(message, *row)
    if len(rows) > MAX_WARNINGS:
        logger.warning("There are %d such cases in all.", df.count())


def _filter_valid_layouts(files: CsvFiles, kind: FileKind) -> DataFrame:
    _warn_about_missing_files(files, kind)
    layouts = settle(files.layouts(kind))
    log_row_warnings(
        layouts.filter("size(missing) > 0").select(
            DELIVERY, array_join("missing", ", ")
        ),
        f"Skipping {kind.file_name} of delivery %s: it has no column for %s.",
    )
    return layouts.filter("size(missing) = 0")


def _warn_about_missing_files(files: CsvFiles, kind: FileKind) -> None:
    has_file = bool_or(col("file_name") == kind.file_name).alias("has_file")
    missing = (
        files.headers.groupBy(DELIVERY)
        .agg(has_file)
        .filter("NOT has_file")
        .select(DELIVERY)
    )
    log_row_warnings(
        missing, f"Delivery %s has no {kind.file_name}; skipping that source."
    )
