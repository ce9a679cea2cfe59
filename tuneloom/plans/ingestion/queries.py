"""Queries that read, validate and integrate the raw sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.operators.profiling import audit_numeric_casts
from tuneloom.plans.data_folder import DataFolder, read_table
from tuneloom.schema import (
    META_ROW_NO,
    METADATA_COLUMNS,
    ROW_NO,
    SHARED_DESCRIPTORS,
    TEXT_COLUMNS,
    TRACK_COLUMNS,
)
from tuneloom.sources import csv_listings, tables
from tuneloom.sources.adapters import DELIVERY
from tuneloom.sources.csv_records import CsvFiles
from tuneloom.sources.kinds import ARCHIVE_FEATURES, ARCHIVE_METADATA, CLIPS, PRIMARY
from tuneloom.sources.stages import CLEANED, REJECTED_RECORDS

_RECORD_IDS = {ROW_NO: "record_id", META_ROW_NO: "meta_record_id"}


def integrate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncleaned listings from all three sources in the canonical schema."""
    return DataFolder(spark, data_dir).catalogue().listings()


def join_fma_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join archive features to metadata, counting matches to show missing or duplicate metadata."""
    archive = tables.build_archive_listings(
        read_table(spark, data_dir, ARCHIVE_FEATURES.name),
        read_table(spark, data_dir, ARCHIVE_METADATA.name),
    )
    return archive.listings_with_match_count().select(
        ROW_NO,
        META_ROW_NO,
        col("track_id").cast("long"),
        *METADATA_COLUMNS,
        "match_count",
    )


def numeric_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many archive descriptor values can be cast from strings to numbers."""
    features = read_table(spark, data_dir, ARCHIVE_FEATURES.name)
    columns = ARCHIVE_FEATURES.resolve(features.columns)
    return audit_numeric_casts(
        features, {name: columns[name] for name in SHARED_DESCRIPTORS}
    )


def parse_csv_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV records into cells with flattened column names and save rejected records."""
    files = CsvFiles(read_table(spark, data_dir, "csv_records"))
    stages = DataFolder(spark, data_dir, output_dir).stages
    csv_listings.report_rejected_records(
        stages.save(REJECTED_RECORDS, files.rejected_records())
    )
    return files.cells()


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each primary CSV file."""
    return CsvFiles(read_table(spark, data_dir, "csv_records"), [PRIMARY]).column_check(
        PRIMARY
    )


def resolve_column_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map canonical columns to source columns for each external CSV file."""
    kinds = [ARCHIVE_METADATA, ARCHIVE_FEATURES, CLIPS]
    files = CsvFiles(read_table(spark, data_dir, "csv_records"), kinds)
    return reduce(DataFrame.union, map(files.column_origins, kinds))


def read_primary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed listings from primary files that have all required columns, in any order."""
    files = CsvFiles(read_table(spark, data_dir, "csv_records"), [PRIMARY])
    listings = csv_listings.primary_listings(files)
    return listings.select(ROW_NO, DELIVERY, *TRACK_COLUMNS).withColumnsRenamed(
        _RECORD_IDS
    )


def read_fma_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build listings by joining each delivery's archive feature and metadata files."""
    files = CsvFiles(read_table(spark, data_dir, "csv_records"))
    listings = csv_listings.archive_listings(files).listings()
    columns = [ROW_NO, META_ROW_NO, DELIVERY, *TEXT_COLUMNS, *SHARED_DESCRIPTORS]
    return listings.select(*columns).withColumnsRenamed(_RECORD_IDS)


def read_gtzan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read listings from labelled clip files, filling in IDs, titles, artists and albums."""
    files = CsvFiles(read_table(spark, data_dir, "csv_records"), [CLIPS])
    listings = csv_listings.clip_listings(files)
    return listings.select(ROW_NO, DELIVERY, *TRACK_COLUMNS).withColumnsRenamed(
        _RECORD_IDS
    )


def export_tracks_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned tracks to CSV and read them back in a lossless round trip."""
    folder = DataFolder(spark, data_dir, output_dir)
    return folder.stages.save(CLEANED.as_csv, folder.cleaned())
