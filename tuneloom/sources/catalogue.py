"""Load the raw catalogue from its CSV and Parquet sources."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tuneloom.concurrency import run_concurrently
from tuneloom.operators.columns import MissingColumnsError
from tuneloom.operators.integration import Archive, Catalogue
from tuneloom.schema import PRIMARY_SOURCE
from tuneloom.sources import csv_listings, tables
from tuneloom.sources.adapters import DELIVERY
from tuneloom.sources.csv_records import CsvFiles
from tuneloom.sources.csv_scan import CsvScan, scan_source
from tuneloom.sources.kinds import ARCHIVE_FEATURES, ARCHIVE_METADATA, CLIPS, PRIMARY
from tuneloom.storage import exists, resolve_hadoop_path

logger = logging.getLogger(__name__)

ScanListener = Callable[[CsvScan], None]

_MAX_REPORTED_FILES = 20
_PARQUET_MAGIC = b"PAR1"


@dataclass(frozen=True)
class SourcePaths:
    """File or directory path for each raw source, in Parquet or plain or compressed CSV format."""

    primary: str | None = None
    archive_metadata: str | None = None
    archive_features: str | None = None
    clips: str | None = None


def load_catalogue(
    spark: SparkSession,
    paths: SourcePaths,
    primary_source: str = PRIMARY_SOURCE,
    on_scan: ScanListener = lambda scan: None,
) -> Catalogue:
    """Read the primary source, which must be complete, and whichever others are usable.

    ``on_scan`` is told of every CSV source that is read, so that a job can account for its files.
    """
    primary, clips, archive = run_concurrently(
        spark,
        [
            partial(load_primary, spark, paths.primary, primary_source, on_scan),
            partial(_load_clips, spark, paths.clips, on_scan),
            partial(
                _load_archive,
                spark,
                paths.archive_features,
                paths.archive_metadata,
                on_scan,
            ),
        ],
    )
    return Catalogue(primary if clips is None else primary.unionByName(clips), archive)


def delivered_catalogue(
    files: CsvFiles, primary_source: str = PRIMARY_SOURCE
) -> Catalogue:
    """Build a catalogue from multiple deliveries, parsing the CSV text once into scratch tables."""
    primary, clips, archive = run_concurrently(
        files.records.sparkSession,
        [
            partial(csv_listings.primary_listings, files, primary_source),
            partial(csv_listings.clip_listings, files),
            partial(csv_listings.archive_listings, files),
        ],
    )
    return Catalogue(primary.unionByName(clips), archive)


def load_primary(
    spark: SparkSession,
    path: str | None,
    source_name: str,
    on_scan: ScanListener = lambda scan: None,
) -> DataFrame:
    """The primary source's listings. It is an error if it is absent or lacks any track column."""
    if path is None or not exists(spark, path):
        raise FileNotFoundError(
            f"The primary source is required, but there is nothing at {path}."
        )
    if not _is_csv(spark, path):
        return tables.build_primary_listings(
            tables.read_ordered_table(spark, path), source_name
        )
    scan = scan_source(spark, PRIMARY, path)
    files = _read_headers(scan, on_scan)
    if files.headers.isEmpty():
        raise MissingColumnsError(f"The {source_name} source", PRIMARY.required)
    invalid = (
        files.layouts(PRIMARY).filter("size(missing) > 0").join(scan.files, DELIVERY)
    )
    if reported_files := invalid.orderBy("path").head(_MAX_REPORTED_FILES):
        missing = {
            name for (name,) in invalid.select(explode("missing")).distinct().collect()
        }
        location = f"{invalid.count()} of its files ({', '.join(row.path for row in reported_files)})"
        ordered_missing = [name for name in PRIMARY.required if name in missing]
        raise MissingColumnsError(
            f"The {source_name} source, in {location},", ordered_missing
        )
    return csv_listings.primary_listings(files, source_name)


def _load_clips(
    spark: SparkSession, path: str | None, on_scan: ScanListener
) -> DataFrame | None:
    if not _is_present(spark, path, CLIPS.name):
        return None
    if not _is_csv(spark, path):
        return tables.build_clip_listings(tables.read_ordered_table(spark, path))
    return csv_listings.clip_listings(
        _read_headers(scan_source(spark, CLIPS, path), on_scan)
    )


def _load_archive(
    spark: SparkSession,
    features: str | None,
    metadata: str | None,
    on_scan: ScanListener,
) -> Archive | None:
    paths = {ARCHIVE_FEATURES: features, ARCHIVE_METADATA: metadata}
    if not all(_is_present(spark, path, kind.name) for kind, path in paths.items()):
        return None
    is_csv = _is_csv(spark, features)
    if is_csv != _is_csv(spark, metadata):
        raise ValueError(
            "The archive's features and metadata must be both CSV or both Parquet."
        )
    if is_csv:
        scans = (scan_source(spark, kind, path) for kind, path in paths.items())
        files = _read_headers(CsvScan.union(*scans), on_scan)
        if not files.headers.filter(f"{DELIVERY} != '0'").isEmpty():
            raise ValueError(
                "An archive in several CSV files must be laid out as deliveries."
            )
        return csv_listings.archive_listings(files)
    read_tasks = [
        partial(tables.read_ordered_table, spark, path) for path in (features, metadata)
    ]
    return tables.build_archive_listings(*run_concurrently(spark, read_tasks))


def _read_headers(scan: CsvScan, on_scan: ScanListener) -> CsvFiles:
    on_scan(scan)
    files = CsvFiles(scan.records)
    csv_listings.report_rejected_records(files.rejected_records())
    return files


def _is_present(spark: SparkSession, path: str | None, name: str) -> bool:
    if path is not None and exists(spark, path):
        return True
    logger.warning(
        "Skipping %s: %s.", name, f"there is nothing at {path}" if path else "no path"
    )
    return False


def _is_csv(spark: SparkSession, path: str) -> bool:
    """Return True unless the path's extension or its first file's magic bytes indicate Parquet."""
    if str(path).rstrip("/").endswith(".parquet"):
        return False
    files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    if not files:
        return True
    file_system, first_file = resolve_hadoop_path(spark, unquote(min(files)))
    stream = file_system.open(first_file)
    try:
        return stream.readNBytes(len(_PARQUET_MAGIC)) != _PARQUET_MAGIC
    finally:
        stream.close()
