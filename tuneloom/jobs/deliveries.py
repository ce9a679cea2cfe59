"""Ingestion jobs for a folder with one subfolder of plain or compressed CSV files per delivery.

Invalid files are skipped without affecting the others. Each job writes a manifest of every file
and a table of rejected records, which includes all lines of any truncated file.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tuneloom.concurrency import run_concurrently
from tuneloom.config import Config
from tuneloom.functions.literals import constant
from tuneloom.functions.text import has_text
from tuneloom.jobs.dataset import load_taxonomy, publish_cleaned
from tuneloom.operators.integration import Catalogue
from tuneloom.schema import (
    ARCHIVE_SOURCE,
    CANONICAL_COLUMNS,
    CLIP_SOURCE,
    GENRE,
    SOURCE,
)
from tuneloom.sources import csv_listings, stages
from tuneloom.sources.adapters import DELIVERY
from tuneloom.sources.catalogue import delivered_catalogue
from tuneloom.sources.csv_records import FILE_KEY, CsvFiles
from tuneloom.sources.csv_scan import CsvScan, scan_deliveries
from tuneloom.sources.kinds import ARCHIVE_FEATURES, CLIPS, PRIMARY
from tuneloom.sources.manifest import build_file_manifest, get_rejected_records
from tuneloom.sources.stages import Output, StageOutputStore
from tuneloom.storage import scratch_scope


def build_from_deliveries(spark: SparkSession, config: Config, folder: str) -> None:
    """Write the cleaned table, with delivery and record lineage, and its validation report."""
    with scratch_scope(spark):
        scan = scan_deliveries(spark, folder)
        catalogue, manifest = _ingest_files(
            spark, config, scan, stages.REJECTED_RECORDS
        )
        StageOutputStore(spark, config.output_dir).save(stages.MANIFEST, manifest)
        publish_cleaned(
            spark, catalogue, load_taxonomy(spark, config), config, scan.with_origin
        )


def land_deliveries(spark: SparkSession, config: Config, folder: str) -> DataFrame:
    """Write all raw listings with their source and delivery, and return the saved manifest.

    The manifest includes ``track_rows`` and ``labelled_rows`` counts per file. Archive counts are
    attributed to the archive's feature file.
    """
    store = StageOutputStore(spark, config.output_dir)
    kind_by_source = {
        config.primary_source: PRIMARY,
        ARCHIVE_SOURCE: ARCHIVE_FEATURES,
        CLIP_SOURCE: CLIPS,
    }
    file_names = {source: kind.file_name for source, kind in kind_by_source.items()}
    file_name = constant(file_names, "map<string, string>")[col(SOURCE)].alias(
        "file_name"
    )
    columns = [DELIVERY, *CANONICAL_COLUMNS]
    with scratch_scope(spark):
        scan = scan_deliveries(spark, folder)
        catalogue, manifest = _ingest_files(spark, config, scan, stages.LANDED_REJECTS)
        archive_listings = catalogue.archive.listings().select(*columns)
        tracks = store.save(
            stages.LANDED_TRACKS,
            catalogue.flat.select(*columns).union(archive_listings),
        )
        counts = tracks.groupBy(DELIVERY, file_name).agg(
            count("*").alias("track_rows"),
            count_if(has_text(GENRE)).alias("labelled_rows"),
        )
        manifest_with_counts = manifest.join(counts, list(FILE_KEY), "left").fillna(
            0, counts.columns[2:]
        )
        return store.save(stages.LANDED_MANIFEST, manifest_with_counts)


def _ingest_files(
    spark: SparkSession, config: Config, scan: CsvScan, rejects_table: Output
) -> tuple[Catalogue, DataFrame]:
    """Parse the files, write their rejected records, and return the catalogue and manifest."""
    files = CsvFiles(scan.records)

    def audit_files() -> DataFrame:
        rejected = StageOutputStore(spark, config.output_dir).save(
            rejects_table, get_rejected_records(scan, files)
        )
        csv_listings.report_rejected_records(rejected)
        csv_listings.log_row_warnings(
            scan.files.select("path", "fault").dropna(), "Skipping %s: it %s."
        )
        return build_file_manifest(scan, files, rejected)

    parse_files = partial(delivered_catalogue, files, config.primary_source)
    catalogue, manifest = run_concurrently(spark, [parse_files, audit_files])
    return catalogue, manifest
