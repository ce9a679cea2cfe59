"""Build the cleaned table, its validation report and auxiliary outputs from raw sources."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tuneloom.concurrency import run_concurrently
from tuneloom.config import Config
from tuneloom.operators.cleaning import clean_listings, get_dropped_listings
from tuneloom.operators.integration import Catalogue
from tuneloom.operators.reports import validation_report
from tuneloom.operators.taxonomy import Taxonomy, build_alias_table
from tuneloom.schema import CLEANED_COLUMNS, GENRE, META_ROW_NO, ROW_NO, SOURCE
from tuneloom.sources.catalogue import ScanListener, load_catalogue
from tuneloom.sources.csv_records import CsvFiles
from tuneloom.sources.csv_scan import CsvScan
from tuneloom.sources.manifest import build_file_manifest, get_rejected_records
from tuneloom.sources.stages import (
    CLEANED,
    MANIFEST,
    QUARANTINE,
    REJECTED_RECORDS,
    VALIDATION_REPORT,
    Output,
    StageOutputStore,
)
from tuneloom.storage import scratch_scope

logger = logging.getLogger(__name__)


def load_taxonomy(spark: SparkSession, config: Config) -> Taxonomy:
    """Load the taxonomy from the configured family mapping or Parquet alias table."""
    if isinstance(config.taxonomy, str):
        return Taxonomy(spark.read.parquet(config.taxonomy))
    return Taxonomy(build_alias_table(spark, config.taxonomy))


def load_raw(
    spark: SparkSession, config: Config, on_scan: ScanListener = lambda scan: None
) -> tuple[Catalogue, Taxonomy]:
    """Load the configured sources and taxonomy concurrently."""
    load_sources = partial(
        load_catalogue, spark, config.sources, config.primary_source, on_scan
    )
    catalogue, taxonomy = run_concurrently(
        spark, [load_sources, partial(load_taxonomy, spark, config)]
    )
    return catalogue, taxonomy


def clean_catalogue(
    catalogue: Catalogue, taxonomy: Taxonomy, config: Config
) -> DataFrame:
    """Clean the catalogue's listings and select the cleaned table's columns."""
    columns = [ROW_NO, *CLEANED_COLUMNS]
    return clean_listings(catalogue.condensed(), taxonomy, config.cleaning, columns)


def build_cleaned_table(spark: SparkSession, config: Config) -> None:
    """Clean the configured sources, and write the table and its validation report.

    A missing or incomplete source raises an error if it is the primary source, and is otherwise
    skipped with a warning. For CSV sources, a file manifest and rejected records are also written.
    """
    scans: list[CsvScan] = []
    with scratch_scope(spark):
        publish_cleaned(spark, *load_raw(spark, config, scans.append), config)
        if scans:
            scan = reduce(CsvScan.union, scans)
            store = StageOutputStore(spark, config.output_dir)
            files = CsvFiles(scan.records)
            rejected = store.save(REJECTED_RECORDS, get_rejected_records(scan, files))
            store.save(MANIFEST, build_file_manifest(scan, files, rejected))


def store_dropped_rows(spark: SparkSession, config: Config) -> DataFrame:
    """Quarantine and return the listings dropped during cleaning, with the reason for each."""
    catalogue, taxonomy = load_raw(spark, config)
    columns = [SOURCE, ROW_NO, META_ROW_NO, "track_id", GENRE, "duration_ms"]
    dropped = get_dropped_listings(
        catalogue.listings().select(*columns), taxonomy, config.cleaning
    )
    return StageOutputStore(spark, config.output_dir).save(QUARANTINE, dropped)


def export_csv(
    spark: SparkSession, config: Config, table: Output = CLEANED
) -> DataFrame:
    """Export a saved table to CSV for other tools, and return the data read back from the export."""
    store = StageOutputStore(spark, config.output_dir)
    return store.save(table.as_csv, store.load(table))


def publish_cleaned(
    spark: SparkSession,
    catalogue: Catalogue,
    taxonomy: Taxonomy,
    config: Config,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Write the cleaned table, with any columns added by ``enrich``, and its validation report."""
    store = StageOutputStore(spark, config.output_dir)
    clean = partial(clean_catalogue, catalogue, taxonomy, config)
    cleaned, raw_row_count = run_concurrently(spark, [clean, catalogue.count])
    validate = partial(
        validation_report, cleaned, raw_row_count, config.inputs, config.acceptance
    )
    _, report = run_concurrently(
        spark, [partial(store.save, CLEANED, enrich(cleaned)), validate]
    )
    summary = (
        store.save(VALIDATION_REPORT, report).select("summary").dropna().first().summary
    )
    logger.info(
        "Kept %d tracks of %d listings.", summary.cleaned_rows, summary.raw_rows
    )
    if not (summary.meets_minimum_rows and summary.meets_minimum_features):
        path = store.path(VALIDATION_REPORT)
        logger.warning("The cleaned table has too few rows or features; see %s.", path)
