"""Streaming queries that process all available input and return their output table.

Reruns with the same ``output_dir`` are incremental and process only newly arrived files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneloom.jobs.streams import run_stream
from tuneloom.ml.registry import ModelRegistry
from tuneloom.plans.data_folder import DataFolder, table_path
from tuneloom.sources.kinds import PRIMARY
from tuneloom.streaming import listings, predictions
from tuneloom.streaming.io import StreamTables


def stream_ingest_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and convert incoming listings, returning both accepted and quarantined rows."""
    tables = _run_available_now(spark, data_dir, output_dir, "ingest", PRIMARY.name)
    return tables.read(listings.ACCEPTED).unionByName(tables.read(listings.QUARANTINED))


def stream_first_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate to the first labelled listing per track, handling out-of-order arrivals."""
    tables = _run_available_now(
        spark, data_dir, output_dir, "first_listings", PRIMARY.name
    )
    return tables.read(listings.FIRST_LISTINGS)


def stream_class_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the daily class distribution and unmapped genre counts for incoming listings."""
    tables = _run_available_now(
        spark, data_dir, output_dir, "class_counts", PRIMARY.name
    )
    return tables.read(listings.CLASS_COUNTS)


def stream_score_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming listings, first training a logistic regression if no model is promoted."""
    folder = DataFolder(spark, data_dir, output_dir)
    if not ModelRegistry(spark, folder.config.output_dir).has_promoted():
        folder.promote("logistic_regression", *folder.model_ready())
    tables = _run_available_now(
        spark, data_dir, folder.config.output_dir, "scoring", PRIMARY.name
    )
    return tables.read(listings.SCORED)


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update confusion matrix counts per run and split, counting each logged prediction once."""
    tables = _run_available_now(
        spark, data_dir, output_dir, "confusion_counts", "predictions"
    )
    return tables.read(predictions.CONFUSION_COUNTS)


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily accuracy and high-cost errors per run from the prediction stream."""
    tables = _run_available_now(
        spark, data_dir, output_dir, "daily_metrics", "predictions"
    )
    return tables.read(predictions.DAILY_METRICS)


def _run_available_now(
    spark: SparkSession, data_dir: str, output_dir: str | None, stream: str, table: str
) -> StreamTables:
    config = DataFolder(spark, data_dir, output_dir).config
    return run_stream(spark, config, stream, table_path(data_dir, table))
