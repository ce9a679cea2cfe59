"""Run a Structured Streaming job by name with the given configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tuneloom.config import Config
from tuneloom.jobs.dataset import load_taxonomy
from tuneloom.ml.registry import ModelRegistry
from tuneloom.streaming import listings, predictions
from tuneloom.streaming.io import (
    LISTING_SCHEMA,
    PREDICTION_SCHEMA,
    StreamTables,
    await_all,
    read_stream,
)

# Maps each stream name to the schema of its input files.
STREAMS = {
    "ingest": LISTING_SCHEMA,
    "first_listings": LISTING_SCHEMA,
    "class_counts": LISTING_SCHEMA,
    "scoring": LISTING_SCHEMA,
    "confusion_counts": PREDICTION_SCHEMA,
    "daily_metrics": PREDICTION_SCHEMA,
}


def run_stream(
    spark: SparkSession,
    config: Config,
    name: str,
    path: str,
    interval: str | None = None,
) -> StreamTables:
    """Incrementally process new files at ``path`` and return the output tables.

    If ``interval`` is set, keeps polling for new files until the stream is stopped.
    """
    tables = StreamTables(spark, config.output_dir, interval, config.keep_versions)
    await_all(start_stream(spark, config, name, path, tables))
    return tables


def start_stream(
    spark: SparkSession, config: Config, name: str, path: str, tables: StreamTables
) -> list[StreamingQuery]:
    """Start the named stream and return its queries without awaiting termination."""
    if name not in STREAMS:
        raise ValueError(f"Unknown stream {name!r}. Choose from: {', '.join(STREAMS)}.")
    stream_df = read_stream(spark, path, STREAMS[name])
    match name:
        case "ingest":
            taxonomy = load_taxonomy(spark, config)
            return listings.start_ingest(stream_df, tables, taxonomy, config.cleaning)
        case "first_listings":
            return listings.start_first_listings(stream_df, tables)
        case "class_counts":
            return listings.start_class_counts(
                stream_df, tables, load_taxonomy(spark, config)
            )
        case "scoring":
            model = ModelRegistry(spark, config.output_dir).promoted()
            return listings.start_scoring(stream_df, tables, model)
        case "confusion_counts":
            return predictions.start_confusion_counts(stream_df, tables, config.metrics)
        case _:
            return predictions.start_daily_metrics(stream_df, tables, config.metrics)
