"""Streaming queries over an append-only prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tuneloom.operators.metrics import MetricRules
from tuneloom.schema import SPLIT
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.storage import materialize
from tuneloom.streaming.io import StreamTables, state_on_disk

CONFUSION_COUNTS = "confusion_counts"
DAILY_METRICS = "daily_metrics"

_CONFUSION_KEY_COLUMNS = ["run_id", SPLIT, "label", "prediction"]
_COUNT_COLUMNS = ["row_count", "confident_count"]
_NUM_SALT_BUCKETS = 1024


def start_confusion_counts(
    predictions: DataFrame, tables: StreamTables, rules: MetricRules = MetricRules()
) -> list[StreamingQuery]:
    """Count distinct labelled predictions (total and high-confidence) per confusion matrix cell.

    Deduplication runs in two stages to avoid skew from heavily duplicated predictions: first
    within each salt bucket, then across buckets. The salt is a hash of the source file path and
    block offset.
    """
    source_hash = xxhash64("_metadata.file_path", "_metadata.file_block_start")
    deduplicated = (
        predictions.filter("label IS NOT NULL")
        .withColumns(
            {
                "is_confident": rules.is_confident(),
                "salt": pmod(source_hash, lit(_NUM_SALT_BUCKETS)),
            }
        )
        .select("prediction_id", "salt", *_CONFUSION_KEY_COLUMNS, "is_confident")
        .dropDuplicates(["prediction_id", "salt"])
        .dropDuplicates(["prediction_id"])
    )
    with state_on_disk(predictions.sparkSession):
        return [
            tables.upsert(
                CONFUSION_COUNTS,
                deduplicated,
                _CONFUSION_KEY_COLUMNS,
                _merge_confusion_counts,
            )
        ]


def start_daily_metrics(
    predictions: DataFrame, tables: StreamTables, rules: MetricRules = MetricRules()
) -> list[StreamingQuery]:
    """Upsert daily accuracy, costly misclassification rate and high-confidence accuracy per run.

    Predictions are not deduplicated.
    """
    is_correct = expr("double(label = prediction)")
    is_costly = when(col("label").isNotNull(), rules.is_costly().cast("double"))
    keys = ["run_id", "scored_day"]
    metrics = (
        predictions.withColumn("scored_day", to_date("scored_at"))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count("label").alias("labelled_rows"),
            avg(is_correct).alias("accuracy"),
            avg(is_costly).alias("costly_misclassification_rate"),
            avg(when(rules.is_confident(), is_correct)).alias(
                "high_confidence_accuracy"
            ),
        )
    )
    return [tables.upsert(DAILY_METRICS, metrics, keys)]


def _merge_confusion_counts(new_predictions: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the sum of batch and stored counts for each confusion matrix cell in the batch."""
    batch_counts = new_predictions.groupBy(*_CONFUSION_KEY_COLUMNS).agg(
        count("*").alias("row_count"), count_if("is_confident").alias("confident_count")
    )
    if table.version() < 0:
        return batch_counts
    batch_counts = materialize(batch_counts)
    combined_counts = batch_counts.unionByName(
        table.lookup(batch_counts, _COUNT_COLUMNS)
    )
    return combined_counts.groupBy(*_CONFUSION_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
