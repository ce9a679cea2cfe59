"""End-to-end pipeline from raw sources to the evaluation report, in resumable stages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tuneloom.config import Config
from tuneloom.jobs.dataset import build_cleaned_table
from tuneloom.jobs.evaluation import evaluate_promoted
from tuneloom.jobs.training import train_and_promote
from tuneloom.operators.reports import explode_splits
from tuneloom.schema import SPLIT, SPLITS
from tuneloom.sources.stages import (
    CLEANED,
    EVALUATION_REPORT,
    MODEL_READY,
    SPLIT_TABLES,
    TRAINING_SUMMARY,
    StageOutputStore,
)

logger = logging.getLogger(__name__)

STAGES = {
    "data": build_cleaned_table,
    "train": train_and_promote,
    "evaluate": evaluate_promoted,
}


def run_stages(
    spark: SparkSession, config: Config, first: str = "data", last: str = "evaluate"
) -> None:
    """Run the stages from ``first`` to ``last`` inclusive, stopping at the first failure.

    Each stage reads only the saved outputs of upstream stages, so a run can resume from any stage.
    """
    stage_names = list(STAGES)
    if first not in stage_names or last not in stage_names[stage_names.index(first) :]:
        raise ValueError(
            f"Cannot run from {first!r} to {last!r}. The stages are {stage_names}."
        )
    for name in stage_names[stage_names.index(first) : stage_names.index(last) + 1]:
        logger.info("Running the %s stage.", name)
        STAGES[name](spark, config)


def summarize_outputs(spark: SparkSession, config: Config) -> DataFrame:
    """Return the row count of each output of a completed run, with macro F1 where applicable."""
    store = StageOutputStore(spark, config.output_dir)
    split_counts = store.load(SPLIT_TABLES).agg(
        *(count_if(col(SPLIT) == name).alias(name) for name in SPLITS)
    )
    cleaned_stats = store.load(CLEANED).selectExpr(
        "'data'", "'cleaned'", "count(*)", "double(NULL)"
    )
    model_ready_stats = store.load(MODEL_READY).selectExpr(
        "'train'", "'model_ready'", "count(*)", "NULL"
    )
    split_stats = split_counts.unpivot([], SPLITS, "name", "n").selectExpr(
        "'train'", "name", "n", "NULL"
    )
    run_stats = store.load(TRAINING_SUMMARY).selectExpr(
        "'train'", "'runs'", "size(runs)", "best_run.macro_f1"
    )
    eval_stats = explode_splits(store.load(EVALUATION_REPORT)).selectExpr(
        "'evaluate'", SPLIT, "row_count", "try_element_at(metrics, 'macro_f1')"
    )
    summary = (
        cleaned_stats.union(model_ready_stats)
        .union(split_stats)
        .union(run_stats)
        .union(eval_stats)
    )
    return summary.toDF("stage", "output_name", "row_count", "macro_f1")
