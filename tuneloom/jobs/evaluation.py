"""Evaluation and batch inference jobs for the promoted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tuneloom.config import Config
from tuneloom.functions.text import has_text
from tuneloom.jobs.model_ready import build_splits
from tuneloom.jobs.run_history import REPORTED_SPLITS
from tuneloom.ml.ablation import compute_ablation_scores
from tuneloom.ml.registry import ModelRegistry
from tuneloom.operators.joins import create_local_table
from tuneloom.operators.metrics import count_outcomes
from tuneloom.operators.reports import build_evaluation_details, nest_splits
from tuneloom.schema import GENRE, ROW_NO, SPLIT, VALIDATION
from tuneloom.sources.catalogue import load_primary
from tuneloom.sources.stages import (
    EVALUATION_REPORT,
    SCORED_LISTINGS,
    SPLIT_TABLES,
    StageOutputStore,
)


def evaluate_promoted(spark: SparkSession, config: Config) -> DataFrame:
    """Score the held-out test and external splits, then write and return the nested report.

    The splits are rebuilt only if missing. Rows whose class was not seen in training count as
    misclassified.
    """
    model = ModelRegistry(spark, config.output_dir).promoted()
    store = StageOutputStore(spark, config.output_dir)
    if not store.has(SPLIT_TABLES):
        build_splits(spark, config)

    predictions = model.check(store.load_splits(*REPORTED_SPLITS), [SPLIT])
    outcome_counts = count_outcomes(predictions, [SPLIT], config.metrics)
    expected_splits = create_local_table(spark, zip(REPORTED_SPLITS), f"{SPLIT} string")
    details = build_evaluation_details(outcome_counts, expected_splits, config.metrics)
    report = nest_splits(
        details.withColumn("run_name", lit(model.run_name)), ["run_name"]
    )
    return store.save(EVALUATION_REPORT, report)


def measure_missing_input_impact(spark: SparkSession, config: Config) -> DataFrame:
    """Compute feature ablation scores for the promoted model on the validation split."""
    model = ModelRegistry(spark, config.output_dir).promoted()
    return compute_ablation_scores(
        model, StageOutputStore(spark, config.output_dir).load_splits(VALIDATION)
    )


def label_unlabelled_listings(spark: SparkSession, config: Config) -> DataFrame:
    """Write and return a predicted class for every primary listing that has no genre."""
    model = ModelRegistry(spark, config.output_dir).promoted()
    listings = load_primary(spark, config.sources.primary, config.primary_source)
    scored = model.score_listings(
        listings.filter(~has_text(GENRE)), [ROW_NO, "track_id"]
    )
    predictions = scored.select(ROW_NO, "track_id", "prediction", "confidence")
    return StageOutputStore(spark, config.output_dir).save(SCORED_LISTINGS, predictions)
