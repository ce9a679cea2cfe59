"""Queries over logged model runs and their predictions. Unlabelled rows are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tuneloom.operators import metrics
from tuneloom.operators.reports import explode_metrics
from tuneloom.plans.data_folder import DataFolder, read_table
from tuneloom.schema import SPLIT, TEST, VALIDATION
from tuneloom.sources.kinds import PRIMARY

RUN_AND_SPLIT = ("run_id", SPLIT)
CONFIDENCE_PERCENTAGES = (35, 50, 65, 80, 95)
TOP_KS = (1, 3, 5, 12)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and average precision, recall, F1 and support for each run and split."""
    return metrics.class_report(_load_outcomes(spark, data_dir), RUN_AND_SPLIT)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense confusion matrix (true by predicted label) for each run and split."""
    return metrics.build_confusion_cells(_load_outcomes(spark, data_dir), RUN_AND_SPLIT)


def costly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count costly misclassifications for each run and split, by class pair and direction."""
    return metrics.count_costly_errors(_load_outcomes(spark, data_dir), RUN_AND_SPLIT)


def confidence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and accuracy at each confidence threshold."""
    predictions = read_table(spark, data_dir, "predictions")
    return metrics.accuracy_by_confidence(
        predictions, RUN_AND_SPLIT, CONFIDENCE_PERCENTAGES
    )


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_outcomes(
        read_table(spark, data_dir, "predictions"), RUN_AND_SPLIT
    )
