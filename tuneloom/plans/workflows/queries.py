"""Queries that build a job's prerequisites, run the job and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.config import Config
from tuneloom.jobs import chain, dashboard
from tuneloom.jobs.dataset import build_cleaned_table
from tuneloom.jobs.evaluation import evaluate_promoted, measure_missing_input_impact
from tuneloom.jobs.model_ready import build_splits, load_statistics
from tuneloom.ml.training import DEFAULT_GRIDS
from tuneloom.operators.exploration import overview
from tuneloom.operators.reports import flatten_validation_report, explode_splits
from tuneloom.plans.data_folder import DataFolder, read_table
from tuneloom.schema import ARCHIVE_SOURCE, FAMILY, PRIMARY_SOURCE, ROW_NO, SPLIT
from tuneloom.sources.stages import SPLIT_TABLES, VALIDATION_REPORT

SPOT_CHECK_SAMPLE_SIZE = 100
QUICK_MODELS = {name: DEFAULT_GRIDS[name] for name in ("dummy", "logistic_regression")}
PARAMETER_GRIDS = {
    "logistic_regression": {"class_weight": ["balanced", "none"]},
    "random_forest": {
        "n_estimators": [20],
        "min_samples_leaf": [1, 10],
        "max_features": [0.1, 0.3],
    },
    "gradient_boosting": {
        **DEFAULT_GRIDS["gradient_boosting"],
        "n_estimators": [20],
        "subsample": [1.0, 0.5],
    },
}


def build_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned table and its validation report, and return the flattened report."""
    folder = DataFolder(spark, data_dir, output_dir)
    build_cleaned_table(spark, folder.config)
    return flatten_validation_report(folder.stages.load(VALIDATION_REPORT))


def build_model_ready(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the model-ready table and its four splits, and return the splits."""
    folder = DataFolder(spark, data_dir, output_dir)
    folder.store_cleaned()
    build_splits(spark, folder.config)
    return folder.stages.load(SPLIT_TABLES)


def missing_input_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how missing inputs degrade the saved logistic model, per column and per source."""
    config = _store_splits_and_regression(DataFolder(spark, data_dir, output_dir))
    return measure_missing_input_impact(spark, config)


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline through the data stage, resume from training and summarise the outputs."""
    config = DataFolder(spark, data_dir, output_dir, models=QUICK_MODELS).config
    chain.run_stages(spark, config, last="data")
    chain.run_stages(spark, config, first="train")
    return chain.summarize_outputs(spark, config)


def dashboard_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise totals, sources and class counts for saved tracks, excluding the clip source."""
    folder = DataFolder(spark, data_dir, output_dir)
    folder.store_cleaned()
    return overview(
        dashboard.load_latest_tracks(spark, folder.config),
        [PRIMARY_SOURCE, ARCHIVE_SOURCE],
    )


def search_and_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search the saved test split and compare the saved logistic model's predictions to labels."""
    config = _store_splits_and_regression(DataFolder(spark, data_dir, output_dir))
    hits = dashboard.predict_search_hits(
        spark, config, read_table(spark, data_dir, "search_terms")
    )
    cols = ["search_id", "match_no", ROW_NO, "track_name", "artists"]
    return hits.select(
        *cols, col("label").alias(FAMILY), "prediction", "confidence", "is_match"
    )


def _store_splits_and_regression(folder: DataFolder) -> Config:
    folder.store_cleaned()
    build_splits(folder.spark, folder.config)
    statistics = load_statistics(folder.spark, folder.config)
    folder.promote("logistic_regression", folder.stages.load(SPLIT_TABLES), statistics)
    return folder.config
