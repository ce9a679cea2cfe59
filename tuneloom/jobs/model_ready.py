"""Build the model-ready table and its four splits from the cleaned table."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tuneloom.concurrency import run_concurrently
from tuneloom.config import Config
from tuneloom.operators.columns import require_columns
from tuneloom.operators.features import FeatureStatistics, with_features
from tuneloom.operators.splitting import assign_splits
from tuneloom.schema import SPLIT
from tuneloom.session import ensure_codegen_method_limit
from tuneloom.sources.stages import CLEANED, MODEL_READY, SPLIT_TABLES, StageOutputStore
from tuneloom.storage import join_path, read_json, write_json

_STATISTICS_FILE = "feature_statistics.json"


def derive_features_and_split(
    cleaned_df: DataFrame, config: Config
) -> tuple[DataFrame, FeatureStatistics]:
    """Add the derived features and ``split_name`` to a stored cleaned table.

    Also returns the feature statistics, computed across all sources and splits.
    """
    ensure_codegen_method_limit(cleaned_df.sparkSession)
    target = config.inputs.target
    split_task = partial(
        assign_splits,
        cleaned_df,
        target,
        config.split,
        config.seed,
        config.primary_source,
    )
    statistics_task = partial(FeatureStatistics.measure, cleaned_df)
    split_df, statistics = run_concurrently(
        cleaned_df.sparkSession, [split_task, statistics_task]
    )
    tracks_df = with_features(split_df, statistics)
    return (
        tracks_df.select(*(name for name in tracks_df.columns if name != SPLIT), SPLIT),
        statistics,
    )


def build_splits(spark: SparkSession, config: Config) -> None:
    """Build and save the model-ready table, its splits and its feature statistics."""
    store = StageOutputStore(spark, config.output_dir)
    cleaned_df = require_columns(
        store.load(CLEANED), [config.inputs.target], "The cleaned table"
    )
    tracks_df, statistics = derive_features_and_split(cleaned_df, config)
    save_model_ready = partial(
        store.save, MODEL_READY, with_features(cleaned_df, statistics)
    )
    run_concurrently(
        spark, [save_model_ready, partial(store.save, SPLIT_TABLES, tracks_df)]
    )
    save_statistics(spark, config, statistics)


def save_statistics(
    spark: SparkSession, config: Config, statistics: FeatureStatistics
) -> None:
    """Write the feature statistics to the output directory as JSON."""
    write_json(
        spark, join_path(config.output_dir, _STATISTICS_FILE), asdict(statistics)
    )


def load_statistics(spark: SparkSession, config: Config) -> FeatureStatistics:
    """Load the feature statistics written by :func:`save_statistics`."""
    return FeatureStatistics(
        **read_json(spark, join_path(config.output_dir, _STATISTICS_FILE))
    )
