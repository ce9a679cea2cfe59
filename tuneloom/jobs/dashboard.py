"""Dashboard queries over the saved pipeline outputs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tuneloom.config import Config
from tuneloom.ml.model import GenreModel
from tuneloom.ml.registry import ModelRegistry
from tuneloom.operators.columns import require_columns
from tuneloom.operators.diagnostics import ranked_classes
from tuneloom.operators.exploration import (
    compute_box_statistics,
    draw_sample,
    build_feature_profile,
    filter_sources,
    bin_scatter_points,
)
from tuneloom.operators.features import DERIVED_FEATURES, with_features
from tuneloom.operators.joins import create_local_table
from tuneloom.operators.reports import explode_metrics
from tuneloom.operators.search import search
from tuneloom.schema import (
    CLEANED_COLUMNS,
    FLAG_COLUMN,
    NUMERIC_COLUMNS,
    ROW_NO,
    SPLIT,
    TEST,
)
from tuneloom.sources.stages import (
    CLEANED,
    EVALUATION_REPORT,
    MODEL_READY,
    StageOutputStore,
)

logger = logging.getLogger(__name__)

_DISPLAY_COLUMNS = (ROW_NO, "track_name", "artists")


def load_latest_tracks(spark: SparkSession, config: Config) -> DataFrame:
    """Load the model-ready table, falling back to the cleaned table, then an empty DataFrame.

    The result always includes the derived features.
    """
    store = StageOutputStore(spark, config.output_dir)
    latest_table = next(
        (table for table in (MODEL_READY, CLEANED) if store.has(table)), None
    )
    if latest_table is not None:
        tracks = store.load(latest_table)
    else:
        logger.warning("No tracks have been stored in %s yet.", config.output_dir)
        double_cols = (FLAG_COLUMN, *NUMERIC_COLUMNS)
        fields = [
            f"{name} {'double' if name in double_cols else 'string'}"
            for name in CLEANED_COLUMNS
        ]
        tracks = create_local_table(spark, [], ", ".join([f"{ROW_NO} long", *fields]))
    return (
        tracks
        if set(DERIVED_FEATURES) <= set(tracks.columns)
        else with_features(tracks)
    )


def box_plot(
    spark: SparkSession, config: Config, sources: Sequence[str] | None
) -> DataFrame:
    """Compute box plot statistics of danceability per class for the selected sources."""
    tracks = filter_sources(load_latest_tracks(spark, config), sources)
    return compute_box_statistics(tracks, ["danceability"], config.inputs.target)


def scatter_plot(
    spark: SparkSession, config: Config, sources: Sequence[str] | None
) -> DataFrame:
    """Bin energy and acousticness into a 2D grid per class for the selected sources."""
    tracks = filter_sources(load_latest_tracks(spark, config), sources)
    return bin_scatter_points(tracks, "energy", "acousticness", config.inputs.target)


def load_latest_metrics(spark: SparkSession, config: Config) -> DataFrame:
    """Load the evaluation report as one row per split and metric. Empty if no report exists."""
    store = StageOutputStore(spark, config.output_dir)
    if store.has(EVALUATION_REPORT):
        return explode_metrics(store.load(EVALUATION_REPORT))
    schema = f"run_name string, {SPLIT} string, metric string, metric_value double, row_count long"
    return create_local_table(spark, [], schema)


def predict_search_hits(
    spark: SparkSession, config: Config, searches: DataFrame
) -> DataFrame:
    """Search the test split and compare the promoted model's prediction to each hit's label."""
    model, tracks = _load_model_and_test_tracks(spark, config)
    return model.check(
        search(tracks, searches), ["search_id", "match_no", *_DISPLAY_COLUMNS]
    )


def predict_random_tracks(
    spark: SparkSession, config: Config, sample_size: int = 1, seed: int | None = None
) -> DataFrame:
    """Like :func:`predict_search_hits`, but for a random sample of test tracks."""
    model, tracks = _load_model_and_test_tracks(spark, config)
    return model.check(
        draw_sample(tracks, sample_size, seed), ["draw_no", *_DISPLAY_COLUMNS]
    )


def explain_track(
    spark: SparkSession, config: Config, row_no: int
) -> tuple[DataFrame, DataFrame]:
    """Return the promoted model's input features and top predicted classes for one test track."""
    model, tracks = _load_model_and_test_tracks(spark, config)
    track = tracks.filter(tracks[ROW_NO] == row_no)
    feature_profile = build_feature_profile(
        track, model.preprocessor.input_names, [ROW_NO]
    )
    return feature_profile, ranked_classes(model.check(track, [ROW_NO]), [ROW_NO])


def _load_model_and_test_tracks(
    spark: SparkSession, config: Config
) -> tuple[GenreModel, DataFrame]:
    model = ModelRegistry(spark, config.output_dir).promoted()
    required_cols = list(
        dict.fromkeys(
            [*_DISPLAY_COLUMNS, *model.preprocessor.input_names, model.target]
        )
    )
    tracks = StageOutputStore(spark, config.output_dir).load_splits(TEST)
    return model, require_columns(tracks, required_cols, "The test split").select(
        *required_cols
    )
