"""Queries for feature engineering, dataset splitting and preprocessing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.jobs.model_ready import load_statistics, save_statistics
from tuneloom.ml import preprocessing
from tuneloom.ml.examples import with_class_weights
from tuneloom.operators.columns import require_columns
from tuneloom.operators.features import (
    DERIVED_CATEGORICAL_FEATURES,
    DERIVED_FEATURES,
    INTERACTIONS,
    SCALED_FEATURES,
    FeatureStatistics,
    ModelInputs,
    with_features,
    with_row_features,
)
from tuneloom.operators.profiling import estimate_medians
from tuneloom.operators.splitting import assign_splits
from tuneloom.plans.data_folder import MODELLING_COLUMNS, DataFolder, read_table
from tuneloom.schema import FAMILY, NUMERIC_COLUMNS, PRIMARY_SOURCE, ROW_NO, SOURCE
from tuneloom.sources.kinds import CLIPS, PRIMARY


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptor ratios, products and differences for each primary listing."""
    listings = read_table(spark, data_dir, PRIMARY.name)
    return with_row_features(listings).select(ROW_NO, *INTERACTIONS)


def bucket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the nine categorical features for each primary listing."""
    listings = read_table(spark, data_dir, PRIMARY.name)
    return with_row_features(listings).select(ROW_NO, *DERIVED_CATEGORICAL_FEATURES)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four features that require table-level statistics for each primary listing."""
    return with_features(read_table(spark, data_dir, PRIMARY.name)).select(
        ROW_NO, *SCALED_FEATURES
    )


def partial_schema_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive all 22 features for the clip table, where tempo is the only available input."""
    return with_features(read_table(spark, data_dir, CLIPS.name)).select(
        ROW_NO, *DERIVED_FEATURES
    )


def frozen_scale_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The scaled features of external tracks, from stored statistics of the primary source."""
    folder = DataFolder(spark, data_dir, output_dir)
    tracks = folder.cleaned(
        [SOURCE, ROW_NO, "loudness", "tempo", "popularity", "energy"]
    )
    save_statistics(
        spark, folder.config, FeatureStatistics.measure(tracks.filter(_is_primary()))
    )
    scaled = with_features(
        tracks.filter(~_is_primary()), load_statistics(spark, folder.config)
    )
    return scaled.select(SOURCE, ROW_NO, *SCALED_FEATURES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned track's split: 70 / 15 / 15 by family for the primary source, else external."""
    return assign_splits(DataFolder(spark, data_dir).cleaned([SOURCE, ROW_NO, FAMILY]))


def fit_numeric_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact imputation median, mean and scale per numeric primary source column."""
    listings = read_table(spark, data_dir, PRIMARY.name)
    return preprocessing.compute_scaling_statistics(listings, NUMERIC_COLUMNS)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate primary source imputation medians in one pass, within a rank error of 0.001."""
    return estimate_medians(read_table(spark, data_dir, PRIMARY.name), NUMERIC_COLUMNS)


def fit_category_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot category index on primary tracks and count external tracks per category."""
    features = ModelInputs().categorical
    tracks = with_row_features(DataFolder(spark, data_dir).cleaned(MODELLING_COLUMNS))
    category_index = preprocessing.build_category_index(
        tracks.filter(_is_primary()), features
    )
    external = tracks.filter(~_is_primary())
    return preprocessing.with_category_usage(
        category_index, external, features, "external_rows"
    )


def preprocess_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned track's feature vector, with preprocessing fitted on the primary source."""
    inputs = ModelInputs()
    tracks = with_features(DataFolder(spark, data_dir).cleaned(MODELLING_COLUMNS))
    require_columns(tracks, [*inputs.features, inputs.target], "The model-ready table")
    preprocessor = preprocessing.Preprocessor.fit(tracks.filter(_is_primary()), inputs)
    return preprocessor.transform(tracks).select(SOURCE, ROW_NO, FAMILY, "features")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training weight of each primary track to balance the genre families."""
    tracks = DataFolder(spark, data_dir).cleaned([SOURCE, ROW_NO, FAMILY])
    return with_class_weights(tracks.filter(_is_primary()).drop(SOURCE), FAMILY)


def _is_primary() -> Column:
    return col(SOURCE) == PRIMARY_SOURCE
