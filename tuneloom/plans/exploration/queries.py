"""Queries for exploratory analysis of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.operators import exploration
from tuneloom.operators.drift import compute_source_drift
from tuneloom.operators.features import ModelInputs, with_features
from tuneloom.operators.search import search
from tuneloom.operators.splitting import DEFAULT_SEED, assign_splits
from tuneloom.plans.data_folder import MODELLING_COLUMNS, DataFolder, read_table
from tuneloom.schema import (
    ARCHIVE_SOURCE,
    CLIP_SOURCE,
    FAMILY,
    NUMERIC_COLUMNS,
    ROW_NO,
    SHARED_DESCRIPTORS,
    SOURCE,
    SPLIT,
    TEST,
    UNIT_DESCRIPTORS,
)
from tuneloom.sources.kinds import PRIMARY

SAMPLE_SIZE = 100
SCATTER_AXES = ("energy", "acousticness")

_TRACK_DISPLAY_COLUMNS = (ROW_NO, "track_id", "track_name", "artists")


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of danceability per genre family."""
    tracks = DataFolder(spark, data_dir).cleaned([ROW_NO, FAMILY, "danceability"])
    return exploration.compute_box_statistics(tracks, ["danceability"]).drop("feature")


def class_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks outside their family's box plot whiskers for any unit-interval descriptor."""
    id_columns = [SOURCE, ROW_NO, "track_id"]
    tracks = DataFolder(spark, data_dir).cleaned(
        [*id_columns, FAMILY, *UNIT_DESCRIPTORS]
    )
    return exploration.find_outliers(tracks, UNIT_DESCRIPTORS, id_columns).select(
        SOURCE, ROW_NO, "feature", "track_id", FAMILY, "feature_value", "side"
    )


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the eight shared descriptors per family, within 0.005 rank error."""
    tracks = DataFolder(spark, data_dir).cleaned([FAMILY, *SHARED_DESCRIPTORS])
    return exploration.estimate_quartiles(tracks, SHARED_DESCRIPTORS)


def feature_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one energy vs. acousticness point per track, with its family, title and artists."""
    tracks = DataFolder(spark, data_dir).cleaned(
        [SOURCE, *_TRACK_DISPLAY_COLUMNS, FAMILY, *SCATTER_AXES]
    )
    return exploration.get_scatter_points(tracks, *SCATTER_AXES)


def feature_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin energy vs. acousticness into a 32x32 grid per family, with an example track per cell."""
    tracks = DataFolder(spark, data_dir).cleaned(
        [SOURCE, *_TRACK_DISPLAY_COLUMNS, FAMILY, *SCATTER_AXES]
    )
    return exploration.bin_scatter_points(tracks, *SCATTER_AXES)


def search_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 40 primary listings whose title or artists contain each search term."""
    listings = read_table(spark, data_dir, PRIMARY.name).select(*_TRACK_DISPLAY_COLUMNS)
    return search(listings, read_table(spark, data_dir, "search_terms"))


def sample_tracks(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample 100 tracks from the test split for spot checks."""
    tracks = assign_splits(
        DataFolder(spark, data_dir).cleaned([SOURCE, *_TRACK_DISPLAY_COLUMNS, FAMILY])
    )
    test_df = tracks.filter(col(SPLIT) == TEST).select(*_TRACK_DISPLAY_COLUMNS, FAMILY)
    return exploration.draw_sample(test_df, SAMPLE_SIZE, seed)


def track_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each cleaned track's model inputs, distinguishing audio descriptors from the rest."""
    tracks = with_features(DataFolder(spark, data_dir).cleaned(MODELLING_COLUMNS))
    return exploration.build_feature_profile(
        tracks, ModelInputs().features, [SOURCE, ROW_NO]
    )


def source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure descriptor distribution drift between each external source and the primary source."""
    tracks = DataFolder(spark, data_dir).cleaned([SOURCE, *NUMERIC_COLUMNS])
    return compute_source_drift(tracks, [ARCHIVE_SOURCE, CLIP_SOURCE])
