"""Tests for derived features and preprocessing."""

import pytest

from tests.support import assert_same_rows
from tuneloom.ml.examples import with_class_weights
from tuneloom.ml.preprocessing import Preprocessor, compute_scaling_statistics
from tuneloom.operators.columns import MissingColumnsError
from tuneloom.operators.features import (
    DERIVED_FEATURES,
    FeatureStatistics,
    ModelInputs,
    with_features,
)


@pytest.fixture(scope="module")
def two_tracks(table):
    return table(
        "energy double, acousticness double, loudness string, duration_ms long, "
        "speechiness double, mode int",
        (0.8, 0.2, "-5", 120_000, 0.1, 1),
        (0.2, 0.6, "-20", 400_000, 0.7, 0),
    )


def _column(df, name):
    return [row[name] for row in df.collect()]


def test_features_tolerate_missing_input_columns(two_tracks):
    features = with_features(two_tracks)
    expected = {
        "energy_acoustic_ratio": pytest.approx([0.8 / 0.201, 0.2 / 0.601]),
        "loudness_normalized": [1.0, 0.0],
        "tempo_normalized": [0.5, 0.5],
        "tempo_energy_score": [0.4, 0.1],
        "popularity_energy_score": [None, None],
        "duration_bucket": ["short", "long"],
        "speechiness_tier": ["music", "speech"],
        "major_minor_flag": ["major", "minor"],
        "tempo_bucket": [None, None],
        "instrumentalness_flag": ["vocal", "vocal"],
    }
    assert tuple(features.columns[-22:]) == DERIVED_FEATURES
    assert {name: _column(features, name) for name in expected} == expected
    assert with_features(features).collect() == features.collect()


@pytest.mark.parametrize(
    ("tempos", "expected"),
    [([5, 5, None], [0.5, 0.5, 0.5]), ([0, 10, None], [0.0, 1.0, None])],
)
def test_nulls_normalize_to_midpoint_only_in_constant_columns(table, tempos, expected):
    assert (
        _column(with_features(table("tempo int", *zip(tempos))), "tempo_normalized")
        == expected
    )


def test_stored_statistics_override_batch_statistics(table):
    statistics = FeatureStatistics(-60.0, 0.0, 100.0, 200.0, 40.5)
    df = table("tempo int, energy double, acousticness double", (250, 2.0, -0.001))
    (row,) = with_features(df, statistics).collect()
    assert (row.tempo_normalized, row.loudness_normalized) == (1.5, None)
    assert (row.popularity_energy_score, row.energy_acoustic_ratio) == (81.0, None)


def test_scaler_imputes_before_computing_population_stddev(table):
    df = table(
        "plain int, skewed int, constant double, empty double",
        *zip(
            [1, 2, 3, 4, None],
            [0, 0, 10, None, None],
            [0.1] * 4 + [None],
            [None, float("nan")] + [None] * 3,
        ),
    )
    assert_same_rows(
        compute_scaling_statistics(df, df.columns),
        [
            ("plain", 1, 2.5, 2.5, 1.0),
            ("skewed", 2, 0.0, 2.0, 4.0),
            ("constant", 1, 0.1, 0.1, 1.0),
        ],
    )


def test_vector_has_numeric_features_followed_by_one_hot_categories(two_tracks):
    inputs = ModelInputs(
        ["energy", "acousticness", "tempo"], ["duration_bucket", "tempo_bucket"]
    )
    features = with_features(two_tracks)
    preprocessor = Preprocessor.from_dict(Preprocessor.fit(features, inputs).to_dict())
    assert preprocessor.slot_names == [
        "energy",
        "acousticness",
        "duration_bucket=long",
        "duration_bucket=short",
    ]
    assert_same_rows(
        preprocessor.transform(features).select("mode", "features"),
        [(1, [1.0, -1.0, 0.0, 1.0]), (0, [-1.0, 1.0, 1.0, 0.0])],
    )


def test_imputes_nulls_with_first_mode_and_encodes_unseen_categories_as_zeros(table):
    train_df = table(
        "kind string, flag double",
        ("it's", 1.0),
        ("z\\", 1.0),
        (None, 0.0),
        (None, None),
    )
    preprocessor = Preprocessor.fit(train_df, ModelInputs([], ["kind", "flag"]))
    test_df = table("kind string, flag int", (None, 0), ("other", None), ("z\\", 7))
    assert _column(preprocessor.transform(test_df), "features") == [
        [1, 0, 1, 0],
        [0, 0, 0, 1],
        [0, 1, 0, 0],
    ]


def test_error_lists_missing_input_columns(two_tracks):
    with pytest.raises(MissingColumnsError, match="tempo, tempo_bucket"):
        Preprocessor.fit(two_tracks, ModelInputs(["energy", "tempo"], ["tempo_bucket"]))


def test_class_weights_balance_classes(table):
    weighted = with_class_weights(table("label string", *zip("aaab")), "label")
    assert_same_rows(weighted, [("a", 3, 2 / 3)] * 3 + [("b", 1, 2.0)])
