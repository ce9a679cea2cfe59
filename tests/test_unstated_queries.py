"""Tests for the invariants and error bounds of randomised, approximate and ML queries."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.support import assert_matches_sql, connect_duckdb
from tuneloom.plans.index import all_queries
from tuneloom.plans.statements import build_statement

QUERIES = all_queries()


@pytest.fixture(scope="module")
def run(spark, small_data):
    return lambda name: QUERIES[name](spark, small_data).collect()


@pytest.fixture(scope="module")
def splits(run):
    """Map each primary track's ``row_no`` to its ``(genre_family, split_name)``."""
    rows = [row for row in run("stratified_split") if row.source_dataset == "spotify"]
    return {row.row_no: (row.genre_family, row.split_name) for row in rows}


def _accuracy_gain_over_baseline(rows, label_col="genre_family"):
    correct_count = sum(row.prediction == row[label_col] for row in rows)
    return (
        correct_count - max(Counter(row[label_col] for row in rows).values())
    ) / len(rows)


def _get_holdout_rows(rows):
    return [row for row in rows if row.split_name in ("validation", "test")]


def _assert_within_rank_error(values, estimate, quantile, relative_error):
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + relative_error) * len(
        values
    ) + 1


def test_split_is_stratified_by_genre_family(splits):
    split_sizes = Counter(split for _, split in splits.values())
    assert split_sizes["test"] == math.ceil(3 * len(splits) / 20)
    assert split_sizes["validation"] == math.ceil(
        3 * (len(splits) - split_sizes["test"]) / 17
    )
    family_split_counts = Counter(splits.values())
    for family, size in Counter(family for family, _ in splits.values()).items():
        assert (
            abs(
                family_split_counts[family, "test"]
                - size * split_sizes["test"] / len(splits)
            )
            < 1
        )


def test_model_ready_splits_contain_cleaned_tracks_with_features(
    spark, small_data, splits
):
    model_ready_df = QUERIES["build_model_ready"](spark, small_data)
    assert_matches_sql(
        model_ready_df.drop("split_name"), build_statement("_model_ready"), small_data
    )
    primary_rows = model_ready_df.filter("split_name != 'external'").collect()
    assert {
        row.row_no: (row.genre_family, row.split_name) for row in primary_rows
    } == splits


def test_sample_returns_100_distinct_test_tracks(run, splits):
    rows = run("sample_tracks")
    assert sorted(row.draw_no for row in rows) == list(range(1, 101))
    assert len({row.row_no for row in rows}) == 100
    assert all(splits[row.row_no] == (row.genre_family, "test") for row in rows)


def test_baseline_predicts_majority_training_class(run, splits):
    train_counts = Counter(
        family for family, split in splits.values() if split == "train"
    )
    majority_class = min(
        train_counts, key=lambda family: (-train_counts[family], family)
    )
    assert {(row.prediction, row.confidence) for row in run("train_majority")} == {
        (majority_class, 1.0)
    }


@pytest.mark.parametrize(
    "name",
    [
        "train_logistic",
        "train_random_forest",
        "train_gradient_boosting",
        "train_linear_svm",
    ],
)
def test_model_outperforms_baseline_on_holdout(run, splits, name):
    rows = run(name)
    assert {row.row_no: (row.genre_family, row.split_name) for row in rows} == splits
    assert _accuracy_gain_over_baseline(_get_holdout_rows(rows)) >= 0.25


def test_fine_label_model_outperforms_baseline(run, splits):
    rows = run("train_fine_labels")
    assert len(rows) == len(splits)
    assert _accuracy_gain_over_baseline(_get_holdout_rows(rows), "label_key") >= 0.1


def test_shared_feature_model_generalises_to_fma(spark, medium_data):
    rows = QUERIES["train_shared_features"](spark, medium_data).collect()
    assert _accuracy_gain_over_baseline(_get_holdout_rows(rows)) >= 0.25
    assert (
        _accuracy_gain_over_baseline(
            [row for row in rows if row.source_dataset == "fma"]
        )
        >= 0.1
    )


def test_reloaded_model_scores_every_external_track(spark, medium_data):
    rows = QUERIES["score_external"](spark, medium_data).collect()
    with connect_duckdb(medium_data) as connection:
        external_tracks = connection.sql(build_statement("clean_tracks")).filter(
            "source_dataset <> 'spotify'"
        )
        assert len(rows) == len(external_tracks)
    assert all(row.is_match == (row.prediction == row.genre_family) for row in rows)
    assert (
        _accuracy_gain_over_baseline(
            [row for row in rows if row.source_dataset == "fma"]
        )
        >= 0.1
    )


def test_batch_and_stream_scores_match_for_unlabelled_listings(run, small_data):
    streamed_by_row_no = {row.row_no: row for row in run("stream_score_tracks")}
    batch_rows = run("score_unlabelled")
    with connect_duckdb(small_data) as connection:
        genres = dict(
            connection.sql("SELECT row_no, track_genre FROM spotify_tracks").fetchall()
        )
    assert set(streamed_by_row_no) == set(genres)
    assert {row.row_no for row in batch_rows} == {
        n for n, g in genres.items() if not (g or "").strip()
    }
    for row in batch_rows:
        assert tuple(row) == pytest.approx(
            tuple(streamed_by_row_no[row.row_no]), abs=1e-6
        )


def test_exported_coefficients_reach_loss_within_one_percent_of_optimum(run):
    tracks = [
        row for row in run("preprocess_vectors") if row.source_dataset == "spotify"
    ]
    families, labels, class_sizes = np.unique(
        [row.genre_family for row in tracks], return_inverse=True, return_counts=True
    )
    features = np.array([[1.0, *row.features] for row in tracks])
    weights = (len(tracks) / len(families) / class_sizes)[labels]
    exported_coefs = np.array(
        [row.coefficient for row in sorted(run("logistic_coefficients"))]
    )
    is_penalised = np.arange(len(exported_coefs)) % features.shape[1] > 0

    def compute_loss_and_newton_step(coefs):
        exp_logits = np.exp(features @ coefs.reshape(len(families), -1).T)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        loss = -weights @ np.log(probs[np.arange(len(labels)), labels])
        residuals = (probs - np.eye(len(families))[labels]) * weights[:, None]
        gradient = (residuals.T @ features).ravel() + coefs * is_penalised
        softmax_jacobian = probs[:, :, None] * (
            np.eye(len(families)) - probs[:, None, :]
        )
        outer_products = np.einsum("n,ni,nj->nij", weights, features, features)
        blocks = np.tensordot(softmax_jacobian, outer_products, (0, 0)).transpose(
            0, 2, 1, 3
        )
        hessian = blocks.reshape(len(coefs), -1) + np.diag(is_penalised + 1e-6)
        return loss + coefs**2 @ is_penalised / 2, np.linalg.solve(hessian, gradient)

    best_coefs = exported_coefs
    for _ in range(6):
        min_loss, step = compute_loss_and_newton_step(best_coefs)
        best_coefs = best_coefs - step
    assert np.abs(step).max() < 1e-3
    assert compute_loss_and_newton_step(exported_coefs)[0] <= 1.01 * min_loss
    assert exported_coefs[~is_penalised].sum() == pytest.approx(0, abs=1e-9)


def test_search_returns_predictions_for_first_matching_test_tracks(
    run, splits, small_data
):
    with connect_duckdb(small_data) as connection:
        searches = connection.sql("FROM search_terms").fetchall()
        tracks = connection.sql(
            "SELECT row_no, track_name, artists FROM spotify_tracks"
        ).fetchall()
    tracks = sorted(
        track for track in tracks if splits.get(track[0], ("", ""))[1] == "test"
    )
    expected = []
    for search_id, text in searches:
        term = (text or "").strip().lower()
        hits = [
            t[0]
            for t in tracks
            if term and any(term in (field or "").lower() for field in t[1:])
        ]
        expected += [
            (search_id, rank, row_no) for rank, row_no in enumerate(hits[:40], start=1)
        ]

    rows = run("search_and_predict")
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert len({(row.row_no, row.prediction) for row in rows}) == len(
        {row.row_no for row in rows}
    )
    assert all(
        row.is_match == (row.prediction == splits[row.row_no][0]) for row in rows
    )


def test_approx_medians_are_within_rank_error(spark, medium_data):
    with connect_duckdb(medium_data) as connection:
        values = connection.sql(build_statement("_primary_values")).filter(
            "value IS NOT NULL"
        )
        values_by_feature = dict(values.aggregate("feature, list(value)").fetchall())
    rows = QUERIES["approx_feature_medians"](spark, medium_data).collect()
    assert len(rows) == 14
    for feature, count, min_value, median, max_value in rows:
        values = values_by_feature[feature]
        assert (count, min_value, max_value) == (len(values), min(values), max(values))
        _assert_within_rank_error(values, median, 0.5, 0.001)


def test_approx_quartiles_are_within_rank_error(spark, medium_data):
    with connect_duckdb(medium_data) as connection:
        tracks_pdf = connection.sql(build_statement("clean_tracks")).df()
    rows = QUERIES["approx_box_stats"](spark, medium_data).collect()
    features = list({row.feature for row in rows})
    assert len(features) == 8
    assert (
        len(rows)
        == tracks_pdf.groupby("genre_family")[features].count().gt(0).values.sum()
    )
    for family, feature, count, *quartiles in rows:
        values = tracks_pdf.loc[tracks_pdf["genre_family"] == family, feature].dropna()
        assert count == len(values)
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75)):
            _assert_within_rank_error(values, estimate, quantile, 0.005)


def test_approx_distinct_counts_are_within_five_percent(spark, medium_data):
    with connect_duckdb(medium_data) as connection:
        exact_rows = connection.sql("""
            SELECT coalesce(source, 'all'), count(*),
                   count(DISTINCT source || id), count(DISTINCT label)
            FROM (SELECT 'spotify' AS source, track_id AS id, track_genre AS label
                  FROM spotify_tracks
                  UNION ALL SELECT 'fma', track_id::VARCHAR, track_genre_top FROM fma_tracks
                  UNION ALL SELECT 'gtzan', filename, label FROM gtzan_features)
            GROUP BY ROLLUP (source) ORDER BY 1""").fetchall()
    approx_rows = sorted(
        QUERIES["approx_catalogue_summary"](spark, medium_data).collect()
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_masking_inputs_reduces_saved_model_accuracy(run, splits):
    rows_by_scenario = {row.scenario: row for row in run("missing_input_impact")}
    validation_counts = Counter(
        family for family, split in splits.values() if split == "validation"
    )
    unmasked = rows_by_scenario["none"]
    assert len(rows_by_scenario) == 18
    assert (unmasked.changed_rows, unmasked.macro_f1_drop) == (0, 0)
    majority_share = max(validation_counts.values()) / validation_counts.total()
    assert unmasked.accuracy >= 0.2 + max(
        rows_by_scenario["like_gtzan"].accuracy, majority_share
    )
    for row in rows_by_scenario.values():
        assert row.row_count == validation_counts.total()
        assert row.macro_f1_drop == pytest.approx(unmasked.macro_f1 - row.macro_f1)
        assert (
            round(abs(unmasked.accuracy - row.accuracy) * row.row_count)
            <= row.changed_rows
        )
