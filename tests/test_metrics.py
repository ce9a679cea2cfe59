"""Tests for classification metrics and reports against hand-computed values."""

import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from tuneloom.operators import metrics
from tuneloom.operators.metrics import (
    MetricRules,
    count_outcomes,
    compute_summary_metrics,
)
from tuneloom.operators.reports import build_evaluation_details

JAZZ = "jazz_blues_classical"


@pytest.fixture(scope="module")
def predictions(table):
    classes = [JAZZ, "pop", "rock"]
    return table(
        "run int, label string, prediction string, "
        "probabilities array<double>, classes array<string>",
        (1, JAZZ, "electronic", [0.1, 0.7, 0.2], classes),
        (1, "pop", "pop", [0.1, 0.8, 0.1], classes),
        (1, "rock", "rock", [0.2, 0.1, 0.7], classes),
        (1, None, "rock", [0.2, 0.1, 0.7], classes),
    )


def test_summary_metrics(predictions):
    assert_same_rows(
        compute_summary_metrics(count_outcomes(predictions)),
        [(3, 2 / 3, 0.5, 2 / 3, 1 / 3, 2 / 3, 1.0)],
    )


def test_costly_pairs_confidence_threshold_and_top_k_are_configurable(predictions):
    rules = MetricRules(
        [("pop", "pop"), ("rock", "pop")], confidence_threshold=0.8, top_k=1
    )
    (row,) = compute_summary_metrics(
        count_outcomes(predictions, rules=rules), rules=rules
    ).collect()
    assert (row.costly_misclassification_rate, row.high_confidence_accuracy) == (
        0.0,
        1.0,
    )
    assert row.top_1_accuracy == pytest.approx(2 / 3)


def test_probability_metrics_are_null_without_probabilities(predictions):
    (row,) = compute_summary_metrics(
        count_outcomes(predictions.select("label", "prediction"))
    ).collect()
    assert (row.high_confidence_accuracy, row.top_3_accuracy) == (None, None)


def test_empty_predictions_give_zero_costly_error_rate_and_null_metrics(predictions):
    outcomes_df = count_outcomes(predictions.limit(0))
    assert collect_sorted_rows(compute_summary_metrics(outcomes_df)) == [
        (0, None, None, None, 0.0, None, None)
    ]
    assert metrics.class_report(outcomes_df).count() == 0


def test_class_report_includes_predicted_classes_with_zero_support(predictions):
    assert_same_rows(
        metrics.class_report(count_outcomes(predictions)),
        [
            ("class", "electronic", 0.0, 0.0, 0.0, 0),
            ("class", JAZZ, 0.0, 0.0, 0.0, 1),
            ("class", "pop", 1.0, 1.0, 1.0, 1),
            ("class", "rock", 1.0, 1.0, 1.0, 1),
            ("accuracy", "", 2 / 3, 2 / 3, 2 / 3, 3),
            ("macro avg", "", 0.5, 0.5, 0.5, 3),
            ("weighted avg", "", 2 / 3, 2 / 3, 2 / 3, 3),
        ],
    )


def test_details_use_true_labels_for_confusion_matrix_and_keep_empty_groups(
    predictions, table
):
    outcomes_df = count_outcomes(predictions, ["run"])
    details_df = build_evaluation_details(outcomes_df, table("run int", (1,), (2,)))
    scored_run, empty_run = details_df.orderBy("run").collect()
    assert scored_run.confusion_matrix.labels == [JAZZ, "pop", "rock"]
    assert scored_run.confusion_matrix.matrix == [[0, 0, 0], [0, 1, 0], [0, 0, 1]]
    assert (
        scored_run.row_count,
        scored_run.metrics["macro_f1"],
        len(scored_run.class_report),
    ) == (3, 0.5, 7)
    assert (empty_run.row_count, empty_run.metrics, empty_run.confusion_matrix) == (
        0,
        {},
        None,
    )
