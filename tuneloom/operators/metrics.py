"""Classification metrics for any number of runs and splits at once.

The input is a DataFrame of *predictions* with the columns ``label`` and ``prediction`` and, if the
model provides them, ``probabilities`` and the parallel array ``classes``. Unlabelled rows are
ignored, and undefined metrics are null.

:func:`count_outcomes` reduces predictions to one row per true and predicted class in a single
map-side aggregation. Most metrics derive from these *outcomes*, so their cost does not depend on
the number of predictions. ``group_cols`` identifies each evaluation and may be empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from tuneloom.functions.literals import constant
from tuneloom.functions.probabilities import confidence, is_rankable, label_rank

# Genre family pairs whose misclassification, in either direction, would most surprise listeners.
COSTLY_PAIRS = (
    ("jazz_blues_classical", "electronic"),
    ("jazz_blues_classical", "hip_hop_rnb"),
    ("acoustic_folk_country", "electronic"),
    ("rock", "latin_world"),
    ("pop", "jazz_blues_classical"),
)

_SCORES = ("precision_score", "recall_score", "f1_score")


@dataclass(frozen=True)
class MetricRules:
    """Settings for the costly misclassification, high-confidence and top-k metrics."""

    costly_pairs: Sequence[Sequence[str]] = COSTLY_PAIRS
    confidence_threshold: float = 0.65
    top_k: int = 3

    @property
    def names(self) -> tuple[str, ...]:
        """The metric column names returned by :func:`compute_summary_metrics`."""
        return (
            "accuracy",
            "macro_f1",
            "weighted_f1",
            "costly_misclassification_rate",
            "high_confidence_accuracy",
            f"top_{self.top_k}_accuracy",
        )

    def is_confident(self) -> Column:
        """Return true if the highest probability meets the threshold; null without probabilities."""
        return confidence() >= self.confidence_threshold

    def is_costly(self) -> Column:
        """Return true if the label and prediction differ and form one of the costly pairs."""
        pairs = [sorted(pair) for pair in self.costly_pairs if pair[0] != pair[1]]
        observed_pair = sort_array(array("label", "prediction"))
        return array_contains(constant(pairs, "array<array<string>>"), observed_pair)


def count_outcomes(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    rules: MetricRules = MetricRules(),
) -> DataFrame:
    """Count total, confident, rankable and top-k hit rows per true and predicted class."""
    ranked = _filter_labelled(predictions).withColumn(
        "rank", when(is_rankable(), label_rank())
    )
    return ranked.groupBy(*group_cols, "label", "prediction").agg(
        count("*").alias("row_count"),
        count_if(rules.is_confident()).alias("confident_rows"),
        count_if(is_rankable()).alias("ranked_rows"),
        count_if(col("rank") <= rules.top_k).alias("hit_rows"),
    )


def compute_summary_metrics(
    outcomes: DataFrame,
    group_cols: Sequence[str] = (),
    rules: MetricRules = MetricRules(),
) -> DataFrame:
    """Compute ``row_count`` and the six metrics in ``rules.names``.

    Macro F1 averages over every class that occurs as a label or as a prediction. High-confidence
    accuracy evaluates the logged prediction, even if it is not the most probable class.
    """
    class_scores = _compute_class_scores(
        outcomes.withColumn("is_costly", rules.is_costly()),
        group_cols,
        expr("sum(row_count) FILTER (WHERE is_label AND is_costly) AS costly"),
        expr("sum(confident_rows) FILTER (WHERE is_label) AS confident"),
        expr(
            "sum(if(is_label AND is_prediction, confident_rows, 0)) AS confident_correct"
        ),
        expr("sum(ranked_rows) FILTER (WHERE is_label) AS ranked"),
        expr("sum(hit_rows) FILTER (WHERE is_label) AS hits"),
    )
    metrics = class_scores.groupBy(*group_cols).agg(
        expr("coalesce(sum(support), 0)"),
        expr("sum(correct) / sum(support)"),
        expr("avg(f1_score)"),
        expr("sum(f1_score * support) / sum(support)"),
        expr("coalesce(sum(costly) / sum(support), 0)"),
        expr("try_divide(sum(confident_correct), sum(confident))"),
        expr("try_divide(sum(hits), sum(ranked))"),
    )
    return metrics.toDF(*group_cols, "row_count", *rules.names)


def class_report(outcomes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per class, treating 0 / 0 as 0.

    In addition to the rows with ``row_kind`` ``class``, each group has ``accuracy``, ``macro avg``
    and ``weighted avg`` summary rows, whose ``class_name`` is an empty string.
    """
    class_scores = _compute_class_scores(outcomes, group_cols)
    averages = {
        "accuracy": "sum(correct) / sum(support)",
        "macro avg": "avg({score})",
        "weighted avg": "sum({score} * support) / sum(support)",
    }

    def build_summary(kind: str, formula: str) -> Column:
        scores_sql = ", ".join(
            f"{formula.format(score=score)} AS {score}" for score in _SCORES
        )
        return expr(f"struct('{kind}' AS row_kind, '' AS class_name, {scores_sql})")

    totals = class_scores.groupBy(*group_cols).agg(
        array(*(build_summary(*average) for average in averages.items())).alias(
            "summaries"
        ),
        F.sum("support").alias("support"),
    )
    per_class = class_scores.select(
        *group_cols, lit("class").alias("row_kind"), "class_name", *_SCORES, "support"
    )
    summaries = totals.filter("support > 0").select(
        *group_cols, inline("summaries"), "support"
    )
    return per_class.unionByName(summaries)


def build_confusion_rows(
    outcomes: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a dense confusion matrix with one row per true label.

    ``labels`` holds the group's sorted true labels and ``counts`` the number of predictions for
    each. A class that never occurs as a true label has no column, so its predictions are excluded.
    """
    prediction_counts = map_from_entries(
        collect_list(struct("prediction", "row_count"))
    )
    sparse_rows = outcomes.groupBy(*group_cols, "label").agg(
        prediction_counts.alias("predicted")
    )
    labels = sort_array(collect_list("label").over(Window.partitionBy(*group_cols)))
    return sparse_rows.withColumn("labels", labels).select(
        *group_cols,
        "label",
        expr("int(array_position(labels, label)) - 1 AS label_no"),
        "labels",
        expr(
            "transform(labels, name -> coalesce(try_element_at(predicted, name), 0)) AS counts"
        ),
    )


def build_confusion_cells(
    outcomes: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode :func:`build_confusion_rows` into one row per cell, including zero counts."""
    cells = build_confusion_rows(outcomes, group_cols).select(
        *group_cols,
        "label",
        "label_no",
        posexplode(arrays_zip("labels", "counts")).alias("prediction_no", "cell"),
    )
    return cells.select(
        *group_cols,
        "label",
        col("cell.labels").alias("prediction"),
        "label_no",
        "prediction_no",
        col("cell.counts").alias("row_count"),
    )


def count_costly_errors(
    outcomes: DataFrame,
    group_cols: Sequence[str] = (),
    pairs: Sequence[Sequence[str]] = COSTLY_PAIRS,
) -> DataFrame:
    """Count each costly pair's misclassifications by direction, with their rate over all rows."""

    def count_misclassified(label: str, prediction: str) -> Column:
        is_match = (col("label") == label) & (col("prediction") == prediction)
        return F.sum(when(is_match, col("row_count")).otherwise(0))

    agg_structs = [
        struct(
            lit(a).alias("family_a"),
            lit(b).alias("family_b"),
            count_misclassified(a, b).alias("a_as_b"),
            count_misclassified(b, a).alias("b_as_a"),
        )
        for a, b in pairs
    ]
    counts = _aggregate_and_unpivot(
        outcomes, group_cols, agg_structs, F.sum("row_count")
    )
    return counts.withColumn("error_rate", expr("(a_as_b + b_as_a) / total")).drop(
        "total"
    )


def accuracy_by_confidence(
    predictions: DataFrame, group_cols: Sequence[str], threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute the coverage and accuracy of the predictions that meet each confidence threshold."""
    with_confidence = _filter_labelled(predictions).withColumn(
        "confidence", confidence()
    )
    agg_structs = [
        expr(
            f"""struct(
            {percent:d} AS threshold_pct,
            count_if(confidence >= {percent} / 100) AS confident_rows,
            count_if(confidence >= {percent} / 100 AND label = prediction) AS correct)"""
        )
        for percent in threshold_pcts
    ]
    return _aggregate_and_unpivot(
        with_confidence, group_cols, agg_structs, count("*")
    ).select(
        *group_cols,
        "threshold_pct",
        "confident_rows",
        try_divide("confident_rows", "total").alias("coverage"),
        try_divide("correct", "confident_rows").alias("accuracy"),
    )


def compute_top_k_accuracy(
    predictions: DataFrame, group_cols: Sequence[str], ks: Sequence[int]
) -> DataFrame:
    """For each k, compute the fraction of rankable rows whose label is among the top k classes."""
    ranked = _filter_labelled(predictions).withColumn(
        "rank", when(is_rankable(), label_rank())
    )
    agg_structs = [
        expr(f"struct({k:d} AS k, count_if(rank <= {k}) AS hit_rows)") for k in ks
    ]
    return _aggregate_and_unpivot(
        ranked, group_cols, agg_structs, count_if(is_rankable())
    ).select(
        *group_cols,
        "k",
        col("total").alias("ranked_rows"),
        "hit_rows",
        try_divide("hit_rows", "total").alias("accuracy"),
    )


def _filter_labelled(predictions: DataFrame) -> DataFrame:
    """Drop unlabelled rows and add any missing optional columns as null arrays."""
    optional = {"probabilities": "array<double>", "classes": "array<string>"}
    missing = {
        n: lit(None).cast(t)
        for n, t in optional.items()
        if n not in predictions.columns
    }
    return predictions.withColumns(missing).filter("label IS NOT NULL")


def _compute_class_scores(
    outcomes: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Explode each outcome to its true and predicted class, then compute per-class scores."""
    exploded = outcomes.withColumn(
        "class_name", expr("explode(array_distinct(array(label, prediction)))")
    ).selectExpr(
        "*",
        "class_name = label AS is_label",
        "class_name = prediction AS is_prediction",
    )
    totals = exploded.groupBy(*group_cols, "class_name").agg(
        expr("sum(if(is_label, row_count, 0)) AS support"),
        expr("sum(if(is_prediction, row_count, 0)) AS predicted"),
        expr("sum(if(is_label AND is_prediction, row_count, 0)) AS correct"),
        *extra_aggs,
    )
    return totals.selectExpr(
        "*",
        "coalesce(try_divide(correct, predicted), 0) AS precision_score",
        "coalesce(try_divide(correct, support), 0) AS recall_score",
        "2 * correct / (support + predicted) AS f1_score",
    )


def _aggregate_and_unpivot(
    df: DataFrame,
    group_cols: Sequence[str],
    agg_structs: Sequence[Column],
    total: Column,
) -> DataFrame:
    """Compute all aggregates in a single pass, then unpivot them to one row per struct."""
    wide = df.groupBy(*group_cols).agg(
        array(*agg_structs).alias("entries"), total.alias("total")
    )
    return wide.select(*group_cols, inline("entries"), "total")
