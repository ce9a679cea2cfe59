"""Nested reports published by the jobs, and their flattened forms for tables and charts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_sort,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    sort_array,
    struct,
)

from tuneloom.concurrency import run_concurrently
from tuneloom.operators.features import DERIVED_FEATURES, ModelInputs
from tuneloom.operators.integration import count_nulls
from tuneloom.operators.joins import create_local_table, settle, summarize
from tuneloom.operators.metrics import (
    MetricRules,
    class_report,
    build_confusion_rows,
    compute_summary_metrics,
)
from tuneloom.schema import CANONICAL_COLUMNS, FAMILY, ROW_NO, SOURCE, SPLIT, TRACK_KEY

_VALIDATION_SCHEMA = """
    summary struct<
        raw_rows long, cleaned_rows long, raw_columns int, cleaned_columns int,
        usable_feature_count int, duplicate_track_source_pairs long,
        meets_minimum_rows boolean, meets_minimum_features boolean>,
    missing_values map<string, long>"""

CLASSES_PER_PAGE = 10_000


@dataclass(frozen=True)
class AcceptanceCriteria:
    """Minimum thresholds for a cleaned table. Violations are reported but do not fail the job."""

    min_rows: int = 3000
    min_features: int = 7


def validation_report(
    cleaned: DataFrame,
    raw_rows: int,
    inputs: ModelInputs = ModelInputs(),
    acceptance: AcceptanceCriteria = AcceptanceCriteria(),
) -> DataFrame:
    """Report a cleaned table's summary, null counts, and source and class distributions.

    Returns one row unless there are more than ``CLASSES_PER_PAGE`` classes, in which case
    ``target_distribution`` is paginated across extra rows with no other fields populated.
    """
    columns = tuple(name for name in cleaned.columns if name != ROW_NO)
    keyed_df = cleaned.withColumns({"source": col(SOURCE), "target": col(FAMILY)})
    counts, distinct_track_count = run_concurrently(
        cleaned.sparkSession,
        [
            partial(settle, count_nulls(keyed_df, ["source", "target"], columns)),
            cleaned.select(*TRACK_KEY).distinct().count,
        ],
    )
    sum_exprs = (f"coalesce(sum({name}), 0)" for name in ("row_count", *columns))
    group_count, row_count, *null_counts = summarize(counts, "count(*)", *sum_exprs)
    usable_feature_count = sum(
        name in (*columns, *DERIVED_FEATURES) for name in inputs.features
    )
    summary = {
        "raw_rows": raw_rows,
        "cleaned_rows": row_count,
        "raw_columns": len(CANONICAL_COLUMNS),
        "cleaned_columns": len(columns),
        "usable_feature_count": usable_feature_count,
        "duplicate_track_source_pairs": row_count - distinct_track_count,
        "meets_minimum_rows": row_count >= acceptance.min_rows,
        "meets_minimum_features": usable_feature_count >= acceptance.min_features,
    }
    header = [(summary, list(zip(columns, null_counts)))]
    header = create_local_table(cleaned.sparkSession, header, _VALIDATION_SCHEMA)
    return _with_distributions(
        header, counts, max(1, math.ceil(group_count / CLASSES_PER_PAGE))
    )


def flatten_validation_report(report: DataFrame) -> DataFrame:
    """Flatten the report to one numeric value per ``(section, item)``, casting booleans to 1/0."""
    fields = report.schema["summary"].dataType.names
    summary_args = ", ".join(f"'{field}', bigint(summary.{field})" for field in fields)
    section_args = ", ".join(
        f"'{name}', {name}" for name in report.columns if name != "summary"
    )
    return report.selectExpr(
        f"explode(map('summary', map({summary_args}), {section_args})) AS (section, items)"
    ).selectExpr("section", "explode(items) AS (item, item_value)")


def build_evaluation_details(
    outcomes: DataFrame, expected_groups: DataFrame, rules: MetricRules = MetricRules()
) -> DataFrame:
    """Compute the row count, metrics, class report and confusion matrix for each expected group.

    The columns of ``expected_groups`` are the grouping keys of ``outcomes``. A group with no
    outcomes gets a row count of 0 and an empty metrics map.
    """
    keys = expected_groups.columns
    outcomes = settle(outcomes)
    metrics = compute_summary_metrics(outcomes, keys, rules).select(
        *keys,
        "row_count",
        map_from_arrays(lit(list(rules.names)), array(*rules.names)).alias("metrics"),
    )
    class_df = class_report(outcomes, keys)
    reports = class_df.groupBy(*keys).agg(
        sort_array(collect_list(struct(*class_df.columns[len(keys) :]))).alias(
            "class_report"
        )
    )
    matrix_expr = expr(
        """struct(
        any_value(labels) AS labels,
        sort_array(collect_list(struct(label_no, counts))).counts AS matrix) AS confusion_matrix"""
    )
    matrices = build_confusion_rows(outcomes, keys).groupBy(*keys).agg(matrix_expr)

    combined_df = expected_groups
    for df in (metrics, reports, matrices):
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df.groupBy(*keys).agg(
        _total("row_count").alias("row_count"),
        expr("coalesce(any_value(metrics, true), map()) AS metrics"),
        expr("any_value(class_report, true) AS class_report"),
        expr("any_value(confusion_matrix, true) AS confusion_matrix"),
    )


def nest_splits(details: DataFrame, run_columns: Sequence[str]) -> DataFrame:
    """Nest :func:`build_evaluation_details` output into one row per run with a ``splits`` map."""
    payload = struct(
        *(name for name in details.columns if name not in (*run_columns, SPLIT))
    )
    entries = array_sort(
        collect_list(struct(SPLIT, payload)),
        lambda a, b: (a[SPLIT] > b[SPLIT]).cast("int")
        - (a[SPLIT] < b[SPLIT]).cast("int"),
    )
    return details.groupBy(*run_columns).agg(map_from_entries(entries).alias("splits"))


def explode_splits(report: DataFrame) -> DataFrame:
    """Explode a nested report to one row per run and split. Inverse of :func:`nest_splits`."""
    run_columns = [name for name in report.columns if name != "splits"]
    splits = report.select(*run_columns, explode("splits").alias(SPLIT, "details"))
    return splits.select(*run_columns, SPLIT, "details.*")


def explode_metrics(report: DataFrame) -> DataFrame:
    """Explode a nested report to one row per run, split and metric, omitting empty splits."""
    run_columns = [name for name in report.columns if name != "splits"]
    return explode_splits(report).select(
        *run_columns,
        SPLIT,
        explode("metrics").alias("metric", "metric_value"),
        "row_count",
    )


def _total(column: str) -> Column:
    return expr(f"coalesce(sum({column}), 0)")


def _with_distributions(
    header: DataFrame, counts: DataFrame, num_pages: int
) -> DataFrame:
    """Add source and class distribution maps to the one-row ``header``, by descending count."""
    page_expr = f"pmod(xxhash64(target), {num_pages})"
    stack_expr = f"stack(2, 0L, 'source', source, {page_expr}, 'target', target) AS (page, section, item)"
    entries = counts.selectExpr(stack_expr, "row_count").unionByName(
        header.withColumn("page", lit(0)), allowMissingColumns=True
    )
    header_aggs = [any_value(name, True).alias(name) for name in header.columns]
    distribution_aggs = [
        expr(f"""map_from_entries(transform(
            sort_array(collect_list(struct(-size, item, size)) FILTER (WHERE section = '{name}')),
            entry -> struct(entry.item, entry.size))) AS {name}_distribution""")
        for name in ("source", "target")
    ]
    return (
        (entries.coalesce(1) if num_pages == 1 else entries)
        .groupBy("page", "section", "item")
        .agg(F.sum("row_count").alias("size"), *header_aggs)
        .groupBy("page")
        .agg(*header_aggs, *distribution_aggs)
        .drop("page")
    )
