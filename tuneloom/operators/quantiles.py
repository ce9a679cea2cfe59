"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. This module builds a
histogram per group instead and refines only the buckets that contain a target rank. Oversized
buckets are subdivided, and small ones are grouped by exact value. Every pass is a scan with
map-side aggregation, so the input rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tuneloom.functions.literals import sql_double, sql_name
from tuneloom.operators.joins import join_lookup, settle

MAX_SORTED_VALUES = 1_000_000

# Log-scale buckets need no prior knowledge of the range: 1.5 million of them cover all doubles.
_INITIAL_BUCKET_EXPR = "floor(signum(value) * log1p(abs(value)) * 512)"
_REFINED_BUCKET_EXPR = "floor((value - low) / (high - low) * 4096)"


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute ``value_count`` and one column per named quantile of ``value``, grouped by ``keys``.

    Values must be finite and keys non-null. Null values are ignored, and all-null groups are
    omitted. For n sorted values indexed from 0, quantile p is at position p * (n - 1) and is
    interpolated linearly.
    """
    values = values.select(*keys, "value").filter("value IS NOT NULL")
    positions = {
        name: f"({sql_double(p)} * (value_count - 1))" for name, p in quantiles.items()
    }

    initial_df = values.withColumn("below", lit(0).cast("long"))
    buckets = _find_target_buckets(
        initial_df, keys, _INITIAL_BUCKET_EXPR, positions.values()
    )
    while not (unresolved_buckets := buckets.filter("low < high")).isEmpty():
        has_oversized = not unresolved_buckets.filter(
            col("size") > max_sorted_values
        ).isEmpty()
        candidates = join_lookup(values, buckets, keys).filter(
            "value BETWEEN low AND high"
        )
        bucket_expr = (
            f"if(low < high, {_REFINED_BUCKET_EXPR}, 0)" if has_oversized else "value"
        )
        buckets = _find_target_buckets(
            candidates, [*keys, "value_count"], bucket_expr, positions.values()
        )

    aggs = [
        expr(f"{_interpolate(pos)} AS {sql_name(name)}")
        for name, pos in positions.items()
    ]
    return buckets.groupBy(*keys, "value_count").agg(*aggs)


def _find_target_buckets(
    values: DataFrame, keys: Sequence[str], bucket_expr: str, positions: Iterable[str]
) -> DataFrame:
    """Bucket the values and keep the buckets containing a rank adjacent to a target position.

    Each bucket holds ``size`` values from ``low`` to ``high``; ``below`` counts the smaller values.
    """
    parent_window = Window.partitionBy(*keys, "below")
    buckets = values.groupBy(*keys, "below", expr(f"{bucket_expr} AS cell")).agg(
        expr("count(*) AS size"), expr("min(value) AS low"), expr("max(value) AS high")
    )
    if "value_count" not in keys:
        buckets = buckets.withColumn("value_count", F.sum("size").over(parent_window))
    offset = F.sum("size").over(parent_window.orderBy("low")) - col("size")
    is_target = " OR ".join(
        f"(ceil{pos} >= below AND floor{pos} < below + size)" for pos in positions
    )
    return settle(
        buckets.withColumn("below", col("below") + offset)
        .filter(is_target)
        .drop("cell")
    )


def _interpolate(position: str) -> str:
    """Build SQL that interpolates linearly from the nearer value, to minimise precision loss."""
    lower = f"max(if(below <= floor{position}, low, NULL))"
    upper = f"max(if(below <= ceil{position}, low, NULL))"
    fraction = f"({position} - floor{position})"
    return f"""if({fraction} < 0.5, {lower} + ({upper} - {lower}) * {fraction},
                                 {upper} - ({upper} - {lower}) * (1 - {fraction}))"""
