"""Feature distribution drift between the primary training source and other sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, count, explode, expr, lit, when

from tuneloom.operators.columns import unpivot_features
from tuneloom.operators.ordering import with_running_sums
from tuneloom.schema import NUMERIC_COLUMNS, PRIMARY_SOURCE, SOURCE


def compute_source_drift(
    tracks: DataFrame,
    sources: Sequence[str],
    features: Sequence[str] = NUMERIC_COLUMNS,
    primary_source: str = PRIMARY_SOURCE,
) -> DataFrame:
    """Compute per-feature drift between each non-empty source and the primary source.

    Returns the value counts and means of both sources, the exact Kolmogorov-Smirnov distance, and
    the number of source values outside the primary range. Nulls are ignored, and the last two
    metrics are null if either source has no values. No single task sorts all values of a feature.
    """
    is_primary = col(SOURCE) == primary_source
    comparison_sources = when(is_primary, lit(list(sources))).otherwise(array(SOURCE))
    filtered_df = tracks.filter(col(SOURCE).isin(primary_source, *sources))
    counts_df = (
        unpivot_features(filtered_df, features, [SOURCE])
        .select("*", explode(comparison_sources).alias("compared"))
        .groupBy("compared", "feature", "value")
        .agg(
            count(when(is_primary, col("value"))).alias("primary"),
            count(when(~is_primary, col("value"))).alias("own"),
            bool_or(~is_primary).alias("has_rows"),
        )
    )
    cdf_diff = "abs(try_divide(primary_so_far, primary_total) - try_divide(own_so_far, own_total))"
    is_outside = "primary = 0 AND primary_so_far IN (0, primary_total)"
    return (
        with_running_sums(
            counts_df, ["compared", "feature"], "value", ["primary", "own"]
        )
        .groupBy(col("compared").alias(SOURCE), "feature")
        .agg(
            expr("sum(primary) AS primary_values"),
            expr("sum(own) AS source_values"),
            expr("sum(value * try_divide(primary, primary_total)) AS primary_mean"),
            expr("sum(value * try_divide(own, own_total)) AS source_mean"),
            expr(f"max({cdf_diff}) AS ks_distance"),
            expr(
                f"nvl2(max({cdf_diff}), sum(if({is_outside}, own, 0)), NULL) AS outside_values"
            ),
            expr("any(has_rows) AS has_rows"),
        )
        .filter("has_rows")
        .drop("has_rows")
    )
