"""Queries for the catalogue dashboard: totals, distributions, plot data and random samples."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
)

from tuneloom.functions.literals import sql_name, sql_text
from tuneloom.operators.columns import unpivot_features
from tuneloom.operators.joins import join_lookup, settle
from tuneloom.operators.ordering import keep_first, number_rows
from tuneloom.operators.profiling import sketch_accuracy
from tuneloom.operators.quantiles import exact_quantiles
from tuneloom.operators.splitting import sampling_hash
from tuneloom.schema import AUDIO_DESCRIPTORS, FAMILY, ROW_NO, SOURCE

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# The 1.5 * IQR rule. The tolerance stops rounding errors from flagging a value on the boundary.
_OUTLIER_SIDE = """
    CASE WHEN value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
         WHEN value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END"""


def filter_sources(tracks: DataFrame, selected: Sequence[str] | None) -> DataFrame:
    """Filter to the selected sources. ``None`` selects all sources; an empty list selects none."""
    return tracks.filter(_is_selected(selected))


def overview(
    tracks: DataFrame, selected: Sequence[str] | None, label_col: str = FAMILY
) -> DataFrame:
    """Return the overall ``totals``, available ``sources`` and the selected sources' ``classes``.

    Totals are computed before the source filter. Selected sources have the value 1. All sections
    derive from a single count by source and class, and each is ordered by a 1-based ``sort_no``.
    """
    counts = settle(tracks.groupBy(SOURCE, col(label_col).alias("class_name")).count())
    totals = counts.agg(
        expr("coalesce(sum(count), 0) AS tracks"),
        count_distinct("class_name").alias("classes"),
        count_distinct(SOURCE).alias("sources"),
    ).selectExpr(
        "'totals' AS section",
        """stack(3, 'tracks', tracks, 1, 'classes', classes, 2, 'sources', sources, 3)
           AS (item, item_value, sort_no)""",
    )

    def build_section(
        name: str, items: DataFrame, order_by: Sequence[Column | str]
    ) -> DataFrame:
        numbered = number_rows(
            settle(items.toDF("item", "item_value").dropna()), order_by, "place"
        )
        return numbered.selectExpr(f"'{name}'", "item", "item_value", "int(place) + 1")

    sources = counts.select(SOURCE, _is_selected(selected).cast("long")).distinct()
    class_counts = filter_sources(counts, selected).groupBy("class_name").sum("count")
    return totals.union(build_section("sources", sources, ["item"])).union(
        build_section("classes", class_counts, [desc("item_value"), "item"])
    )


def compute_box_statistics(
    tracks: DataFrame, features: Sequence[str], label_col: str = FAMILY
) -> DataFrame:
    """Compute exact quartiles, whisker ends and outlier counts per class and feature."""
    flagged = _flag_outliers(tracks, features, label_col, [ROW_NO])
    box_stats = flagged.groupBy(label_col, "feature", "value_count", *QUARTILES).agg(
        expr("min(value) FILTER (WHERE side IS NULL) AS whisker_low"),
        expr("max(value) FILTER (WHERE side IS NULL) AS whisker_high"),
        expr("count(side) AS outlier_count"),
    )
    return box_stats.select(
        label_col,
        "feature",
        "value_count",
        "whisker_low",
        *QUARTILES,
        "whisker_high",
        "outlier_count",
    )


def find_outliers(
    tracks: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str],
    label_col: str = FAMILY,
) -> DataFrame:
    """Return one row per value outside its class's whiskers, with ``side`` set to low or high."""
    outliers = _flag_outliers(tracks, features, label_col, id_cols).filter(
        "side IS NOT NULL"
    )
    return outliers.select(
        *id_cols, label_col, "feature", col("value").alias("feature_value"), "side"
    )


def estimate_quartiles(
    tracks: DataFrame,
    features: Sequence[str],
    label_col: str = FAMILY,
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate quartiles per class and feature to within ``rank_error``, in a single pass."""
    quantiles_sql = ", ".join(map(str, QUARTILES.values()))
    accuracy = sketch_accuracy(rank_error)
    sketches = [
        expr(
            f"""struct(
            {sql_text(name)} AS feature,
            count({sql_name(name)}) AS value_count,
            percentile_approx({sql_name(name)}, array({quantiles_sql}), {accuracy}) AS quartiles)"""
        )
        for name in features
    ]
    class_sketches = tracks.groupBy(label_col).agg(array(*sketches).alias("sketches"))
    quartiles = [
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        class_sketches.select(label_col, inline("sketches"))
        .filter("value_count > 0")
        .select(label_col, "feature", "value_count", *quartiles)
    )


def get_scatter_points(
    tracks: DataFrame, x: str, y: str, label_col: str = FAMILY
) -> DataFrame:
    """Return the tracks that have both coordinates, with their class, title and artists."""
    return tracks.select(
        SOURCE, ROW_NO, label_col, x, y, "track_name", "artists"
    ).dropna(subset=[x, y])


def bin_scatter_points(
    tracks: DataFrame, x: str, y: str, label_col: str = FAMILY, num_bins: int = 32
) -> DataFrame:
    """Bin two [0, 1] descriptors into a grid, with the count and first track per class and cell."""
    bin_exprs = {
        f"{axis}_cell": least(floor(col(axis) * num_bins), lit(num_bins - 1)).cast(
            "int"
        )
        for axis in (x, y)
    }
    points = get_scatter_points(tracks, x, y, label_col).withColumns(bin_exprs)
    return keep_first(
        points, [label_col, *bin_exprs], [ROW_NO, SOURCE], "track_count"
    ).select(
        label_col,
        *bin_exprs,
        "track_count",
        col("track_name").alias("example_name"),
        col("artists").alias("example_artists"),
    )


def draw_sample(tracks: DataFrame, size: int = 1, seed: int | None = None) -> DataFrame:
    """Sample rows of one source uniformly without replacement, adding a 1-based ``draw_no``.

    The sample is deterministic for a given seed and input. Each task emits at most ``size`` rows.
    """
    seed = random.getrandbits(63) if seed is None else seed
    sampled = (
        tracks.withColumn("_ticket", sampling_hash("sample", seed))
        .orderBy("_ticket")
        .limit(size)
    )
    numbered = number_rows(settle(sampled), ["_ticket"], "_place")
    return numbered.select(expr("int(_place) + 1 AS draw_no"), *tracks.columns)


def build_feature_profile(
    tracks: DataFrame, features: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot each track's features into rows, with ``feature_group`` ``audio`` or ``other``.

    Numeric values go in ``number_value`` and categorical values in ``text_value``. Null audio
    descriptors are dropped, and any other null feature becomes an empty string.
    """
    dtypes = dict(tracks.dtypes)

    def build_feature_struct(name: str) -> Column:
        column = sql_name(name)
        if dtypes[name] == "string":
            number_sql = "NULL"
            text_sql = f"coalesce({column}, '')"
        else:
            number_sql = column
            text_sql = f"if({column} IS NULL, '', NULL)"
        group = "audio" if name in AUDIO_DESCRIPTORS else "other"
        return expr(f"""struct(
            {sql_text(name)} AS feature, '{group}' AS feature_group,
            double({number_sql}) AS number_value, {text_sql} AS text_value)""")

    unpivoted = tracks.select(
        *id_cols, inline(array(*map(build_feature_struct, features)))
    )
    return unpivoted.filter("feature_group = 'other' OR number_value IS NOT NULL")


def _is_selected(selected: Sequence[str] | None) -> Column:
    return lit(True) if selected is None else col(SOURCE).isin(list(selected))


def _flag_outliers(
    tracks: DataFrame, features: Sequence[str], label_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Join each feature value to its class's quartiles and set ``side`` for outliers."""
    keys = [label_col, "feature"]
    values = unpivot_features(tracks, features, [*id_cols, label_col]).filter(
        "value IS NOT NULL"
    )
    with_quartiles = join_lookup(values, exact_quantiles(values, keys, QUARTILES), keys)
    return with_quartiles.withColumn("side", expr(_OUTLIER_SIDE))
