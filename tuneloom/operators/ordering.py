"""Order-dependent operations that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tuneloom.functions.literals import sql_name
from tuneloom.operators.joins import join_lookup, create_local_table
from tuneloom.storage import materialize


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal.

    Each task reduces a key to one row before the shuffle. ``count_col`` adds the row count per
    key; that variant uses an aggregation and also supports streaming DataFrames.
    """
    if count_col is None:
        return top_per_group(df, keys, order_by, 1, "_place").drop("_place")
    sort_key_sql = ", ".join(map(sql_name, order_by))
    if len(order_by) > 1:
        sort_key_sql = f"struct({sort_key_sql})"
    value_cols_sql = ", ".join(
        sql_name(name) for name in df.columns if name not in keys
    )
    first_row = expr(f"min_by(struct({value_cols_sql}), {sort_key_sql}) AS _rest")
    deduplicated = df.groupBy(*keys).agg(first_row, count("*").alias(count_col))
    return deduplicated.select(*keys, "_rest.*", count_col).select(
        *df.columns, count_col
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based rank.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the
    limit within each task before the shuffle, so a skewed group shuffles only a few rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], row_number_col: str
) -> DataFrame:
    """Assign consecutive 0-based row numbers, ordered by ``order_by``.

    Rows are range-partitioned, sorted and materialized to keep the sampled range bounds stable.
    Each partition is then offset by the row count of the preceding ones, which collects one row per
    shuffle partition to the driver. Local relations are small and are numbered in one partition.
    """
    if df.isLocal():
        ordered = df.coalesce(1).sortWithinPartitions(*order_by)
        return ordered.withColumn(row_number_col, monotonically_increasing_id())
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        (index, start - min_id)
        for (index, min_id, _), start in zip(partition_stats, starts)
    ]
    lookup = create_local_table(df.sparkSession, offsets, "_range int, _shift long")
    return join_lookup(partitioned, lookup, ["_range"]).select(
        *df.columns, (col("_serial") + col("_shift")).alias(row_number_col)
    )


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add per-key running sums (``<col>_so_far``) and totals (``<col>_total``) for ``sum_cols``.

    Keys must be non-null and ``order_by`` must be unique within each key. Rows are range-partitioned
    and materialized, and each partition is offset by the sums of the preceding ones.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    key_window = Window.partitionBy(*keys)
    partition_keys = [*keys, "_range"]
    offsets_and_totals, running_sums = {}, {}
    for name in sum_cols:
        offsets_and_totals[f"{name}_so_far"] = F.sum(name).over(
            key_window.orderBy("_range")
        ) - col(name)
        offsets_and_totals[f"{name}_total"] = F.sum(name).over(key_window)
        local_running_sum = F.sum(name).over(
            Window.partitionBy(*partition_keys).orderBy(order_by)
        )
        running_sums[f"{name}_so_far"] = col(f"{name}_so_far") + local_running_sum
    partition_sums = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    with_offsets = partitioned.join(
        partition_sums.withColumns(offsets_and_totals).drop(*sum_cols), partition_keys
    )
    return with_offsets.withColumns(running_sums).drop("_range")
