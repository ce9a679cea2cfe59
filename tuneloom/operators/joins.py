"""Joins that handle skewed keys.

The join strategy depends on the lookup's measured size: an inline literal, a broadcast of a local
relation or a scratch table, or a salted shuffle. All strategies return the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    greatest,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tuneloom.functions.literals import constant
from tuneloom.storage import materialize

MAX_INLINE_ENTRIES = 64
MAX_LOCAL_ROWS = 16_000
MAX_LOCAL_BYTES = 64 * 2**20
MAX_BROADCAST_BYTES = 256 * 2**20

PAIRS_PER_SALT = 100_000

# A conservative estimate of a row's in-memory size; compressed file size is a poor proxy.
_ROW_BYTES = "octet_length(to_json(struct(*)))"


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from Python tuples, materializing it if large, as :func:`settle` does."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    df = spark.createDataFrame(table, schema)
    return df if _fits_in_plan(table) else materialize(df)


def settle(summary: DataFrame) -> DataFrame:
    """Eagerly evaluate a DataFrame that is expected to be small, so that it can be reused.

    Within the local size limits, the result is a local relation (``isLocal()`` is true). Larger
    results are materialized to shared storage instead. Executors estimate each row's size and
    return null in place of any row that exceeds the per-row byte limit.
    """
    if summary.isLocal():
        return summary
    max_row_bytes = MAX_LOCAL_BYTES // (MAX_LOCAL_ROWS + 1)
    head, count = _head(
        summary.selectExpr(
            f"if({_ROW_BYTES} <= {max_row_bytes}, struct(*), NULL) AS row"
        )
    )
    if count > MAX_LOCAL_ROWS or not head.where("row IS NULL").isEmpty():
        return materialize(summary)
    return _head(head.select("row.*"))[0]


def summarize(table: DataFrame, *aggregates: str) -> Row:
    """Compute global aggregates. Local relations are small and are coalesced to avoid a shuffle."""
    return (
        (table.coalesce(1) if table.isLocal() else table)
        .selectExpr(*aggregates)
        .first()
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table, using a broadcast join if it is small, else a salted join.

    ``how`` is ``inner`` or ``left``, and the lookup's non-key columns are appended. Streaming input
    falls back to a regular join for a large lookup, because its keys cannot be counted in advance.
    """
    lookup = settle(lookup)
    if _can_broadcast(lookup):
        joined = rows.join(broadcast(lookup), list(on), how)
    elif rows.isStreaming:
        joined = rows.join(lookup, list(on), how)
    else:
        joined = salted_join(rows, lookup, on, how)
    return joined.select(
        *rows.columns, *(name for name in lookup.columns if name not in on)
    )


def filter_by_keys(rows: DataFrame, allowed_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``allowed_keys``, which must not contain duplicate keys.

    A small key set becomes an ``IN`` predicate, which can be pushed down to the scan.
    """
    keys = settle(allowed_keys.select(key))
    head_rows = keys.head(MAX_INLINE_ENTRIES + 1)
    if len(head_rows) <= MAX_INLINE_ENTRIES:
        return rows.where(col(key).isin([value for (value,) in head_rows]))
    return join_lookup(rows, keys, [key])


def join_numeric_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a numeric lookup table that has one row per value of the string column ``key``.

    A small lookup is inlined as a map literal, which avoids a broadcast in every later pass.
    """
    lookup = settle(lookup)
    head_rows = [row.asDict() for row in lookup.head(MAX_INLINE_ENTRIES + 1)]
    if len(head_rows) > MAX_INLINE_ENTRIES:
        return join_lookup(rows, lookup, [key], "left")
    value_type = lookup.drop(key).schema.simpleString()
    lookup_map = constant(
        {row.pop(key): row for row in head_rows}, f"map<string, {value_type}>"
    )
    enriched = rows.withColumn("_entry", try_element_at(lookup_map, col(key)))
    return enriched.select(*rows.columns, "_entry.*")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    pairs_per_salt: int = PAIRS_PER_SALT,
) -> DataFrame:
    """Perform an exact inner or left equi-join, salting skewed keys to spread them across tasks.

    A pre-aggregated count finds the keys that would yield more than ``pairs_per_salt`` rows. Each
    gets a 2D salt grid: a left row is replicated across one grid row and a right row across one
    grid column, so every pair is joined in exactly one cell. Other keys are not replicated.
    Salts are hashes of the row's content, so they are deterministic across task retries.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Join type must be 'inner' or 'left', not {how!r}.")
    on = list(on)
    salt_grids = settle(_compute_salt_grids(left, right, on, pairs_per_salt))
    if salt_grids.isEmpty():
        return left.join(right, on, how)

    # Spark plans a join from its input sizes, which ignore the replication and the join fan-out.
    # Force a sort-merge join and a fixed partition count to prevent broadcasting and coalescing.
    salted_keys = [*on, "_row", "_column"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salts(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        if _can_broadcast(salt_grids):
            with_grids = df.join(broadcast(salt_grids), on, "left")
        else:
            with_grids = salted_join(df, salt_grids, on, "left", 100 * pairs_per_salt)
        return (
            with_grids.fillna(1, ["_row_salts", "_column_salts"])
            .withColumn(
                hashed_col, pmod(xxhash64(*df.columns), col(f"{hashed_col}_salts"))
            )
            .withColumn(
                exploded_col, expr(f"explode(sequence(0L, {exploded_col}_salts - 1))")
            )
            .repartition(num_partitions, *salted_keys)
        )

    salted_right = add_salts(right, "_column", "_row").drop(
        "_row_salts", "_column_salts"
    )
    salted_right = salted_right.withColumn("_matched", lit(True)).hint("merge")
    joined = add_salts(left, "_row", "_column").join(salted_right, salted_keys, how)
    # A key with multiple column salts always has a match, so drop its unmatched left replicas.
    return joined.where("_matched OR _column_salts = 1").drop(
        "_row", "_column", "_row_salts", "_column_salts", "_matched"
    )


def _fits_in_plan(table: pa.Table) -> bool:
    return table.num_rows <= MAX_LOCAL_ROWS and table.nbytes <= MAX_LOCAL_BYTES


def _head(table: DataFrame) -> tuple[DataFrame, int]:
    """Return up to ``MAX_LOCAL_ROWS + 1`` rows as a local relation, along with its row count.

    Partitions are scanned only until there are enough rows, and the rows never leave the JVM.
    """
    spark = table.sparkSession
    rows = table._jdf.takeAsList(MAX_LOCAL_ROWS + 1)
    local_jdf = spark._jsparkSession.createDataFrame(rows, table._jdf.schema())
    return DataFrame(local_jdf, spark), rows.size()


def _can_broadcast(table: DataFrame) -> bool:
    if table.isLocal():
        return True
    return (summarize(table, f"sum({_ROW_BYTES})")[0] or 0) <= MAX_BROADCAST_BYTES


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, on: list[str], pairs_per_salt: int
) -> DataFrame:
    """Compute salt grid dimensions for each key that yields more than ``pairs_per_salt`` rows."""
    all_keys = left.select(*on, lit(True).alias("_left")).unionByName(
        right.select(*on, lit(False).alias("_left"))
    )
    key_counts = all_keys.groupBy(*on).agg(
        expr("greatest(count_if(_left), 1D) AS _left_rows"),
        expr("greatest(count_if(NOT _left), 1D) AS _right_rows"),
    )

    def compute_salt_count(count_col: str, other_count_col: str) -> Column:
        rows_per_salt = greatest(
            pairs_per_salt / col(other_count_col), lit(math.sqrt(pairs_per_salt))
        )
        return ceil(col(count_col) / rows_per_salt)

    return key_counts.where(
        col("_left_rows") * col("_right_rows") > pairs_per_salt
    ).select(
        *on,
        compute_salt_count("_left_rows", "_right_rows").alias("_row_salts"),
        compute_salt_count("_right_rows", "_left_rows").alias("_column_salts"),
    )
