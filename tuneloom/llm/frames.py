"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tuneloom.shipping import ship_package
from tuneloom.storage import materialize_step

# Rows with the same id and text share this key, and get the same result from every operator.
ROW_KEY = ["owner", "variant"]
NULL_ID_SENTINEL = 2**63 - 1

BATCH_BYTES = 2**23
SLICE_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 128
# monotonically_increasing_id() stores the partition id above this many low-order bits.
_ROW_ID_OFFSET_BITS = 33
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns. Null ids sort last."""
    return [
        coalesce(col(id_column).cast("long"), lit(NULL_ID_SENTINEL)).alias("owner"),
        xxhash64(utf8(text_column)).alias("variant"),
    ]


def get_temp_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_by_row_key(
    documents: DataFrame, lookup_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must be unique on ``ROW_KEY``."""
    join_keys = [get_temp_column_name(documents, name) for name in ROW_KEY]
    keyed_df = documents.withColumns(
        dict(zip(join_keys, row_key(id_column, text_column)))
    )
    renamed_df = lookup_df.withColumnsRenamed(dict(zip(ROW_KEY, join_keys)))
    return keyed_df.join(disable_broadcast(renamed_df), join_keys, "left").drop(
        *join_keys
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that grows with the corpus.

    Spark might otherwise broadcast it based on its compressed size.
    """
    return df.hint("merge")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def total(df: DataFrame, value: Column) -> int:
    """Return the sum of ``value`` over all rows, or 0 if ``df`` is empty."""
    return int(df.agg(F.sum(value)).first()[0] or 0)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a compressed table in shared storage so it survives executor loss."""
    return stored_step(df.sparkSession, lambda: df)


def stored_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and clean up its intermediate tables and shuffle files."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize_step(spark, step, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def with_row_ids(df: DataFrame, row_id_column: str) -> DataFrame:
    """Add a unique row id and materialize the result so the ids are stable across retries."""
    return materialize(df.withColumn(row_id_column, monotonically_increasing_id()))


def add_row_number_by_key(
    df: DataFrame, key_column: str, row_id_column: str, output_column: str
) -> DataFrame:
    """Add a zero-based row number per key, ordered by row id.

    To avoid shuffling all rows of a key to one task, rows are numbered within each partition
    written by :func:`with_row_ids`, then offset by the key's row count in earlier partitions.
    Null keys are treated as equal.
    """
    group_column = get_temp_column_name(df, "share")
    offset_column = get_temp_column_name(df, "before")
    partition_id = shiftright(row_id_column, _ROW_ID_OFFSET_BITS).alias("block")
    df = df.withColumn(group_column, struct(col(key_column).alias("key"), partition_id))
    cumulative_window = Window.partitionBy(col(group_column)["key"]).orderBy(
        col(group_column)["block"]
    )
    counts_df = df.groupBy(group_column).count()
    offsets_df = counts_df.select(
        group_column,
        (F.sum("count").over(cumulative_window) - col("count")).alias(offset_column),
    )
    local_index = (
        row_number().over(Window.partitionBy(group_column).orderBy(row_id_column)) - 1
    )
    return (
        df.join(offsets_df, group_column)
        .withColumn(output_column, col(offset_column) + local_index)
        .drop(group_column, offset_column)
    )


def add_columns_by_row(
    df: DataFrame, func: Callable[..., Any], schema_ddl: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` from the tuple ``func`` returns for each row."""
    return add_columns_by_slice(
        df, lambda *column_values: map(func, *column_values), schema_ddl, *inputs
    )


def add_columns_by_slice(
    df: DataFrame,
    func: Callable[..., Iterable[Any]],
    schema_ddl: str,
    *inputs: Column | str,
) -> DataFrame:
    """Like :func:`add_columns_by_row`, but call ``func`` per batch slice, with one list per input.

    Only the inputs are serialized to Python, as Arrow batches. The other columns stay in the JVM.
    """
    _prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        arrays = [
            pa.array(list(func(*column_values)), arrow_type)
            for column_values in _iter_slices(columns)
        ]
        return pa.concat_arrays(arrays or [pa.array([], arrow_type)])

    # Marked nondeterministic only to stop Catalyst from duplicating the UDF call in every filter
    # on its result.
    batch_udf = arrow_udf(process_batch, schema).asNondeterministic()
    result_column = get_temp_column_name(df, "result")
    return (
        df.withColumn(result_column, batch_udf(*inputs))
        .withColumns({name: col(result_column)[name] for name in schema.names})
        .drop(result_column)
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[Sequence[Any]]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, using Arrow batches for transfer."""
    _prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    varlen_indices = [
        i
        for i, dtype in enumerate(arrow_schema.types)
        if dtype in (pa.binary(), pa.string())
    ]

    def estimate_row_bytes(row: Sequence[Any]) -> int:
        return _ROW_OVERHEAD_BYTES + sum([len(row[i] or "") for i in varlen_indices])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            column_values
            for batch in batches
            for column_values in _iter_slices(batch.columns)
        )
        results = func(row for column_values in slices for row in zip(*column_values))
        for chunk in chunk_by_size(results, estimate_row_bytes, SLICE_BYTES):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def chunk_by_size(
    items: Iterable[Any], get_size: Callable[[Any], int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each as soon as it reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += get_size(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package, and cap the Arrow batch size for long texts unless already configured."""
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, BATCH_BYTES)


def _iter_slices(columns: Sequence[pa.Array]) -> Iterator[list[list]]:
    num_rows = len(columns[0])
    rows_per_slice = max(
        1, num_rows * SLICE_BYTES // max(1, sum(column.nbytes for column in columns))
    )
    for start in range(0, num_rows, rows_per_slice):
        yield [column.slice(start, rows_per_slice).to_pylist() for column in columns]
