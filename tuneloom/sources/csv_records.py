"""Parse CSV files with different headers from a single table of raw records.

A *records table* has the columns ``delivery_id``, ``file_name``, ``record_id`` and ``record_text``.
``record_id`` is unique and orders the records within a file, header first. Headers are parsed into
a lookup table with one row per file and joined to the records. The query plan is therefore
independent of the number of files, and no file has to be processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from tuneloom.functions.csv import cell_text, split_fields
from tuneloom.functions.literals import constant
from tuneloom.functions.numbers import to_flag, to_number
from tuneloom.operators.columns import project
from tuneloom.operators.joins import join_lookup, settle
from tuneloom.operators.ordering import top_per_group
from tuneloom.schema import FLAG_COLUMN, ROW_NO
from tuneloom.sources.adapters import DELIVERY, SUPPLIED
from tuneloom.sources.kinds import FILE_KINDS, FileKind
from tuneloom.storage import materialize

FILE_KEY = (DELIVERY, "file_name")


class CsvFiles:
    """The CSV files in a records table, each parsed with its own header.

    Records with more fields than the file's first record are rejected, and shorter records are
    padded with nulls. If ``kinds`` is given, only files of those kinds are included.
    """

    def __init__(self, records: DataFrame, kinds: Sequence[FileKind] | None = None):
        if kinds is not None:
            records = records.filter(
                col("file_name").isin([kind.file_name for kind in kinds])
            )
        self.records = records
        self.headers = settle(_read_headers(records))

    def cells(self) -> DataFrame:
        """Return one row per data cell, with its 1-based ``column_no``, column name and text."""
        exploded_df = (
            self._data_records(self.headers)
            .filter("NOT is_rejected")
            .select(
                "record_id",
                *FILE_KEY,
                "fields",
                posexplode("column_names").alias("index", "column_name"),
            )
        )
        return exploded_df.withColumn("field", expr("get(fields, index)")).select(
            "record_id",
            expr("index + 1 AS column_no"),
            *FILE_KEY,
            "column_name",
            cell_text("field").alias("cell_text"),
        )

    def rejected_records(self) -> DataFrame:
        """Return the rejected records with their file, field count and header column count."""
        rejected_df = self._data_records(self.headers).filter("is_rejected")
        return rejected_df.selectExpr(
            *FILE_KEY,
            "record_id",
            "size(fields) AS field_count",
            "size(column_names) AS column_count",
            "record_text",
        )

    def layouts(self, kind: FileKind) -> DataFrame:
        """Return one row per file of the given kind, with its column mapping.

        ``origins`` maps each canonical column to its source column name, or null. ``supplied``
        lists the columns present in the file, and ``missing`` lists the absent required columns.
        """
        column_mapping = transform_values(
            constant(kind.candidates, "map<string, array<string>>"),
            lambda _, names: get(array_intersect(names, col("column_names")), 0),
        )
        required = constant(kind.required, "array<string>")
        return (
            self.headers.filter(col("file_name") == kind.file_name)
            .withColumn("origins", column_mapping)
            .withColumn(
                SUPPLIED, expr("map_keys(map_filter(origins, (k, v) -> v IS NOT NULL))")
            )
            .withColumn("missing", array_except(required, SUPPLIED))
        )

    def column_check(self, kind: FileKind) -> DataFrame:
        """Report the missing required columns and data record count for each file of a kind."""
        record_counts = self.records.groupBy(*FILE_KEY).count()
        return (
            self.layouts(kind)
            .join(record_counts, list(FILE_KEY))
            .selectExpr(
                DELIVERY,
                "size(missing) = 0 AS is_valid",
                "size(missing) AS missing_count",
                "array_join(missing, ',') AS missing_columns",
                "count - header_records AS record_count",
            )
        )

    def column_origins(self, kind: FileKind) -> DataFrame:
        """Return each aliased column's source name, or null, for each file of a kind."""
        mapping_df = self.layouts(kind).select(
            *FILE_KEY, explode("origins").alias("target_column", "source_column")
        )
        return mapping_df.filter(col("target_column").isin(list(kind.aliases)))

    def resolve(self, kind: FileKind, layouts: DataFrame) -> DataFrame:
        """Parse the files in ``layouts`` into rows with the canonical columns that adapters expect.

        Records are split once and materialized to a scratch table. If a column name is duplicated,
        the leftmost column is used.
        """
        targets = list(kind.candidates)
        indexes = transform(
            constant(targets, "array<string>"),
            lambda target: array_position("column_names", col("origins")[target]) - 1,
        )
        indexed_headers = layouts.select(
            *self.headers.columns, SUPPLIED, indexes.alias("indexes")
        )
        records = self._data_records(indexed_headers).filter(
            col("file_name") == kind.file_name
        )
        fields = {
            name: expr(f"get(fields, int(indexes[{i}]))")
            for i, name in enumerate(targets)
        }
        df = project(
            records.filter("NOT is_rejected"),
            [DELIVERY, SUPPLIED],
            {ROW_NO: col("record_id"), **fields},
        )
        df = materialize(df.withColumns({name: cell_text(name) for name in targets}))
        has_flags = not layouts.filter(array_contains(SUPPLIED, FLAG_COLUMN)).isEmpty()
        return _parse_flags_per_file(df) if has_flags else df

    def _data_records(self, headers: DataFrame) -> DataFrame:
        data_df = join_lookup(self.records, headers, FILE_KEY).filter(
            "record_id > last_header_id"
        )
        # The generator blocks predicate pushdown, so each record is split once instead of
        # again in every filter on its fields.
        split_df = data_df.withColumn(
            "fields", explode(array(split_fields("record_text")))
        )
        return split_df.withColumn(
            "is_rejected", expr("size(fields) > size(column_names)")
        )


def _read_headers(records: DataFrame) -> DataFrame:
    """Return each file's column names, header record count and last header record ID."""
    depths = {kind.file_name: kind.header_depth for kind in FILE_KINDS}
    leading_df = top_per_group(
        records, FILE_KEY, ["record_id"], max(depths.values()) + 1, "place"
    )
    header_candidates = leading_df.groupBy(*FILE_KEY).agg(
        sort_array(
            collect_list(
                struct("record_id", split_fields("record_text").alias("fields"))
            )
        ).alias("head")
    )
    declared_depth = try_element_at(
        constant(depths, "map<string, int>"), col("file_name")
    )
    depth = coalesce(when(~_starts_with_id("0"), declared_depth), lit(1))
    # Exports with a multi-level header put the index column name in a separate record.
    has_index_record = (col("depth") > 1) & _starts_with_id("depth")
    header_records = least(col("depth") + has_index_record.cast("int"), size("head"))
    flattened_names = """
        transform(head[0].fields, (_, i) -> if(i = 0, 'track_id', array_join(
            transform(slice(head, 1, depth), level -> nullif(get(level.fields, i), '')), '_')))
    """
    return (
        header_candidates.withColumn("depth", depth)
        .withColumn("header_records", header_records)
        .selectExpr(
            *FILE_KEY,
            f"if(depth = 1, head[0].fields, {flattened_names}) AS column_names",
            "header_records",
            "head[header_records - 1].record_id AS last_header_id",
        )
    )


def _starts_with_id(record_index: str) -> Column:
    return expr(f"get(head, {record_index}).fields[0] <=> 'track_id'")


def _parse_flags_per_file(df: DataFrame) -> DataFrame:
    """Parse a file's flags as numbers if all its non-null flags are numeric, otherwise as text."""
    number = to_number(FLAG_COLUMN)
    is_numeric = count(number) == count(FLAG_COLUMN)
    flag_types = df.groupBy(DELIVERY).agg(is_numeric.alias("is_numeric"))
    flag = when(col("is_numeric"), (number != 0).cast("double")).otherwise(
        to_flag(FLAG_COLUMN)
    )
    return (
        join_lookup(df, flag_types, [DELIVERY])
        .withColumn(FLAG_COLUMN, flag)
        .drop("is_numeric")
    )
