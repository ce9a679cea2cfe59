"""Read CSV files into a records table, parallelizing even within a single large file.

Quoted fields can contain line breaks, so Spark's multi-line reader uses one task per file. This
module instead reads files as plain lines, block by block. Whether a block starts inside a quoted
field depends on all preceding blocks, so each block is evaluated for both cases. A pass over one
row per block then selects the correct case, and only multi-line records are reassembled.

Files may be compressed, but gzip is not splittable, so each gzip stream is read by one task. A
delivered file may also be a directory of Spark part files, which are concatenated in name order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    last,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
)

from tuneloom.functions.csv import ends_in_quoted_field
from tuneloom.operators.columns import project
from tuneloom.operators.joins import join_lookup, create_local_table, settle
from tuneloom.schema import ROW_NO
from tuneloom.sources.adapters import DELIVERY
from tuneloom.sources.csv_records import FILE_KEY
from tuneloom.sources.kinds import FILE_KINDS, FileKind
from tuneloom.storage import resolve_hadoop_path, materialize

# File extensions that Spark recognises as compressed text.
COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zst)"

_RECORDS_PER_FILE = 2**38
_FILE_LISTING_SCHEMA = f"""
    file_no long, {DELIVERY} string, file_name string, path string, is_compressed boolean,
    fault string"""
_EMPTY_FILE_ERROR = "is empty"
_SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?"
_DELIVERY_PATH_PATTERN = re.compile(
    rf"(?:(?:{DELIVERY}=)?(?P<delivery>.*?)/)??(?:file_name=)?"
    rf"(?P<name>{'|'.join(re.escape(kind.file_name) for kind in FILE_KINDS)})"
    rf"(?P<ending>{COMPRESSED_SUFFIX_PATTERN})?(?:/[^/]+)?"
)


@dataclass(frozen=True)
class CsvScan:
    """The result of reading CSV files into a scratch table."""

    files: DataFrame
    """``file_no``, ``delivery_id``, ``file_name``, ``path``, ``is_compressed`` and ``fault``."""

    records: DataFrame
    """The records table for the readable files. ``record_id`` increases with ``file_no``."""

    stranded: DataFrame
    """Raw lines of files with an unterminated quoted field, in the same schema as ``records``."""

    def union(self, other: CsvScan) -> CsvScan:
        """Combine two scans, which must cover different file kinds."""
        return CsvScan(
            self.files.union(other.files),
            self.records.union(other.records),
            self.stranded.union(other.stranded),
        )

    def with_origin(self, listings: DataFrame) -> DataFrame:
        """Prepend the ``delivery_id`` and 1-based ``record_no`` columns to the listings."""
        keyed_df = listings.withColumn(
            "file_no", expr(f"{ROW_NO} div {_RECORDS_PER_FILE}")
        )
        joined_df = join_lookup(
            keyed_df, self.files.select("file_no", DELIVERY), ["file_no"]
        )
        record_no = expr(f"{ROW_NO} % {_RECORDS_PER_FILE} + 1 AS record_no")
        return joined_df.select(DELIVERY, record_no, *listings.columns)


def scan_deliveries(spark: SparkSession, folder: str) -> CsvScan:
    """Scan a directory that contains one subdirectory of CSV files per delivery.

    The subdirectory name is the ``delivery_id``. Numeric IDs sort first, by value. A file is
    unreadable if it is empty, truncated, corrupt, or present both compressed and uncompressed.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no folder of deliveries at {folder}.")
    depth = fs.makeQualified(hadoop_path).depth()
    text_df, paths = _open(spark, folder)
    paths_by_file = defaultdict(lambda: defaultdict(list))
    for path in paths:
        if match := _DELIVERY_PATH_PATTERN.fullmatch(
            unquote(path.split("/", depth + 1)[-1])
        ):
            paths_by_file[match["delivery"] or "", match["name"]][
                match["ending"]
            ].append(path)
    if not paths_by_file:
        raise FileNotFoundError(f"There are no deliveries in {folder}.")

    def sort_key(file_key: tuple[str, str]) -> tuple:
        is_numeric = re.fullmatch(r"-?[0-9]+", file_key[0])
        return (
            not is_numeric,
            int(file_key[0]) if is_numeric else len(file_key[0]),
            file_key,
        )

    files = {
        key: sum(paths_by_file[key].values(), [])
        for key in sorted(paths_by_file, key=sort_key)
    }
    duplicates = [key for key in files if len(paths_by_file[key]) > 1]
    return _scan(
        text_df, files, dict.fromkeys(duplicates, "is there both plain and compressed")
    )


def scan_source(spark: SparkSession, kind: FileKind, path: str) -> CsvScan:
    """Scan a CSV file with any name, or a directory of such files, each with its own header.

    Files are assigned delivery IDs from 0, in name order. Truncated or corrupt files raise an
    error, and empty files are skipped.
    """
    text_df, paths = _open(spark, path)
    files = {
        (str(i), kind.file_name): [file_path]
        for i, file_path in enumerate(sorted(paths))
    }
    scan = _scan(text_df, files, {})
    if failed_file := scan.files.filter(col("fault") != _EMPTY_FILE_ERROR).first():
        raise ValueError(f"{failed_file.path} {failed_file.fault}.")
    return scan


def _open(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Return the lines under ``root`` with their ``path`` and ``block``, and the input paths."""
    text_df = spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
    lines = text_df.select(
        regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )
    return lines, sorted(_get_input_paths(text_df), key=lambda path: (len(path), path))


def _get_input_paths(text_df: DataFrame) -> set[str]:
    return {re.sub(_SCHEME_AND_HOST, "", uri) for uri in text_df.inputFiles()}


def _scan(
    text_df: DataFrame, files: Mapping[tuple, Sequence[str]], file_errors: dict
) -> CsvScan:
    """Read all files with no known error. A file is marked corrupt if any of its parts is."""
    try:
        parts, lines = _store_lines(text_df, files, file_errors)
    except (Py4JJavaError, PySparkException) as error:
        _raise_unless_unreadable(error)
        corrupt_paths = set(
            _find_corrupt_paths(
                text_df, [path for paths in files.values() for path in paths]
            )
        )
        file_errors = file_errors | {
            key: "is corrupt" for key in files if corrupt_paths & set(files[key])
        }
        parts, lines = _store_lines(text_df, files, file_errors)

    file_rows = [
        (
            file_no,
            *key,
            paths[0],
            bool(re.search(f"{COMPRESSED_SUFFIX_PATTERN}$", paths[0])),
            file_errors.get(key),
        )
        for file_no, (key, paths) in enumerate(files.items())
    ]
    files_df = create_local_table(text_df.sparkSession, file_rows, _FILE_LISTING_SCHEMA)
    blocks = _compute_block_offsets(lines, parts)
    status_df = blocks.groupBy("file_no").agg(expr("any(is_broken) AS is_broken"))
    error_reason = expr(f"""CASE
        WHEN is_broken THEN 'has a quoted field that is never closed'
        WHEN is_broken IS NULL THEN coalesce(fault, '{_EMPTY_FILE_ERROR}') END""")
    record_lines = join_lookup(lines, blocks, ["path", "block"]).selectExpr(
        f"file_no * {_RECORDS_PER_FILE} + records_before"
        " + if(starts_open, if_open, if_closed).ends_before AS record_id",
        *FILE_KEY,
        "line",
        "struct(part_no, block, serial, line) AS piece",
        "if(starts_open, if_open, if_closed).is_whole AS is_whole",
        "is_broken",
    )
    return CsvScan(
        settle(
            files_df.join(status_df, "file_no", "left")
            .withColumn("fault", error_reason)
            .drop("is_broken")
        ),
        _assemble_records(record_lines.filter("NOT is_broken")),
        record_lines.filter("is_broken").selectExpr(
            "record_id", *FILE_KEY, "line AS record_text"
        ),
    )


def _store_lines(
    text_df: DataFrame,
    files: Mapping[tuple, Sequence[str]],
    skipped_files: Container[tuple],
) -> tuple[DataFrame, DataFrame]:
    """Return a table of the part files to read and a materialized table of their lines."""
    part_rows = [
        (path, file_no, *key, part_no)
        for file_no, (key, paths) in enumerate(files.items())
        if key not in skipped_files
        for part_no, path in enumerate(paths)
    ]
    schema = (
        f"path string, file_no long, {DELIVERY} string, file_name string, part_no long"
    )
    excluded_paths = sorted(
        _get_input_paths(text_df).difference(row[0] for row in part_rows)
    )
    lines = materialize(_read_lines(text_df.filter(~col("path").isin(excluded_paths))))
    return create_local_table(text_df.sparkSession, part_rows, schema), lines


def _assemble_records(record_lines: DataFrame) -> DataFrame:
    """Assemble lines into records, strip trailing carriage returns and drop empty records."""
    single_line_df = record_lines.filter("is_whole").select(
        "record_id", *FILE_KEY, "line"
    )
    multi_line_df = (
        record_lines.filter("NOT is_whole")
        .groupBy("record_id", *FILE_KEY)
        .agg(array_join(sort_array(collect_list("piece"))["line"], "\n").alias("line"))
    )
    text_expr = (
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS record_text"
    )
    return (
        single_line_df.union(multi_line_df)
        .selectExpr("record_id", *FILE_KEY, text_expr)
        .filter("record_text != ''")
    )


def _find_corrupt_paths(text_df: DataFrame, paths: Sequence[str]) -> list[str]:
    """Bisect ``paths`` to find files that cannot be fully read. Only needed after a failed read."""
    try:
        text_df.filter(col("path").isin(paths)).count()
        return []
    except (Py4JJavaError, PySparkException) as error:
        _raise_unless_unreadable(error)
    if len(paths) == 1:
        return list(paths)
    mid = len(paths) // 2
    return _find_corrupt_paths(text_df, paths[:mid]) + _find_corrupt_paths(
        text_df, paths[mid:]
    )


def _raise_unless_unreadable(error: Exception) -> None:
    if "FAILED_READ_FILE" not in str(error):
        raise error


def _read_lines(text_df: DataFrame) -> DataFrame:
    """Compute each line's record position within its block, for both initial quote states."""
    lines = text_df.select(
        "*",
        monotonically_increasing_id().alias("serial"),
        ends_in_quoted_field("line", starts_open=False).alias("opens"),
        ends_in_quoted_field("line", starts_open=True).alias("keeps_open"),
    )
    block_window = Window.partitionBy("path", "block").orderBy("serial")

    def get_record_position(starts_open: bool) -> Column:
        ends_record = ~_is_quote_open_after(starts_open)
        starts_record = lag(ends_record, default=not starts_open).over(block_window)
        return struct(
            ends_record.alias("ends"),
            (count_if(ends_record).over(block_window) - ends_record.cast("int")).alias(
                "ends_before"
            ),
            (starts_record & ends_record).alias("is_whole"),
        )

    positions = {
        "if_open": get_record_position(True),
        "if_closed": get_record_position(False),
    }
    return project(
        _track_quote_state(lines, block_window),
        ["path", "block", "serial", "line"],
        positions,
    )


def _compute_block_offsets(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and the number of records that end before it."""
    blocks = lines.groupBy("path", "block").agg(
        expr("NOT max_by(if_closed.ends, serial) AS opens"),
        expr("NOT max_by(if_open.ends, serial) AS keeps_open"),
        expr("count_if(if_closed.ends) AS ends_if_closed"),
        expr("count_if(if_open.ends) AS ends_if_open"),
    )
    file_window = Window.partitionBy("file_no").orderBy("part_no", "block")
    ends_open = _is_quote_open_after(starts_open=False)
    record_count = expr("if(starts_open, ends_if_open, ends_if_closed)")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return settle(
        _track_quote_state(blocks.join(parts, "path"), file_window)
        .withColumn("starts_open", lag(ends_open, default=False).over(file_window))
        .select(
            *parts.columns,
            "block",
            "starts_open",
            (F.sum(record_count).over(file_window) - record_count).alias(
                "records_before"
            ),
            last(ends_open).over(full_file_window).alias("is_broken"),
        )
    )


def _track_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the columns that :func:`_is_quote_open_after` needs to a sequence of lines or blocks.

    Each row is a state transition: ``opens`` is its result from a closed quote, and ``keeps_open``
    its result from an open one. A row therefore preserves, toggles or resets the state. The state
    after any row is the value of the last reset, inverted once for each toggle since.
    """
    toggle_count = count_if(expr("opens AND NOT keeps_open")).over(window)
    reset_state = expr("if(opens = keeps_open, opens != is_flipped, NULL)")
    return transitions.withColumn("is_flipped", toggle_count % 2 == 1).withColumn(
        "unflipped_state", last(reset_state, ignorenulls=True).over(window)
    )


def _is_quote_open_after(starts_open: bool) -> Column:
    return expr(f"coalesce(unflipped_state, {starts_open}) != is_flipped")
