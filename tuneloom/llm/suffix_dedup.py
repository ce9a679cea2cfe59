"""Remove long byte strings that occur more than once in a corpus, using blockwise suffix arrays.

The suffix array of a corpus does not fit on one machine, so suffixes are partitioned by content:

1. A window's *anchor* is its minimizer: the smallest hash of a shorter substring inside it. Equal
   windows have equal anchors and adjacent windows usually share one, which splits a text into short
   *fragments*.
2. A fragment with a unique anchor cannot contain a repeat. The other fragments are extracted and
   deduplicated, keeping a count of each.
3. Fragments with the same anchor are shuffled to the same shard, where :class:`SuffixSorter` sorts
   the suffixes one bucket at a time. Repeated windows are adjacent in that order.
4. Fragments of a skewed anchor are processed recursively with longer anchors, up to the full window
   length. This keeps shards small no matter how often a passage occurs.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)
from xxhash import xxh3_128_digest

from tuneloom.llm import arrays
from tuneloom.llm.frames import (
    ROW_KEY,
    add_columns_by_row,
    chunk_by_size,
    join_by_row_key,
    map_rows,
    disable_broadcast,
    row_key,
    get_shuffle_partitions,
    get_temp_column_name,
    materialize,
    stored_step,
    total,
    utf8,
)
from tuneloom.llm.repeats import RepeatSearch
from tuneloom.llm.suffix_sort import SuffixSorter
from tuneloom.operators.joins import salted_join

COPIES_PER_SALT = 100_000
MAX_FRAGMENT_WINDOWS = 2**14

_RUN_DTYPE = np.dtype([("start", "<i4"), ("windows", "<i4"), ("anchor", "<i8")])
_DIGEST_COLUMNS = ["high", "low"]
_NARROWING = 12


@dataclass(frozen=True)
class SuffixSearch:
    """The minimum repeat length in bytes, plus tuning limits that do not affect the result.

    Each window's anchor is selected from ``reach`` substrings. An anchor with more than ``crowd``
    distinct fragments is split. A task holds ``shard_bytes`` of text and sorts ``bucket_size``
    suffixes at a time.
    """

    length: int = 200
    reach: int = 128
    crowd: int = 1024
    shard_bytes: int = 2**20
    bucket_size: int = 2**16

    def __post_init__(self) -> None:
        if (
            min(self.reach, self.crowd, self.bucket_size) < 1
            or self.reach > self.length
        ):
            raise ValueError(
                "Limits must be positive, and the reach at most the length."
            )


def remove_repeated_bytes(
    documents: DataFrame,
    search: SuffixSearch = SuffixSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of ``search.length`` UTF-8 bytes that also occurs at another position.

    Adds ``removed_spans`` (maximal runs, as byte offsets) and ``kept_bytes``, overwriting input
    columns with those names. All occurrences are removed, including overlapping ones within a
    document. Matches are computed on the original input and never cross document boundaries. Null
    text is treated as empty, and long texts are not truncated. Ids do not affect matching, so they
    may be null or non-unique, and duplicate rows match each other. Empty input produces empty
    output.
    """

    def remove_spans(text: bytes, packed_ranges: list[int] | None) -> tuple:
        spans = _covered_spans(packed_ranges, search)
        return arrays.spans_to_rows(spans), b"".join(arrays.between(text, spans))

    annotated, ranges_column = _with_repeated_starts(
        documents, search, id_column, text_column
    )
    schema = f"removed_spans {arrays.SPANS_TYPE}, kept_bytes binary"
    return add_columns_by_row(
        annotated, remove_spans, schema, utf8(text_column), ranges_column
    ).drop(ranges_column)


def remove_repeated_passages(
    documents: DataFrame,
    search: SuffixSearch = SuffixSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Remove the spans found by :func:`remove_repeated_bytes` from the text column itself.

    Partially removed multi-byte characters are removed entirely, and documents reduced to
    whitespace are dropped. ``length_column``, if given, is updated with the new character count.
    Rows without repeats are unchanged.
    """

    def remove_spans(text: bytes | None, packed_ranges: list[int] | None) -> tuple:
        if text is None:
            return (None,)
        pieces = arrays.between(text, _covered_spans(packed_ranges, search))
        return ("".join(piece.decode(errors="ignore") for piece in pieces),)

    annotated, ranges_column = _with_repeated_starts(
        documents, search, id_column, text_column
    )
    cleaned_column = get_temp_column_name(annotated, "rest")
    affected_text = when(col(ranges_column).isNotNull(), utf8(text_column))
    updates = {text_column: coalesce(cleaned_column, text_column)}
    if length_column:
        updates[length_column] = coalesce(F.length(cleaned_column), length_column)
    return (
        add_columns_by_row(
            annotated,
            remove_spans,
            f"{cleaned_column} string",
            affected_text,
            ranges_column,
        )
        .filter(col(cleaned_column).isNull() | col(cleaned_column).rlike(r"\S"))
        .withColumns(updates)
        .drop(ranges_column, cleaned_column)
    )


def _with_repeated_starts(
    documents: DataFrame, search: SuffixSearch, id_column: str, text_column: str
) -> tuple[DataFrame, str]:
    """Add a column of repeat start ranges packed as longs; return the DataFrame and column name."""

    def find_packed_ranges() -> DataFrame:
        texts = documents.select(
            *row_key(id_column, text_column), utf8(text_column).alias("text")
        )
        ranges = _repeated_starts(texts, search).groupBy(*ROW_KEY)
        return ranges.agg(
            expr("collect_set(shiftleft(bigint(first), 32) + end)").alias(ranges_column)
        )

    ranges_column = get_temp_column_name(documents, "found")
    packed_ranges = stored_step(documents.sparkSession, find_packed_ranges)
    return (
        join_by_row_key(documents, packed_ranges, id_column, text_column),
        ranges_column,
    )


def _covered_spans(packed_ranges: list[int] | None, search: SuffixSearch) -> np.ndarray:
    starts, ends = np.divmod(np.array(packed_ranges or [], np.int64), 2**32)
    return arrays.merge_spans(starts, ends + search.length - 1)


def _repeated_starts(texts: DataFrame, search: SuffixSearch) -> DataFrame:
    """Return the ``[first, end)`` ranges where repeats start, for rows of ``ROW_KEY`` and ``text``."""
    spark = texts.sparkSession
    fragments = stored_step(spark, partial(_find_shared_fragments, texts, search))
    by_content = fragments.groupBy("anchor", *_DIGEST_COLUMNS, "text")
    distinct_fragments = materialize(by_content.agg(count("*").alias("copies")))
    anchor_counts = distinct_fragments.groupBy("anchor").count()
    skewed_anchors = materialize(
        anchor_counts.filter((col("count") > search.crowd) & lit(search.reach > 1))
    )

    shards = (
        distinct_fragments.join(skewed_anchors, "anchor", "left_anti")
        .repartition(get_shuffle_partitions(texts), "anchor")
        .sortWithinPartitions("anchor")
    )
    schema = "high long, low long, first int, end int"
    ranges = map_rows(shards, partial(_search_shards, search=search), schema)
    if not skewed_anchors.isEmpty():
        up_to_two_copies = explode(sequence(lit(1), least("copies", lit(2))))
        skewed_fragments = (
            distinct_fragments.join(skewed_anchors, "anchor", "left_semi")
            .withColumn("copy", up_to_two_copies)
            .selectExpr("high AS owner", "low AS variant", "text")
        )
        refined_search = replace(search, reach=-(-search.reach // _NARROWING))
        ranges = ranges.union(_repeated_starts(skewed_fragments, refined_search))
    locations = fragments.select(*ROW_KEY, "start", *_DIGEST_COLUMNS)
    return salted_join(
        locations, materialize(ranges), _DIGEST_COLUMNS, pairs_per_salt=COPIES_PER_SALT
    ).selectExpr(*ROW_KEY, "start + first AS first", "start + end AS end")


def _find_shared_fragments(texts: DataFrame, search: SuffixSearch) -> DataFrame:
    """Return every fragment whose anchor occurs more than once, with its location and digest."""

    def extract_fragments(rows: Iterable[tuple]) -> Iterator[tuple]:
        for owner, variant, text, runs in rows:
            for start, num_windows, anchor in np.frombuffer(runs, _RUN_DTYPE).tolist():
                fragment = text[start : start + num_windows + search.length - 1]
                digest = struct.unpack("<qq", xxh3_128_digest(fragment))
                yield owner, variant, start, anchor, *digest, fragment

    anchor_search = RepeatSearch(
        partial(_find_anchor_runs, search=search), _select_repeated_runs
    )
    runs = anchor_search.run(
        texts, total(texts, F.length("text")) * 2 / (search.reach + 1)
    )
    schema = "owner long, variant long, start int, anchor long, high long, low long, text binary"
    return map_rows(
        texts.join(disable_broadcast(materialize(runs)), ROW_KEY),
        extract_fragments,
        schema,
    )


def _select_repeated_runs(runs: bytes, repeated: np.ndarray) -> bytes:
    repeated_runs = np.frombuffer(runs, _RUN_DTYPE)[repeated]
    return repeated_runs[
        np.unique(repeated_runs["start"], return_index=True)[1]
    ].tobytes()


def _find_anchor_runs(text: bytes, search: SuffixSearch) -> tuple[bytes, np.ndarray]:
    """Return the serialized runs of windows that share an anchor, and the anchor of each run.

    A run whose anchor occurs at more than one position within it is listed twice.
    """
    data = np.frombuffer(text, np.uint8)
    runs = [np.empty((3, 0), np.int64)]
    for block_start in range(0, len(text) - search.length + 1, MAX_FRAGMENT_WINDOWS):
        values = data[
            block_start : block_start + MAX_FRAGMENT_WINDOWS + search.length - 1
        ].astype(np.uint64)
        hashes = arrays.compute_window_hashes(values, search.length - search.reach + 1)
        # Take minima over remixed hashes so that anchors and their buckets stay uniformly distributed.
        min_positions = _leftmost_minima(arrays.mix64(hashes), search.reach)
        position_changes = np.flatnonzero(arrays.mark_run_starts(min_positions))
        anchors = hashes[min_positions[position_changes]].view(np.int64)
        anchor_changes = np.append(
            np.flatnonzero(arrays.mark_run_starts(anchors)), len(position_changes)
        )
        bounds = np.append(position_changes, len(min_positions))[anchor_changes]
        block_runs = np.array(
            [
                block_start + bounds[:-1],
                bounds[1:] - bounds[:-1],
                anchors[anchor_changes[:-1]],
            ]
        )
        runs += [
            block_runs,
            block_runs[:, anchor_changes[1:] - anchor_changes[:-1] > 1],
        ]
    columns = np.concatenate(runs, axis=1)
    packed = np.empty(columns.shape[1], _RUN_DTYPE)
    packed["start"], packed["windows"], packed["anchor"] = columns
    return packed.tobytes(), packed["anchor"].view(np.uint64)


def _leftmost_minima(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``reach`` hashes, by upper 32 bits."""
    minima = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < reach:
        step = min(width, reach - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima.astype(np.uint32)


def _search_shards(fragments: Iterable[tuple], search: SuffixSearch) -> Iterator[tuple]:
    """Batch anchor-sorted fragments into shards and yield the ranges where repeats start."""
    groups = (list(group) for _, group in groupby(fragments, itemgetter(0)))
    for shard in chunk_by_size(
        groups, lambda rows: sum(len(row[3]) for row in rows), search.shard_bytes
    ):
        _, digest_highs, digest_lows, texts, copy_counts = zip(
            *(row for group in shard for row in group)
        )
        for index, start, end in _find_repeated_ranges(
            texts, np.array(copy_counts), search
        ):
            yield digest_highs[index], digest_lows[index], start, end


def _find_repeated_ranges(
    texts: tuple[bytes, ...], copy_counts: np.ndarray, search: SuffixSearch
) -> list[list[int]]:
    """Scan the concatenated fragments' suffix array, skipping windows that cross a boundary."""
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    window_starts = arrays.expand_spans(offsets, offsets + sizes - search.length + 1)
    is_duplicate = np.repeat(copy_counts > 1, sizes)

    sorter = SuffixSorter(b"".join(texts))
    previous_suffix = window_starts[:0]
    for bucket in sorter.buckets(window_starts, search.bucket_size):
        suffixes = np.concatenate([previous_suffix, bucket])
        ties = sorter.tied_neighbours(suffixes, search.length)
        is_duplicate[suffixes[ties]] = is_duplicate[suffixes[ties + 1]] = True
        previous_suffix = bucket[-1:]

    starts = window_starts[is_duplicate[window_starts]]
    fragment_ids = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[starts]
    is_run_start = arrays.mark_run_starts(fragment_ids, starts - np.arange(len(starts)))
    local_starts = starts - offsets[fragment_ids]
    return np.column_stack(
        [
            fragment_ids[is_run_start],
            local_starts[is_run_start],
            local_starts[np.roll(is_run_start, -1)] + 1,
        ]
    ).tolist()
