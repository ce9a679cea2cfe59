"""Find and remove benchmark text in training documents using a broadcast set of n-gram hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, xxhash64

from tuneloom.llm import arrays
from tuneloom.llm.frames import (
    add_columns_by_row,
    get_temp_column_name,
    materialize,
    utf8,
)

# Lowercases A-Z and replaces every non-alphanumeric ASCII byte with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_SCAN_RESULT_TYPE = f"struct<n_words: long, n_hit: long, item_ids: array<string>, hit_spans: {arrays.SPANS_TYPE}>"
_NUM_ITEM_BUCKETS = 2**16


@dataclass(frozen=True)
class ContaminationRule:
    """The n-gram length in words and the contamination threshold as a percentage of matched words.

    Up to roughly ``broadcast_bytes`` of benchmark text is indexed and broadcast at a time. A larger
    benchmark requires multiple passes over the documents but produces the same result.
    """

    window: int = 13
    percent: float = 5
    broadcast_bytes: int = 2**24


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text_column: str = "text",
) -> DataFrame:
    """Find the words in each document that are covered by a benchmark n-gram.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. An item shorter than ``rule.window`` is a single
    n-gram. Every hash match is verified word by word. Documents are not shuffled.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (distinct, sorted strings), ``hit_spans`` (byte
    offsets) and ``contaminated``, replacing input columns with the same names. In both inputs, null
    and empty texts have no words, and long texts are not truncated. Duplicate documents are checked
    separately, while benchmark items are deduplicated. An item with a null ID still matches but is
    omitted from ``item_ids``. Empty input produces empty output; an empty benchmark matches nothing.
    """
    result_column = get_temp_column_name(documents_df, "found")
    scanned_df = _scan_documents(
        documents_df, benchmark_df, rule, text_column, result_column
    )
    output_cols = {
        name: col(result_column)[name]
        for name in ("n_words", "n_hit", "item_ids", "hit_spans")
    }
    return scanned_df.withColumns(
        {**output_cols, "contaminated": _is_contaminated(result_column, rule)}
    ).drop(result_column)


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, leaving the rest unchanged."""
    result_column = get_temp_column_name(documents_df, "found")
    scanned_df = _scan_documents(
        documents_df, benchmark_df, rule, text_column, result_column
    )
    return scanned_df.filter(~_is_contaminated(result_column, rule)).drop(result_column)


def remove_benchmark_spans(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text_column: str = "text",
) -> DataFrame:
    """Remove matched spans from each document's text, keeping all rows. Null text stays null."""

    def remove_spans(text: bytes | None, spans: list[dict]) -> tuple:
        span_array = np.array(
            [[span["start"], span["end"]] for span in spans], np.int32
        )
        return (text and b"".join(arrays.between(text, span_array)),)

    result_column = get_temp_column_name(documents_df, "found")
    scanned_df = _scan_documents(
        documents_df, benchmark_df, rule, text_column, result_column
    )
    inputs = col(text_column).cast("binary"), col(result_column)["hit_spans"]
    return add_columns_by_row(
        scanned_df, remove_spans, f"`{text_column}` string", *inputs
    ).drop(result_column)


class BenchmarkWindowIndex:
    """An index of benchmark n-grams, storing sorted hashes and byte offsets per n-gram length."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], ngram_size: int):
        self._item_ids = [item_id for item_id, _ in items]
        texts, entries_by_length, offset = [], {}, 0
        for _, text in items:
            words = text.translate(_NORMALIZATION_TABLE).split()
            texts.append(b" ".join(words) + b" ")
            if length := min(ngram_size, len(words)):
                hashes = arrays.compute_window_hashes(arrays.hash_each(words), length)
                ngram_offsets = offset + _word_spans(texts[-1])[: len(hashes), 0]
                entries_by_length.setdefault(length, []).append(
                    (hashes, ngram_offsets.astype(np.uint32))
                )
            offset += len(texts[-1])
        self._text = b"".join(texts)
        self._item_ends = np.cumsum([len(text) for text in texts])
        self._tables = {}
        for length, entries in entries_by_length.items():
            hashes, ngram_offsets = map(np.concatenate, zip(*entries))
            order = np.argsort(hashes)
            self._tables[length] = hashes[order], ngram_offsets[order]

    def occurrences(
        self, words: list[bytes]
    ) -> Iterator[tuple[list[int], int, set[str | None]]]:
        """Yield the start positions, length and item IDs of each benchmark n-gram in ``words``."""
        word_hashes = arrays.hash_each(words)
        for length, (hashes, ngram_offsets) in self._tables.items():
            query_hashes = arrays.compute_window_hashes(word_hashes, length)
            lower_bounds = np.searchsorted(hashes, query_hashes)
            candidates: dict[bytes, list[int]] = {}
            for start in np.flatnonzero(
                hashes.take(lower_bounds, mode="clip") == query_hashes
            ).tolist():
                ngram = b" ".join(words[start : start + length]) + b" "
                candidates.setdefault(ngram, []).append(start)
            for ngram, starts in candidates.items():
                upper_bound = np.searchsorted(
                    hashes, query_hashes[starts[0]], side="right"
                )
                candidate_offsets = ngram_offsets[
                    lower_bounds[starts[0]] : upper_bound
                ].tolist()
                if verified_offsets := [
                    offset
                    for offset in candidate_offsets
                    if self._text.startswith(ngram, offset)
                ]:
                    item_indices = np.searchsorted(
                        self._item_ends, verified_offsets, side="right"
                    )
                    yield starts, length, {self._item_ids[i] for i in item_indices}


def _is_contaminated(result_column: str, rule: ContaminationRule) -> Column:
    n_hit = col(result_column)["n_hit"]
    n_words = col(result_column)["n_words"]
    return (n_hit > 0) & (100 * n_hit >= rule.percent * n_words)


def _scan_documents(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule,
    text_column: str,
    result_column: str,
) -> DataFrame:
    """Add the scan result struct as ``result_column``, making one pass per benchmark partition."""
    sc = documents_df.sparkSession.sparkContext
    scanned_df = documents_df.withColumn(
        result_column, lit(None).cast(_SCAN_RESULT_TYPE)
    )
    broadcast_index = None
    for items_df in _partition_benchmark(benchmark_df, rule.broadcast_bytes):
        if broadcast_index is not None:
            scanned_df = materialize(scanned_df)
            broadcast_index.destroy()
        broadcast_index = sc.broadcast(
            BenchmarkWindowIndex(items_df.collect(), rule.window)
        )
        search = partial(_search, broadcast_index)
        scanned_df = add_columns_by_row(
            scanned_df,
            search,
            f"{result_column} {_SCAN_RESULT_TYPE}",
            utf8(text_column),
            result_column,
        )
    return scanned_df


def _partition_benchmark(
    benchmark_df: DataFrame, partition_bytes: int
) -> list[DataFrame]:
    """Deduplicate the items and split them into partitions of up to roughly ``partition_bytes``."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), utf8("text").alias("text")
    ).distinct()
    bucket = pmod(xxhash64("item_id", "text"), lit(_NUM_ITEM_BUCKETS))
    item_size = F.length("text") + coalesce(F.length("item_id"), lit(0)) + 1
    preceding_bytes = F.sum("size").over(Window.orderBy("group")) - col("size")
    ranges_df = (
        items_df.groupBy(bucket.alias("group"))
        .agg(F.sum(item_size).alias("size"))
        .withColumn("part", floor(preceding_bytes / partition_bytes))
        .groupBy("part")
        .agg(F.min("group"), F.max("group"))
    )
    return [
        items_df.filter(bucket.between(low, high))
        for _, low, high in ranges_df.collect()
    ] or [items_df]


def _word_spans(normalized: bytes) -> np.ndarray:
    in_word = np.frombuffer(b" " + normalized + b" ", np.uint8) != ord(" ")
    return np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)


def _search(windows: Broadcast, text: bytes, earlier: dict | None) -> tuple:
    """Find a document's benchmark matches and merge them with the results of earlier passes."""
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    matches = list(windows.value.occurrences(words))
    previous_spans = (
        [[span["start"], span["end"]] for span in earlier["hit_spans"]]
        if earlier
        else []
    )
    if not matches and not previous_spans:
        return ((len(words), 0, [], []),)

    word_starts, word_ends = _word_spans(normalized).T
    is_hit = np.zeros(len(words), bool)
    item_ids = set(earlier["item_ids"] if earlier else ())
    for start, end in previous_spans:
        is_hit[
            np.searchsorted(word_starts, start) : np.searchsorted(word_ends, end) + 1
        ] = True
    for starts, length, matched_ids in matches:
        is_hit[np.add.outer(starts, np.arange(length))] = True
        item_ids |= matched_ids
    hit_positions = np.flatnonzero(is_hit)
    run_starts, run_ends = arrays.merge_spans(hit_positions, hit_positions + 1).T
    spans = arrays.spans_to_rows(
        np.column_stack([word_starts[run_starts], word_ends[run_ends - 1]])
    )
    return ((len(words), len(hit_positions), sorted(item_ids - {None}), spans),)
