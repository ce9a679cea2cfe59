"""Remove word sequences that occur in an earlier document, by iteratively doubling the window.

A window can only be a duplicate if all shorter windows inside it are too, so only the first level
scans the whole corpus, using short windows. Each later level doubles the length of the remaining
candidate windows and reads only the words they cover.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tuneloom.llm import arrays
from tuneloom.llm.frames import (
    ROW_KEY,
    add_columns_by_row,
    join_by_row_key,
    disable_broadcast,
    row_key,
    get_temp_column_name,
    materialize,
    stored_step,
    total,
    utf8,
)
from tuneloom.llm.repeats import RepeatSearch

# A short word plus a trailing space. Only used to size the first shuffle.
_BYTES_PER_WORD = 5


def remove_repeated_windows(
    documents: DataFrame,
    window_size: int = 50,
    shortest: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of ``window_size`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, and windows are matched
    against the original input. Level lengths come from repeatedly halving ``window_size`` down to
    ``shortest``: 13, 25 and 50 words by default. The last level compares 128-bit hashes.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (word positions) and ``kept_text`` (the
    remaining words joined by single spaces), overwriting input columns with those names. Null or
    empty text has no words, and long texts are not truncated. Rows with the same id, including
    duplicate rows, are never deduplicated against each other. Null ids are ordered last. Empty
    input produces empty output.
    """
    if window_size < 1 or shortest < 1:
        raise ValueError("Window lengths must be positive.")
    lengths = [window_size]
    while lengths[0] > 1 and (lengths[0] + 1) // 2 >= shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)

    def find_duplicate_spans() -> DataFrame:
        *_, last_level = _iter_levels(
            _CandidateLevel.first(documents, lengths[0], id_column, text_column),
            lengths[1:],
        )
        return last_level.copied_words()

    spans_column = get_temp_column_name(documents, "found")
    duplicates = stored_step(
        documents.sparkSession, find_duplicate_spans
    ).withColumnRenamed("found", spans_column)
    joined = join_by_row_key(documents, duplicates, id_column, text_column)
    schema = f"n_words long, n_removed long, removed_spans {arrays.SPANS_TYPE}, kept_text string"
    return add_columns_by_row(
        joined, _cut, schema, utf8(text_column), spans_column
    ).drop(spans_column)


def measure_repeats(
    documents: DataFrame,
    shortest: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Measure duplicate lengths by doubling the window until no candidates remain.

    Useful for choosing a window size. Adds ``copied_length``: the largest of ``shortest``,
    ``2 * shortest``, ``4 * shortest``, etc. at which the document shares a window with a document
    that has a smaller id, or 0 if there is none. Edge cases are handled as in
    :func:`remove_repeated_windows`.
    """

    def find_max_lengths() -> DataFrame:
        first_level = _CandidateLevel.first(documents, shortest, id_column, text_column)
        level_matches = [
            level.copied_words().select(*ROW_KEY, lit(level.length).alias("length"))
            for level in _iter_levels(
                first_level, (shortest << doublings for doublings in count(1))
            )
        ]
        return (
            reduce(DataFrame.union, level_matches)
            .groupBy(*ROW_KEY)
            .agg(F.max("length").alias(length_column))
        )

    length_column = get_temp_column_name(documents, "found")
    max_lengths = stored_step(documents.sparkSession, find_max_lengths)
    joined = join_by_row_key(documents, max_lengths, id_column, text_column)
    return joined.withColumn("copied_length", coalesce(length_column, lit(0))).drop(
        length_column
    )


@dataclass(frozen=True)
class _CandidateLevel:
    """Candidate windows of one length, stored as rows of ``ROW_KEY``, ``starts`` and ``content``.

    At the first level, ``starts`` is null (every window is a candidate) and ``content`` is the
    text. At later levels, ``starts`` holds spans of candidate start positions and ``content`` holds
    the hashes of the words those candidates cover.
    """

    rows: DataFrame
    length: int

    @classmethod
    def first(
        cls, documents: DataFrame, length: int, id_column: str, text_column: str
    ) -> _CandidateLevel:
        null_starts = lit(None).cast("binary").alias("starts")
        content = utf8(text_column).alias("content")
        return cls(
            documents.select(*row_key(id_column, text_column), null_starts, content),
            length,
        )

    def extend(self, longer: int) -> _CandidateLevel:
        """Return the next level: ``longer``-word windows whose subwindows all repeat at this level."""
        summarize = partial(_extendable_spans, slack=longer - self.length)
        matches = materialize(self._search(summarize, decisive=False))
        candidates = self.rows.join(disable_broadcast(matches), ROW_KEY)
        prune = partial(_prune_content, length=self.length, longer=longer)
        rows = add_columns_by_row(
            candidates, prune, "content binary", "starts", "content", "found"
        )
        return _CandidateLevel(
            materialize(rows.selectExpr(*ROW_KEY, "found AS starts", "content")), longer
        )

    def copied_words(self) -> DataFrame:
        """Return the word spans covered by windows that also occur in a document with a smaller id."""
        return self._search(partial(_covered_spans, length=self.length), decisive=True)

    def _search(self, summarize: partial, decisive: bool) -> DataFrame:
        hash_windows = partial(_hash_candidates, length=self.length, decisive=decisive)
        search = RepeatSearch(hash_windows, summarize, decisive)
        return search.run(
            self.rows, total(self.rows, F.length("content")) / _BYTES_PER_WORD
        )


def _iter_levels(
    level: _CandidateLevel, lengths: Iterable[int]
) -> Iterator[_CandidateLevel]:
    """Yield ``level`` and its extensions to each length, stopping when no candidates remain."""
    yield level
    for length in lengths:
        level = level.extend(length)
        yield level
        if level.rows.isEmpty():
            return


def _covered_positions(starts: bytes, length: int) -> np.ndarray:
    """Return the word positions covered by windows that start in the given spans."""
    span_starts, span_ends = arrays.deserialize_spans(starts).T
    return arrays.expand_spans(
        *arrays.merge_spans(span_starts, span_ends + length - 1).T
    )


def _words(
    starts: bytes | None, content: bytes, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of a row's remaining words."""
    if starts is None:
        hashes = arrays.hash_each(content.split())
        return np.arange(len(hashes)), hashes
    return _covered_positions(starts, length), np.frombuffer(content, np.uint64)


def _candidate_positions(starts: bytes) -> np.ndarray:
    return arrays.expand_spans(*arrays.deserialize_spans(starts).T)


def _hash_candidates(
    starts: bytes | None, content: bytes, length: int, decisive: bool
) -> tuple:
    positions, word_hashes = _words(starts, content, length)
    indices = (
        slice(None)
        if starts is None
        else np.searchsorted(positions, _candidate_positions(starts))
    )
    hash_arrays = (
        [word_hashes, arrays.mix64(~word_hashes)] if decisive else [word_hashes]
    )
    return starts, *(
        arrays.compute_window_hashes(hashes, length)[indices] for hashes in hash_arrays
    )


def _covered_spans(starts: bytes | None, repeated: np.ndarray, length: int) -> bytes:
    """Return the serialized spans covered by the candidates at the ``repeated`` indices."""
    window_starts = (
        repeated if starts is None else _candidate_positions(starts)[repeated]
    )
    return arrays.merge_spans(window_starts, window_starts + length).tobytes()


def _extendable_spans(starts: bytes | None, repeated: np.ndarray, slack: int) -> bytes:
    """Return the spans of repeated candidates directly followed by at least ``slack`` more."""
    runs = arrays.deserialize_spans(_covered_spans(starts, repeated, 1)) - np.array(
        [0, slack], np.int32
    )
    return runs[runs[:, 0] < runs[:, 1]].tobytes()


def _prune_content(
    starts: bytes | None, content: bytes, found: bytes, length: int, longer: int
) -> tuple:
    positions, word_hashes = _words(starts, content, length)
    return (
        word_hashes[
            np.searchsorted(positions, _covered_positions(found, longer))
        ].tobytes(),
    )


def _cut(text: bytes, found: bytes | None) -> tuple:
    words = text.split()
    spans = arrays.deserialize_spans(found)
    kept_words = list(chain.from_iterable(arrays.between(words, spans)))
    return (
        len(words),
        len(words) - len(kept_words),
        arrays.spans_to_rows(spans),
        b" ".join(kept_words),
    )
