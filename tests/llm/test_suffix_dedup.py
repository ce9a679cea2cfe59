"""Tests for blockwise suffix sorting and removal of repeated byte strings."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_rows_equal,
    generate_edge_case_texts,
    generate_text,
    read_table_rows,
    create_text_df,
    with_conflicting_columns,
)
from tuneloom.llm import queries, suffix_dedup
from tuneloom.llm.suffix_dedup import (
    SuffixSearch,
    remove_repeated_bytes,
    remove_repeated_passages,
)
from tuneloom.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abc\0"]), st.integers(1, 90)
    ),
    max_size=6,
).map(lambda parts: b"".join(pattern * count for pattern, count in parts))


def assert_matches_brute_force(spark, rows, search):
    expected = brute_force.find_repeated_bytes(
        [text for _, text in rows], search.length
    )
    result = remove_repeated_bytes(create_text_df(spark, rows), search)
    assert_rows_equal(
        result, [row + dedup_result for row, dedup_result in zip(rows, expected)]
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(REPETITIVE_BYTES_STRATEGY | st.binary(max_size=200), st.integers(1, 300))
def test_concatenated_buckets_equal_suffix_array(text, bucket_size):
    buckets = list(SuffixSorter(text).buckets(np.arange(len(text)), bucket_size))
    assert max(map(len, buckets)) <= bucket_size
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_edge_cases_match_brute_force(spark):
    assert_matches_brute_force(spark, generate_edge_case_texts(), SuffixSearch())


def test_repeats_require_min_length_and_respect_document_boundaries(spark):
    text = generate_text("ascii", 200, "abcdefghij")
    rows = [
        (1, text[:600]),
        (2, f"X{text[:199]}Y"),
        (3, f"Z{text[300:500]}W"),
        (4, text[500:600]),
    ]
    rows += [
        (5, text[600:700]),
        (6, text[500:700]),
        (7, "abcde" * 41),
        (8, "vwxyz" * 40 + "vwxy"),
    ]
    result = remove_repeated_bytes(create_text_df(spark, rows, 1)).filter(
        "size(removed_spans) > 0"
    )
    spans = result.selectExpr("doc_id", "inline(removed_spans)")
    assert_rows_equal(spans, [(1, 300, 500), (3, 1, 201), (7, 0, 205)])


def test_skewed_anchors_are_split_without_missing_repeats(spark, monkeypatch):
    rng = random.Random(1)
    noise = [["".join(rng.choices("abc", k=25)) for _ in range(2)] for _ in range(150)]
    shared_line = "a long line that every one of them shares"
    rows = [
        (n, prefix + shared_line + suffix) for n, (prefix, suffix) in enumerate(noise)
    ]
    reach_values = []
    original_repeated_starts = suffix_dedup._repeated_starts

    def spy_repeated_starts(texts, search):
        reach_values.append(search.reach)
        return original_repeated_starts(texts, search)

    monkeypatch.setattr(suffix_dedup, "_repeated_starts", spy_repeated_starts)
    search = SuffixSearch(length=36, reach=24, crowd=2, shard_bytes=900, bucket_size=40)
    assert_matches_brute_force(spark, rows + rows[:3], search)
    assert reach_values == [24, 2, 1]


def test_salting_frequent_passage_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "COPIES_PER_SALT", 4)
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {generate_text('shared', 120)} {generate_text(-n - 1, 20)}",
        )
        for n in range(40)
    ]
    assert_matches_brute_force(
        spark, [*rows, (None, generate_text("alone", 90))], SuffixSearch()
    )


def test_passage_removal_preserves_character_boundaries_and_other_columns(spark):
    shared = generate_text("shared", 60, "abcdef")
    rows = [
        (1, f"one {shared}é end"),
        (2, f"two:{shared}è fin"),
        (3, f"{shared}\n"),
        (4, None),
    ]
    documents = with_conflicting_columns(
        create_text_df(spark, [*rows, (5, "")]).selectExpr("*", "-1L AS size")
    )
    result = remove_repeated_passages(documents, length_column="size")
    assert result.columns == documents.columns
    assert_conflicting_columns_preserved(result)
    expected = [(1, "one  end", 8), (2, "two: fin", 8), (4, None, -1), (5, "", -1)]
    assert_rows_equal(result.select("doc_id", "text", "size"), expected)


def test_empty_input_with_conflicting_output_column(spark):
    result = remove_repeated_bytes(
        with_conflicting_columns(create_text_df(spark, []), "kept_bytes")
    )
    assert result.collect() == []
    assert [dtype for name, dtype in result.dtypes if name == "kept_bytes"] == [
        "binary"
    ]


def test_rejects_invalid_search_limits():
    with pytest.raises(ValueError, match="reach"):
        SuffixSearch(length=50)


def test_repeated_bytes_query_matches_brute_force(spark, small_data):
    rows = read_table_rows(small_data, "documents", "doc_id", "text")
    dedup_results = brute_force.find_repeated_bytes([text for _, text in rows], 200)
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(rows, dedup_results)
        for size in [len(text.encode())]
    ]
    assert_rows_equal(queries.repeated_bytes(spark, small_data), expected)
