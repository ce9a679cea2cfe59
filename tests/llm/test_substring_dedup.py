"""Tests for removing word windows that already appear in earlier documents."""

import hashlib
import random

import pytest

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
from tuneloom.llm import queries
from tuneloom.llm.substring_dedup import measure_repeats, remove_repeated_windows


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_windows(create_text_df(spark, rows), window, **options)
    expected = brute_force.find_repeated_windows(rows, window)
    assert_rows_equal(
        result, [row + dedup_result for row, dedup_result in zip(rows, expected)]
    )


def test_edge_cases_match_brute_force(spark):
    assert_matches_brute_force(spark, generate_edge_case_texts(), 50)


@pytest.mark.parametrize("window", [1, 11])
def test_random_repeats_of_varying_length_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)]
    rows = [(rng.randrange(25), text) for text in texts]
    assert_matches_brute_force(spark, rows, window, shortest=2)


def test_removes_only_full_windows_from_later_documents(spark):
    words = generate_text("source", 50).split()
    rows = [
        (2, " ".join(words)),
        (1, " ".join(words[1:])),
        (3, "A\n" + "\t".join(words) + " Z"),
    ]
    rows.append((4, " ".join(words).upper()))
    result = remove_repeated_windows(
        with_conflicting_columns(create_text_df(spark, rows), "n_removed")
    )
    assert_conflicting_columns_preserved(result)
    assert_rows_equal(
        result.select("doc_id", "n_removed"), [(1, 0), (2, 0), (3, 50), (4, 0)]
    )
    assert result.filter("doc_id = 3").first().kept_text == "A Z"


def test_window_length_doubles_until_no_candidates_remain(spark):
    words = generate_text("source", 200).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:70])),
        (3, " ".join(words[100:131])),
    ]
    result = measure_repeats(create_text_df(spark, [*rows, (4, None)]), shortest=16)
    assert_rows_equal(
        result.select("doc_id", "copied_length"), [(1, 0), (2, 64), (3, 16), (4, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(create_text_df(spark, [])).collect() == []


def test_repeated_windows_query_matches_brute_force(spark, small_data):
    rows = read_table_rows(small_data, "documents", "doc_id", "text")
    expected = [
        (doc_id, n_words, n_removed, hashlib.sha256(kept_text.encode()).hexdigest())
        for (doc_id, _), (n_words, n_removed, _, kept_text) in zip(
            rows, brute_force.find_repeated_windows(rows, 50)
        )
    ]
    assert_rows_equal(queries.repeated_windows(spark, small_data), expected)
