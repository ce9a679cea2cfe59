"""Tests for detecting and removing benchmark contamination."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_rows_equal,
    generate_edge_case_texts,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, get_physical_plan
from tuneloom.llm import arrays, queries
from tuneloom.llm.decontamination import (
    ContaminationRule,
    BenchmarkWindowIndex,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("broadcast_bytes", [2**24, 300])
def test_edge_cases_match_brute_force_in_single_and_multiple_passes(
    spark, table, broadcast_bytes
):
    passage = generate_text("passage", 70).split()
    items = [
        (10, " ".join(passage[:20])),
        (9, ", ".join(passage[5:30]).title()),
        (3, "la la la"),
    ]
    items += [
        (3, "la la la"),
        (None, generate_text("other", 15)),
        (4, None),
        (5, "?!"),
        (6, "ONE"),
    ]
    rows = generate_edge_case_texts()
    rule = ContaminationRule(broadcast_bytes=broadcast_bytes)
    result = find_contamination(
        create_text_df(spark, rows), table(BENCHMARK_SCHEMA, *items), rule
    )
    expected = [
        (doc_id, *brute_force.compute_contamination(text, items, 13))
        for doc_id, text in rows
    ]
    assert_rows_equal(result.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_drops_documents_at_five_percent_threshold(spark, table):
    rows = [
        (1, "Red fox " + "x " * 38),
        (2, "red-FOX " + "x " * 39),
        (3, "red foxes"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(create_text_df(spark, rows), "contaminated")
    result = drop_contaminated(docs_df, table(BENCHMARK_SCHEMA, (1, "red fox")))
    assert result.dtypes == docs_df.dtypes
    assert_conflicting_columns_preserved(result)
    assert_rows_equal(result.select("doc_id", "text"), rows[1:])


def test_removes_benchmark_spans_from_original_text(spark, table):
    rows = [(1, "Née: RED, fox! Then a red fox."), (2, "No match."), (3, None), (4, "")]
    result = remove_benchmark_spans(
        create_text_df(spark, rows), table(BENCHMARK_SCHEMA, (1, "red fox"))
    )
    assert_rows_equal(result, [(1, "Née: ! Then a ."), *rows[1:]])


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        arrays, "hash_each", lambda words: np.zeros(len(words), np.uint64)
    )
    index = BenchmarkWindowIndex([("1", b"red fox"), ("2", b"red foxes")], 13)
    assert list(index.occurrences(b"a red fox and a red hen".split())) == [
        ([1], 2, {"1"})
    ]


def test_handles_empty_inputs_and_does_not_shuffle_documents(spark, table):
    docs_df = table("doc_id long, text string", (1, "two words"))
    result = find_contamination(docs_df, table(BENCHMARK_SCHEMA))
    assert_rows_equal(result, [(1, "two words", 2, 0, [], [], False)])
    assert "Exchange" not in get_physical_plan(result)
    assert (
        find_contamination(
            create_text_df(spark, []), table(BENCHMARK_SCHEMA, (1, "a"))
        ).collect()
        == []
    )


def test_contamination_report_matches_reference_sql(spark, small_data):
    result = queries.benchmark_contamination(spark, small_data)
    assert_matches_sql(result, queries.BENCHMARK_CONTAMINATION_SQL, small_data)
    assert not result.filter("contaminated").isEmpty()
