"""Tests for paragraph sketches, sketch diffs and retries."""

from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_rows_equal,
    generate_text,
    with_conflicting_columns,
)
from tuneloom.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
    paragraph_digests,
)

TEXT_PAIR_SCHEMA = "text string, new string"


def lines(start, end):
    return "\n".join(f"paragraph {number}" for number in range(start, end))


def get_digest_set(text):
    return set(paragraph_digests((text or "").encode()).view("int64").tolist())


def count_paragraphs(text):
    return Counter(line.strip() for line in (text or "").split("\n") if line.strip())


def test_sketch_decoding_recovers_exact_paragraph_diff(table):
    rows = [(lines(0, size), lines(size // 3, size + 2)) for size in range(60)]
    rows += [(None, None), (None, ""), ("", "a"), ("a\na\na\nb", "b\n a \n\n")] + [
        ("é", "é")
    ] * 2
    rows += [(lines(0, 20_000), lines(1, 20_001)), (lines(0, 3000), lines(3000, 6000))]
    result = compare_versions(
        with_conflicting_columns(table(TEXT_PAIR_SCHEMA, *rows), "fingerprint"),
        "text",
        ["new"],
    )
    assert_conflicting_columns_preserved(result)
    result_rows = result.collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        change = row.new_change
        old = count_paragraphs(row.text)
        new = count_paragraphs(row.new)
        assert change.removed == sorted(
            get_digest_set(row.text) - get_digest_set(row.new)
        )
        assert change.added == sorted(
            get_digest_set(row.new) - get_digest_set(row.text)
        )
        assert change.likeness == (
            (old & new).total() / (old | new).total() if old or new else 1
        )
        assert (row.fingerprint == change.fingerprint) == (old == new)
    cells_by_text = {row.text: row.new_change.cells for row in result_rows}
    assert cells_by_text[lines(0, 20_000)] == DEFAULT_CELLS
    assert 6000 < cells_by_text[lines(0, 3000)] <= 4 * 6000
    assert len({len(row.fingerprint) for row in result_rows}) == 1


def test_edit_to_single_line_text_changes_few_digests():
    sentences = [f"{generate_text(number, 5 + number % 30)}." for number in range(200)]
    old = " ".join(sentences)
    new = " ".join(sentences[:90] + ["An insertion!"] + sentences[90:])
    assert len(get_digest_set(old)) > 100
    assert 0 < len(get_digest_set(old) ^ get_digest_set(new)) < 8
    assert len(get_digest_set("word " * 1000)) == 10


def test_compares_stored_fingerprints_without_source_text(table):
    pairs_df = table(
        TEXT_PAIR_SCHEMA, (lines(0, 99), lines(1, 100)), (lines(0, 99), lines(50, 100))
    )

    def compute_similarity(old_cells, new_cells):
        old_df = fingerprint_documents(pairs_df, cells=old_cells).withColumnRenamed(
            "fingerprint", "old"
        )
        fingerprints_df = fingerprint_documents(old_df, "new", new_cells).select(
            "old", "fingerprint"
        )
        return compare_fingerprints(fingerprints_df, "old", "fingerprint").select(
            "change.likeness"
        )

    assert_rows_equal(compute_similarity(24, 24), [(0.98,), (None,)])
    assert_rows_equal(compute_similarity(160, 160), [(0.98,), (0.49,)])
    assert_rows_equal(compute_similarity(24, 160), [(None,), (None,)])
    assert (
        compare_fingerprints(table(TEXT_PAIR_SCHEMA, (None, None)), "text", "new")
        .first()
        .change
        is None
    )


def test_handles_empty_input_and_rejects_invalid_cell_count(table):
    assert compare_versions(table(TEXT_PAIR_SCHEMA), "text", ["new"]).collect() == []
    with pytest.raises(ValueError, match="multiple"):
        fingerprint_documents(table(TEXT_PAIR_SCHEMA), cells=10)
