"""Tests for language identification with hyperdimensional profiles."""

import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_rows_equal,
    generate_text,
    read_table_rows,
    create_text_df,
    with_conflicting_columns,
)
from tuneloom.llm import queries
from tuneloom.llm.language_id import (
    LanguageProfiles,
    VectorSpace,
    identify_language,
    filter_by_language,
)

LABELLED_SCHEMA = "lang string, text string"
ALPHABETS = {"aa": "abcde", "bb": "cdefg", "cy": "абвгд"}
TRAINING_ROWS = [
    (lang, generate_text(n, 60, alphabet))
    for lang, alphabet in ALPHABETS.items()
    for n in range(9)
]


@pytest.fixture(scope="module")
def profiles(table):
    invalid_rows = [
        (None, "zzz zzz"),
        ("none", None),
        ("digits", "123 456"),
        ("aa", ""),
    ]
    return LanguageProfiles.learn(
        with_conflicting_columns(table(LABELLED_SCHEMA, *TRAINING_ROWS, *invalid_rows))
    )


def test_binding_is_sensitive_to_letter_order():
    trigrams = np.array(
        [(a << 42) + (b << 21) + c for a, b, c in (b"abc", b"cba", b"abd")]
    )
    vectors = 1 - 2.0 * np.unpackbits(VectorSpace().bind(trigrams), axis=1)
    assert np.abs(vectors @ vectors.T / 2048 - np.eye(3)).max() < 0.1
    assert VectorSpace().bundle(trigrams, np.array([1, 4, 9])) == pytest.approx(
        [8, 16, 24] @ vectors
    )


def test_identify_language_handles_edge_cases(spark, profiles):
    assert profiles.languages == ("aa", "bb", "cy")
    known_cases = [
        (lang, generate_text("new", 30, alphabet).upper())
        for lang, alphabet in ALPHABETS.items()
    ]
    known_cases += [
        known_cases[0],
        ("bb", generate_text(1, 200, "abcde") + generate_text(2, 100_000, "cdefg")),
    ]
    cases = known_cases + [
        ("und", text) for text in (None, "", " \n", "12 + 3 = 15 🙂", "́")
    ]
    docs_df = create_text_df(spark, [(None, text) for _, text in cases])
    result = identify_language(with_conflicting_columns(docs_df, "score"), profiles)
    assert_conflicting_columns_preserved(result)
    assert_rows_equal(result.select("lang_pred", "text"), cases)
    for language, score in result.select("lang_pred", "score").collect():
        assert score == 0 if language == "und" else 0.5 < score <= 1


def test_filters_documents_by_language_and_score(spark, profiles):
    rows = [
        (1, generate_text(50, 20, "abcde")),
        (2, generate_text(51, 20, "абвгд")),
        (3, "xyz zyx yyz"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(create_text_df(spark, rows), "lang_pred")
    assert_rows_equal(
        filter_by_language(docs_df, profiles).select("doc_id"), [(1,), (2,), (3,)]
    )
    filtered_df = filter_by_language(docs_df, profiles, ["aa", "bb"], min_score=0.2)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "lang_pred"), [(1, "lang_pred")])


def test_profiles_are_independent_of_partitioning(table, profiles):
    retrained = LanguageProfiles.learn(
        table(LABELLED_SCHEMA, *reversed(TRAINING_ROWS)).repartition(5)
    )
    assert np.array_equal(retrained.prototypes, profiles.prototypes)


def test_ties_are_broken_alphabetically(table):
    tied_df = table(LABELLED_SCHEMA, ("zz", "same text"), ("mm", "same text"))
    assert LanguageProfiles.learn(tied_df).predict(b"same text") == (
        "mm",
        pytest.approx(1),
    )
    with pytest.raises(ValueError, match="max_languages"):
        LanguageProfiles.learn(tied_df, max_languages=1)


def test_handles_empty_inputs(spark, table, profiles):
    assert LanguageProfiles.learn(table(LABELLED_SCHEMA)).predict(b"text") == ("und", 0)
    assert identify_language(create_text_df(spark, []), profiles).collect() == []


def test_held_out_accuracy_exceeds_95_percent(spark, medium_data):
    labels = dict(read_table_rows(medium_data, "documents", "doc_id", "lang"))
    result = queries.document_languages(spark, medium_data).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.95
    )
