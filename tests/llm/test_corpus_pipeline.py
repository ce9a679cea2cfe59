"""Tests for the pipeline that turns raw documents into packed sequences."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_rows_equal,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_contiguous, expected_pieces
from tuneloom.llm.frames import materialize
from tuneloom.llm.language_id import LanguageProfiles
from tuneloom.llm.tokens import TokenizerConfig

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = "abcdefghijklmnop"
PASSAGE = generate_text("passage", 60, LETTERS)
QUESTION = generate_text("item", 20, LETTERS)
LONG = generate_text(0, 9000)
INPUT_ROWS = [
    (1, generate_text(1, 80)),
    (2, None),
    (3, "12 34 !!"),
    (4, LONG),
    (4, LONG),
    (5, f"{LONG} more"),
    (6, f"{generate_text(2, 99)}:{PASSAGE}"),
    (7, f"{PASSAGE};{generate_text(3, 99)}"),
    (8, PASSAGE),
    (9, f"{generate_text(4, 50)} {QUESTION}"),
    (None, generate_text(5, 30)),
    (10, ""),
    (0, generate_text(6, 40, "абвгдежз")),
]
EXPECTED_ROWS = [
    INPUT_ROWS[0],
    INPUT_ROWS[3],
    (6, f"{generate_text(2, 99)}:"),
    (7, f";{generate_text(3, 99)}"),
    INPUT_ROWS[10],
]


@pytest.fixture(scope="module")
def data_dir(table, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, len(text or ""))
        for doc_id, text in INPUT_ROWS
    ]
    with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table("item_id long, text string", (1, QUESTION)).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_filter_stage_drops_expected_rows_and_preserves_schema(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [
        [1, 4, 4, 5, 6, 7, 8, 9, None],
        [1, 4, 6, 7, 8, 9, None],
        [1, 4, 6, 7, 9, None],
        [1, 4, 6, 7, None],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        result = materialize(stage(spark, docs_df, data_dir))
        assert result.dtypes == docs_df.dtypes
        assert_rows_equal(result.select("doc_id"), zip(expected_ids))
        docs_df = result
    assert_conflicting_columns_preserved(docs_df)
    assert_rows_equal(
        docs_df.select("doc_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in EXPECTED_ROWS],
    )


def test_language_filter_keeps_short_texts_in_known_language(spark, table, data_dir):
    # Both the language and the noise texts are synthetic.
    training_text = generate_text("lesson", 1000)
    words = training_text.split()
    valid_texts = [
        " ".join(words[start : start + size])
        for size in (1, 2, 3, 5, 20, 50)
        for start in range(100)
    ]
    long_noise = "".join(letter * 3 for letter in "abcdefghijklmnopqrstuvwxyzéñ")
    noise_texts = ["да", "aд", "12", "", None, long_noise]
    docs_df = table(
        "text string, lang string",
        (training_text, "xx"),
        *((t, None) for t in valid_texts + noise_texts),
    )
    profiles = LanguageProfiles.learn(docs_df)
    assert (
        min(profiles.predict(text.encode())[1] for text in valid_texts)
        < profiles.space.chance_level
    )
    filtered_df = corpus_pipeline.filter_languages(spark, docs_df, data_dir)
    assert_rows_equal(filtered_df.select("text"), zip([training_text, *valid_texts]))


def test_pipeline_packs_filtered_documents_end_to_end(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    expected = expected_pieces(EXPECTED_ROWS, TokenizerConfig.word_bpe(), 4096)
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )
    assert_contiguous(packed_df, 4096)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, table, data_dir, stage):
    assert stage(spark, table(DOCUMENT_SCHEMA), data_dir).collect() == []
