"""Tests for tokenization, packing plans and sequence packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_rows_equal,
    generate_edge_case_texts,
    read_table_rows,
    create_text_df,
    with_conflicting_columns,
)
from tuneloom.llm import queries, tokens
from tuneloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tuneloom.llm.patterns import (
    best_fit_decreasing,
    fit_patterns,
    plan_packing,
    sequence_count,
)
from tuneloom.llm.tokens import TokenizerConfig

EDGE_CASE_TEXTS = [
    "it's 12.5%",
    "<|endoftext|>",
    "İΣ",
    "e",
    "́",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "\n",
    "\x0b",
]


def expected_pieces(rows, tokenizer_config, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_config.path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), np.array(
                piece_tokens, "<u4"
            ).tobytes()


def assert_contiguous(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    placements_df = packed_df.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(placements_df.collect()):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def encoders(spark):
    path = TokenizerConfig.word_bpe().path
    return TokenizerConfig(path, by_word=True).encoder(spark), TokenizerConfig(
        path
    ).encoder(spark)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(max_size=6)).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    word_encoder, text_encoder = encoders
    encoded = [text.encode() for text in texts]
    assert word_encoder(encoded) == text_encoder(encoded)


def test_full_word_cache_does_not_affect_encoding(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_BYTES", 1000)
    word_encoder, text_encoder = encoders
    texts = [(text or "").encode() for _, text in generate_edge_case_texts()]
    assert word_encoder(texts) == word_encoder(texts) == text_encoder(texts)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=40)
)
def test_packing_plan_assigns_each_item_exactly_once(counts):
    assigned_counts = Counter()
    for pattern, repeats in plan_packing(np.array([0, *counts])):
        assert repeats > 0
        assert sum(length * copies for length, copies in pattern) <= len(counts)
        assigned_counts.update({length: copies * repeats for length, copies in pattern})
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


def test_pattern_fitting_outperforms_best_fit_decreasing():
    histogram = np.zeros(101, int)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    patterns, repeats = fit_patterns(histogram, 4)
    assert patterns.tolist() == [[27, 27, 23, 23], [51, 26, 23, 0]]
    assert repeats == pytest.approx([300, 600], abs=0.1)
    assert sequence_count(plan_packing(histogram)) == 900
    assert sequence_count(best_fit_decreasing(histogram)) == 1100


def test_packs_corpus_scale_histogram_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(5, 1, 300_000).astype(int) % 1024 + 1
    histogram = np.bincount(lengths, minlength=1025) * 100_000
    assert (
        sequence_count(plan_packing(histogram))
        <= 1.001 * lengths.sum() * 100_000 / 1024
    )


def test_splits_packs_and_assembles_edge_case_rows(spark):
    rows = generate_edge_case_texts()
    tokenizer_config = TokenizerConfig.word_bpe()
    docs_df = with_conflicting_columns(
        create_text_df(spark, rows), "ids", "piece", "id"
    )
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, tokenizer_config, 512), 512
    ).cache()
    expected = list(expected_pieces(rows, tokenizer_config, 512))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert_contiguous(packed_df, 512)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(4 * sum(row.lengths) == len(row.ids) for row in sequences.values())
    for piece in packed_df.collect():
        assert sequences[piece.sequence_id].ids.startswith(piece.ids, 4 * piece.offset)
    packed_df.unpersist()


def test_handles_skewed_and_invalid_lengths(table):
    lengths = [3] * 900 + [7] * 100 + [10, None, 0, 11]
    pieces_df = with_conflicting_columns(
        table("length long", *zip(lengths)).repartition(5), "offset"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert_conflicting_columns_preserved(packed_df)
    assert (
        assert_contiguous(packed_df.filter("sequence_id IS NOT NULL"), 10)
        == 1 + 100 + 267
    )
    assert_rows_equal(
        packed_df.filter("sequence_id IS NULL").select("length"), [(None,), (0,), (11,)]
    )


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenize_and_split(
        create_text_df(spark, []), TokenizerConfig.word_bpe()
    )
    assert pack_pieces(pieces_df).collect() == []


def test_packing_report_is_complete_and_near_optimal(spark, medium_data):
    rows = read_table_rows(medium_data, "documents", "doc_id", "text")
    pieces = list(expected_pieces(rows, TokenizerConfig.word_bpe(), 4096))
    result = queries.packed_documents(spark, medium_data)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert_rows_equal(result.drop("sequence_id", "offset"), expected)
    assert (
        assert_contiguous(result, 4096) <= sum(piece[3] for piece in pieces) // 4096 + 2
    )
