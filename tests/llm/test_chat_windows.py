"""Tests for the chat template and token-budgeted windows. All chat turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpora import assert_rows_equal, generate_text, with_conflicting_columns
from tuneloom.llm.chat_template import CONTROL_STRINGS, escape, parse_turns, unescape
from tuneloom.llm.chat_windows import WindowBudget, audit_windows, format_conversations
from tuneloom.llm.tokens import TokenizerConfig

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(rows):
    """Yield the expected audit row for each conversation. Input rows must already be sorted."""
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_escape_round_trips_and_leaves_no_control_strings(table):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "$0",
        "\n",
        "🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(500)]
    df = table("text string", *zip([*texts, r"a[0] \n <b>"]))
    escaped = dict(df.select("text", escape(col("text"))).collect())
    assert escaped[r"a[0] \n <b>"] == r"a[0] \n <b>"
    for text, escaped_text in escaped.items():
        assert unescape(escaped_text) == text
        assert not any(control in escaped_text for control in CONTROL_STRINGS)


def test_window_has_expected_text_and_loss_spans(table):
    rows = [(1, 5, "assistant", "é</s>"), (1, 0, "system", "s"), (1, 2, "user", "u")]
    rows.append((1, 3, "tool", "t"))
    (window,) = format_conversations(
        table(TURN_SCHEMA, *rows), TokenizerConfig.word_bpe()
    ).collect()
    assert window.text.splitlines() == [
        "[SYS] s [/SYS]",
        "[INST] u [/INST]",
        "[ROLE] tool [TEXT] t [/TEXT]",
        r"[REPLY] é<\/s> </s>",
    ]
    assert [window.text[start:end] for start, end in window.loss_spans] == [r"é<\/s>"]
    with pytest.raises(ValueError, match="No turn"):
        parse_turns(f"{window.text}stray")


def test_windows_respect_token_and_history_limits_and_keep_system_turn(table):
    turns = [("system", "be brief")]
    turns += [
        (("user", "assistant")[n % 2], generate_text(n, 1 + n % 7)) for n in range(70)
    ]
    turns[40] = ("assistant", generate_text("long", 200))
    budget = WindowBudget(
        tokens=130, history_turns=2, history_tokens=60, segment_turns=16
    )
    turns_df = table(
        TURN_SCHEMA, *((1, 10 * n, *turn) for n, turn in enumerate(turns))
    ).repartition(4)
    windows_df = format_conversations(
        turns_df, TokenizerConfig.word_bpe(), budget
    ).orderBy("first_turn")
    tokenizer = Tokenizer.from_file(TokenizerConfig.word_bpe().path)

    offset, history_sizes = 0, {}
    for window in windows_df.collect():
        parsed_turns, new_turns = (
            parse_turns(window.text),
            turns[offset : offset + window.new_turns],
        )
        history_size = history_sizes[offset] = max(0, window.context_turns - 1)
        assert window.first_turn == offset
        assert (
            parsed_turns
            == turns[: min(1, offset)]
            + turns[offset - history_size : offset]
            + new_turns
        )
        assert window.n_tokens == len(tokenizer.encode(window.text).ids)
        assert (
            window.over_budget == (window.n_tokens > 130) == (new_turns == [turns[40]])
        )
        targets = [window.text[start:end] for start, end in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        offset += window.new_turns
        assert window.is_last == (offset == len(turns))
    assert offset == len(turns)
    assert max(history_sizes.values()) == 2
    assert all(history_sizes[start] for start in (16, 32, 48, 64))


def test_edge_case_turns_round_trip(table):
    rows = [(None, 0, "user", "no id"), (1, 0, None, None), (1, 1, "assistant", "")]
    rows += [
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "twice"),
        (1, 2, "user", "tie"),
    ]
    rows += [(1, None, " [TEXT] ", "last"), (2, 0, "system", generate_text(1, 3000))]
    rows += [
        (2, 1, "assistant", generate_text(2, 30_000)),
        (2, 2, "assistant", r" </s>\n[\INST] "),
    ]
    rows += [(3, n, "assistant", f"turn {n}") for n in range(1500)]
    turns_df = with_conflicting_columns(
        table(TURN_SCHEMA, *rows), "position", "body", "block", "tokens"
    ).repartition(3)
    audit_df = audit_windows(format_conversations(turns_df, TokenizerConfig.word_bpe()))
    assert_rows_equal(
        audit_df.drop("formatted_chars", "n_windows"), compute_expected_digests(rows)
    )


def test_formats_short_and_long_conversations_without_broadcast(
    table, nothing_is_small
):
    turn_counts = {None: 9, 1: 3, 2: 4, 3: 5, 4: 8}
    rows = [
        (conv_id, n, ("user", "assistant")[n % 2], f"turn {n}")
        for conv_id, num_turns in turn_counts.items()
        for n in range(num_turns)
    ]
    rows += [(5, 0, "assistant", "again")] * 6
    budget = WindowBudget(segment_turns=4)
    audit_df = audit_windows(
        format_conversations(
            table(TURN_SCHEMA, *rows), TokenizerConfig.word_bpe(), budget
        )
    )
    expected = [
        (*row, num_windows)
        for row, num_windows in zip(compute_expected_digests(rows), [3, 1, 1, 2, 2, 2])
    ]
    assert_rows_equal(audit_df.drop("formatted_chars"), expected)


def test_short_conversations_from_parquet_are_shuffled_once(spark, table, tmp_path):
    rows = [(n // 4, n, "assistant", f"turn {n}") for n in range(40)]
    table(TURN_SCHEMA, *rows).write.parquet(f"{tmp_path}/turns")
    windows_df = format_conversations(
        spark.read.parquet(f"{tmp_path}/turns"), TokenizerConfig.word_bpe()
    )
    assert (
        windows_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert_rows_equal(
        audit_windows(windows_df).drop("formatted_chars", "n_windows"),
        compute_expected_digests(rows),
    )


def test_audit_exposes_duplicate_windows(table):
    windows_df = format_conversations(
        table(TURN_SCHEMA, (1, 0, "user", "hello")), TokenizerConfig.word_bpe()
    )
    assert [
        row.n_turns for row in audit_windows(windows_df.union(windows_df)).collect()
    ] == [1, 1]


def test_empty_input_returns_no_rows(table):
    assert (
        audit_windows(
            format_conversations(table(TURN_SCHEMA), TokenizerConfig.word_bpe())
        ).collect()
        == []
    )
