"""Format conversations as training windows of whole turns within a token budget."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from tuneloom.llm.arrays import SPANS_TYPE
from tuneloom.llm.chat_template import (
    ASSISTANT,
    SYSTEM,
    parse_turns,
    format_turn_parts,
    unescape,
)
from tuneloom.llm.frames import SLICE_BYTES, add_columns_by_row, chunk_by_size, map_rows
from tuneloom.llm.tokens import TOKEN_DTYPE, Encoder, TokenizerConfig
from tuneloom.operators.joins import join_lookup, settle
from tuneloom.operators.ordering import number_rows

_WINDOW_SCHEMA = (
    "first_turn long, context_turns int, new_turns int, is_last boolean, n_tokens long, "
    f"over_budget boolean, text string, loss_spans {SPANS_TYPE}"
)
_AUDIT_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total tokens and on the turns and tokens it may repeat as history.

    A new window also starts every ``segment_turns`` turns. Tasks process one segment at a time, so
    a long conversation is never held in memory in full.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256

    def __post_init__(self) -> None:
        if self.tokens < 1 or not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "The budget must be positive, and the history shorter than a segment."
            )


class _Turn(NamedTuple):
    """A formatted turn in the segment that begins at position ``start`` of its conversation."""

    conv_id: object
    start: int
    is_last: bool
    position: int | None
    role: str
    opening: str
    body: str
    closing: str
    tokens: int


def format_conversations(
    turns_df: DataFrame,
    tokenizer_config: TokenizerConfig,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training windows.

    A window's ``text`` contains ``context_turns`` repeated turns (the initial system turn and the
    most recent history), followed by ``new_turns`` turns starting at position ``first_turn``.
    ``is_last`` flags the conversation's final window. ``loss_spans`` holds the character offsets of
    the new assistant texts, so each is a training target exactly once. Turns are never truncated:
    one that does not fit gets its own window with ``over_budget`` set.

    Null roles and texts are treated as empty, and null IDs form one conversation. Rows are ordered
    by turn (nulls last), then by role, text prefix and text hash; duplicate rows are separate turns.
    Other input columns are ignored. Empty input produces empty output.
    """
    sorted_df = (
        _assign_segments(turns_df, budget)
        .repartition("conv_id", "start")
        .sortWithinPartitions("conv_id", "start", "position", *_turn_sort_keys())
    )
    parts = format_turn_parts(col("role"), col("text"))
    formatted_df = sorted_df.select(
        "conv_id", "start", "is_last", "position", "role", *parts
    )
    build_windows = partial(
        _split_segments_into_windows,
        encode=tokenizer_config.encoder(turns_df.sparkSession),
        budget=budget,
    )
    return map_rows(
        formatted_df,
        build_windows,
        f"conv_id {dict(turns_df.dtypes)['conv_id']}, {_WINDOW_SCHEMA}",
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from windows, to reconcile with the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role and text, each followed by a
    newline), ``loss_chars`` and ``loss_sha256`` (over all unescaped targets), ``formatted_chars``
    and ``n_windows``. Single-window conversations are audited map-side, so their text is not
    shuffled; duplicates of such a window produce duplicate rows. Hashing is sequential, so each
    multi-window conversation is processed by one task, a window at a time.
    """

    def audit_single_window(
        context_turns: int, text: str | None, loss_spans: list[dict]
    ) -> tuple:
        return (
            (
                None
                if text is None
                else _audit_conversation([(context_turns, text, loss_spans)])
            ),
        )

    is_single_window = expr("first_turn = 0 AND is_last")
    inputs = "context_turns", when(is_single_window, col("text")), "loss_spans"
    sorted_df = (
        add_columns_by_row(
            windows, audit_single_window, f"audit struct<{_AUDIT_SCHEMA}>", *inputs
        )
        .withColumn("text", when(~is_single_window, col("text")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .select("conv_id", "audit", "context_turns", "text", "loss_spans")
    )
    return map_rows(
        sorted_df,
        _audit_partition,
        f"conv_id {dict(windows.dtypes)['conv_id']}, {_AUDIT_SCHEMA}",
    )


def _assign_segments(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add each turn's segment ``start`` and an ``is_last`` flag for the final segment.

    Counting turns per ID identifies multi-segment conversations. Only their turns are shuffled
    here, to compute ``position``.
    """
    filled_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    # Wrap the ID in a struct to make the join key null-safe.
    keyed_df = turns_df.select(
        "conv_id", "turn", *filled_cols, struct("conv_id").alias("key")
    )
    lengths_df = keyed_df.groupBy("key").agg(count("*").alias("length"))
    long_conversations_df = settle(
        lengths_df.filter(col("length") > budget.segment_turns)
    )
    single_segment_exprs = (
        "*",
        "0L AS start",
        "true AS is_last",
        "bigint(NULL) AS position",
    )
    if long_conversations_df.isEmpty():
        return keyed_df.selectExpr(*single_segment_exprs)
    joined_df = join_lookup(keyed_df, long_conversations_df, ["key"], "left")
    single_segment_df = joined_df.filter("length IS NULL").selectExpr(
        *single_segment_exprs
    )
    multi_segment_df = _explode_to_segments(
        joined_df.filter("length IS NOT NULL"), budget
    )
    return single_segment_df.unionByName(
        multi_segment_df.select(*single_segment_df.columns)
    )


def _explode_to_segments(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Emit each turn once for its own segment and once per later segment that needs it as context."""
    segment_size = budget.segment_turns
    own_segment = f"position div {segment_size}"
    last_segment = f"(length - 1) div {segment_size}"
    last_context_segment = f"""CASE
        WHEN position = 0 AND role = '{SYSTEM}' THEN {last_segment}
        ELSE least((position + {budget.history_turns}) div {segment_size}, {last_segment}) END"""
    # The source partition ID spreads duplicate rows across range partitions to reduce skew.
    with_origin_df = turns_df.withColumn("origin", spark_partition_id())
    numbered_df = number_rows(
        with_origin_df, ["conv_id", *_turn_sort_keys(), "origin"], "number"
    )
    offsets_df = numbered_df.groupBy("key").agg(F.min("number").alias("first"))
    return (
        join_lookup(numbered_df, offsets_df, ["key"])
        .withColumn("position", col("number") - col("first"))
        .withColumn(
            "segment", expr(f"explode(sequence({own_segment}, {last_context_segment}))")
        )
        .withColumns(
            {
                "start": col("segment") * segment_size,
                "is_last": expr(f"segment = {last_segment}"),
            }
        )
    )


def _turn_sort_keys() -> list[Column | str]:
    """Return the sort keys for turns, kept short because range partitioning samples them."""
    return [asc_nulls_last("turn"), "role", substring("text", 1, 32), xxhash64("text")]


def _split_segments_into_windows(
    rows: Iterable[tuple], encode: Encoder, budget: WindowBudget
) -> Iterator[tuple]:
    """Yield windows from sorted rows, buffering one segment at a time."""
    for _, segment in groupby(
        _count_turn_tokens(rows, encode), attrgetter("conv_id", "start")
    ):
        turns = list(segment)
        if turns[0].position is None:
            turns = [turn._replace(position=i) for i, turn in enumerate(turns)]
        yield from _build_segment_windows(turns, budget)


def _count_turn_tokens(rows: Iterable[tuple], encode: Encoder) -> Iterator[_Turn]:
    rows_with_text = ((row, "".join(row[-3:]).encode()) for row in rows)
    for chunk in chunk_by_size(rows_with_text, lambda pair: len(pair[1]), SLICE_BYTES):
        chunk_rows, texts = zip(*chunk)
        for row, token_bytes in zip(chunk_rows, encode(texts)):
            yield _Turn(*row, len(token_bytes) // TOKEN_DTYPE.itemsize)


def _build_segment_windows(turns: list[_Turn], budget: WindowBudget) -> Iterator[tuple]:
    """Yield the windows of one segment. Turns before its start are used only as context."""
    first_turn = turns[0]
    token_offsets = [0, *accumulate(turn.tokens for turn in turns)]
    has_system = first_turn.position == 0 and first_turn.role == SYSTEM
    start = bisect_left(turns, first_turn.start, key=attrgetter("position"))
    while start < len(turns):
        n_system_turns = int(has_system and start > 0)
        available_tokens = budget.tokens - token_offsets[n_system_turns]
        history_budget = min(
            budget.history_tokens, available_tokens - turns[start].tokens
        )
        min_history_start = max(n_system_turns, start - budget.history_turns)
        history_start = bisect_left(
            token_offsets,
            token_offsets[start] - history_budget,
            min_history_start,
            start,
        )
        end = max(
            start + 1,
            bisect_right(token_offsets, token_offsets[history_start] + available_tokens)
            - 1,
        )
        if end < len(turns):
            # A trailing prompt adds no training signal, so defer it to the window with its reply.
            reply_ends = (
                i + 1 for i in range(start, end) if turns[i].role == ASSISTANT
            )
            end = max(reply_ends, default=end)

        context_turns = turns[:n_system_turns] + turns[history_start:start]
        new_turns = turns[start:end]
        n_tokens = (
            token_offsets[n_system_turns]
            + token_offsets[end]
            - token_offsets[history_start]
        )
        metadata = (
            new_turns[0].position,
            len(context_turns),
            len(new_turns),
            first_turn.is_last and end == len(turns),
        )
        yield first_turn.conv_id, *metadata, n_tokens, n_tokens > budget.tokens, *_render_window(
            context_turns, new_turns
        )
        start = end


def _render_window(
    context_turns: list[_Turn], new_turns: list[_Turn]
) -> tuple[str, list[tuple[int, int]]]:
    parts = [
        part
        for turn in context_turns + new_turns
        for part in (turn.opening, turn.body, turn.closing)
    ]
    part_ends = list(accumulate(map(len, parts)))[3 * len(context_turns) :]
    body_spans = zip(new_turns, part_ends[::3], part_ends[1::3])
    loss_spans = [
        (start, end) for turn, start, end in body_spans if turn.role == ASSISTANT
    ]
    return "".join(parts), loss_spans


def _audit_partition(windows: Iterable[tuple]) -> Iterator[tuple]:
    for (conv_id, audit), conv_windows in groupby(windows, itemgetter(0, 1)):
        if audit is None:
            yield conv_id, *_audit_conversation(window[2:] for window in conv_windows)
        else:
            yield from ((conv_id, *audit.values()) for _ in conv_windows)


def _audit_conversation(windows: Iterable[tuple]) -> tuple:
    """Compute one conversation's counts and checksums from its ordered windows."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for context_turns, text, loss_spans in windows:
        for role, content in parse_turns(text)[context_turns:]:
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in loss_spans:
            target = unescape(text[span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars = formatted_chars + len(text)
        n_windows = n_windows + 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )
