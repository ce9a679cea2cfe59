"""Pack tokenized documents into training sequences, splitting only those longer than a sequence."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
)

from tuneloom.llm.frames import (
    add_columns_by_slice,
    add_row_number_by_key,
    get_temp_column_name,
    utf8,
    with_row_ids,
)
from tuneloom.llm.patterns import Plan, plan_packing
from tuneloom.llm.tokens import TOKEN_DTYPE, TokenizerConfig
from tuneloom.operators.joins import create_local_table

_SLOT_SCHEMA = (
    "length long, first long, end long, copies long, sequence long, offset long"
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_config: TokenizerConfig,
    capacity: int = 4096,
    eos_token_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it every ``capacity`` tokens.

    Returns the id column, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (32-bit
    little-endian). A null or empty text produces one piece containing only ``eos_token_id``. Each
    row is a separate document, even if its id is null or duplicated. Other input columns are
    dropped. Empty input returns an empty DataFrame.
    """
    encode = tokenizer_config.encoder(documents.sparkSession)
    eos_bytes = np.array([eos_token_id], TOKEN_DTYPE).tobytes()
    bytes_per_piece = capacity * TOKEN_DTYPE.itemsize

    def encode_and_split(texts: list[bytes]) -> Iterator[tuple]:
        for ids in encode(texts):
            ids += eos_bytes
            yield (
                [
                    ids[start : start + bytes_per_piece]
                    for start in range(0, len(ids), bytes_per_piece)
                ],
            )

    texts_df = documents.select(
        col(id_column).alias("id"), utf8(text_column).alias("text")
    )
    return (
        add_columns_by_slice(texts_df, encode_and_split, "pieces array<binary>", "text")
        .select("id", posexplode("pieces").alias("piece", "ids"))
        .select(
            col("id").alias(id_column),
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            expr(f"length(ids) div {TOKEN_DTYPE.itemsize} AS length"),
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, pattern_size: int = 6
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Only the length histogram (at most ``capacity`` counts) is collected to the driver for
    :func:`~tuneloom.llm.patterns.plan_packing`. The n-th piece of each length is then assigned the
    plan's n-th slot for that length. Tied and duplicate rows get distinct slots that are stable
    across task retries. A length that is null or outside ``[1, capacity]`` gets a null sequence id
    and offset. Existing columns with the output names are overwritten. Empty input returns an empty
    DataFrame.
    """
    if capacity < 1 or pattern_size < 2:
        raise ValueError(
            "The capacity must be positive, and a pattern hold at least two pieces."
        )
    row_id_column, rank_column, slot_column = (
        get_temp_column_name(pieces, name) for name in ("serial", "rank", "slot")
    )
    pieces = with_row_ids(pieces, row_id_column)
    length = col("length")
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in (
        pieces.filter(length.between(1, capacity)).groupBy(length).count().collect()
    ):
        histogram[size] = count

    # A plan has only a few patterns per length, so this table's size is bounded by the capacity.
    slots_df = create_local_table(
        pieces.sparkSession,
        _iter_slots(plan_packing(histogram, pattern_size)),
        _SLOT_SCHEMA,
    )
    slot = col(slot_column)
    relative_rank = col(rank_column) - col(slot_column)["first"]
    join_condition = (
        (slot["length"] == length)
        & (relative_rank >= 0)
        & (col(rank_column) < slot["end"])
    )
    return (
        add_row_number_by_key(pieces, "length", row_id_column, rank_column)
        .join(
            broadcast(slots_df.select(struct("*").alias(slot_column))),
            join_condition,
            "left",
        )
        .withColumn(
            "sequence_id",
            slot["sequence"] + call_function("div", relative_rank, slot["copies"]),
        )
        .withColumn("offset", slot["offset"] + relative_rank % slot["copies"] * length)
        .drop(row_id_column, rank_column, slot_column)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and piece ``lengths`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (ids, more) -> concat(ids, more)) AS ids",
            "parts.length AS lengths",
        )
    )


def _iter_slots(plan: Plan) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, with the rank range ``[first, end)`` of its pieces."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, repeats in plan:
        offset = 0
        for length, copies in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * copies, copies, sequence_id, offset
            next_rank[length] += repeats * copies
            offset += length * copies
        sequence_id += repeats
