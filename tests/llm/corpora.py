"""Small synthetic test corpora and related helpers."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from tuneloom.operators.joins import create_local_table

TEXT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their temporary columns.
CONFLICTING_COLUMNS = (
    "owner variant _owner _variant found _found _FOUND_ _result _rest _block _rank _slot _share "
    "_serial _tie _place _language _score count content start"
).split()


def generate_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyzéñ"):
    """Generate random words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return " ".join(words)


def generate_edge_case_texts():
    """Return (id, text) rows with duplicate texts, ids and rows, overlaps, nulls and a long text."""
    passage = generate_text("passage", 70)
    duplicate_text = generate_text("other", 120)
    return [
        (5, f"{generate_text(1, 30)} {passage} {generate_text(2, 10)}"),
        (3, f"{passage}\n{generate_text(3, 60)}"),
        (9, f"{generate_text(4, 5)}\t{passage.replace(' ', '  ', 3)}"),
        (-(2**63), duplicate_text),
        (2**62, duplicate_text),
        (None, duplicate_text),
        (None, generate_text(5, 80)),
        (None, None),
        (11, None),
        (12, ""),
        (13, " \n\t "),
        (14, "one"),
        (15, generate_text(6, 90)),
        (15, generate_text(6, 90)),
        (15, f"{generate_text(6, 60)} {generate_text(7, 40)}"),
        (16, "la " * 400),
        (17, "la " * 60 + "\x00" * 300),
        (18, "日本語のテキスト 🙂 " * 70),
        (19, f"{generate_text(8, 30_000)} {passage} {generate_text(9, 3)}"),
    ]


def create_text_df(spark, rows, num_partitions=3):
    """Create a multi-partition DataFrame from (id, text) rows."""
    return create_local_table(spark, rows, TEXT_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df, *extra_columns):
    """Add columns whose names collide with temporary or output columns; each holds its own name."""
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in (*CONFLICTING_COLUMNS, "a.b", *extra_columns)
        ),
    )


def assert_conflicting_columns_preserved(df):
    """Assert that ``df`` is non-empty and columns from ``with_conflicting_columns`` are unchanged."""
    names = [*CONFLICTING_COLUMNS, "a.b"]
    assert df.select(*(f"`{name}`" for name in names)).distinct().collect() == [
        tuple(names)
    ]


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(df, expected):
    """Assert that ``df`` has exactly the expected rows, ignoring order. Supports nested values."""
    actual = zip(*(column.to_pylist() for column in df.toArrow().columns))
    assert sorted(actual, key=repr) == sorted(map(tuple, expected), key=repr)
