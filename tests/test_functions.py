"""Tests for row-level column expressions."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import expr

from tuneloom.functions.buckets import Buckets
from tuneloom.functions.csv import cell_text, split_fields
from tuneloom.functions.literals import sql_double, sql_name, sql_text
from tuneloom.functions.numbers import to_flag, to_number
from tuneloom.functions.probabilities import label_rank, top_k_indexes
from tuneloom.functions.text import trim_and_lower, has_text, normalize_label


@pytest.fixture
def apply(table):
    """Return a helper that evaluates an expression on column ``x`` for each input value."""

    def evaluate(expression, values, data_type="string"):
        df = table(f"x {data_type}", *zip(values))
        return [result for (result,) in df.select(expression).collect()]

    return evaluate


def test_to_number_parses_only_decimal_notation(apply):
    valid = {
        "1.5": 1.5,
        "1e3": 1000,
        " 0.25 ": 0.25,
        "+.5": 0.5,
        "4.1E-02": 0.041,
        "-7.": -7,
    }
    invalid = [
        "x",
        "1d",
        "0.5f",
        "NaN",
        "inf",
        "0,52",
        "",
        ".",
        "1e",
        "1e999",
        "0x1p3",
        "1\n",
        "٣",
        None,
    ]
    assert apply(to_number("x"), valid) == list(valid.values())
    assert apply(to_number("x"), invalid) == [None] * len(invalid)


def test_nan_and_infinities_become_null(apply):
    values = [float("nan"), float("inf"), float("-inf"), -1e308, None]
    assert apply(to_number("x", "double"), values, "double") == [
        None,
        None,
        None,
        -1e308,
        None,
    ]


def test_to_flag_converts_strings_integers_and_booleans(apply):
    texts = [" Y ", "TRUE", "yes\t", "1", "maybe", "1.0", "", None]
    assert apply(to_flag("x"), texts) == [1, 1, 1, 1, 0, 0, 0, None]
    assert apply(to_flag("x", "int"), [2, 0, None], "int") == [1, 0, None]
    assert apply(to_flag("x", "boolean"), [True, False], "boolean") == [1, 0]


def test_unicode_whitespace_is_treated_as_blank(apply):
    texts = [None, "", " \t\n", "\xa0\u3000", " a ", "!"]
    assert apply(has_text("x"), texts) == [False] * 4 + [True] * 2
    assert apply(trim_and_lower("x"), ["\u2003 ÉA b\t\x85"]) == ["éa b"]


def test_labels_are_normalized(apply):
    expected = {
        "Hip Hop": "hip-hop",
        " world  music!\t": "world-music",
        "Drum & Bass": "drum-and-bass",
        "Drum&Bass": "drumandbass",
        "Soul-RnB": "soul-rnb",
        "R&&B": "randandb",
        "r a-nd b": "r-a-nd-b",
        "forró": "forr",
        "!!!": "",
        None: None,
    }
    assert apply(normalize_label("x"), expected) == list(expected.values())


def test_rnb_spellings_normalize_to_same_key(apply):
    spellings = [
        "R&B",
        "R and B",
        "r'n'b",
        " RnB!",
        "r-n-b",
        "RandB",
        "ra&db",
        "R & B\n",
    ]
    assert set(apply(normalize_label("x"), spellings)) == {"r-n-b"}


def test_bucket_upper_bounds_are_inclusive(apply):
    buckets = Buckets([90, 120], ["slow", "medium", "fast"]).of("x")
    tempos = [-1.0, 90.0, 90.01, 120.0, 121.0, None]
    assert apply(buckets, tempos, "double") == [
        "slow",
        "slow",
        "medium",
        "medium",
        "fast",
        None,
    ]


def test_split_fields_round_trips_csv_writer_output(apply):
    rng = random.Random(3)
    rows = [
        [
            "".join(rng.choices('a,"\\\n é🎵', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(500)
    ]
    rows.append(['"' * 30_000, "x," * 30_000])

    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert apply(split_fields("x"), map(to_csv_record, rows)) == rows


def test_only_exact_null_tokens_become_null(apply):
    cells = ["", "NA", "#N/A N/A", "None", " NA", "none", "007"]
    assert apply(cell_text("x"), cells) == [None] * 4 + cells[4:]


def test_literals_round_trip_through_sql_parser(spark):
    texts = ["it's", "back\\slash", "${spark.app.name}", "100%_\n", "🎵"]
    numbers = [0.1 + 0.2, -1e-300, None]
    literals = [*map(sql_text, texts), *map(sql_double, numbers)]
    assert list(spark.range(1).selectExpr(*literals).first()) == texts + numbers
    assert spark.range(1).toDF("a.`b").select(expr(sql_name("a.`b"))).first()[0] == 0


def test_label_rank_breaks_ties_by_highest_class_index(table):
    rows = [(label, [1.0, 0.0, 0.0, 0.0], list("abcd")) for label in "abcdz"]
    df = table(
        "label string, probabilities array<double>, classes array<string>", *rows
    )
    assert [rank for (rank,) in df.select(label_rank()).collect()] == [1, 4, 3, 2, None]


def test_top_k_indexes_breaks_ties_by_lowest_class_index(apply):
    values = [[0.2, 0.5, 0.2, 0.1], [1.0]]
    assert apply(top_k_indexes(3, "x"), values, "array<double>") == [[1, 0, 2], [0]]
