"""Helpers for comparing results and inspecting plans."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb


def connect_duckdb(data_dir):
    """Open a DuckDB connection with one view per Parquet table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    columns = df.toArrow().columns
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_same_rows(df, expected):
    """Assert that a DataFrame has exactly the expected rows, in any order, within float tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame's columns and rows match a DuckDB query over the data directory."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert df.columns == result.columns
        assert_same_rows(df, result.fetchall())


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(got, wanted):
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    """Build a nulls-first sort key, rounding floats so tiny differences don't affect the order."""
    values = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in values]
