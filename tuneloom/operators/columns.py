"""Schema validation and column reshaping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tuneloom.functions.numbers import to_flag, to_number
from tuneloom.schema import (
    CANONICAL_COLUMNS,
    FLAG_COLUMN,
    NUMERIC_COLUMNS,
    SOURCE,
    TEXT_COLUMNS,
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table_name: str, missing: Sequence[str]):
        super().__init__(f"{table_name} lacks required columns: {', '.join(missing)}")
        self.missing = tuple(missing)


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with an error listing all missing columns."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(table_name, missing)
    return df


def project(
    df: DataFrame, keep_cols: Iterable[str], columns: Mapping[str, Column]
) -> DataFrame:
    """Select ``keep_cols``, followed by the named expressions."""
    keep_cols = list(keep_cols)
    return df.select(*keep_cols, *columns.values()).toDF(*keep_cols, *columns)


def coerce_numbers(
    df: DataFrame, columns: Iterable[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Cast the given columns to finite doubles. Missing columns are added as nulls."""
    dtypes = dict(df.dtypes)
    return df.withColumns({name: to_number(name, dtypes.get(name)) for name in columns})


def canonicalize(
    df: DataFrame, source_name: str, keep_cols: Iterable[str] = ()
) -> DataFrame:
    """Conform ``df`` to the canonical schema, with ``keep_cols`` placed first.

    Missing columns are added as nulls and extra columns are dropped. Ranges are not validated.
    """
    dtypes = dict(df.dtypes)
    columns = {
        **{
            name: expr(f"string({name if name in dtypes else 'NULL'})")
            for name in TEXT_COLUMNS
        },
        **{name: to_number(name, dtypes.get(name)) for name in NUMERIC_COLUMNS},
        FLAG_COLUMN: to_flag(FLAG_COLUMN, dtypes.get(FLAG_COLUMN)),
        SOURCE: lit(source_name),
    }
    return project(df, keep_cols, {name: columns[name] for name in CANONICAL_COLUMNS})


def unpivot_features(
    df: DataFrame, features: Iterable[str], id_cols: Iterable[str] = ()
) -> DataFrame:
    """Unpivot columns of the same type into ``(feature, value)`` rows, preserving nulls."""
    return df.unpivot(list(id_cols), list(features), "feature", "value")
