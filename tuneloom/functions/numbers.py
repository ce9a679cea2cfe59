"""Conversion of raw values to finite doubles and 0/1 flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tuneloom.functions.literals import sql_name, sql_text
from tuneloom.functions.text import trim_and_lower

# A decimal number with optional sign, exponent and surrounding spaces. A plain cast would also
# accept Java literals such as "1d", "0.5f" and hexadecimal floats.
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# Strings parsed as true. Any other string is false.
TRUE_TOKENS = ("true", "1", "yes", "y")


def _is_finite_sql(number_sql: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({number_sql}) < double('Infinity')"


def to_number(col_name: str, data_type: str | None = "string") -> Column:
    """Cast a column to a finite double. NaN, infinities and non-numeric strings become null.

    ``data_type`` is the column's entry in ``DataFrame.dtypes``, or ``None`` if the column is
    missing, in which case the result is always null.
    """
    if data_type is None:
        return expr("double(NULL)")
    number_sql = f"try_cast({sql_name(col_name)} AS double)"
    condition = _is_finite_sql(number_sql)
    if data_type == "string":
        condition = (
            f"{sql_name(col_name)} RLIKE {sql_text(NUMBER_PATTERN)} AND {condition}"
        )
    return expr(f"CASE WHEN {condition} THEN {number_sql} END")


def to_flag(col_name: str, data_type: str | None = "string") -> Column:
    """Cast a column to 1.0 or 0.0. Strings are true if in ``TRUE_TOKENS``, others if non-zero."""
    if data_type == "string":
        return trim_and_lower(col_name).isin(*TRUE_TOKENS).cast("double")
    return (to_number(col_name, data_type) != 0).cast("double")
