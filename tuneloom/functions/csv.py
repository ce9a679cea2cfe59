"""Column expressions for parsing CSV records.

Input files vary in column count, so records are split into arrays instead of being read with a
fixed schema. Quotes inside quoted fields are escaped by doubling, and backslashes are literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tuneloom.functions.literals import sql_name, sql_text

# Null markers used by spreadsheet and DataFrame exports.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers avoid a stack overflow on very long fields.
_QUOTED_TEXT_PATTERN = '"(?:[^"]++|"")*+'
_FIELD_PATTERN = f'({_QUOTED_TEXT_PATTERN}"|[^,]*+),'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT_PATTERN}\z'
)


def split_fields(record_col: str) -> Column:
    """Split a record into fields and unquote them. Records without quotes take a fast path."""
    record_sql = sql_name(record_col)
    return expr(f"""
        CASE WHEN contains({record_sql}, '"')
             THEN transform(
                 regexp_extract_all(concat({record_sql}, ','), {sql_text(_FIELD_PATTERN)}, 1),
                 field -> CASE WHEN field LIKE '"%"'
                               THEN replace(substring(field, 2, length(field) - 2), '""', '"')
                               ELSE field END)
             ELSE split({record_sql}, ',', -1)
        END""")


def cell_text(field_col: str) -> Column:
    """Return the field value, or null if it is one of ``NULL_TOKENS``."""
    tokens = ", ".join(map(sql_text, NULL_TOKENS))
    return expr(
        f"CASE WHEN {sql_name(field_col)} NOT IN ({tokens}) THEN {sql_name(field_col)} END"
    )


def ends_in_quoted_field(line_col: str, starts_open: bool) -> Column:
    """Return true if a line ends inside a quoted field, given whether it starts inside one.

    Only a quote at the start of a field opens it. Elsewhere, as in ``12" Mix``, it is literal.
    """
    line_sql = (
        f"""concat('"', {sql_name(line_col)})""" if starts_open else sql_name(line_col)
    )
    has_unclosed_quote = f"{line_sql} RLIKE {sql_text(_UNCLOSED_QUOTE_PATTERN)}"
    return expr(
        f"""if(contains({sql_name(line_col)}, '"'), {has_unclosed_quote}, {starts_open})"""
    )
