"""Trimming and label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tuneloom.functions.literals import sql_name, sql_text

# Every character with the Unicode White_Space property. Spark's default trim only strips spaces.
WHITE_SPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# Matches "r", any spelling of "and", then "b", with only punctuation and spaces around them.
_RHYTHM_AND_BLUES_PATTERN = (
    r"\A[^a-z0-9&]*r[^a-z0-9&]*(?:[n&]|a[n&]d)[^a-z0-9&]*b[^a-z0-9&]*\z"
)


def has_text(col_name: str) -> Column:
    """Return true unless the value is null, empty or only whitespace. Never returns null."""
    return col(col_name).isNotNull() & col(col_name).rlike(r"\P{IsWhite_Space}")


def trim_and_lower(col_name: str) -> Column:
    """Trim leading and trailing whitespace and convert to lowercase."""
    return expr(f"lower(btrim({sql_name(col_name)}, {sql_text(WHITE_SPACE)}))")


def normalize_label(col_name: str) -> Column:
    """Reduce a free-text genre to a hyphenated key: ``Drum & Bass`` gives ``drum-and-bass``.

    All spellings of rhythm and blues (``R&B``, ``R and B``, ``R'n'B``) give ``r-n-b``. Accents are
    not folded, so a label without ASCII letters or digits gives empty text. Null stays null.
    """
    label_sql = f"lower({sql_name(col_name)})"
    return expr(f"""
        CASE WHEN {label_sql} RLIKE {sql_text(_RHYTHM_AND_BLUES_PATTERN)} THEN 'r-n-b'
             ELSE btrim(regexp_replace(replace({label_sql}, '&', 'and'), '[^a-z0-9]+', '-'), '-')
        END""")
