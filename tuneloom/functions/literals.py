"""Helpers for safely embedding identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

# The dollar sign is escaped because Spark expands ${...} even inside a string literal.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Format a string as an escaped SQL literal."""
    return "'" + text.translate(_ESCAPES) + "'"


def sql_double(number: float | None) -> str:
    """Format a number as a SQL double without losing precision. ``None`` becomes null."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def constant(value: Any, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)
