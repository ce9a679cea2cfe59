"""Binning of numeric values into labelled buckets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tuneloom.functions.literals import sql_double, sql_name, sql_text


@dataclass(frozen=True)
class Buckets:
    """Named buckets with inclusive upper bounds. The last bucket has no upper bound."""

    edges: Sequence[float]
    names: Sequence[str]

    def of(self, col_name: str) -> Column:
        """Return the bucket name for the column's value, or null if the value is null."""
        col_sql = sql_name(col_name)
        *bounded_names, overflow_name = self.names
        when_clauses = " ".join(
            f"WHEN {col_sql} <= {sql_double(edge)} THEN {sql_text(name)}"
            for edge, name in zip(self.edges, bounded_names, strict=True)
        )
        return expr(
            f"CASE {when_clauses} WHEN {col_sql} IS NOT NULL THEN {sql_text(overflow_name)} END"
        )
