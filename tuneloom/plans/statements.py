"""Reference SQL statements that define the expected query results independently of Spark.

Statements use the DuckDB dialect and expect one view per table in the data folder. Dependencies
are declared on the first line as ``-- uses: first, second``. An entry such as ``first as input``
aliases a dependency so that later statements can reference it as ``input``. Files whose names start
with an underscore are shared fragments rather than standalone queries.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(name for name in _SQL_FILES if not name.startswith("_"))


def build_statement(name: str, extra_files: Iterable[Path] = ()) -> str:
    """Build a query's SQL, prepending its dependencies as common table expressions (CTEs).

    ``extra_files`` adds custom statements, which may depend on the built-in ones.
    """
    files = _SQL_FILES | {path.stem: path for path in extra_files}
    sql = files[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}

    def resolve_dependencies(statement: str) -> None:
        uses_match = re.match(r"-- uses: (.+)", statement)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            name, _, alias = dependency.partition(" as ")
            if name not in ctes:
                body = files[name].read_text(encoding="utf-8")
                resolve_dependencies(body)
                ctes[name] = body
            if alias:
                ctes[alias] = f"SELECT * FROM {name}\n"

    resolve_dependencies(sql)
    if not ctes:
        return sql
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"
