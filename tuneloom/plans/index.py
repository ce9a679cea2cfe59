"""Discover the built-in queries and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tuneloom import plans


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each topic's ``queries`` module, keyed by name."""
    queries = {}
    for topic in pkgutil.iter_modules(plans.__path__):
        if topic.ispkg:
            module = importlib.import_module(f"{plans.__name__}.{topic.name}.queries")
            for name, query in inspect.getmembers(module, inspect.isfunction):
                if query.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = query
    return queries
