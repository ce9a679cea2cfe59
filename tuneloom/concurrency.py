"""Submit independent Spark jobs concurrently so the cluster is not idle between them."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 16


def run_concurrently(
    spark: SparkSession,
    funcs: Iterable[Callable[[], Any]],
    max_workers: int = MAX_THREADS,
) -> list[Any]:
    """Run the callables in a thread pool and return their results in submission order.

    Threads inherit the caller's job group and scratch scope. The first exception in submission
    order is re-raised, and calls that have not started by then are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, _inherit_thread_context(spark, func))
            for func in funcs
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def _inherit_thread_context(
    spark: SparkSession, func: Callable[[], Any]
) -> Callable[[], Any]:
    # With PYSPARK_PIN_THREAD disabled, PySpark has nothing to propagate and returns no decorator.
    decorator = inheritable_thread_target(spark)
    return decorator(func) if callable(decorator) else func
