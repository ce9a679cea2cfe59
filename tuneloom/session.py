"""Spark session defaults for the command line and for tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Jobs reuse expressions across many passes; the default of 100 evicts their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # HotSpot does not JIT-compile larger methods, which wide projections would otherwise generate.
    _METHOD_LIMIT: "8000",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the project defaults. ``master`` defaults to ``spark-submit``'s."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("tuneloom").config(conf=conf).getOrCreate()


def ensure_codegen_method_limit(spark: SparkSession) -> None:
    """Set the codegen method size limit on an externally created session, if not already set.

    Without it, Spark fuses a wide projection into one method that is too large to JIT-compile. The
    limit does not affect results. It stays set because code generation happens at execution time.
    """
    if spark.conf.get(_METHOD_LIMIT, None) is None:
        spark.conf.set(_METHOD_LIMIT, DEFAULT_SETTINGS[_METHOD_LIMIT])
