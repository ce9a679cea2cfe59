"""Shared pytest fixtures."""

from __future__ import annotations

import os

import pytest

from tuneloom.operators.joins import create_local_table
from tuneloom.session import get_session

pytest.register_assert_rewrite("tests.support")


def _get_data_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    """Return a data directory with about 1,000 primary listings."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """Return a data directory with about 10,000 primary listings."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a schema and row tuples."""
    return lambda schema, *rows: create_local_table(spark, rows, schema)


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(monkeypatch, setting):
    """Force every lookup to use the code path for tables that are too large to broadcast."""
    monkeypatch.setattr("tuneloom.operators.joins.MAX_INLINE_ENTRIES", 0)
    monkeypatch.setattr("tuneloom.operators.joins.MAX_LOCAL_ROWS", 0)
    monkeypatch.setattr("tuneloom.operators.joins.MAX_BROADCAST_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
