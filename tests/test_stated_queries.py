"""Tests for queries that must return exactly the same result as their reference SQL."""

import re

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tuneloom.plans.index import all_queries
from tuneloom.plans.statements import build_statement

QUERIES = all_queries()


@pytest.mark.parametrize("name", ["class_box_stats", "read_gtzan_files"])
def test_query_matches_sql_with_broadcast_disabled(
    spark, small_data, nothing_is_small, name
):
    result_df = QUERIES[name](spark, small_data)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, build_statement(name), small_data)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("rare_classes", ["track_name", "artist_bio", "energy"]),
        ("duplicate_keys", ["track_name", "artist_bio", "energy"]),
        ("confusion_matrix", ["track_id", "probabilities"]),
    ],
)
def test_query_prunes_unused_columns(spark, small_data, setting, name, unread):
    setting("spark.sql.maxMetadataStringLength", "10000")
    read_schemas = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(QUERIES[name](spark, small_data))
    )
    assert read_schemas
    assert not [
        column for column in unread for schema in read_schemas if column in schema
    ]
