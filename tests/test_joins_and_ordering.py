"""Tests for skew-resistant joins and order-dependent operators."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, repeat, spark_partition_id

from tests.support import get_physical_plan, collect_sorted_rows
from tuneloom.operators import joins
from tuneloom.operators.joins import (
    join_numeric_lookup,
    join_lookup,
    filter_by_keys,
    salted_join,
    settle,
)
from tuneloom.operators.ordering import (
    keep_first,
    number_rows,
    with_running_sums,
    top_per_group,
)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_with_skew_on_either_side(table, how):
    left_keys = (
        ["both"] * 30 + ["left"] * 50 + ["unmatched", None] * 20 + ["right", "cold"]
    )
    right_keys = (
        ["both"] * 20 + ["left"] + ["right"] * 50 + [None] * 20 + ["cold", "unused"]
    )
    left_df = table("a long, key string", *enumerate(left_keys))
    right_df = table("b long, key string", *enumerate(right_keys), (0, "both"))
    joined_df = salted_join(left_df, right_df, ["key"], how, pairs_per_salt=2)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(8000).selectExpr("id", "id div 8000 AS key")
    joined_df = salted_join(
        left_df, spark.range(5).toDF("key"), ["key"], pairs_per_salt=100
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 2500


@pytest.mark.parametrize("broadcast_bytes", [2**28, 0])
def test_salting_handles_thousands_of_hot_keys(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    left_df = spark.range(80_000).selectExpr("id", "id % 20000 AS key")
    right_df = spark.range(20_000).toDF("key")
    assert (
        joins._compute_salt_grids(left_df, right_df, ["key"], 1)
        .filter("_row_salts = 4")
        .count()
        == 20_000
    )
    joined_df = salted_join(left_df, right_df, ["key"], pairs_per_salt=1)
    assert joined_df.selectExpr("count(*)", "count(DISTINCT id)").first() == (
        80_000,
        80_000,
    )


def test_oversized_row_is_not_collected_to_driver(spark, monkeypatch):
    head_results, original_head = [], joins._head

    def spy_head(input_df):
        head_results.append(original_head(input_df))
        return head_results[-1]

    monkeypatch.setattr(joins, "_head", spy_head)
    df = settle(spark.range(2).selectExpr("repeat('x', int(id) * 1000000) AS text"))
    assert [local_df.collect() for local_df, _ in head_results] == [[(("",),), (None,)]]
    assert collect_sorted_rows(df.select(F.length("text"))) == [(0,), (1_000_000,)]


def test_small_lookup_is_broadcast_when_auto_broadcast_is_disabled(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(spark.range(9), spark.range(3), ["id"])
    )


def test_large_lookup_is_materialized_and_shuffled(spark, nothing_is_small):
    lookup_df = spark.range(3).selectExpr("id", "id * 10 AS tens")
    joined_df = join_lookup(spark.range(2, 4), lookup_df, ["id"], "left")
    assert not settle(lookup_df).isLocal()
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [(2, 20), (3, None)]
    assert collect_sorted_rows(filter_by_keys(spark.range(2, 4), lookup_df, "id")) == [
        (2,)
    ]


@pytest.mark.parametrize(("length", "is_broadcast"), [(600, True), (6000, False)])
def test_lookup_broadcast_depends_on_size_in_bytes(
    spark, monkeypatch, setting, length, is_broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("tuneloom.operators.joins.MAX_LOCAL_BYTES", 1000)
    monkeypatch.setattr("tuneloom.operators.joins.MAX_BROADCAST_BYTES", 10_000)
    lookup_df = spark.range(2).withColumn("text", repeat(lit("x"), length))
    assert not settle(lookup_df).isLocal()
    assert (
        "Broadcast" in get_physical_plan(join_lookup(spark.range(9), lookup_df, ["id"]))
    ) == is_broadcast


@pytest.mark.parametrize("size", [3, 300])
def test_join_numeric_lookup_handles_small_and_large_lookups(table, size):
    lookup_rows = [(str(n), 2**63 - 1 - n, n / 2) for n in range(size)]
    df = table("place int, name string", *enumerate(["1", "none", None]))
    joined_df = join_numeric_lookup(
        df, table("name string, a long, b double", *lookup_rows), "name"
    )
    assert joined_df.columns == ["place", "name", "a", "b"]
    assert [row[2:] for row in collect_sorted_rows(joined_df)] == [
        (2**63 - 2, 0.5),
        (None, None),
        (None, None),
    ]


def test_keep_first_preserves_whole_rows_and_treats_null_keys_as_equal(table):
    df = table(
        "key string, place long, a string, b string",
        ("k", 2, "later", "later"),
        ("k", 1, None, "first"),
        (None, 4, "x", "x"),
        (None, 3, "y", None),
    )
    with_counts_df = keep_first(df, ["key"], ["place"], "n")
    assert collect_sorted_rows(with_counts_df) == [
        (None, 3, "y", None, 2),
        ("k", 1, None, "first", 2),
    ]
    without_counts_df = keep_first(df, ["key"], ["place"])
    assert "row_number(), 1, Partial" in get_physical_plan(without_counts_df)
    assert collect_sorted_rows(without_counts_df) == collect_sorted_rows(
        with_counts_df.drop("n")
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS parity", "id")
    top_df = top_per_group(df, ["parity"], [desc("id")], 2, "place")
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert collect_sorted_rows(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]


def test_number_rows_is_consecutive_across_range_partitions(table, setting):
    setting("spark.sql.adaptive.enabled", "false")
    ids = random.Random(5).sample(range(-(2**61), 2**61), 500)
    numbered_df = number_rows(
        table("id long", *zip(ids)).repartition(3), ["id"], "place"
    )
    assert collect_sorted_rows(numbered_df) == [
        (value, index) for index, value in enumerate(sorted(ids))
    ]


def test_number_rows_accepts_empty_dataframe(spark):
    assert number_rows(spark.range(0), ["id"], "place").count() == 0


def test_running_sums_accumulate_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(300).selectExpr("id % 2 AS parity", "id", "id AS amount")
    assert collect_sorted_rows(
        with_running_sums(df, ["parity"], "id", ["amount"]).drop("parity", "amount")
    ) == [(n, sum(range(n, -1, -2)), sum(range(n % 2, 300, 2))) for n in range(300)]
