"""Tests for exact stratified splits."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from tests.support import get_physical_plan, collect_sorted_rows
from tuneloom.ml.examples import with_class_weights
from tuneloom.operators.reports import flatten_validation_report, validation_report
from tuneloom.operators.splitting import SplitRules, assign_splits, allocate_quotas


@pytest.fixture
def tracks(table):
    """Build primary tracks from class sizes, plus one FMA track and one with a null source."""

    def build(class_sizes):
        labels = [name for name, size in class_sizes.items() for _ in range(size)]
        rows = [("spotify", 7 * n + 2**40, label) for n, label in enumerate(labels)]
        external_rows = [("fma", 2**40, "a"), (None, 1, "z")]
        return table(
            "source_dataset string, row_no long, genre_family string",
            *rows,
            *external_rows,
        )

    return build


def _count_by_split(split_df, by_class=True):
    return Counter(
        (row.split_name, row.genre_family) if by_class else row.split_name
        for row in split_df.collect()
    )


def test_quotas_use_largest_remainder_and_break_ties_by_name(table):
    def get_quotas(sample_size, sizes):
        strata_df = table("_stratum string, size long", *sizes.items())
        return dict(
            allocate_quotas(sample_size, strata_df, sum(sizes.values()))
            .drop("size")
            .collect()
        )

    assert get_quotas(4, {"b": 10, "a": 10, "c": 10}) == {"a": 2, "b": 1, "c": 1}
    assert get_quotas(3, {"a": 2, "b": 9, "c": 5}) == {"a": 0, "b": 2, "c": 1}
    assert (
        sum(get_quotas(15 * 10**11, {"a": 10**13 - 7, "b": 7}).values()) == 15 * 10**11
    )


def test_splits_weights_and_reports_handle_class_count_above_collect_limit(spark):
    df = spark.range(400_000).selectExpr(
        "'spotify' AS source_dataset",
        "id AS row_no",
        "string(id) AS track_id",
        "string(id % 20000) AS genre_family",
    )
    class_counts_df = assign_splits(df).groupBy("genre_family", "split_name").count()
    histogram_df = class_counts_df.groupBy("split_name", "count").agg(F.count("*"))
    assert collect_sorted_rows(histogram_df) == [
        ("test", 3, 20_000),
        ("train", 14, 20_000),
        ("validation", 3, 20_000),
    ]

    weighted_df = with_class_weights(df, "genre_family")
    assert collect_sorted_rows(
        weighted_df.select("class_rows", "weight").distinct()
    ) == [(20, 1.0)]

    report_df = validation_report(df, 400_000)
    assert report_df.count() == 2
    sections_df = (
        flatten_validation_report(report_df).groupBy("section", "item_value").count()
    )
    assert collect_sorted_rows(sections_df.filter("section LIKE '%distribution'")) == [
        *[("source_distribution", 400_000, 1), ("target_distribution", 20, 20_000)]
    ]


def test_stratified_split_has_exact_per_class_counts(tracks):
    assert _count_by_split(assign_splits(tracks({"a": 600, "b": 300, "": 101}))) == {
        **{("test", "a"): 91, ("test", "b"): 45, ("test", ""): 15},
        **{("validation", "a"): 90, ("validation", "b"): 45, ("validation", ""): 15},
        **{("train", "a"): 419, ("train", "b"): 210, ("train", ""): 71},
        **{("external", "a"): 1, ("external", "z"): 1},
    }


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ({"a": 99, "lone": 1}, {"test": 15, "validation": 15, "train": 70}),
        ({str(n): 2 for n in range(100)}, {"test": 30, "validation": 30, "train": 140}),
        ({"a": 2}, {"test": 1, "validation": 1}),
        ({"a": 1}, {"test": 1}),
    ],
)
def test_split_sizes_are_exact_when_stratification_is_not_possible(
    tracks, sizes, expected
):
    assert _count_by_split(assign_splits(tracks(sizes)), by_class=False) == {
        **expected,
        "external": 2,
    }


def test_split_depends_on_seed_but_not_row_order_or_partitioning(tracks):
    df = tracks({"a": 120, "b": 80})
    baseline_rows = collect_sorted_rows(assign_splits(df))
    assert (
        collect_sorted_rows(assign_splits(df.orderBy(desc("row_no")).repartition(5)))
        == baseline_rows
    )
    assert collect_sorted_rows(assign_splits(df, seed=1)) != baseline_rows


def test_large_classes_are_sampled_uniformly_without_shuffle(spark):
    df = spark.range(200_000).selectExpr(
        "'spotify' AS source_dataset",
        "id AS row_no",
        "if(id % 4 = 0, 'a', 'b') AS genre_family",
    )
    split_df = assign_splits(df, rules=SplitRules(test_share=0.2, validation_share=0.1))
    assert "Exchange" not in get_physical_plan(split_df)
    buckets_df = (
        split_df.filter("split_name = 'test'")
        .groupBy(floor(col("row_no") / 50_000))
        .count()
    )
    counts = [count for _, count in buckets_df.collect()]
    assert sum(counts) == 40_000
    assert counts == pytest.approx([10_000] * 4, rel=0.04)


def test_split_raises_without_primary_rows(tracks):
    with pytest.raises(ValueError, match="no rows of the primary source"):
        assign_splits(tracks({}))


def test_holdout_fractions_must_sum_to_less_than_one():
    with pytest.raises(ValueError, match="less than 1"):
        SplitRules(test_share=0.6, validation_share=0.4)
