"""Forests pick the cheapest strategy for the data size, and all strategies give the same result."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.support import collect_sorted_rows
from tuneloom.ml import forest, kernels, trees
from tuneloom.ml.examples import TrainingSet
from tuneloom.ml.forest_growth import fit_forest


@pytest.fixture(scope="module")
def rows(spark):
    features = "array(double(id % 290), double(id % 290 % 7)) AS features"
    return spark.range(300, numPartitions=2).selectExpr(
        features, "int(id % 3) AS label"
    )


@pytest.fixture(scope="module")
def fitted(rows):
    return fit_forest(
        TrainingSet(rows, ("a", "b", "c"), (100,) * 3, 2), 1, 3, 5, branch_rows=150
    )


@pytest.mark.parametrize(
    ("spare", "unused"), [(0, "_score_vectors"), (-1, "_score_in_turns")]
)
def test_scoring_shuffles_rows_only_when_tree_exceeds_broadcast_limit(
    rows, fitted, monkeypatch, spare, unused
):
    assert fitted.parts.filter("graft > 0").count() >= 3
    expected = collect_sorted_rows(fitted.with_scores(rows))
    tree_sizes = fitted.parts.groupBy("tree").agg(F.sum(length("nodes"))).collect()
    monkeypatch.setattr(
        forest, "MAX_BROADCAST_FOREST_BYTES", max(n for _, n in tree_sizes) + spare
    )
    monkeypatch.setattr(forest, "VISITS_PER_TASK", 10)
    monkeypatch.delattr(forest.Forest, unused)
    assert collect_sorted_rows(replace(fitted).with_scores(rows)) == expected


@pytest.mark.parametrize("min_samples_leaf", [1, 9])
def test_histogram_and_sort_based_splits_build_same_tree(monkeypatch, min_samples_leaf):
    rng = np.random.default_rng(0)
    codes = rng.integers(0, [256, 256, 12, 2, 2, 1], (3000, 6)).astype(
        kernels.CODE_DTYPE
    )
    labels = codes[:, 0] // 64 + rng.integers(0, 2, 3000)
    sample_counts = rng.integers(1, 3, 3000)
    bootstrap_counts = sample_counts + rng.integers(0, 3, 3000)
    splitter = trees.GiniSplitter(
        rng.random(5) + 0.5, 6, 2, min_samples_leaf=min_samples_leaf
    )

    def build_tree(histogram_rows):
        monkeypatch.setattr(trees, "_HISTOGRAM_ROWS", histogram_rows)
        return splitter.grow(codes, labels, bootstrap_counts, sample_counts, 7).tolist()

    assert build_tree(1) == build_tree(400) == build_tree(10_000)
