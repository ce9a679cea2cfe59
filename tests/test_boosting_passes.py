"""Tests that histogram subtraction and feature bundling leave the boosted trees unchanged."""

import numpy as np
import pytest

from tuneloom.ml import boosting, kernels, trees
from tuneloom.ml.examples import TrainingSet


@pytest.fixture(scope="module")
def examples(spark):
    features_expr = "array(double(id), double(id % 7), double(id % 2)) AS features"
    df = spark.range(600, numPartitions=2).selectExpr(
        features_expr, "int(id % 14 % 3) AS label"
    )
    return TrainingSet(df, ("a", "b", "c"), (215, 214, 171), 3)


def test_histogram_subtraction_aggregates_one_child_per_split_and_preserves_trees(
    examples, monkeypatch
):
    level_counts = []
    original_children = boosting._Booster._children

    def spy_children(*args):
        aggregated, siblings = original_children(*args)
        level_counts.append((len(aggregated), len(siblings)))
        return aggregated, siblings

    def fit():
        level_counts.clear()
        (stage,) = boosting.fit_boosted_trees(
            examples, 1, 1, max_depth=2, subsample=0.7
        ).stages
        return stage.nodes.tolist(), stage.steps.tolist()

    monkeypatch.setattr(boosting._Booster, "_children", spy_children)
    with_subtraction = fit()
    assert level_counts[0] == (3, 3)
    monkeypatch.setattr(kernels, "MAX_MATRIX_CELLS", 300)
    assert fit() == with_subtraction
    assert level_counts[0] == (6, 0)


def test_bundled_histograms_match_per_feature_histograms():
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.random((500, 3)), rng.integers(0, 2, (500, 9))])
    edges = np.quantile(features, np.arange(31) / 31, axis=0, method="lower").T
    columns = kernels.bin_features(features, edges).T
    weights = rng.integers(-9, 9, 500)
    bundles = boosting._FeatureBundles.plan(edges)
    assert len(bundles.members) == 3
    histograms = [
        np.bincount(bins, weights, boosting._BINS_PER_BUNDLE)
        for bins in bundles.cells(columns)
    ]
    expected = [np.bincount(bins, weights, 32) for bins in columns]
    assert (bundles.by_feature(np.array([histograms]))[0] == expected).all()


@pytest.mark.parametrize("depth", [1, 6, 8])
def test_leaf_assignment_matches_recursive_traversal(depth):
    rng = np.random.default_rng(depth)
    stage = boosting.Stage(np.zeros(3, trees.NODE_DTYPE), np.zeros(3))
    for _ in range(depth):
        leaves = np.flatnonzero(stage.nodes["left"] == trees.LEAF)
        stage = stage.with_cuts(
            [(n, rng.integers(4), rng.integers(32), 0, 0) for n in leaves]
        )
    codes = rng.integers(0, 32, (50, 4)).astype(kernels.CODE_DTYPE)

    def find_leaf(node, row):
        feature, threshold, left = stage.nodes[node].tolist()
        return find_leaf(left + int(row[feature] > threshold), row) if left else node

    assert stage.leaves(codes.T, 3).tolist() == [
        [find_leaf(n, row) for row in codes] for n in range(3)
    ]
