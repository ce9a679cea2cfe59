"""Tests for the five model families, using listings whose features predict their genre."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import PCA
from pyspark.sql.functions import lit

from tests.catalogues import create_canonical_df, generate_training_listings
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tuneloom.concurrency import run_concurrently
from tuneloom.ml import forest_growth, kernels, trees
from tuneloom.ml.model import GenreModel
from tuneloom.ml.training import Run, Trainer, plan_runs
from tuneloom.operators.features import FeatureStatistics, ModelInputs, with_features
from tuneloom.storage import materialize

INPUTS = ModelInputs(
    ["energy", "tempo", "tempo_normalized", "valence", "key"],
    ["energy_bucket", "major_minor_flag"],
    target="track_genre",
)
RUNS = {
    "logistic": Run("logistic_regression"),
    "shallow forest": Run("random_forest", {"n_estimators": 10, "max_depth": 4}),
    "deep forest": Run("random_forest", {"n_estimators": 10, "branch_rows": 40}),
    "boosting": Run("gradient_boosting", {"n_estimators": 4}),
    "svm": Run("linear_svm"),
}


@pytest.fixture(scope="module")
def listings(spark):
    return materialize(
        create_canonical_df(spark, generate_training_listings(900)).repartition(2)
    )


@pytest.fixture(scope="module")
def statistics(listings):
    return FeatureStatistics.measure(listings)


@pytest.fixture(scope="module")
def trainer(listings, statistics):
    return Trainer(
        with_features(listings.filter("row_no < 600"), statistics),
        INPUTS,
        42,
        statistics,
    )


@pytest.fixture(scope="module")
def held_out(listings, statistics):
    return with_features(listings.filter("row_no >= 600"), statistics)


@pytest.fixture(scope="module")
def matrix(trainer):
    """Return training features (with a leading intercept), labels and weights as NumPy arrays."""
    rows = trainer.examples.weighted("balanced").collect()
    features = np.array([[1.0, *row.features] for row in rows])
    return (
        features,
        np.array([row.label for row in rows]),
        np.array([row.weight for row in rows]),
    )


@pytest.mark.parametrize("name", RUNS)
def test_model_is_accurate_and_scores_identically_after_reload(
    spark, trainer, held_out, tmp_path, name
):
    model = trainer.fit(RUNS[name])
    rows = model.check(held_out, ["row_no"]).collect()
    assert len(rows) == 300
    assert np.mean([row.is_match for row in rows]) > 0.9
    for row in rows:
        if name == "svm":
            assert (row.probabilities, row.confidence) == (None, None)
        else:
            assert sum(row.probabilities) == pytest.approx(1)
            assert (
                row.probabilities[row.classes.index(row.prediction)] == row.confidence
            )

    model.save(spark, str(tmp_path))
    rescored_df = GenreModel.load(spark, str(tmp_path)).score(
        held_out.drop("track_genre"), ["row_no"]
    )
    assert collect_sorted_rows(rescored_df) == sorted(
        tuple(row[c] for c in rescored_df.columns) for row in rows
    )


def test_baseline_predicts_most_frequent_class_and_breaks_ties_by_class_order(table):
    df = table("genre_family string", *zip(["c", "c", "b", "b", "a", None, None, None]))
    model = Trainer(df, ModelInputs([], [])).fit(Run("dummy"))
    assert {(row.prediction, row.confidence) for row in model.score(df).collect()} == {
        ("b", 1.0)
    }


def test_single_class_training_set_gives_constant_prediction(held_out):
    trainer = Trainer(held_out.filter("track_genre = 'pop'"), INPUTS)
    scored_df = trainer.fit(Run("logistic_regression")).score(held_out)
    assert {row.prediction for row in scored_df.collect()} == {"pop"}


def test_rows_without_features_or_with_unseen_labels_are_scored(trainer, listings):
    model = trainer.fit(RUNS["logistic"])
    no_features_df = listings.select("row_no", lit("unheard of").alias("track_genre"))
    scored_rows = model.check(with_features(no_features_df, model.statistics)).collect()
    assert len(scored_rows) == 900
    assert {(row.prediction in model.classes, row.is_match) for row in scored_rows} == {
        (True, False)
    }
    assert (
        len(
            set(
                collect_sorted_rows(
                    model.score_listings(no_features_df).select(
                        "prediction", "confidence"
                    )
                )
            )
        )
        == 1
    )


def test_logistic_regression_minimizes_objective(trainer, matrix):
    features, labels, weights = matrix
    c, one_hot_labels = 0.5, np.eye(3)[labels]

    def compute_objective_and_gradient(coefs):
        exp_logits = np.exp(features @ coefs.T)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        penalized_coefs = coefs * (np.arange(coefs.shape[1]) > 0)
        loss = -weights @ np.log((probs * one_hot_labels).sum(axis=1))
        gradient = (
            c * ((probs - one_hot_labels) * weights[:, None]).T @ features
            + penalized_coefs
        )
        return c * loss + (penalized_coefs**2).sum() / 2, gradient

    reference_coefs = np.zeros((3, features.shape[1]))
    for _ in range(10_000):
        reference_coefs -= 0.002 * compute_objective_and_gradient(reference_coefs)[1]
    fitted_coefs = trainer.fit(
        Run("logistic_regression", {"C": c})
    ).classifier.coefficients()
    assert compute_objective_and_gradient(fitted_coefs)[0] == pytest.approx(
        compute_objective_and_gradient(reference_coefs)[0], rel=1e-3
    )
    assert fitted_coefs[:, 0].sum() == pytest.approx(0, abs=1e-9)


def test_concurrent_logistic_regressions_fit_pca_sequentially(
    spark, trainer, monkeypatch
):
    events, original_fit = [], PCA.fit

    def spy_fit(*args):
        events.append("start")
        model = original_fit(*args)
        events.append("end")
        return model

    monkeypatch.setattr(PCA, "fit", spy_fit)
    run_concurrently(
        spark, [lambda: trainer.fit(Run("logistic_regression", {"max_iter": 1}))] * 3
    )
    assert events == ["start", "end"] * 3


def test_svm_converges_to_zero_gradient(trainer, matrix):
    features, labels, weights = matrix
    features = np.roll(features, -1, axis=1)
    hyperplanes = trainer.fit(
        Run("linear_svm", {"C": 2.0, "tol": 1e-12})
    ).classifier.planes
    for class_index, coefs in enumerate(hyperplanes):
        targets = np.where(labels == class_index, 1, -1)
        slack = np.maximum(0, 1 - targets * (features @ coefs))
        assert coefs == pytest.approx(
            2 * 2.0 * (weights * slack * targets) @ features, abs=1e-6
        )


def test_forest_shuffle_scoring_matches_broadcast_scoring(
    trainer, held_out, monkeypatch
):
    model = trainer.fit(RUNS["deep forest"])
    assert model.classifier.parts.filter("graft > 0").count() > 10
    df = held_out.union(held_out.filter("row_no < 605"))
    expected = collect_sorted_rows(model.score(df, ["row_no"]))

    monkeypatch.setattr("tuneloom.ml.forest.MAX_BROADCAST_FOREST_BYTES", 2000)
    monkeypatch.setattr("tuneloom.ml.forest.VISITS_PER_TASK", 10)
    oversized_model = replace(model, classifier=replace(model.classifier))
    scored_df = oversized_model.score(df, ["row_no"])
    assert "Join" in get_physical_plan(scored_df)
    assert_same_rows(scored_df, expected)


def _to_nested_tree(nodes, index):
    feature, threshold, left = nodes[index].tolist()
    assert left >= trees.LEAF
    return (
        (
            feature,
            threshold,
            _to_nested_tree(nodes, left),
            _to_nested_tree(nodes, left + 1),
        )
        if left
        else feature
    )


def _train_forest(trainer, **params):
    run = Run("random_forest", {"n_estimators": 3, **params})
    nodes, roots = trainer.fit(run).classifier.whole_trees()
    return [_to_nested_tree(nodes, root) for root in roots]


@pytest.mark.parametrize(
    "params", [{"max_features": 1}, {"min_samples_leaf": 7, "max_depth": 4}]
)
def test_distributed_and_single_task_training_build_same_trees(
    held_out, monkeypatch, params
):
    trainer = Trainer(held_out.union(held_out.filter("row_no % 5 = 0")), INPUTS)
    single_task_trees = _train_forest(trainer, **params)
    monkeypatch.setattr(forest_growth, "TRUNK_NODES_PER_GROUP", 100)
    assert _train_forest(trainer, branch_rows=30, **params) == single_task_trees
    assert len(set(single_task_trees)) == 3


def test_max_depth_truncates_trees_without_changing_splits(trainer):
    def get_splits(tree, depth):
        is_split = depth and isinstance(tree, tuple)
        return (
            (*tree[:2], *(get_splits(child, depth - 1) for child in tree[2:]))
            if is_split
            else None
        )

    depth_limited_splits = [
        get_splits(tree, 99) for tree in _train_forest(trainer, max_depth=3)
    ]
    assert depth_limited_splits == [
        get_splits(tree, 3) for tree in _train_forest(trainer)
    ]


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        ("logistic", {"class_weight": "none"}),
        ("svm", {"class_weight": {"pop": 9}}),
        (
            "shallow forest",
            {"class_weight": None, "min_samples_leaf": 30, "max_features": 0.9},
        ),
        (
            "boosting",
            {"subsample": 0.5, "min_samples_leaf": 90, "max_features": "log2"},
        ),
    ],
)
def test_each_hyperparameter_affects_scores(trainer, name, changes):
    def fit_and_score(**overrides):
        model = trainer.fit(
            replace(RUNS[name], params={**RUNS[name].params, **overrides})
        )
        return np.array(
            [
                row[-1]
                for row in collect_sorted_rows(model.classifier.with_scores(train_df))
            ]
        )

    train_df = trainer.examples.rows
    baseline_scores = fit_and_score()
    for parameter, value in changes.items():
        assert (
            np.abs(fit_and_score(**{parameter: value}) - baseline_scores).max() > 1e-3
        )


def test_boosting_stage_applies_newton_step_per_class(table):
    df = table("x double, genre_family string", *[(0.0, "a")] * 6, *[(1.0, "b")] * 2)
    run = Run("gradient_boosting", {"n_estimators": 1, "learning_rate": 1.0})
    model = Trainer(df, ModelInputs(["x"], [])).fit(run)
    log_odds = np.log(3) + np.array([1.5 / (6 * 3 / 16 + 1), -1.5 / (2 * 3 / 16 + 1)])
    scored_df = model.score(df.distinct(), ["x"]).selectExpr("x", "probabilities[0]")
    assert_same_rows(scored_df, zip([0.0, 1.0], (1 / (1 + np.exp(-log_odds))).tolist()))


def test_boosting_job_count_is_independent_of_class_count(spark):
    def count_jobs(num_classes):
        label_expr = f"string(id * {num_classes} div 600) AS genre_family"
        trainer = Trainer(
            spark.range(600).selectExpr("id", label_expr), ModelInputs(["id"], [])
        )
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"boosting {num_classes}"
        )
        trainer.fit(Run("gradient_boosting", {"n_estimators": 2, "max_depth": 2}))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"boosting {num_classes}"
            )
        )

    assert 0 < count_jobs(3) == count_jobs(60)


def test_svm_scores_without_python_udfs(trainer, matrix):
    classifier = trainer.fit(RUNS["svm"]).classifier
    scored_df = classifier.with_scores(trainer.examples.rows)
    assert "Python" not in get_physical_plan(scored_df)
    expected = np.roll(matrix[0], -1, axis=1) @ classifier.planes.T
    assert np.array([row.scores for row in scored_df.collect()]) == pytest.approx(
        expected
    )


def test_max_categories_is_configurable(spark):
    df = spark.range(30).selectExpr("string(id) AS name", "'a' AS genre_family")
    with pytest.raises(ValueError, match="inputs.max_categories"):
        Trainer(df, ModelInputs([], ["name"], max_categories=29))
    assert (
        Trainer(df, ModelInputs([], ["name"], max_categories=30)).examples.width == 30
    )


def test_deep_forest_is_robust_to_extreme_outlier(table):
    alternating_label_rows = [(float(n), str(n // 20 % 2)) for n in range(600)]
    df = table("x double, genre_family string", *alternating_label_rows, (1e12, "0"))
    model = Trainer(df, ModelInputs(["x"], [])).fit(
        Run("random_forest", {"n_estimators": 5})
    )
    assert model.check(df).filter("is_match").count() > 550


@pytest.mark.parametrize("seed", range(10))
def test_each_split_minimizes_gini_impurity(seed):
    rng = np.random.default_rng(seed)
    codes = rng.integers(0, 12, (60, 1)).astype(kernels.CODE_DTYPE)
    labels = rng.integers(0, 4, 60)
    weights = rng.random(60) + 0.1

    def compute_impurity(node_mask, threshold):
        child_masks = [
            node_mask & (codes[:, 0] <= threshold),
            node_mask & (codes[:, 0] > threshold),
        ]
        class_counts = [
            np.bincount(labels[mask], weights[mask]) for mask in child_masks
        ]
        return sum(
            counts.sum() - counts @ counts / counts.sum() for counts in class_counts
        )

    nodes = trees.GiniSplitter(np.ones(4), 1, 1, 3).grow(
        codes, labels, weights, np.ones(60), seed
    )
    queue = [(0, np.ones(60, bool))]
    for index, node_mask in queue:
        _, threshold, left = nodes[index]
        if left:
            min_impurity = min(
                compute_impurity(node_mask, candidate)
                for candidate in np.unique(codes[node_mask])[:-1]
            )
            assert compute_impurity(node_mask, threshold) == pytest.approx(min_impurity)
            left_mask = codes[:, 0] <= threshold
            queue += [(left, node_mask & left_mask), (left + 1, node_mask & ~left_mask)]
    assert 1 < len(queue) == len(nodes) <= 15


def test_fully_grown_tree_fits_distinct_rows_exactly():
    rng = np.random.default_rng(0)
    codes = np.unique(rng.integers(0, 3, (400, 9)), axis=0).astype(kernels.CODE_DTYPE)
    labels = rng.choice([2, 5, 300], len(codes))
    splitter = trees.GiniSplitter(np.ones(301), 9, 3)
    sample_counts = np.ones(len(codes))
    nodes = splitter.grow(codes, labels, rng.random(len(codes)) + 0.1, sample_counts, 0)
    unpacked = kernels.unpack_codes(kernels.pack_codes(codes))
    leaves = trees.find_leaves(nodes, np.zeros(len(codes), int), unpacked)
    assert (nodes["feature"][leaves] == labels).all()


def test_identical_features_produce_leaf_with_weighted_majority_class():
    codes = np.zeros((3, 4), kernels.CODE_DTYPE)
    splitter = trees.GiniSplitter(np.array([1.0, 3.0]), 4, 2)
    nodes = splitter.grow(codes, np.array([0, 0, 1]), np.ones(3), np.ones(3), 0)
    assert nodes.tolist() == [(1, 0, 0)]


def test_param_grids_expand_to_cartesian_product_numbered_per_model():
    runs = plan_runs(
        {
            "dummy": None,
            "random_forest": {"n_estimators": [1, 2], "max_depth": [3, None]},
        }
    )
    assert [(run.name, *run.params.values()) for run in runs] == [
        ("dummy_1",),
        ("random_forest_1", 1, 3),
        ("random_forest_2", 1, None),
        ("random_forest_3", 2, 3),
        ("random_forest_4", 2, None),
    ]


def test_unknown_model_or_parameter_error_lists_valid_choices():
    choices = "dummy, logistic_regression, random_forest, gradient_boosting, linear_svm"
    with pytest.raises(ValueError, match=choices):
        plan_runs({"perceptron": {}})
    with pytest.raises(
        ValueError, match="no parameter depth. It takes: c, max_iter, tol"
    ):
        plan_runs({"linear_svm": {"depth": [1]}})
