"""Runs in a hyperparameter sweep bin their shared training data only once."""

from functools import partial

from tuneloom.concurrency import run_concurrently
from tuneloom.ml import forest_growth
from tuneloom.ml.examples import TrainingSet, with_codes


def test_concurrent_forests_share_quantiles_and_binned_rows(spark, monkeypatch):
    df = spark.range(90).selectExpr(
        "array(double(id)) AS features", "int(id div 30) AS label"
    )
    training_set = TrainingSet(df, ("a", "b", "c"), (30,) * 3, 1)
    binning_calls = []

    def spy_with_codes(*args):
        binning_calls.append(args)
        return with_codes(*args)

    monkeypatch.setattr(forest_growth, "with_codes", spy_with_codes)
    fit_tasks = [
        partial(forest_growth.fit_forest, training_set, 1, num_trees, 2)
        for num_trees in (1, 2, 3)
    ]
    forests = run_concurrently(spark, fit_tasks)
    assert len(binning_calls) == 1
    assert all(forest.edges is forests[0].edges for forest in forests)
    assert [len(forest.whole_trees()[1]) for forest in forests] == [1, 2, 3]
