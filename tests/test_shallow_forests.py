"""A depth-limited forest computes its leaves without an extra pass over the data."""

from tuneloom.ml import forest_growth
from tuneloom.ml.examples import TrainingSet


def test_leaves_at_max_depth_are_derived_from_parent_counts(spark, monkeypatch):
    df = spark.range(90).selectExpr(
        "array(double(id)) AS features", "int(id div 45) AS label"
    )
    training_set = TrainingSet(df, ("a", "b"), (45, 45), 1)
    monkeypatch.delattr(forest_growth._TreeBuilder, "_members")
    forest = forest_growth.fit_forest(
        training_set, 1, n_estimators=1, max_depth=1, branch_rows=80
    )
    assert forest.whole_trees()[0].tolist()[1:] == [(0, 0, 0), (1, 0, 0)]
