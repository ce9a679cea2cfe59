"""Scaling statistics are aggregated with whole-stage codegen regardless of feature count."""

from tests.support import assert_same_rows
from tuneloom.ml import preprocessing
from tuneloom.operators.joins import settle


def test_moment_aggregation_uses_whole_stage_codegen_for_many_features(
    spark, setting, monkeypatch
):
    setting("spark.sql.adaptive.enabled", "false")
    feature_names = [f"x{index}" for index in range(27)]
    plan_lines = []
    df = spark.range(2).selectExpr(
        *(f"2D * id + {n} AS {name}" for n, name in enumerate(feature_names))
    )

    def spy_settle(moments_df):
        plan_lines.extend(
            moments_df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        return settle(moments_df)

    monkeypatch.setattr(preprocessing, "settle", spy_settle)
    expected = [
        (name, 0, n + 1.0, n + 1.0, 1.0) for n, name in enumerate(feature_names)
    ]
    assert_same_rows(
        preprocessing.compute_scaling_statistics(df, feature_names), expected
    )
    assert {"*(" in line for line in plan_lines if "HashAggregate" in line} == {True}
