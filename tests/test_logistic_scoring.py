"""Logistic regression computes probabilities directly from features in a single step."""

import numpy as np
import pytest

from tuneloom.ml.examples import TrainingSet
from tuneloom.ml.mllib import fit_logistic


def test_computes_probabilities_without_raw_prediction_column(spark):
    df = spark.range(30).selectExpr(
        "array(id / 30, id % 4 / 4) AS features", "int(id % 3) label"
    )
    training_set = TrainingSet(df, ("a", "b", "c"), (10,) * 3, 2)
    classifier = fit_logistic(training_set, max_iter=2)
    assert (
        "rawPrediction"
        not in classifier.model.transform(training_set.for_mllib(None)).columns
    )
    for row in classifier.with_scores(df).collect():
        exp_logits = np.exp(classifier.coefficients() @ [1, *row.features])
        assert row.scores == pytest.approx(exp_logits / exp_logits.sum())
