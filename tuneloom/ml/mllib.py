"""Multinomial logistic regression, fitted by MLlib."""

from __future__ import annotations

import threading
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tuneloom.ml.examples import Classifier, ClassWeight, TrainingSet

# Principal components below this explained variance ratio only reflect collinear features.
_NEGLIGIBLE_VARIANCE = 1e-12

# Spark's pure-Java LAPACK initializes its machine constants lazily, without a lock. If two threads
# race on first use, every later decomposition in the JVM can fail to converge.
_DECOMPOSITION_LOCK = threading.Lock()


@dataclass(frozen=True)
class LogisticClassifier(Classifier):
    """A PCA rotation of the features, followed by multinomial logistic regression."""

    kind: ClassVar[str] = "logistic"

    model: PipelineModel

    def with_scores(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            df.withColumn("vector", array_to_vector("features"))
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability").alias("scores")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticClassifier:
        return cls(PipelineModel.read().session(spark).load(path))

    def coefficients(self) -> np.ndarray:
        """Return one row per class: the intercept, then the weights in the original feature space.

        The intercepts are centered to sum to 0.
        """
        pca, slicer, regression = self.model.stages
        components = pca.pc.toArray()[:, slicer.getIndices()]
        intercepts = regression.interceptVector.toArray()
        weights = regression.coefficientMatrix.toArray() @ components.T
        return np.column_stack([intercepts - intercepts.mean(), weights])


def fit_logistic(
    examples: TrainingSet,
    c: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-3,
    class_weight: ClassWeight = "balanced",
) -> LogisticClassifier:
    """Fit by minimizing ``c`` times the weighted log loss plus half the squared L2 norm.

    The features are strongly correlated, which costs the optimizer hundreds of passes. Rotating
    them onto their principal components leaves the L2 penalty, and so the optimum, unchanged, but
    lets MLlib's internal scaling remove the correlation.
    """
    train_df = examples.for_mllib(class_weight)
    with _DECOMPOSITION_LOCK:
        pca = PCA(k=examples.width, inputCol="vector", outputCol="rotated").fit(
            train_df
        )
    rank = max(1, int(np.sum(pca.explainedVariance.toArray() > _NEGLIGIBLE_VARIANCE)))
    slicer = VectorSlicer(
        inputCol="rotated", outputCol="axes", indices=list(range(rank))
    )
    regression = LogisticRegression(
        featuresCol="axes",
        weightCol="weight",
        rawPredictionCol="",
        family="multinomial",
        regParam=1 / (c * examples.count),
        standardization=False,
        maxIter=max_iter,
        tol=tol,
    ).fit(slicer.transform(pca.transform(train_df)))
    return LogisticClassifier(PipelineModel([pca, slicer, regression]))
