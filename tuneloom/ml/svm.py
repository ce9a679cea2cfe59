"""One-vs-rest linear SVM with squared hinge loss, trained for all classes at once.

MLlib's ``LinearSVC`` is binary and takes hundreds of passes for each class. With the squared hinge
loss, a Newton step needs only a small moment matrix over the rows inside the margin (Keerthi and
DeCoste, 2005). One scan aggregates these matrices for every class, and about a dozen scans suffice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrays_zip, col, zip_with

from tuneloom.functions.literals import constant
from tuneloom.ml import kernels
from tuneloom.ml.examples import Classifier, ClassWeight, TrainingSet
from tuneloom.shipping import ship_package
from tuneloom.storage import join_path, read_json, write_json

# Each batch slice is read once per class, so shrink slices by this factor to fit the CPU cache.
_CACHE_SHARE = 32


@dataclass(frozen=True, eq=False)
class LinearSvm(Classifier):
    """Linear SVM with one hyperplane per class, stored as weights followed by the intercept."""

    kind: ClassVar[str] = "linear_svm"
    gives_probabilities: ClassVar[bool] = False

    planes: np.ndarray

    def with_scores(self, df: DataFrame) -> DataFrame:
        coefficients = constant(self.planes[:, :-1].T.tolist(), "array<array<double>>")
        scores = aggregate(
            arrays_zip(col("features").alias("value"), coefficients.alias("slopes")),
            constant(self.planes[:, -1].tolist(), "array<double>"),
            lambda acc, term: zip_with(
                acc, term.slopes, lambda s, w: s + w * term.value
            ),
        )
        return df.withColumn("scores", scores)

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, join_path(path, "planes.json"), self.planes.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearSvm:
        return cls(np.array(read_json(spark, join_path(path, "planes.json"))))


def fit_linear_svm(
    examples: TrainingSet,
    c: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-4,
    class_weight: ClassWeight = "balanced",
) -> LinearSvm:
    """Per class, minimise ``c`` times the weighted squared hinge loss plus an L2 penalty.

    The penalty is half the squared norm of the weights and intercept. A class converges when the
    predicted relative decrease in its objective is at most ``tol``. A step that increases the
    objective is halved.
    """
    weighted_df = examples.weighted(class_weight)
    n_params = examples.width + 1
    ship_package(weighted_df.sparkSession)
    best_planes = np.zeros((examples.class_count, n_params))
    best_objectives = np.full(examples.class_count, np.inf)
    candidates = {label: np.zeros(n_params) for label in range(examples.class_count)}
    for _ in range(max_iter):
        for (label, plane), moments in _iter_class_moments(
            weighted_df, list(candidates.items()), n_params + 1
        ):
            residual = np.append(plane, -1.0)
            objective = plane @ plane / 2 + c * residual @ moments @ residual
            if objective > best_objectives[label]:
                candidates[label] = (plane + best_planes[label]) / 2
                continue
            best_planes[label], best_objectives[label] = plane, objective
            gradient = plane + 2 * c * moments[:-1] @ residual
            step = np.linalg.solve(
                np.eye(n_params) + 2 * c * moments[:-1, :-1], gradient
            )
            candidates[label] = plane - step
            if gradient @ step / 2 <= tol * objective:
                del candidates[label]
        if not candidates:
            break
    return LinearSvm(best_planes)


def _iter_class_moments(
    df: DataFrame, planes: list[tuple], side: int
) -> Iterator[tuple]:
    """Yield ``((label, plane), moments)``, batching classes per scan to bound the matrix size."""
    classes_per_scan = max(1, kernels.MAX_MATRIX_CELLS // side**2)
    for start in range(0, len(planes), classes_per_scan):
        chunk = planes[start : start + classes_per_scan]
        partials_df = df.mapInArrow(
            partial(_sum_moments, chunk, side), "cell long, amount double"
        )
        totals = (
            partials_df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
        )
        yield from zip(
            chunk, totals.sort_by("cell")["amount"].to_numpy().reshape(-1, side, side)
        )


def _sum_moments(
    planes: list[tuple], side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each class's ``side`` by ``side`` moment matrix for one partition.

    Sums the weighted outer products of ``[features, 1, target]`` over the rows inside the margin,
    where ``target`` is +1 for the class and -1 otherwise.
    """
    sums = np.zeros((len(planes), side, side))
    classes, coefficients = map(np.array, zip(*planes))
    for batch in kernels.slice_batches(batches, _CACHE_SHARE * max(side, len(planes))):
        labels = batch["label"].to_numpy()
        sqrt_weights = np.sqrt(batch["weight"].to_numpy())
        augmented = np.ones((len(labels), side))
        augmented[:, :-2] = kernels.as_matrix(batch["features"])
        targets = np.where(labels == classes[:, None], 1.0, -1.0)
        in_margin = targets * (coefficients @ augmented[:, :-1].T) < 1
        augmented *= sqrt_weights[:, None]
        gram = augmented.T @ augmented if in_margin.all(axis=1).any() else None
        for moments, class_targets, active in zip(
            sums, targets, map(np.flatnonzero, in_margin)
        ):
            if len(active) < len(augmented):
                weighted = augmented.take(active, axis=0)
                weighted[:, -1] *= class_targets.take(active)
                moments += weighted.T @ weighted
            else:
                # With all rows inside the margin, only the Gram matrix's target terms vary by class.
                gram[-1, :-1] = gram[:-1, -1] = (
                    class_targets * sqrt_weights
                ) @ augmented[:, :-1]
                moments += gram
    yield pa.record_batch({"cell": np.arange(sums.size), "amount": sums.ravel()})
