"""Labelled training data and the base interface for fitted classifiers."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass, field
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, percentile_approx

from tuneloom.functions.literals import constant
from tuneloom.ml import kernels
from tuneloom.operators.cleaning import class_sizes
from tuneloom.operators.joins import join_lookup, create_local_table, settle, summarize
from tuneloom.shipping import ship_package
from tuneloom.storage import checkpoint

MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 500_000

# "balanced" gives every class the same total weight, None or "none" weights all rows equally,
# and a mapping sets explicit weights by class name.
ClassWeight = str | Mapping[str, float] | None


class Classifier(ABC):
    """Base class for fitted classifiers. Classes are indexed by name in code point order."""

    kind: ClassVar[str]
    """The type identifier saved with the classifier."""

    gives_probabilities: ClassVar[bool] = True

    @abstractmethod
    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add per-class ``scores`` from the ``features`` array. The argmax is the prediction."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a saved classifier."""


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add the class size as ``class_rows`` and a balanced class ``weight`` with a mean of 1."""
    counts = settle(class_sizes(df.filter(col(label_col).isNotNull()), label_col))
    total, n_classes = summarize(counts, "sum(class_rows)", "count(*)")
    weights = counts.withColumn(
        "weight", lit(total) / (float(n_classes) * col("class_rows"))
    )
    return join_lookup(df, weights, [label_col], "left")


def with_codes(df: DataFrame, edges: np.ndarray) -> DataFrame:
    """Add a binary ``codes`` column with a one-byte bin index for each value in ``features``."""
    ship_package(df.sparkSession)

    @arrow_udf("binary")
    def encode_features(features: pa.Array) -> pa.Array:
        return kernels.pack_codes(
            kernels.bin_features(kernels.as_matrix(features), edges)
        )

    return df.withColumn("codes", encode_features("features"))


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed rows of ``features`` (an array) and ``label`` (an index into ``classes``)."""

    rows: DataFrame
    classes: tuple[str, ...]
    class_sizes: tuple[int, ...]
    width: int
    _prepared: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _locks: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def build(
        cls, df: DataFrame, class_counts: Mapping[str, int], n_features: int
    ) -> TrainingSet:
        """Build a training set from ``features`` and ``class_name``, label-encoding the classes."""
        classes = tuple(sorted(class_counts))
        schema = "label int, class_name string"
        labels = create_local_table(df.sparkSession, enumerate(classes), schema)
        indexed_df = checkpoint(
            join_lookup(df, labels, ["class_name"], "left").drop("class_name")
        )
        return cls(
            indexed_df,
            classes,
            tuple(class_counts[name] for name in classes),
            n_features,
        )

    @property
    def count(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes)

    @property
    def class_count(self) -> int:
        """The number of classes."""
        return len(self.class_sizes)

    @property
    def task_count(self) -> int:
        """The partition count for binned rows: a multiple of the core count, given enough rows."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        waves = math.ceil(self.count / (cores * MAX_ROWS_PER_TASK))
        return min(cores * waves, math.ceil(self.count / MIN_ROWS_PER_TASK))

    def prepared(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Return ``compute()``, cached under ``key`` for all fits on this data. Thread-safe."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._prepared:
                self._prepared[key] = compute()
            return self._prepared[key]

    def class_weights(self, spec: ClassWeight) -> np.ndarray:
        """Return the sample weight for each class. Classes missing from a mapping default to 1."""
        if spec in ("balanced", "balanced_subsample"):
            return self.count / (self.class_count * np.array(self.class_sizes, float))
        weights = {} if spec in (None, "none") else spec
        if not isinstance(weights, Mapping) or min(weights.values(), default=1) <= 0:
            raise ValueError(
                f"class_weight is 'balanced', 'none' or positive weights: {spec!r}"
            )
        return np.array([float(weights.get(name, 1)) for name in self.classes])

    def weighted(self, spec: ClassWeight) -> DataFrame:
        """Add ``weight`` and coalesce small partitions to cut overhead in repeated cheap passes."""
        weights = constant(self.class_weights(spec).tolist(), "array<double>")
        df = self.rows.coalesce(math.ceil(self.count / MIN_ROWS_PER_TASK))
        return df.withColumn("weight", weights[col("label")])

    def for_mllib(self, spec: ClassWeight) -> DataFrame:
        """Return weighted rows with metadata that lets MLlib skip counting features and classes."""
        vector_metadata = {"ml_attr": {"num_attrs": self.width}}
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": self.class_count}}
        return self.weighted(spec).select(
            array_to_vector("features").alias("vector", metadata=vector_metadata),
            col("label").cast("double").alias("label", metadata=label_metadata),
            "weight",
        )

    def bin_edges(self, bins: int) -> np.ndarray:
        """Return ``bins - 1`` quantiles per feature, from its minimum up. Robust to outliers."""
        percentiles = constant(
            [i / (bins - 1) for i in range(bins - 1)], "array<double>"
        )
        features = (expr(f"features[{index}]") for index in range(self.width))
        sketches = [
            percentile_approx(feature, percentiles, 1000) for feature in features
        ]
        return self.prepared(
            ("edges", bins), lambda: np.array(self.rows.agg(*sketches).first())
        )
