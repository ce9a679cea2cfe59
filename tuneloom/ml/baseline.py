"""Majority-class baseline for model comparison."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from tuneloom.functions.literals import constant
from tuneloom.ml.examples import Classifier, TrainingSet
from tuneloom.storage import join_path, read_json, write_json


@dataclass(frozen=True)
class MajorityClass(Classifier):
    """Assigns probability 1 to the most frequent training class, regardless of the features."""

    kind: ClassVar[str] = "majority"

    winner: int
    class_count: int

    def with_scores(self, df: DataFrame) -> DataFrame:
        scores = [float(index == self.winner) for index in range(self.class_count)]
        return df.withColumn("scores", constant(scores, "array<double>"))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, join_path(path, "majority.json"), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MajorityClass:
        return cls(**read_json(spark, join_path(path, "majority.json")))


def fit_majority(examples: TrainingSet) -> MajorityClass:
    """Select the class with the highest unweighted row count. Ties go to the first class."""
    class_sizes = examples.class_sizes
    return MajorityClass(class_sizes.index(max(class_sizes)), len(class_sizes))
