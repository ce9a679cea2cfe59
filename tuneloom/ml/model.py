"""A trained genre model, bundling everything needed to run inference on listings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from tuneloom.functions.literals import constant
from tuneloom.ml.baseline import MajorityClass
from tuneloom.ml.boosting import BoostedTrees
from tuneloom.ml.examples import Classifier
from tuneloom.ml.forest import Forest
from tuneloom.ml.mllib import LogisticClassifier
from tuneloom.ml.preprocessing import Preprocessor
from tuneloom.ml.svm import LinearSvm
from tuneloom.operators.cleaning import mask_out_of_domain
from tuneloom.operators.columns import require_columns
from tuneloom.operators.features import FeatureStatistics, with_features
from tuneloom.storage import exists, join_path, read_json, write_json

_CLASSIFIER_TYPES = {
    classifier.kind: classifier
    for classifier in (
        MajorityClass,
        LogisticClassifier,
        Forest,
        BoostedTrees,
        LinearSvm,
    )
}
_MANIFEST = "model.json"


@dataclass(frozen=True)
class GenreModel:
    """A classifier with its ordered class labels, preprocessor and feature statistics."""

    run_name: str
    target: str
    classes: Sequence[str]
    preprocessor: Preprocessor
    classifier: Classifier
    statistics: FeatureStatistics | None = None

    def score(self, tracks: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Predict a class for every model-ready row. The label is not needed and never read.

        Returns ``keep_cols`` plus ``prediction``, ``confidence``, ``probabilities`` and
        ``classes``. ``confidence`` and ``probabilities`` are null if the classifier does not output
        probabilities. Ties resolve to the lowest class index.
        """
        # Nest passthrough columns in a struct to avoid name collisions with classifier columns.
        packed_df = tracks.withColumn(
            "kept", struct(lit(0).alias("_filler"), *keep_cols)
        )
        features_df = self.preprocessor.transform(packed_df).select("kept", "features")
        scored_df = self.classifier.with_scores(features_df)
        probabilities_expr = f"if({self.classifier.gives_probabilities}, scores, NULL)"
        return (
            scored_df.withColumn(
                "classes", constant(list(self.classes), "array<string>")
            )
            .selectExpr(
                "kept.*",
                "element_at(classes, int(array_position(scores, array_max(scores)))) AS prediction",
                f"array_max({probabilities_expr}) AS confidence",
                f"{probabilities_expr} AS probabilities",
                "classes",
            )
            .drop("_filler")
        )

    def check(self, tracks: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Run :meth:`score` and add ``label`` (the target cast to string) and ``is_match``."""
        require_columns(
            tracks, [*self.preprocessor.input_names, self.target], "The table to check"
        )
        labelled_df = tracks.withColumn("label", col(self.target).cast("string"))
        scored_df = self.score(labelled_df, [*keep_cols, "label"])
        return scored_df.withColumn("is_match", expr("prediction <=> label"))

    def score_listings(
        self, listings: DataFrame, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Mask out-of-domain values in canonical listings, derive features and run :meth:`score`.

        Features use the statistics saved with the model, so results do not depend on the batch.
        """
        if self.statistics is None:
            raise ValueError(
                f"The model {self.run_name} was trained without feature statistics."
            )
        return self.score(
            with_features(mask_out_of_domain(listings), self.statistics), keep_cols
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The manifest is written last as a success marker."""
        if exists(spark, join_path(path, _MANIFEST)):
            raise FileExistsError(f"There is a model at {path} already.")
        self.classifier.save(spark, join_path(path, "classifier"))
        manifest = {
            "run_name": self.run_name,
            "target": self.target,
            "classes": list(self.classes),
            "classifier": self.classifier.kind,
            "preprocessor": self.preprocessor.to_dict(),
            "statistics": self.statistics and asdict(self.statistics),
        }
        write_json(spark, join_path(path, _MANIFEST), manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GenreModel:
        """Load a saved model."""
        if not exists(spark, join_path(path, _MANIFEST)):
            raise FileNotFoundError(
                f"There is no model at {path}. Run `tuneloom train` first."
            )
        manifest = read_json(spark, join_path(path, _MANIFEST))
        classifier_type = _CLASSIFIER_TYPES[manifest["classifier"]]
        return cls(
            run_name=manifest["run_name"],
            target=manifest["target"],
            classes=manifest["classes"],
            preprocessor=Preprocessor.from_dict(manifest["preprocessor"]),
            classifier=classifier_type.load(spark, join_path(path, "classifier")),
            statistics=manifest["statistics"]
            and FeatureStatistics(**manifest["statistics"]),
        )
