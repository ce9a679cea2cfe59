"""Queries that train a single model or a hyperparameter grid and score tracks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.functions.text import normalize_label
from tuneloom.jobs.evaluation import label_unlabelled_listings
from tuneloom.jobs.model_ready import derive_features_and_split
from tuneloom.ml.mllib import LogisticClassifier
from tuneloom.ml.model import GenreModel
from tuneloom.ml.registry import ModelRegistry
from tuneloom.ml.training import Run, Trainer, plan_runs
from tuneloom.operators.features import ModelInputs, with_features
from tuneloom.operators.joins import create_local_table
from tuneloom.operators.splitting import assign_splits
from tuneloom.plans.data_folder import MODELLING_COLUMNS, DataFolder
from tuneloom.schema import (
    ARCHIVE_SOURCE,
    EXTERNAL,
    FAMILY,
    GENRE,
    PRIMARY_SOURCE,
    ROW_NO,
    SHARED_DESCRIPTORS,
    SOURCE,
    SPLIT,
    VALIDATION,
)
from tuneloom.storage import materialize

LOGISTIC = "logistic_regression"

# Coefficients converge more slowly than predictions, so the export tightens the default tolerance.
COEFFICIENT_TOLERANCE = 1e-4

TUNING_GRIDS = {
    "dummy": {},
    LOGISTIC: {"C": [0.01, 1.0]},
    "random_forest": {"n_estimators": [10, 20], "max_depth": [4, 8]},
}


def train_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a majority-class baseline and score primary tracks."""
    folder = DataFolder(spark, data_dir, inputs=ModelInputs(numeric=(), categorical=()))
    tracks = assign_splits(folder.cleaned([SOURCE, ROW_NO, FAMILY]))
    return _score_primary(folder.fit("dummy", tracks), tracks)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced multinomial logistic regression and score primary tracks."""
    return _fit_and_score(DataFolder(spark, data_dir), LOGISTIC)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced random forest of 100 fully grown trees and score primary tracks."""
    return _fit_and_score(DataFolder(spark, data_dir), "random_forest")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees for 50 iterations and score primary tracks."""
    return _fit_and_score(DataFolder(spark, data_dir), "gradient_boosting")


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train class-balanced linear support vector classifiers and score primary tracks."""
    return _fit_and_score(DataFolder(spark, data_dir), "linear_svm").drop("confidence")


def train_fine_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratify, train and score primary tracks on the normalised genre instead of the family."""
    folder = DataFolder(spark, data_dir, inputs=ModelInputs(target="label_key"))
    cleaned = folder.cleaned([*MODELLING_COLUMNS, GENRE])
    relabelled = materialize(cleaned.withColumn("label_key", normalize_label(GENRE)))
    tracks, statistics = derive_features_and_split(relabelled, folder.config)
    return _score_primary(folder.fit(LOGISTIC, tracks, statistics), tracks)


def train_shared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the eight descriptors shared by the primary and archive sources, and score both."""
    shared_inputs = ModelInputs(numeric=SHARED_DESCRIPTORS, categorical=())
    folder = DataFolder(spark, data_dir, inputs=shared_inputs)
    tracks, statistics = folder.model_ready()
    model = folder.fit(LOGISTIC, tracks, statistics)
    columns = [SOURCE, ROW_NO, FAMILY, SPLIT]
    scored = model.score(
        tracks.filter(col(SOURCE).isin(PRIMARY_SOURCE, ARCHIVE_SOURCE)), columns
    )
    return scored.select(*columns, "prediction", "confidence")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's intercept (term 0) and coefficients, fitted on all primary tracks."""
    tracks = with_features(DataFolder(spark, data_dir).cleaned(MODELLING_COLUMNS))
    trainer = Trainer(tracks.filter(col(SOURCE) == PRIMARY_SOURCE))
    classifier = trainer.fit(Run(LOGISTIC, {"tol": COEFFICIENT_TOLERANCE})).classifier
    if isinstance(classifier, LogisticClassifier):
        terms = classifier.coefficients()
    else:
        terms = np.zeros((len(trainer.classes), trainer.examples.width + 1))
    rows = [
        (trainer.classes[index], term, value)
        for (index, term), value in np.ndenumerate(terms)
    ]
    return create_local_table(
        spark, rows, f"{FAMILY} string, term_no int, coefficient double"
    )


def score_external(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score external tracks with a saved and reloaded logistic model, flagging label matches."""
    folder = DataFolder(spark, data_dir, output_dir)
    tracks, statistics = folder.model_ready()
    folder.promote(LOGISTIC, tracks, statistics)
    model = ModelRegistry(spark, folder.config.output_dir).promoted()
    columns = [SOURCE, ROW_NO, FAMILY]
    scored = model.check(tracks.filter(col(SPLIT) == EXTERNAL), columns)
    return scored.select(*columns, "prediction", "confidence", "is_match")


def score_unlabelled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the family of each unlabelled primary listing with the saved logistic model."""
    folder = DataFolder(spark, data_dir, output_dir)
    folder.promote(LOGISTIC, *folder.model_ready())
    return label_unlabelled_listings(spark, folder.config)


def _fit_and_score(folder: DataFolder, model_name: str) -> DataFrame:
    tracks, statistics = folder.model_ready()
    return _score_primary(folder.fit(model_name, tracks, statistics), tracks)


def _score_primary(model: GenreModel, tracks: DataFrame) -> DataFrame:
    columns = [ROW_NO, model.target, SPLIT]
    scored = model.score(tracks.filter(col(SOURCE) == PRIMARY_SOURCE), columns)
    return scored.select(*columns, "prediction", "confidence")
