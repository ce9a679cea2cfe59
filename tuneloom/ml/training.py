"""Hyperparameter grids and training for the five model families."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tuneloom.concurrency import run_concurrently
from tuneloom.ml.baseline import fit_majority
from tuneloom.ml.boosting import fit_boosted_trees
from tuneloom.ml.examples import Classifier, TrainingSet
from tuneloom.ml.forest_growth import fit_forest
from tuneloom.ml.mllib import fit_logistic
from tuneloom.ml.model import GenreModel
from tuneloom.ml.preprocessing import Preprocessor
from tuneloom.ml.svm import fit_linear_svm
from tuneloom.operators.columns import require_columns
from tuneloom.operators.features import FeatureStatistics, ModelInputs
from tuneloom.operators.splitting import DEFAULT_SEED

Grid = Mapping[str, Sequence[Any]]

FITTERS: dict[str, Callable[..., Classifier]] = {
    "dummy": fit_majority,
    "logistic_regression": fit_logistic,
    "random_forest": fit_forest,
    "gradient_boosting": fit_boosted_trees,
    "linear_svm": fit_linear_svm,
}

# Default models and hyperparameter grids, used unless overridden in the configuration.
DEFAULT_GRIDS: dict[str, Grid] = {
    "dummy": {},
    "logistic_regression": {"C": [1.0]},
    "random_forest": {"n_estimators": [100], "max_depth": [None]},
    "gradient_boosting": {
        "n_estimators": [50],
        "learning_rate": [0.08],
        "max_depth": [3],
    },
    "linear_svm": {"C": [1.0]},
}


@dataclass(frozen=True)
class Run:
    """A model with one set of hyperparameters. Fails fast on unknown model or parameter names."""

    model_name: str
    params: Mapping[str, Any] = field(default_factory=dict)
    number: int = 1

    def __post_init__(self):
        if self.model_name not in FITTERS:
            choices = ", ".join(FITTERS)
            raise ValueError(
                f"Unknown model {self.model_name!r}. Choose from: {choices}."
            )
        unknown_params = [
            name for name in self.params if name.lower() not in self._accepted
        ]
        if unknown_params:
            raise ValueError(
                f"{self.model_name} has no parameter {', '.join(unknown_params)}. "
                f"It takes: {', '.join(self._accepted) or 'none'}."
            )

    @property
    def name(self) -> str:
        """The model name suffixed with the run's number within its grid."""
        return f"{self.model_name}_{self.number}"

    def fit(self, examples: TrainingSet, seed: int) -> Classifier:
        """Fit the classifier. Parameter names are case-insensitive."""
        kwargs = {"seed": seed} if "seed" in self._accepted else {}
        kwargs |= {name.lower(): value for name, value in self.params.items()}
        return FITTERS[self.model_name](examples, **kwargs)

    @property
    def _accepted(self) -> list[str]:
        return list(inspect.signature(FITTERS[self.model_name]).parameters)[1:]


def plan_runs(grids: Mapping[str, Grid | None]) -> list[Run]:
    """Return one run per model and parameter combination. A model without a grid gets one run."""
    runs = []
    for model_name, grid in grids.items():
        choices = (
            [(name, value) for value in values] for name, values in (grid or {}).items()
        )
        combinations = enumerate(product(*choices), start=1)
        runs += [
            Run(model_name, dict(params), number) for number, params in combinations
        ]
    return runs


class Trainer:
    """Fits multiple runs on one training table, which is preprocessed and materialised only once.

    ``statistics`` are the statistics used to compute the table's derived features. Models need them
    to score raw listings.
    """

    def __init__(
        self,
        train: DataFrame,
        inputs: ModelInputs = ModelInputs(),
        seed: int = DEFAULT_SEED,
        statistics: FeatureStatistics | None = None,
    ):
        require_columns(train, [*inputs.features, inputs.target], "The training table")
        self.target = inputs.target
        self.seed = seed
        self.statistics = statistics
        labelled_df = train.withColumn(
            "class_name", col(inputs.target).cast("string")
        ).filter("class_name IS NOT NULL")
        # Safe to collect: the counts are smaller than the model, which has parameters per class.
        count_classes = labelled_df.groupBy("class_name").count().collect
        fit_preprocessor = partial(Preprocessor.fit, labelled_df, inputs)
        counts, self.preprocessor = run_concurrently(
            train.sparkSession, [count_classes, fit_preprocessor]
        )
        if not (class_sizes := dict(counts)):
            raise ValueError("There are no labelled rows to train on.")
        self.classes = sorted(class_sizes)
        vectors = self.preprocessor.transform(labelled_df).select(
            "features", "class_name"
        )
        self.examples = TrainingSet.build(
            vectors, class_sizes, len(self.preprocessor.slot_names)
        )

    def fit(self, run: Run) -> GenreModel:
        """Fit one run. Falls back to the majority baseline with one class or no usable features."""
        is_trainable = self.examples.class_count > 1 and self.examples.width > 0
        classifier = (
            run.fit(self.examples, self.seed)
            if is_trainable
            else fit_majority(self.examples)
        )
        return GenreModel(
            run.name,
            self.target,
            self.classes,
            self.preprocessor,
            classifier,
            self.statistics,
        )
