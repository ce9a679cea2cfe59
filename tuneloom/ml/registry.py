"""Registry that stores trained models and tracks the active one."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tuneloom.ml.model import GenreModel
from tuneloom.storage import join_path, read_latest_commit, publish_commit


class ModelRegistry:
    """Append-only model store. Promotion atomically publishes a pointer to the model, so scoring
    jobs keep using the previous model while a sweep is running or if it fails.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.root = join_path(output_dir, "models")

    def new_sweep_folder(self) -> str:
        """Return a unique path for a new sweep."""
        return join_path(self.root, f"sweep-{uuid.uuid4().hex[:12]}")

    def promote(self, model_path: str) -> None:
        """Set the active model, which must be saved in one of this registry's sweep folders."""
        previous = read_latest_commit(self.spark, self.root)
        pointer = {"model": model_path.removeprefix(f"{self.root}/")}
        publish_commit(
            self.spark, self.root, previous["version"] + 1 if previous else 0, pointer
        )

    def add_and_promote(self, model: GenreModel) -> None:
        """Save and promote a model that was fitted outside a sweep."""
        path = join_path(self.new_sweep_folder(), model.run_name)
        model.save(self.spark, path)
        self.promote(path)

    def has_promoted(self) -> bool:
        """Return whether any model has been promoted."""
        return read_latest_commit(self.spark, self.root) is not None

    def promoted(self) -> GenreModel:
        """Load the active model."""
        pointer = read_latest_commit(self.spark, self.root)
        if pointer is None:
            raise FileNotFoundError(
                f"No model has been promoted in {self.root}. Run `tuneloom train` first."
            )
        return GenreModel.load(self.spark, join_path(self.root, pointer["model"]))
