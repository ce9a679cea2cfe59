"""Access to a folder of Parquet tables and the intermediate results common to many queries.

The folder holds ``<name>.parquet`` for the raw sources (``spotify_tracks``, ``fma_tracks``,
``fma_echonest``, ``gtzan_features``), unparsed CSV input (``csv_records``), the taxonomy
(``genre_aliases``), previous runs (``model_runs``, ``predictions``) and ``search_terms``. A query
needs only the tables that it reads.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.config import Config
from tuneloom.jobs.dataset import load_raw
from tuneloom.jobs.model_ready import derive_features_and_split
from tuneloom.ml.model import GenreModel
from tuneloom.ml.registry import ModelRegistry
from tuneloom.ml.training import Trainer, plan_runs
from tuneloom.operators.cleaning import clean_listings
from tuneloom.operators.features import FeatureStatistics
from tuneloom.operators.integration import Catalogue
from tuneloom.operators.taxonomy import Taxonomy
from tuneloom.schema import (
    CLEANED_COLUMNS,
    FAMILY,
    FLAG_COLUMN,
    NUMERIC_COLUMNS,
    ROW_NO,
    SOURCE,
    SPLIT,
    TRAIN,
)
from tuneloom.sources.catalogue import SourcePaths, load_catalogue
from tuneloom.sources.kinds import ARCHIVE_FEATURES, ARCHIVE_METADATA, CLIPS, PRIMARY
from tuneloom.sources.stages import CLEANED, StageOutputStore
from tuneloom.storage import join_path, scratch_folder

MODELLING_COLUMNS = (SOURCE, ROW_NO, FAMILY, FLAG_COLUMN, *NUMERIC_COLUMNS)


class DataFolder:
    """Per-query access to a data folder. ``overrides`` replace default configuration values."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        **overrides: Any,
    ):
        self.spark = spark
        sources = (PRIMARY, ARCHIVE_METADATA, ARCHIVE_FEATURES, CLIPS)
        self.config = Config(
            output_dir=output_dir or scratch_folder(spark),
            sources=SourcePaths(
                *(table_path(data_dir, source.name) for source in sources)
            ),
            taxonomy=table_path(data_dir, "genre_aliases"),
            **overrides,
        )
        self.stages = StageOutputStore(spark, self.config.output_dir)

    def catalogue(self) -> Catalogue:
        """Load the raw sources in the canonical schema."""
        return load_catalogue(self.spark, self.config.sources)

    def cleaned(self, columns: Sequence[str] = (ROW_NO, *CLEANED_COLUMNS)) -> DataFrame:
        """Return the cleaned tracks, backed by a scratch table containing only ``columns``."""
        catalogue, taxonomy = load_raw(self.spark, self.config)
        return clean_listings(
            catalogue.condensed(), taxonomy, self.config.cleaning, columns
        )

    def store_cleaned(self) -> None:
        """Write the cleaned table to the stage output store for downstream jobs."""
        self.stages.save(CLEANED, self.cleaned())

    def model_ready(self) -> tuple[DataFrame, FeatureStatistics]:
        """Return each cleaned track's model inputs, family and split, plus feature statistics."""
        return derive_features_and_split(self.cleaned(MODELLING_COLUMNS), self.config)

    def trainer(
        self, tracks: DataFrame, statistics: FeatureStatistics | None
    ) -> Trainer:
        """Create a trainer for the train split of the model-ready tracks."""
        train_df = tracks.filter(col(SPLIT) == TRAIN)
        return Trainer(train_df, self.config.inputs, self.config.seed, statistics)

    def fit(
        self,
        model_name: str,
        tracks: DataFrame,
        statistics: FeatureStatistics | None = None,
    ) -> GenreModel:
        """Fit one model on the train split, using its first configured hyperparameter set."""
        run, *_ = plan_runs({model_name: self.config.models[model_name]})
        return self.trainer(tracks, statistics).fit(run)

    def promote(
        self, model_name: str, tracks: DataFrame, statistics: FeatureStatistics
    ) -> None:
        """Fit one model, then register and promote it for the scoring jobs."""
        registry = ModelRegistry(self.spark, self.config.output_dir)
        registry.add_and_promote(self.fit(model_name, tracks, statistics))


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data folder."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data folder without transforming it."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_taxonomy(spark: SparkSession, data_dir: str) -> Taxonomy:
    """Load the taxonomy from the data folder's alias table."""
    return Taxonomy(read_table(spark, data_dir, "genre_aliases"))
