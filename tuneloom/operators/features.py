"""Feature engineering: the 22 features derived from a track's descriptors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tuneloom.concurrency import run_concurrently
from tuneloom.functions.buckets import Buckets
from tuneloom.functions.literals import sql_double
from tuneloom.operators.columns import coerce_numbers, unpivot_features
from tuneloom.operators.quantiles import exact_quantiles
from tuneloom.schema import FAMILY, FLAG_COLUMN, NUMERIC_COLUMNS

# Row-level SQL expressions that need no table statistics.
INTERACTIONS = {
    "energy_acoustic_ratio": "try_divide(energy, acousticness + 0.001D)",
    "dance_valence_score": "danceability * valence",
    "energy_danceability_score": "energy * danceability",
    "acoustic_instrumental_score": "acousticness * instrumentalness",
    "speech_energy_score": "speechiness * energy",
    "valence_energy_score": "valence * energy",
    "liveness_energy_score": "liveness * energy",
    "acoustic_energy_balance": "acousticness - energy",
    "duration_minutes": "duration_ms / 60000",
}

# Maps each bucketed feature to its input column, upper bounds and bucket labels.
BUCKETS = {
    "duration_bucket": (
        "duration_ms",
        Buckets([150_000, 300_000], ["short", "mid", "long"]),
    ),
    "speechiness_tier": (
        "speechiness",
        Buckets([0.33, 0.66], ["music", "mixed", "speech"]),
    ),
    "tempo_bucket": (
        "tempo",
        Buckets([90, 120, 150], ["slow", "medium", "fast", "very_fast"]),
    ),
    "popularity_bucket": (
        "popularity",
        Buckets([25, 50, 75], ["niche", "emerging", "popular", "mainstream"]),
    ),
    "energy_bucket": ("energy", Buckets([0.35, 0.7], ["low", "mid", "high"])),
    "acousticness_bucket": (
        "acousticness",
        Buckets([0.25, 0.65], ["electric", "mixed", "acoustic"]),
    ),
    "valence_bucket": ("valence", Buckets([0.33, 0.66], ["dark", "neutral", "bright"])),
}

# Binary features. A track with null instrumentalness is treated as vocal.
FLAGS = {
    "major_minor_flag": "CASE mode WHEN 1 THEN 'major' WHEN 0 THEN 'minor' END",
    "instrumentalness_flag": "if(instrumentalness >= 0.5, 'instrumental', 'vocal')",
}

# Derived features, in the column order of the model-ready table.
DERIVED_NUMERIC_FEATURES = (
    "energy_acoustic_ratio",
    "dance_valence_score",
    "loudness_normalized",
    "tempo_normalized",
    "energy_danceability_score",
    "acoustic_instrumental_score",
    "speech_energy_score",
    "valence_energy_score",
    "liveness_energy_score",
    "acoustic_energy_balance",
    "tempo_energy_score",
    "popularity_energy_score",
    "duration_minutes",
)
DERIVED_CATEGORICAL_FEATURES = (
    "duration_bucket",
    "speechiness_tier",
    "major_minor_flag",
    "tempo_bucket",
    "popularity_bucket",
    "energy_bucket",
    "acousticness_bucket",
    "instrumentalness_flag",
    "valence_bucket",
)
DERIVED_FEATURES = (*DERIVED_NUMERIC_FEATURES, *DERIVED_CATEGORICAL_FEATURES)
SCALED_FEATURES = tuple(
    name for name in DERIVED_NUMERIC_FEATURES if name not in INTERACTIONS
)


@dataclass(frozen=True)
class ModelInputs:
    """A model's feature columns and target column."""

    numeric: Sequence[str] = (*NUMERIC_COLUMNS, *DERIVED_NUMERIC_FEATURES)
    categorical: Sequence[str] = (FLAG_COLUMN, *DERIVED_CATEGORICAL_FEATURES)
    target: str = FAMILY
    max_categories: int = 10_000
    """Cardinality limit that guards against ID columns: each category adds a vector dimension."""

    @property
    def features(self) -> tuple[str, ...]:
        """All feature columns: numeric first, then categorical."""
        return (*self.numeric, *self.categorical)


@dataclass(frozen=True)
class FeatureStatistics:
    """Table-level statistics for the scaled features; ``None`` for a column with no values.

    Store them with the model so that a new row's features do not depend on its batch.
    """

    min_loudness: float | None
    max_loudness: float | None
    min_tempo: float | None
    max_tempo: float | None
    median_popularity: float | None

    @classmethod
    def measure(cls, tracks: DataFrame) -> FeatureStatistics:
        """Compute exact statistics, ignoring nulls, NaN and infinities."""
        numeric_df = coerce_numbers(tracks, ["loudness", "tempo", "popularity"])
        ranges = numeric_df.selectExpr(
            "min(loudness)", "max(loudness)", "min(tempo)", "max(tempo)"
        )
        popularity = unpivot_features(numeric_df, ["popularity"])
        min_max_row, median_row = run_concurrently(
            tracks.sparkSession,
            [
                ranges.first,
                lambda: exact_quantiles(popularity, ["feature"], {"q2": 0.5}).first(),
            ],
        )
        return cls(*min_max_row, median_row.q2 if median_row else None)

    def formulas(self) -> dict[str, str]:
        """Return SQL for the scaled features. Values outside the fitted range are not clipped."""
        tempo_sql = _min_max_scale_sql("tempo", self.min_tempo, self.max_tempo)
        popularity_sql = f"coalesce(popularity, {sql_double(self.median_popularity)})"
        return {
            "loudness_normalized": _min_max_scale_sql(
                "loudness", self.min_loudness, self.max_loudness
            ),
            "tempo_normalized": tempo_sql,
            "tempo_energy_score": f"{tempo_sql} * energy",
            "popularity_energy_score": f"{popularity_sql} * energy",
        }


def with_row_features(tracks: DataFrame) -> DataFrame:
    """Add the 18 row-level features. See :func:`with_features` for how inputs are handled."""
    return coerce_numbers(tracks).withColumns(_build_row_features())


def with_features(
    tracks: DataFrame, statistics: FeatureStatistics | None = None
) -> DataFrame:
    """Add or replace all 22 derived features, using statistics from ``tracks`` by default.

    Numeric columns are coerced to finite doubles, and missing ones are added as null columns.
    If ``statistics`` is provided, this is a simple projection and supports streaming DataFrames.
    """
    statistics = statistics or FeatureStatistics.measure(tracks)
    scaled = {name: expr(formula) for name, formula in statistics.formulas().items()}
    features = _build_row_features() | scaled
    return coerce_numbers(tracks).withColumns(
        {name: features[name] for name in DERIVED_FEATURES}
    )


def _build_row_features() -> dict[str, Column]:
    exprs = {name: expr(formula) for name, formula in (INTERACTIONS | FLAGS).items()}
    return exprs | {
        name: buckets.of(column) for name, (column, buckets) in BUCKETS.items()
    }


def _min_max_scale_sql(column: str, low: float | None, high: float | None) -> str:
    """Return SQL to scale to [0, 1]. A constant or empty column yields 0.5, even for null values."""
    if low == high:
        return sql_double(0.5)
    return (
        f"(({column} - {sql_double(low)}) / ({sql_double(high)} - {sql_double(low)}))"
    )
