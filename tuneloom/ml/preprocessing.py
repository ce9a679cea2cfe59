"""Imputation, standard scaling and one-hot encoding of the model inputs.

MLlib's own stages differ in ways that change results: its imputer's median is approximate and never
interpolated, its scaler uses the sample standard deviation, and neither handles an all-null column.
The statistics here come from exact aggregates and are applied in a single projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    desc,
    expr,
    isnull,
    posexplode,
    row_number,
)

from tuneloom.concurrency import run_concurrently
from tuneloom.functions.literals import sql_double, sql_name, sql_text
from tuneloom.operators.columns import coerce_numbers, unpivot_features, require_columns
from tuneloom.operators.features import ModelInputs
from tuneloom.operators.joins import settle
from tuneloom.operators.quantiles import exact_quantiles
from tuneloom.session import ensure_codegen_method_limit

_MOMENTS = (
    "count(*) - count(value) AS filled_rows",
    "count(value) / count(*) AS known",
    "avg(value) AS mean",
    "var_pop(value) AS variance",
    "min(value) = max(value) AS is_constant",
)


@dataclass(frozen=True)
class NumericInput:
    """Imputation and standardisation parameters for a numeric feature."""

    name: str
    fill: float
    mean: float
    scale: float

    def slots(self) -> dict[str, str]:
        """Return the name and SQL expression of this input's feature vector slot."""
        imputed = f"coalesce({sql_name(self.name)}, {sql_double(self.fill)})"
        return {
            self.name: f"({imputed} - {sql_double(self.mean)}) / {sql_double(self.scale)}"
        }


@dataclass(frozen=True)
class CategoricalInput:
    """Imputation and one-hot encoding parameters. Unseen categories are encoded as all zeros."""

    name: str
    fill: str
    categories: Sequence[str]

    def slots(self) -> dict[str, str]:
        """Return the names and SQL expressions of this input's feature vector slots."""
        imputed = (
            f"coalesce({_category_to_string_sql(self.name)}, {sql_text(self.fill)})"
        )
        return {
            f"{self.name}={c}": f"double({imputed} = {sql_text(c)})"
            for c in self.categories
        }


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessor that outputs numeric features followed by one-hot encoded categories."""

    numeric: Sequence[NumericInput]
    categorical: Sequence[CategoricalInput]

    @classmethod
    def fit(cls, rows: DataFrame, inputs: ModelInputs = ModelInputs()) -> Preprocessor:
        """Fit imputation values, scaling and categories. All-null inputs are excluded."""
        require_columns(rows, inputs.features, "The training table")
        ensure_codegen_method_limit(rows.sparkSession)
        fit_numeric = partial(_fit_numeric_inputs, rows, inputs.numeric)
        fit_categorical = partial(
            _fit_categorical_inputs, rows, inputs.categorical, inputs.max_categories
        )
        return cls(*run_concurrently(rows.sparkSession, [fit_numeric, fit_categorical]))

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Preprocessor:
        """Deserialise a preprocessor from the output of :meth:`to_dict`."""
        return cls(
            [NumericInput(**entry) for entry in data["numeric"]],
            [CategoricalInput(**entry) for entry in data["categorical"]],
        )

    def to_dict(self) -> dict[str, Any]:
        """Return the fitted parameters as a JSON-serialisable dict."""
        return asdict(self)

    @property
    def input_names(self) -> list[str]:
        """The columns that :meth:`transform` reads."""
        return [entry.name for entry in (*self.numeric, *self.categorical)]

    @property
    def slot_names(self) -> list[str]:
        """The names of the feature vector slots, in order."""
        return [
            name
            for entry in (*self.numeric, *self.categorical)
            for name in entry.slots()
        ]

    def transform(self, rows: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the feature vector as an array of finite doubles. Supports streaming DataFrames."""
        require_columns(rows, self.input_names, "The table to be scored")
        ensure_codegen_method_limit(rows.sparkSession)
        slot_exprs = [
            sql
            for e in (*self.numeric, *self.categorical)
            for sql in e.slots().values()
        ]
        coerced_df = coerce_numbers(rows, [entry.name for entry in self.numeric])
        vector = expr(f"array({', '.join(slot_exprs)})").cast("array<double>")
        return coerced_df.withColumn(output_col, vector)


def compute_scaling_statistics(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's null count, fill value, and mean and scale after imputation.

    All-null features are omitted. The fill value is the exact median. The scale is the population
    standard deviation, or 1 for a constant column. The moments of the non-null values are adjusted
    for the imputed rows in closed form, which avoids an extra pass.
    """
    coerced_df = coerce_numbers(rows, features)
    # Grouping by feature index is much cheaper than by name. It is also faster than one wide
    # aggregate over all features, which has too many fields for Spark's code generation.
    values_df = coerced_df.select(
        posexplode(array(*features)).alias("position", "value")
    )
    moments = values_df.groupBy("position").agg(*map(expr, _MOMENTS))
    find_medians = partial(
        exact_quantiles, values_df, ["position"], {"fill_value": 0.5}
    )
    moments, medians = run_concurrently(
        rows.sparkSession, [partial(settle, moments), find_medians]
    )
    names_sql = ", ".join(map(sql_text, features))
    variance_sql = "known * (variance + (1 - known) * pow(mean - fill_value, 2))"
    return moments.join(medians, "position").selectExpr(
        f"array({names_sql})[position] AS feature",
        "filled_rows",
        "fill_value",
        "if(is_constant, fill_value, known * mean + (1 - known) * fill_value) AS mean_value",
        f"if(is_constant OR {variance_sql} = 0, 1D, sqrt({variance_sql})) AS scale_value",
    )


def build_category_index(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the slot index, fill flag and post-imputation row count per feature and category.

    Slots are numbered from 0 in code point order. Nulls are imputed with the most frequent
    category, with ties broken by the lowest slot index.
    """
    counts_df = _count_categories(rows, features)
    window = Window.partitionBy("feature")
    frequency_window = window.orderBy(isnull("category"), desc("count"), "category")
    null_count = F.sum(expr("if(category IS NULL, count, 0)")).over(window)
    ranked_df = counts_df.withColumns(
        {
            "slot_no": row_number().over(window.orderBy(asc_nulls_last("category")))
            - 1,
            "is_fill": row_number().over(frequency_window) == 1,
            "nulls": null_count,
        }
    )
    return ranked_df.filter("category IS NOT NULL").selectExpr(
        "feature",
        "category",
        "slot_no",
        "is_fill",
        "count + if(is_fill, nulls, 0) AS fitted_rows",
    )


def with_category_usage(
    slots: DataFrame, rows: DataFrame, features: Sequence[str], name: str
) -> DataFrame:
    """Add per-slot counts of another dataset, ``rows``, to :func:`build_category_index` output."""
    counts = _count_categories(rows, features)
    nulls = counts.filter("category IS NULL").selectExpr("feature", "count AS nulls")
    joined = slots.join(counts, ["feature", "category"], "left").join(
        nulls, "feature", "left"
    )
    usage_count = expr("coalesce(count, 0) + if(is_fill, coalesce(nulls, 0), 0)")
    return joined.select(*slots.columns, usage_count.alias(name))


def _category_to_string_sql(name: str) -> str:
    """Build SQL that casts a category to string. Whole floats lose the decimal: 1.0 is ``1``."""
    column = sql_name(name)
    string_sql = f"string({column})"
    is_integral = (
        f"typeof({column}) IN ('double', 'float') AND endswith({string_sql}, '.0')"
    )
    return f"if({is_integral}, substring_index({string_sql}, '.', 1), {string_sql})"


def _count_categories(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    cast_df = rows.withColumns(
        {name: expr(_category_to_string_sql(name)) for name in features}
    )
    categories_df = unpivot_features(cast_df, features).withColumnRenamed(
        "value", "category"
    )
    return categories_df.groupBy("feature", "category").count()


def _fit_numeric_inputs(rows: DataFrame, features: Sequence[str]) -> list[NumericInput]:
    if not features:
        return []
    fitted = {
        row.feature: NumericInput(
            row.feature, row.fill_value, row.mean_value, row.scale_value
        )
        for row in compute_scaling_statistics(rows, features).collect()
    }
    return [fitted[name] for name in features if name in fitted]


def _fit_categorical_inputs(
    rows: DataFrame, features: Sequence[str], limit: int
) -> list[CategoricalInput]:
    if not features:
        return []
    slots = build_category_index(rows, features).head(limit + 1)
    if len(slots) > limit:
        raise ValueError(
            f"The inputs have over {limit} categories. Raise inputs.max_categories."
        )
    modes = {slot.feature: slot.category for slot in slots if slot.is_fill}
    return [
        CategoricalInput(
            name, modes[name], sorted(s.category for s in slots if s.feature == name)
        )
        for name in features
        if name in modes
    ]
