"""Feature ablation: measure how a fitted model degrades when input columns are missing."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from tuneloom.ml.model import GenreModel
from tuneloom.operators.joins import create_local_table, settle
from tuneloom.operators.metrics import count_outcomes, compute_summary_metrics
from tuneloom.schema import FLAG_COLUMN, NUMERIC_COLUMNS, SHARED_DESCRIPTORS

BASE_COLUMNS = (FLAG_COLUMN, *NUMERIC_COLUMNS)
BASELINE_SCENARIO = "none"

# Columns to mask per scenario: each column individually, and all that an external source lacks.
SCENARIOS = {
    **{name: {name} for name in BASE_COLUMNS},
    "like_fma": set(BASE_COLUMNS) - set(SHARED_DESCRIPTORS),
    "like_gtzan": set(BASE_COLUMNS) - {"tempo"},
}


def compute_ablation_scores(
    model: GenreModel,
    tracks_df: DataFrame,
    scenarios: Mapping[str, Collection[str]] = SCENARIOS,
) -> DataFrame:
    """Evaluate the model on labelled tracks for the baseline and every scenario in one pass.

    Masked columns are set to null and the features are recomputed. ``changed_rows`` and
    ``macro_f1_drop`` compare each scenario with the unmasked baseline, named ``none``.
    """
    scenario_names = [BASELINE_SCENARIO, *scenarios]
    labelled_df = tracks_df.select(
        col(model.target).cast("string").alias("label"), *BASE_COLUMNS
    )
    baseline_df = model.score_listings(labelled_df, labelled_df.columns)
    exploded_df = baseline_df.select(
        *labelled_df.columns,
        col("prediction").alias("usual"),
        explode(lit(scenario_names)).alias("scenario"),
    )
    masked_in = {
        name: [s for s in scenarios if name in scenarios[s]] for name in BASE_COLUMNS
    }
    masked_df = exploded_df.withColumns(
        {
            name: when(~col("scenario").isin(masked_in[name]), col(name))
            for name in masked_in
        }
    )
    scored_df = model.score_listings(masked_df, ["scenario", "label", "usual"])
    compared_df = scored_df.withColumn("is_changed", expr("prediction != usual"))
    outcomes_df = settle(count_outcomes(compared_df, ["scenario", "is_changed"]))

    changed_rows = expr("sum(if(is_changed, row_count, 0)) AS changed_rows")
    results_df = settle(
        create_local_table(
            tracks_df.sparkSession, zip(scenario_names), "scenario string"
        )
        .join(compute_summary_metrics(outcomes_df, ["scenario"]), "scenario", "left")
        .join(outcomes_df.groupBy("scenario").agg(changed_rows), "scenario", "left")
        .fillna(0, ["row_count", "changed_rows"])
        .select("scenario", "row_count", "changed_rows", "accuracy", "macro_f1")
    )
    baseline_f1 = (
        results_df.filter(col("scenario") == BASELINE_SCENARIO).first().macro_f1
    )
    return results_df.withColumn("macro_f1_drop", lit(baseline_f1) - col("macro_f1"))
