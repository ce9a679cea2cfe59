"""Data-quality profiles of the raw and the cleaned catalogue."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tuneloom.functions.numbers import to_number
from tuneloom.functions.text import has_text
from tuneloom.operators.columns import coerce_numbers, project
from tuneloom.operators.integration import Catalogue, count_nulls
from tuneloom.operators.joins import create_local_table
from tuneloom.operators.taxonomy import Taxonomy
from tuneloom.schema import (
    FAMILY,
    GENRE,
    PRIMARY_SOURCE,
    ROW_NO,
    SOURCE,
    SOURCES,
    TRACK_COLUMNS,
    TRACK_KEY,
)

# An HLL sketch with 2**14 registers takes 16 KB and has a standard error of 0.8 percent.
_SKETCH_BITS = 14


def audit_numeric_casts(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Count the null, parsed and rejected values when casting each string column to a number.

    ``features`` maps each reported feature name to its raw string column.
    """
    parsed_df = project(
        df,
        features.values(),
        {f"_{name}": to_number(column) for name, column in features.items()},
    )
    summaries = [expr(f"""struct(
            '{name}' AS feature,
            count(*) - count({column}) AS null_rows,
            count(_{name}) AS number_rows,
            count({column}) - count(_{name}) AS rejected_rows,
            min(_{name}) AS min_value,
            max(_{name}) AS max_value,
            avg(_{name}) AS mean_value)""") for name, column in features.items()]
    return parsed_df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def profile_duplicate_keys(
    listings: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Summarise duplicate track ids per source, treating null as a key value.

    ``weight`` is the number of listings each row represents and defaults to one.
    """
    weight = lit(1) if weight is None else weight
    key_counts = listings.groupBy(*TRACK_KEY).agg(F.sum(weight).alias("key_rows"))
    return key_counts.groupBy(SOURCE).agg(
        expr("sum(key_rows) AS row_count"),
        expr("count(*) AS key_count"),
        expr("sum(key_rows) - count(*) AS duplicate_rows"),
        expr("count_if(key_rows > 1) AS repeated_keys"),
        expr("max(key_rows) AS largest_key_rows"),
        expr("sum(if(track_id IS NULL, key_rows, 0)) AS null_key_rows"),
    )


def profile_nulls(catalogue: Catalogue, cleaned: DataFrame) -> DataFrame:
    """Count nulls per source and column before and after cleaning."""

    def unpivot_counts(counts: DataFrame, stage: str) -> DataFrame:
        df = counts.unpivot(
            [SOURCE, "row_count"], TRACK_COLUMNS, "column_name", f"{stage}_nulls"
        )
        return df.withColumnRenamed("row_count", f"{stage}_rows")

    raw_counts = unpivot_counts(catalogue.null_counts(), "raw")
    cleaned_counts = unpivot_counts(
        count_nulls(cleaned, [SOURCE], TRACK_COLUMNS), "cleaned"
    )
    return (
        raw_counts.join(cleaned_counts, [SOURCE, "column_name"], "left")
        .fillna(0, ["cleaned_rows", "cleaned_nulls"])
        .withColumn("cleaned_null_share", try_divide("cleaned_nulls", "cleaned_rows"))
    )


def compute_class_coverage(
    tracks: DataFrame,
    min_class_rows: int,
    sources: Sequence[str] = SOURCES,
    primary_source: str = PRIMARY_SOURCE,
) -> DataFrame:
    """Count each family's rows per source, and flag retained and external-only families."""
    source_counts = [
        count_if(col(SOURCE) == name).alias(f"{name}_rows") for name in sources
    ]
    meets_min_rows = count("*") >= min_class_rows
    is_trainable = count_if(col(SOURCE) == primary_source) > 0
    return tracks.groupBy(FAMILY).agg(
        *source_counts,
        count("*").alias("total_rows"),
        meets_min_rows.alias("is_kept"),
        (meets_min_rows & ~is_trainable).alias("is_external_only"),
    )


def find_conflicting_labels(listings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Find track ids that map to multiple genre families in a single source's listings."""
    labelled_df = listings.filter(col("track_id").isNotNull() & has_text(GENRE))
    family_counts = (
        taxonomy.with_family(labelled_df.select(ROW_NO, "track_id", GENRE))
        .groupBy("track_id", FAMILY)
        .agg(count("*").alias("listings"), F.min(ROW_NO).alias(ROW_NO))
    )
    track_stats = family_counts.groupBy("track_id").agg(
        F.sum("listings").alias("listing_count"),
        count("*").alias("family_count"),
        min_by(FAMILY, ROW_NO).alias("first_family"),
        min_by(FAMILY, struct(-col("listings"), FAMILY)).alias("top_family"),
        F.max("listings").alias("top_count"),
    )
    return track_stats.filter("family_count > 1")


def estimate_medians(
    df: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute each feature's exact count, min and max, and its approximate median.

    Runs in a single pass. The median is accurate to within ``rank_error``.
    """
    accuracy = sketch_accuracy(rank_error)
    summaries = [expr(f"""struct(
            '{name}' AS feature,
            count({name}) AS value_count,
            min({name}) AS min_value,
            percentile_approx({name}, 0.5, {accuracy}) AS median_estimate,
            max({name}) AS max_value)""") for name in features]
    numeric_df = coerce_numbers(df, features)
    return numeric_df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def sketch_accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy for a rank error, with a 2x safety margin."""
    return int(2 / rank_error)


def estimate_distinct(
    listings: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Count rows and estimate distinct track ids and raw labels, per source and for ``all``.

    ``sources`` lists the sources to report even if they are empty. The total merges the
    per-source sketches to avoid a second scan.
    """
    sketches = listings.groupBy(SOURCE).agg(
        count("*").alias("row_count"),
        hll_sketch_estimate(
            hll_sketch_agg(_hash_for_sketch("track_id"), _SKETCH_BITS)
        ).alias("tracks"),
        hll_sketch_agg(_hash_for_sketch(GENRE), _SKETCH_BITS).alias("labels"),
    )
    expected_sources = create_local_table(
        listings.sparkSession, zip(sources), f"{SOURCE} string"
    )
    exploded_df = sketches.unionByName(
        expected_sources, allowMissingColumns=True
    ).withColumn(SOURCE, explode(array(SOURCE, lit("all"))))
    estimates = exploded_df.groupBy(SOURCE).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("tracks").alias("track_estimate"),
        hll_sketch_estimate(hll_union_agg("labels")).alias("label_estimate"),
    )
    return estimates.fillna(0)


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null values so that empty strings, which HLL sketches skip, are still counted."""
    return when(col(column).isNotNull(), xxhash64(column))
