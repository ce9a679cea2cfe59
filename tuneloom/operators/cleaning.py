"""Cleaning rules that turn raw listings into one validated, labelled row per track.

They apply in this order:

1. drop listings without a genre;
2. deduplicate by source and track, keeping the first listing;
3. drop tracks whose duration is non-null and out of range;
4. set descriptor values outside their domain to null;
5. map each genre to its family;
6. drop families with too few rows to train on.

The order matters: a track whose first labelled listing has an invalid duration is dropped, even if
a later listing is valid.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct, when

from tuneloom.functions.text import has_text
from tuneloom.operators.columns import coerce_numbers
from tuneloom.operators.joins import join_lookup, filter_by_keys, salted_join
from tuneloom.operators.ordering import keep_first
from tuneloom.operators.taxonomy import Taxonomy
from tuneloom.schema import (
    FAMILY,
    GENRE,
    META_ROW_NO,
    NUMERIC_COLUMNS,
    ROW_NO,
    SOURCE,
    TRACK_KEY,
    UNIT_DESCRIPTORS,
)
from tuneloom.storage import materialize

# SQL predicates for each descriptor's valid values. Popularity and loudness are unconstrained.
VALID_DOMAINS = {
    **dict.fromkeys(UNIT_DESCRIPTORS, "BETWEEN 0 AND 1"),
    "tempo": "> 0",
    "key": "BETWEEN 0 AND 11",
    "mode": "IN (0, 1)",
    "time_signature": "BETWEEN 3 AND 7",
}


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning thresholds. The duration bounds are inclusive."""

    min_duration_ms: float = 30_000
    max_duration_ms: float = 1_200_000
    min_class_rows: int = 10

    def duration_is_possible(self) -> Column:
        """Return a predicate that is true if the duration is null or within range."""
        duration = col("duration_ms")
        return duration.isNull() | duration.between(
            self.min_duration_ms, self.max_duration_ms
        )


def deduplicate_labelled_listings(
    listings: DataFrame, count_col: str | None = None
) -> DataFrame:
    """Keep the first labelled listing per source and track id (rules 1 and 2).

    All null ids within a source are treated as one track.
    """
    labelled_df = listings.filter(has_text(GENRE))
    return keep_first(labelled_df, TRACK_KEY, _get_order_columns(listings), count_col)


def track_key() -> Column:
    """Build ``track``, a null-safe string join key, from the track id and source."""
    return expr(f"concat_ws(':', track_id, hex({SOURCE})) AS track")


def mask_out_of_domain(tracks: DataFrame) -> DataFrame:
    """Set invalid values to null in the descriptor columns present (rule 4). Keeps all rows."""
    present_cols = set(tracks.columns)
    masked_cols = {
        name: expr(f"CASE WHEN {name} {domain} THEN {name} END")
        for name, domain in VALID_DOMAINS.items()
        if name in present_cols
    }
    return tracks.withColumns(masked_cols)


def mask_and_count(listings: DataFrame) -> DataFrame:
    """Cast and mask the numeric columns, counting the values set to null in ``masked_count``."""
    columns = [name for name in NUMERIC_COLUMNS if name in listings.columns]
    non_null_count = expr(
        " + ".join(["0", *(f"int({name} IS NOT NULL)" for name in columns)])
    )
    masked = mask_out_of_domain(
        coerce_numbers(listings.withColumn("masked_count", non_null_count))
    )
    return masked.withColumn("masked_count", col("masked_count") - non_null_count)


def apply_track_rules(
    listings: DataFrame, taxonomy: Taxonomy, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Apply rules 1 to 5, which can be evaluated independently for each track."""
    tracks = deduplicate_labelled_listings(listings).filter(
        rules.duration_is_possible()
    )
    return taxonomy.with_family(mask_out_of_domain(tracks))


def class_sizes(tracks: DataFrame, label_col: str = FAMILY) -> DataFrame:
    """Count the rows in each class as ``class_rows``."""
    return tracks.groupBy(label_col).agg(count("*").alias("class_rows"))


def drop_rare_classes(
    tracks: DataFrame,
    min_rows: int,
    label_col: str = FAMILY,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Drop classes with fewer than ``min_rows`` rows (rule 6).

    Pass ``sizes`` to reuse precomputed :func:`class_sizes`.
    """
    sizes = class_sizes(tracks, label_col) if sizes is None else sizes
    return filter_by_keys(
        tracks, sizes.filter(col("class_rows") >= min_rows), label_col
    )


def clean_listings(
    listings: DataFrame,
    taxonomy: Taxonomy,
    rules: CleaningRules = CleaningRules(),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply all six rules and append ``genre_family``, optionally selecting only ``columns``.

    The listings are read and shuffled once, eagerly. Class counts come from the materialised
    result, which later passes can scan without recomputation.
    """
    cleaned_df = apply_track_rules(listings, taxonomy, rules)
    columns = columns or cleaned_df.columns
    materialized_df = materialize(cleaned_df.select(*dict.fromkeys([*columns, FAMILY])))
    return drop_rare_classes(materialized_df, rules.min_class_rows).select(*columns)


def get_dropped_listings(
    listings: DataFrame, taxonomy: Taxonomy, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the listings that :func:`clean_listings` drops, with the first rule each one fails.

    ``reason`` is ``unlabelled``, ``duplicate``, ``duration`` or ``rare_class``. For a duplicate,
    ``first_row_no`` identifies the listing retained by deduplication.
    """
    order_cols = _get_order_columns(listings)
    deduped_df = materialize(
        taxonomy.with_family(deduplicate_labelled_listings(listings, "copies")).select(
            track_key(),
            struct(*order_cols).alias("chosen"),
            "copies",
            rules.duration_is_possible().alias("is_possible"),
            FAMILY,
        )
    )
    drop_reason = when(~col("is_possible"), "duration").when(
        col("class_rows") < rules.min_class_rows, "rare_class"
    )
    affected_tracks_df = (
        join_lookup(
            deduped_df, class_sizes(deduped_df.filter("is_possible")), [FAMILY], "left"
        )
        .select("track", "chosen", "copies", drop_reason.alias("fate"))
        .filter("copies > 1 OR fate IS NOT NULL")
    )
    keyed_df = listings.filter(has_text(GENRE)).select("*", track_key())
    is_duplicate = struct(*order_cols) != col("chosen")
    labelled = salted_join(keyed_df, affected_tracks_df, ["track"]).select(
        *listings.columns,
        when(is_duplicate, "duplicate").otherwise(col("fate")).alias("reason"),
        when(is_duplicate, col("chosen")[ROW_NO]).alias("first_row_no"),
    )
    unlabelled = listings.filter(~has_text(GENRE)).withColumn(
        "reason", lit("unlabelled")
    )
    return labelled.filter("reason IS NOT NULL").unionByName(
        unlabelled, allowMissingColumns=True
    )


def _get_order_columns(listings: DataFrame) -> list[str]:
    return [ROW_NO, META_ROW_NO] if META_ROW_NO in listings.columns else [ROW_NO]
