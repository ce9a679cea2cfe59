"""Queries that clean tracks, map their genres and profile data quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.functions.text import has_text
from tuneloom.jobs.dataset import clean_catalogue, load_raw, store_dropped_rows
from tuneloom.operators import profiling
from tuneloom.operators.cleaning import CleaningRules, mask_and_count, apply_track_rules
from tuneloom.operators.integration import LISTING_COUNT
from tuneloom.operators.ordering import keep_first
from tuneloom.plans.data_folder import DataFolder, read_table, read_taxonomy
from tuneloom.schema import (
    ARCHIVE_SOURCE,
    CLIP_SOURCE,
    GENRE,
    NUMERIC_COLUMNS,
    PRIMARY_SOURCE,
    ROW_NO,
    SOURCE,
)
from tuneloom.sources.kinds import ARCHIVE_METADATA, CLIPS, PRIMARY


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid, labelled row per source and track, with its genre family."""
    return DataFolder(spark, data_dir).cleaned()


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate labelled primary listings by track id, keeping the first and adding a count."""
    value_columns = [
        "track_name",
        "artists",
        "album_name",
        "popularity",
        "duration_ms",
        GENRE,
    ]
    labelled_df = read_table(spark, data_dir, PRIMARY.name).filter(has_text(GENRE))
    listings = labelled_df.select(ROW_NO, "track_id", *value_columns)
    return keep_first(listings, ["track_id"], [ROW_NO], LISTING_COUNT)


def mask_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric columns of primary listings with a valid duration, nulling invalid values."""
    listings = read_table(spark, data_dir, PRIMARY.name).select(
        ROW_NO, *NUMERIC_COLUMNS
    )
    return mask_and_count(listings.filter(CleaningRules().duration_is_possible()))


def map_genre_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each primary listing to its normalised label and genre family."""
    labels = read_table(spark, data_dir, PRIMARY.name).select(ROW_NO, GENRE)
    return read_taxonomy(spark, data_dir).match(labels).drop(GENRE)


def taxonomy_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxonomy lookup table, showing conflicting and unused aliases."""
    return read_taxonomy(spark, data_dir).usage(
        read_table(spark, data_dir, PRIMARY.name)
    )


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in each source that are missing from the taxonomy."""
    return read_taxonomy(spark, data_dir).misses(_read_raw_labels(spark, data_dir))


def rare_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each family's rows per source, flagging those too rare to keep or external-only."""
    config = DataFolder(spark, data_dir).config
    catalogue, taxonomy = load_raw(spark, config)
    tracks = apply_track_rules(catalogue.condensed(), taxonomy, config.cleaning)
    return profiling.compute_class_coverage(tracks, config.cleaning.min_class_rows)


def quarantine_dropped_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write listings dropped by cleaning to the quarantine table with a reason, and return them."""
    return store_dropped_rows(spark, DataFolder(spark, data_dir, output_dir).config)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary tracks listed under multiple families. The first listing sets the label."""
    listings = read_table(spark, data_dir, PRIMARY.name)
    return profiling.find_conflicting_labels(listings, read_taxonomy(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duplicate track ids in each source before cleaning."""
    listings = DataFolder(spark, data_dir).catalogue().listing_counts()
    return profiling.profile_duplicate_keys(listings, col(LISTING_COUNT))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per source and column before and after cleaning, to show what needs imputing."""
    config = DataFolder(spark, data_dir).config
    catalogue, taxonomy = load_raw(spark, config)
    return profiling.profile_nulls(
        catalogue, clean_catalogue(catalogue, taxonomy, config)
    )


def approx_catalogue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct tracks and labels in the raw sources in a single pass."""
    return profiling.estimate_distinct(_read_raw_labels(spark, data_dir))


def _read_raw_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the track ids and labels of the three labelled source tables."""
    sources = {
        PRIMARY_SOURCE: (PRIMARY.name, "track_id", GENRE),
        ARCHIVE_SOURCE: (ARCHIVE_METADATA.name, "track_id", "track_genre_top"),
        CLIP_SOURCE: (CLIPS.name, "filename", "label"),
    }
    source_dfs = (
        read_table(spark, data_dir, table).selectExpr(
            f"'{source}' AS {SOURCE}",
            f"string({key}) AS track_id",
            f"{label} AS {GENRE}",
        )
        for source, (table, key, label) in sources.items()
    )
    return reduce(DataFrame.union, source_dfs)
