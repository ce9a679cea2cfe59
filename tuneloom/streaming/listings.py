"""Streaming queries over incoming listings from the primary catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from tuneloom.functions.text import has_text
from tuneloom.ml.model import GenreModel
from tuneloom.operators.cleaning import CleaningRules, mask_out_of_domain
from tuneloom.operators.ordering import keep_first
from tuneloom.operators.taxonomy import Taxonomy
from tuneloom.schema import FAMILY, GENRE, ROW_NO, TRACK_COLUMNS
from tuneloom.shipping import ship_package
from tuneloom.sources.tables import build_primary_listings
from tuneloom.streaming.io import StreamTables, state_on_disk

ACCEPTED = "accepted_listings"
QUARANTINED = "quarantined_listings"
FIRST_LISTINGS = "first_listings"
CLASS_COUNTS = "class_counts"
SCORED = "scored_listings"


def start_ingest(
    listings: DataFrame,
    tables: StreamTables,
    taxonomy: Taxonomy,
    rules: CleaningRules = CleaningRules(),
) -> list[StreamingQuery]:
    """Route each listing to the accepted or quarantine table with its validation ``outcome``.

    Accepted rows have out-of-domain values masked and their genre family added. Rejected rows
    (``unlabelled`` or invalid ``duration``) are quarantined after conversion, without cleaning.
    The queries are stateless because rows are not deduplicated.
    """
    outcome = (
        when(~has_text(GENRE), "unlabelled")
        .when(~rules.duration_is_possible(), "duration")
        .otherwise("accepted")
    )
    validated = build_primary_listings(listings).withColumn("outcome", outcome)
    accepted = taxonomy.with_family(
        mask_out_of_domain(validated.filter("outcome = 'accepted'"))
    )
    rejected = validated.filter("outcome != 'accepted'").withColumn(
        FAMILY, lit(None).cast("string")
    )
    columns = [ROW_NO, *TRACK_COLUMNS, FAMILY, "outcome"]
    return [
        tables.append(ACCEPTED, accepted.select(*columns)),
        tables.append(QUARANTINED, rejected.select(*columns)),
    ]


def start_first_listings(
    listings: DataFrame, tables: StreamTables
) -> list[StreamingQuery]:
    """Deduplicate and count labelled listings per track, keeping the lowest ``row_no``."""
    labelled = listings.filter(has_text(GENRE)).select(
        ROW_NO, "track_id", "track_name", GENRE
    )
    first_listings = keep_first(labelled, ["track_id"], [ROW_NO], "listing_count")
    with state_on_disk(listings.sparkSession):
        return [tables.upsert(FIRST_LISTINGS, first_listings, ["track_id"])]


def start_class_counts(
    listings: DataFrame, tables: StreamTables, taxonomy: Taxonomy
) -> list[StreamingQuery]:
    """Count labelled listings, and those with unmapped genres, per export day and family."""
    daily_genres = listings.filter(
        has_text(GENRE) & col("exported_at").isNotNull()
    ).select(to_date("exported_at").alias("export_day"), GENRE)
    keys = ["export_day", FAMILY]
    counts = (
        taxonomy.match(daily_genres)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS listing_count"),
            expr("count_if(NOT is_mapped) AS unmapped_count"),
        )
    )
    return [tables.upsert(CLASS_COUNTS, counts, keys)]


def start_scoring(
    listings: DataFrame, tables: StreamTables, model: GenreModel
) -> list[StreamingQuery]:
    """Append a prediction for every listing, including those with missing values."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored = model.score_listings(
            build_primary_listings(batch_df), [ROW_NO, "track_id"]
        )
        return scored.select(ROW_NO, "track_id", "prediction", "confidence")

    # Ship the package to executors up front: files added in a batch may be scoped to this query.
    ship_package(listings.sparkSession)
    return [tables.append_batches(SCORED, listings, score_batch)]
