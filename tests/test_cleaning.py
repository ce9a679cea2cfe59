"""Tests for canonical columns, the genre taxonomy and cleaning rules."""

import random

import pytest

from tests.catalogues import FAMILIES, create_canonical_df, listing, create_raw_df
from tests.support import collect_sorted_rows
from tuneloom.genres import GENRE_FAMILIES
from tuneloom.operators.cleaning import (
    CleaningRules,
    clean_listings,
    get_dropped_listings,
    mask_and_count,
)
from tuneloom.operators.columns import MissingColumnsError, canonicalize
from tuneloom.operators.integration import Catalogue, count_nulls
from tuneloom.operators.taxonomy import Taxonomy, build_alias_table
from tuneloom.schema import CANONICAL_COLUMNS, TRACK_COLUMNS
from tuneloom.sources import tables

KEEP_ALL_CLASSES = CleaningRules(min_class_rows=1)


@pytest.fixture(scope="module")
def taxonomy(spark):
    return Taxonomy(build_alias_table(spark, FAMILIES))


@pytest.fixture
def survivors(spark, taxonomy):
    """Provide a function that cleans listings and returns the sorted row numbers it retains."""

    def clean(*listings, rules=KEEP_ALL_CLASSES):
        cleaned = clean_listings(create_canonical_df(spark, listings), taxonomy, rules)
        return sorted(row.row_no for row in cleaned.collect())

    return clean


def test_error_lists_all_missing_columns(spark):
    incomplete = create_raw_df(spark, [listing(1)]).drop("tempo", "track_genre")
    with pytest.raises(
        MissingColumnsError, match="spotify source lacks .*: tempo, track_genre"
    ):
        tables.build_primary_listings(incomplete)


def test_canonicalize_adds_casts_and_orders_columns(table):
    raw = table(
        "extra int, tempo string, track_id long, explicit boolean", (1, " 90 ", 7, True)
    )
    (row,) = canonicalize(raw, "somewhere").collect()
    assert tuple(row.asDict()) == CANONICAL_COLUMNS
    non_null = {
        name: value for name, value in row.asDict().items() if value is not None
    }
    assert non_null == {
        "track_id": "7",
        "explicit": 1.0,
        "tempo": 90.0,
        "source_dataset": "somewhere",
    }


def test_builtin_taxonomy_maps_known_labels_and_passes_through_unknown_labels(
    spark, table
):
    taxonomy = Taxonomy(build_alias_table(spark, GENRE_FAMILIES))
    labels = table(
        "track_genre string",
        *zip(["Hip Hop", "R&B", "world music", "unknown style", None]),
    )
    assert taxonomy.entries.count() == 126
    assert collect_sorted_rows(taxonomy.match(labels)) == [
        (None, None, None, False),
        ("Hip Hop", "hip-hop", "hip_hop_rnb", True),
        ("R&B", "r-n-b", "hip_hop_rnb", True),
        ("unknown style", "unknown-style", "unknown-style", False),
        ("world music", "world-music", "latin_world", True),
    ]


def test_last_label_definition_takes_precedence(spark):
    families = {"A": ["b", "shared"], "B": ["a", "Shared!"], "C": []}
    assert collect_sorted_rows(
        Taxonomy(build_alias_table(spark, families)).entries.drop("definition_count")
    ) == [
        ("a", "B", True),
        ("b", "B", True),
        ("c", "C", False),
        ("shared", "B", True),
    ]


def test_duration_filter_is_inclusive_and_keeps_nulls(survivors):
    durations = [29_999, 30_000, 1_200_000, 1_200_001, None]
    assert survivors(*(listing(n, duration_ms=d) for n, d in enumerate(durations))) == [
        1,
        2,
        4,
    ]


def test_deduplicates_to_first_labelled_listing_before_duration_filter(survivors):
    retained_row_numbers = survivors(
        listing(2, track_id="lost"),
        listing(1, track_id="lost", duration_ms=5),
        listing(3, track_id="saved", track_genre="\t"),
        listing(4, track_id="saved"),
        listing(5, track_id="Saved"),
        listing(7, track_id=None),
        listing(6, track_id=None),
    )
    assert retained_row_numbers == [4, 5, 6]


def test_class_counts_span_sources_and_deduplication_is_per_source(spark, taxonomy):
    genres = ["rock"] * 3 + ["Metal"] * 2 + ["pop"] * 4
    listings = [listing(n, track_genre=genre) for n, genre in enumerate(genres)]
    archive = create_canonical_df(
        spark, [*listings, listing(9, track_genre="pop")], "fma"
    )
    combined = create_canonical_df(spark, listings).union(archive)
    assert collect_sorted_rows(
        clean_listings(combined, taxonomy).groupBy("genre_family").count()
    ) == [("rock", 10)]


def test_invalid_values_are_masked_and_counted_once(spark):
    invalid = {
        "energy": 1.01,
        "valence": float("nan"),
        "tempo": 0.0,
        "key": -1,
        "mode": 2,
    }
    boundary_values = {
        "energy": 1.0,
        "key": 11,
        "time_signature": 3,
        "popularity": -5,
        "tempo": None,
    }
    masked = mask_and_count(
        create_raw_df(spark, [listing(1, **invalid), listing(2, **boundary_values)])
    )
    first, second = masked.orderBy("row_no").collect()
    assert [first[name] for name in invalid] == [None] * 5
    assert {name: second[name] for name in boundary_values} == boundary_values
    assert (first.masked_count, second.masked_count) == (5, 0)
    assert {row.masked_count for row in mask_and_count(masked).collect()} == {0}


def test_cleaning_is_idempotent(spark, taxonomy):
    listings = [
        listing(1, energy=7.0),
        listing(2, track_id="t1"),
        listing(3, track_genre="POP"),
    ]
    cleaned = clean_listings(
        create_canonical_df(spark, listings), taxonomy, KEEP_ALL_CLASSES
    )
    assert collect_sorted_rows(
        clean_listings(cleaned, taxonomy, KEEP_ALL_CLASSES)
    ) == collect_sorted_rows(cleaned)


def test_dropped_listings_report_first_applicable_reason(spark, taxonomy):
    listings = [
        listing(1, track_genre=None, duration_ms=1),
        listing(2, track_id=None, duration_ms=1),
        listing(3, track_id=None),
        listing(4, track_genre="pop"),
        listing(5),
        listing(6),
    ]
    dropped = get_dropped_listings(
        create_canonical_df(spark, listings), taxonomy, CleaningRules(min_class_rows=2)
    )
    assert collect_sorted_rows(dropped.select("row_no", "reason", "first_row_no")) == [
        (1, "unlabelled", None),
        (2, "duration", None),
        (3, "duplicate", 2),
        (4, "rare_class", None),
    ]


def test_archive_optimizations_match_many_to_many_join(spark, table, taxonomy):
    rng = random.Random(11)
    ids = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, None]
    features = [
        (n, rng.choice([*ids, 9]), rng.choice(["0.5", "x", None])) for n in range(40)
    ]
    metadata = [
        (
            n,
            rng.choice(ids),
            rng.choice(["rock", "pop", " ", None]),
            rng.choice([f"title {n}", None]),
        )
        for n in range(25)
    ]
    archive = tables.build_archive_listings(
        table("row_no long, track_id long, audio_features_energy string", *features),
        table("row_no long, track_id long, genre string, title string", *metadata),
    )
    catalogue = Catalogue(create_canonical_df(spark, [listing(1)]), archive)
    all_listings = catalogue.listings()
    condensed = catalogue.condensed()

    def collect_cleaned_rows(listings):
        tracks = clean_listings(listings, taxonomy, KEEP_ALL_CLASSES)
        return collect_sorted_rows(tracks.select("row_no", *CANONICAL_COLUMNS))

    assert collect_cleaned_rows(condensed) == collect_cleaned_rows(all_listings)
    assert catalogue.count() == all_listings.count()
    assert collect_sorted_rows(catalogue.null_counts()) == collect_sorted_rows(
        count_nulls(all_listings, ["source_dataset"], TRACK_COLUMNS)
    )
