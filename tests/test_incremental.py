"""Tests for incrementally merging deliveries into the cleaned table."""

import pytest

from tests.catalogues import FAMILIES, create_canonical_df, listing
from tests.support import collect_sorted_rows
from tuneloom.config import Config
from tuneloom.jobs.incremental import MergedTracks
from tuneloom.operators.cleaning import CleaningRules, clean_listings

DELIVERIES = [
    [
        listing(10, track_id="updated"),
        listing(11, track_id="deleted"),
        listing(12, track_id="stays dead", duration_ms=1),
        listing(13, track_id="waits", track_genre="pop"),
        listing(14, track_id=None),
        listing(15, track_id="loses its family", track_genre="ambient"),
        listing(16, track_id="changes family", track_genre="ambient"),
    ],
    [
        listing(20, track_id="stays dead"),
        listing(21, track_id="completes pop", track_genre="pop"),
        listing(22, track_id="updated", track_name="Too late"),
    ],
    [
        listing(1, track_id="updated", track_name="Earlier", energy=5.0),
        listing(2, track_id="deleted", duration_ms=1),
        listing(3, track_id=None, track_genre="metal"),
        listing(4, track_id="waits", track_genre=" "),
        listing(5, track_id="changes family"),
    ],
]


@pytest.fixture
def tracks(spark, tmp_path):
    rules = CleaningRules(min_class_rows=2)
    return MergedTracks(spark, Config(str(tmp_path), taxonomy=FAMILIES, cleaning=rules))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_each_incremental_merge_matches_full_rebuild(spark, tracks, order):
    ingested_listings = []
    for index in order:
        ingested_listings += DELIVERIES[index]
        tracks.merge(create_canonical_df(spark, DELIVERIES[index]))
        rebuilt_df = clean_listings(
            create_canonical_df(spark, ingested_listings), tracks.taxonomy, tracks.rules
        )
        assert collect_sorted_rows(tracks.read()) == collect_sorted_rows(rebuilt_df)
    assert [row[0] for row in collect_sorted_rows(tracks.read())] == [1, 3, 5, 13, 21]
