"""Tests for dashboard metrics, search and sampling."""

import random

import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from tuneloom.operators import exploration
from tuneloom.operators.profiling import estimate_distinct
from tuneloom.operators.search import search


def test_empty_selection_returns_totals_without_class_rows(table):
    tracks = table(
        "source_dataset string, genre_family string", ("b", "x"), ("a", "x"), ("a", "")
    )
    assert collect_sorted_rows(exploration.overview(tracks, [])) == [
        ("sources", "a", 0, 1),
        ("sources", "b", 0, 2),
        ("totals", "classes", 2, 2),
        ("totals", "sources", 2, 3),
        ("totals", "tracks", 3, 1),
    ]


def test_box_plot_whiskers_end_at_extreme_values_within_fences(table):
    values = [("a", v) for v in (-20.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 12.1, None)]
    rows = [
        (n, *entry) for n, entry in enumerate([*values, ("one", 0.4), ("none", None)])
    ]
    box_stats = exploration.compute_box_statistics(
        table("row_no long, genre_family string, x double", *rows), ["x"]
    )
    assert_same_rows(
        box_stats,
        [("a", "x", 9, 1.0, 2.0, 4.0, 6.0, 12.0, 2), ("one", "x", 1, *[0.4] * 5, 0)],
    )


@pytest.mark.parametrize("max_scanned_terms", [500, 0])
def test_search_matches_brute_force(table, max_scanned_terms):
    rng = random.Random(2)

    def generate_text(length_limit):
        return "".join(rng.choices("abÉ .*%_\\🎵", k=rng.randrange(length_limit)))

    tracks = [
        (n, rng.choice([generate_text(30), None]), rng.choice([generate_text(9), None]))
        for n in range(150)
    ]
    tracks.append((150, "x" * 3000 + "The Very End", ""))
    queries = list(
        enumerate(
            [
                *(generate_text(5) for _ in range(40)),
                None,
                "\xa0",
                " VERY END\t",
                "a",
                "a",
            ]
        )
    )

    expected = []
    for search_id, query in queries:
        term = (query or "").strip().lower()
        hits = [
            t
            for t in tracks
            if term and any(term in (field or "").lower() for field in t[1:])
        ]
        expected += [
            (search_id, rank, *track) for rank, track in enumerate(hits[:7], start=1)
        ]
    result = search(
        table("row_no long, track_name string, artists string", *tracks),
        table("search_id long, query_text string", *queries),
        limit=7,
        max_scanned_terms=max_scanned_terms,
    )
    assert_same_rows(result, expected)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000).toDF("row_no")
    sample = collect_sorted_rows(exploration.draw_sample(df, 200, seed=1))
    assert [rank for rank, _ in sample] == list(range(1, 201))
    assert len({row_no for _, row_no in sample}) == 200
    assert 75 < sum(row_no < 500 for _, row_no in sample) < 125
    assert (
        collect_sorted_rows(exploration.draw_sample(df.repartition(7), 200, seed=1))
        == sample
    )
    assert collect_sorted_rows(exploration.draw_sample(df, 200, seed=2)) != sample
    assert exploration.draw_sample(df.limit(3), 200).count() == 3


def test_distinct_estimates_include_empty_strings_and_empty_sources(table):
    listings = table(
        "source_dataset string, track_id string, track_genre string",
        *[
            ("spotify", "1", ""),
            ("spotify", "1", "rock"),
            ("spotify", None, None),
            ("fma", "1", "rock"),
        ],
    )
    assert collect_sorted_rows(estimate_distinct(listings)) == [
        ("all", 4, 2, 2),
        ("fma", 1, 1, 1),
        ("gtzan", 0, 0, 0),
        ("spotify", 3, 1, 2),
    ]
