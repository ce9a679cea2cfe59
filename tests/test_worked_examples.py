"""Tests that compare queries on small synthetic inputs with hand-computed results."""

import pytest

from tests.catalogues import FAMILIES, listing, create_raw_df
from tests.support import assert_same_rows
from tuneloom.operators.drift import compute_source_drift
from tuneloom.operators.taxonomy import build_alias_table
from tuneloom.plans.index import all_queries
from tuneloom.schema import SHARED_DESCRIPTORS

PREDICTIONS_SCHEMA = """
    prediction_id long, run_id long, split_name string, track_id string, label string,
    prediction string, probabilities array<double>"""
CLIPS_SCHEMA = "row_no long, filename string, label string"
METADATA_SCHEMA = (
    "row_no long, track_id long, track_genre_top string, track_title string"
)


@pytest.fixture
def query(spark, tmp_path):
    """Write the given tables, listings and a small taxonomy to Parquet and run a query on them."""

    def run(name, listings=(), **tables):
        tables["spotify_tracks"] = create_raw_df(spark, listings)
        tables["genre_aliases"] = build_alias_table(spark, FAMILIES)
        for table_name, df in tables.items():
            df.coalesce(1).write.parquet(f"{tmp_path}/{table_name}.parquet")
        return all_queries()[name](spark, str(tmp_path))

    return run


def make_prediction_row(
    label,
    prediction,
    probabilities=None,
    run=1,
    split="test",
    track_id=None,
    prediction_id=0,
):
    return prediction_id, run, split, track_id, label, prediction, probabilities


def test_costly_errors_count_each_direction_against_all_labelled_rows(query, table):
    rows = [make_prediction_row("rock", "latin_world")] * 2 + [
        make_prediction_row("latin_world", "rock")
    ]
    rows += [
        make_prediction_row("Rock", "latin_world"),
        make_prediction_row("pop", "pop"),
        make_prediction_row(None, "rock"),
    ]
    rows += [make_prediction_row(None, "rock", run=2)]
    assert_same_rows(
        query("costly_errors", predictions=table(PREDICTIONS_SCHEMA, *rows)),
        [
            (1, "test", "rock", "latin_world", 2, 1, 0.6),
            (1, "test", "pop", "jazz_blues_classical", 0, 0, 0.0),
            (1, "test", "jazz_blues_classical", "electronic", 0, 0, 0.0),
            (1, "test", "jazz_blues_classical", "hip_hop_rnb", 0, 0, 0.0),
            (1, "test", "acoustic_folk_country", "electronic", 0, 0, 0.0),
        ],
    )


def test_confidence_curve_thresholds_are_inclusive(query, table):
    rows = [
        make_prediction_row("a", "a", [0.35, 0.65]),
        make_prediction_row("a", "b", [0.8, 0.2]),
        make_prediction_row("a", "a"),
    ]
    rows += [
        make_prediction_row("b", "b", [0.35, 0.35]),
        make_prediction_row(None, "a", [1.0, 0.0]),
    ]
    assert_same_rows(
        query("confidence_curve", predictions=table(PREDICTIONS_SCHEMA, *rows)),
        [
            (1, "test", 35, 3, 0.75, 2 / 3),
            (1, "test", 50, 2, 0.5, 0.5),
            (1, "test", 65, 2, 0.5, 0.5),
            (1, "test", 80, 1, 0.25, 0.0),
            (1, "test", 95, 0, 0.0, None),
        ],
    )


def test_label_conflicts_are_detected_at_genre_family_level(query):
    labels_by_track = {"tie": ["\xa0", "rock", "POP"], "two": ["pop", "metal", "rock"]}
    labels_by_track[None] = ["pop", "rock"]
    pairs = [
        (track_id, label)
        for track_id, labels in labels_by_track.items()
        for label in labels
    ]
    pairs += [("same", "rock"), ("same", "metal"), ("Same", "pop")]
    listings = [
        listing(n, track_id=pair[0], track_genre=pair[1])
        for n, pair in enumerate(pairs)
    ]
    expected = [("tie", 2, 2, "rock", "pop", 1), ("two", 3, 2, "pop", "rock", 2)]
    assert_same_rows(query("label_conflicts", listings), expected)


def test_unmapped_labels_report_most_frequent_spelling(query, table):
    labels = ["lo fi", "Lo-Fi", "ska", "ska", "SKA", "Metal", " ", None]
    result_df = query(
        "unmapped_labels",
        [listing(n, track_genre=label) for n, label in enumerate(labels)],
        fma_tracks=table(METADATA_SCHEMA, (1, 1, "???", None)),
        gtzan_features=table(CLIPS_SCHEMA, (1, "a", "Ska"), (2, "b", "")),
    )
    expected = [("spotify", "lo-fi", 2, 2, "Lo-Fi"), ("spotify", "ska", 3, 2, "ska")]
    assert_same_rows(
        result_df, [*expected, ("fma", "", 1, 1, "???"), ("gtzan", "ska", 1, 1, "Ska")]
    )


def test_scatter_grid_last_bin_includes_upper_bound(query, table):
    points = [(1.0, 0.0), (31 / 32, 0.03), (0.5, 1 / 32), (None, 0.5)] + [
        (0.5, 1.5)
    ] * 6
    listings = [listing(n, energy=x, acousticness=y) for n, (x, y) in enumerate(points)]
    listings[0]["track_name"] = None
    features_schema = "row_no long, track_id long, energy double, acousticness double"
    result_df = query(
        "feature_scatter_grid",
        listings,
        fma_tracks=table(METADATA_SCHEMA, (1, 5, "metal", "Archived")),
        fma_echonest=table(features_schema, (2, 5, 0.51, 0.06)),
    )
    assert_same_rows(
        result_df,
        [("rock", 31, 0, 2, None, "Band"), ("rock", 16, 1, 2, "Archived", "")],
    )


def test_coercion_audit_distinguishes_valid_and_invalid_numeric_strings(query, table):
    texts = [
        " +.5 ",
        "4.E-1",
        "-3",
        "",
        "0,52",
        "1d",
        "NaN",
        "inf",
        "1e999",
        "\t1",
        None,
    ]
    column_names = [f"echonest_audio_features_{name}" for name in SHARED_DESCRIPTORS]
    rows = [
        [text if name.endswith("tempo") else None for name in column_names]
        for text in texts
    ]
    features_df = table(", ".join(f"{name} string" for name in column_names), *rows)
    all_null_stats = [
        (name, 11, 0, 0, None, None, None)
        for name in SHARED_DESCRIPTORS
        if name != "tempo"
    ]
    result_df = query("numeric_coercion_audit", fma_echonest=features_df)
    assert_same_rows(result_df, [("tempo", 1, 3, 7, -3.0, 0.5, -0.7), *all_null_stats])


def test_class_is_rare_below_ten_rows_across_all_sources(query, table):
    listings = [listing(n, track_genre=["rock", "pop"][n % 2]) for n in range(18)]
    listings += [
        listing(20, track_id="t1", track_genre="pop"),
        listing(21, track_genre="?"),
    ]
    listings += [listing(22, track_genre="pop", duration_ms=29_999)]
    clips = [(n, str(n), "ambient" if n else "metal") for n in range(11)]
    assert_same_rows(
        query("rare_classes", listings, gtzan_features=table(CLIPS_SCHEMA, *clips)),
        [
            ("rock", 9, 0, 1, 10, True, False),
            ("pop", 9, 0, 0, 9, False, False),
            ("ambient_chill", 0, 0, 10, 10, True, True),
            ("", 1, 0, 0, 1, False, False),
        ],
    )


def test_source_drift_handles_tied_values(table):
    rows = [("spotify", value, None) for value in (1.0, 2.0, 2.0, 3.0, None)]
    rows += [("fma", value, 1.0) for value in (0.0, 3.0, 3.0, 4.0, 5.0)]
    rows += [("twin", value, None) for value in (1.0, 2.0, 2.0, 3.0) * 3]
    tracks_df = table("source_dataset string, x double, y double", *rows)
    assert_same_rows(
        compute_source_drift(tracks_df, ["fma", "twin", "absent"], ["x", "y"]),
        [
            ("fma", "x", 4, 5, 2.0, 3.0, 0.55, 3),
            ("fma", "y", 0, 5, None, 1.0, None, None),
            ("twin", "x", 4, 12, 2.0, 2.0, 0.0, 0),
            ("twin", "y", 0, 0, None, None, None, None),
        ],
    )
