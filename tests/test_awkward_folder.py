"""End-to-end query tests on synthetic edge-case data that still conforms to the schema."""

from collections import Counter

import pytest

from tests.catalogues import generate_training_listings, create_raw_df
from tests.support import assert_matches_sql
from tuneloom.operators.taxonomy import build_alias_table
from tuneloom.plans.index import all_queries
from tuneloom.plans.statements import build_statement
from tuneloom.schema import SHARED_DESCRIPTORS

QUERIES = all_queries()


@pytest.fixture(scope="module")
def folder(spark, table, tmp_path_factory):
    """Write edge-case tables: a third of IDs null, all-null and constant columns, a duplicate join key
    in both archive tables, an empty source, huge and negative row numbers, and quotes in a family name.
    """
    listings = generate_training_listings(450)
    for n, row in enumerate(listings):
        row.update(
            row_no=(n - 200) * 2**54, loudness=None, popularity=None, explicit=None
        )
        row["track_id"] = [
            None,
            row["track_id"],
            "" if n % 50 == 2 else row["track_id"],
        ][n % 3]
        row["valence"] = [float("nan"), float("inf"), -0.0, 57.0, 1.0][n % 5]
        row["track_genre"] = {0: "???", 1: "\xa0", 2: None}.get(
            n % 20, row["track_genre"]
        )
    numeric_strings = ["0.5", " +.25 ", "1d", None]
    features = [(n, max(n, 5), *[numeric_strings[n % 4]] * 8) for n in range(12)]
    metadata = [(-n, max(n, 5), None, "", [None, "POP"][n % 2], "NA") for n in range(9)]
    descriptor_schema = ", ".join(
        f"echonest_audio_features_{name} string" for name in SHARED_DESCRIPTORS
    )
    metadata_schema = "album_title string, artist_name string, track_genre_top string, track_title string"
    tables = {
        "spotify_tracks": create_raw_df(spark, listings),
        "fma_echonest": table(
            f"row_no long, track_id long, {descriptor_schema}", *features
        ),
        "fma_tracks": table(
            f"row_no long, track_id long, {metadata_schema}", *metadata
        ),
        "gtzan_features": table(
            "row_no long, filename string, tempo double, label string"
        ),
        "genre_aliases": build_alias_table(
            spark, {"rock 'n' \"roll\"": ["rock"], "Поп": ["pop"]}
        ),
    }
    path = tmp_path_factory.mktemp("awkward")
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.mark.parametrize(
    "name",
    [
        "build_dataset",
        "quarantine_dropped_rows",
        "preprocess_vectors",
        "class_outliers",
    ],
)
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(QUERIES[name](spark, folder), build_statement(name), folder)


def test_all_null_column_has_null_estimates(spark, folder):
    estimates = {
        row.feature: row[1:]
        for row in QUERIES["approx_feature_medians"](spark, folder).collect()
    }
    assert estimates["loudness"] == (0, None, None, None)
    assert estimates["key"] == (450, 1.0, 1.0, 1.0)


def test_linear_svm_beats_majority_class_baseline(spark, folder):
    rows = (
        QUERIES["train_linear_svm"](spark, folder)
        .filter("split_name != 'train'")
        .collect()
    )
    majority_count = max(Counter(row.genre_family for row in rows).values())
    assert (
        sum(row.prediction == row.genre_family for row in rows)
        >= majority_count + len(rows) / 4
    )
