"""Small test catalogues. All tracks, artists and labels are synthetic."""

from __future__ import annotations

import csv
import random

from tuneloom.operators.joins import create_local_table
from tuneloom.schema import TRACK_COLUMNS
from tuneloom.sources.tables import build_primary_listings
from tuneloom.streaming.io import LISTING_SCHEMA

FAMILIES = {"rock": ["rock", "metal"], "pop": ["pop"], "ambient_chill": ["ambient"]}

_LISTING_DEFAULTS = {
    "track_name": "Song",
    "artists": "Band",
    "album_name": "Album",
    "popularity": 50,
    "duration_ms": 180_000,
    "explicit": "False",
    "danceability": 0.5,
    "energy": 0.8,
    "key": 1,
    "loudness": -5.0,
    "mode": 1,
    "speechiness": 0.1,
    "acousticness": 0.2,
    "instrumentalness": 0.0,
    "liveness": 0.1,
    "valence": 0.6,
    "tempo": 120.0,
    "time_signature": 4,
    "track_genre": "rock",
}


def listing(row_no, **overrides):
    """One valid raw listing of the primary source, but for the given values."""
    return {
        "row_no": row_no,
        "track_id": f"t{row_no}",
        **_LISTING_DEFAULTS,
        "exported_at": None,
        **overrides,
    }


def create_raw_df(spark, listings):
    """Listings as a table in the primary source's own types."""
    columns = ("row_no", *TRACK_COLUMNS, "exported_at")
    return create_local_table(
        spark, [[row[c] for c in columns] for row in listings], LISTING_SCHEMA
    )


def create_canonical_df(spark, listings, source="spotify"):
    """Create a DataFrame of listings with the canonical schema."""
    return build_primary_listings(create_raw_df(spark, listings), source).drop(
        "delivery_id"
    )


def generate_training_listings(count, seed=1):
    """Generate listings for three imbalanced genres that differ in energy and tempo."""
    rng = random.Random(seed)
    genre_means = {"rock": (0.8, 140), "pop": (0.5, 115), "ambient": (0.2, 80)}
    listings = []
    for row_no in range(count):
        (genre,) = rng.choices(list(genre_means), [5, 3, 2])
        energy, tempo = genre_means[genre]
        listings.append(
            listing(
                row_no,
                track_name=f"Song {row_no}",
                track_genre=genre,
                energy=rng.gauss(energy, 0.08),
                tempo=rng.gauss(tempo, 10) if row_no % 17 else None,
                valence=rng.random(),
                mode=rng.choice([0, 1, None]),
            )
        )
    return listings


def write_csv(path, listings, columns=TRACK_COLUMNS):
    """Write listings to a CSV file with a header and return its path as a string."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(listings)
    return str(path)
