"""Tests for ingesting and cleaning deliveries. All files, including corrupt ones, are synthetic."""

import gzip
from pathlib import Path

from tests.catalogues import FAMILIES, generate_training_listings, listing, write_csv
from tests.support import collect_sorted_rows
from tuneloom.config import Config
from tuneloom.jobs.dataset import build_cleaned_table
from tuneloom.jobs.deliveries import build_from_deliveries, land_deliveries
from tuneloom.sources.catalogue import SourcePaths
from tuneloom.sources.stages import (
    CLEANED,
    LANDED_REJECTS,
    LANDED_TRACKS,
    MANIFEST,
    REJECTED_RECORDS,
    StageOutputStore,
)


def test_manifest_records_every_source_file(spark, tmp_path):
    listings = [listing(1), listing(2, track_genre=" ")]
    primary_csv = Path(write_csv(tmp_path / "source.csv", listings)).read_bytes()
    large_csv = b"label\n" + b"".join(b"genre %d\n" % n for n in range(50_000))
    contents = {
        "1/spotify_tracks.csv.gz": gzip.compress(primary_csv),
        "1/fma_tracks.csv": b"track_id,genre\n5,rock\n5,pop\n",
        "1/fma_echonest.csv.gz": gzip.compress(
            b"track_id,energy\n5,0.1\n6,0.2\n7,too,many\n"
        ),
        "1/gtzan_features.csv": b"label\n",
        "2/spotify_tracks.csv": b"track_id\nx\n",
        "2/fma_tracks.csv": b"track_id,title\n5,a\n",
        "2/fma_echonest.csv": b"track_id\n5\n",
        "2/gtzan_features.csv.gz": gzip.compress(large_csv)[:-5000],
        "3/spotify_tracks.csv": b"",
        "3/fma_tracks.csv": b'track_id,genre\n5,rock\n6,"cut off\n',
        "3/fma_echonest.csv": b"track_id\n5\n",
        "3/gtzan_features.csv": b"label\nrock\n",
        "3/gtzan_features.csv.gz": gzip.compress(b"label\npop\n"),
        "3/notes.txt.gz": b"no source, and not even compressed",
    }
    for name, content in contents.items():
        path = tmp_path / "inbox.parquet" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    config = Config(str(tmp_path / "output"))
    manifest = land_deliveries(spark, config, str(tmp_path / "inbox.parquet"))
    assert collect_sorted_rows(manifest.drop("missing_columns", "fault", "path")) == [
        ("1", "fma_echonest.csv", True, "loaded", 2, 1, 3, 2),
        ("1", "fma_tracks.csv", False, "loaded", 2, 0, 0, 0),
        ("1", "gtzan_features.csv", False, "loaded", 0, 0, 0, 0),
        ("1", "spotify_tracks.csv", True, "loaded", 2, 0, 2, 1),
        ("2", "fma_echonest.csv", False, "no_genre", 1, 0, 0, 0),
        ("2", "fma_tracks.csv", False, "no_genre", 1, 0, 0, 0),
        ("2", "gtzan_features.csv", True, "unreadable", 0, 0, 0, 0),
        ("2", "spotify_tracks.csv", False, "missing_columns", 1, 0, 0, 0),
        ("3", "fma_echonest.csv", False, "no_partner", 1, 0, 0, 0),
        ("3", "fma_tracks.csv", False, "unreadable", 0, 3, 0, 0),
        ("3", "gtzan_features.csv", False, "unreadable", 0, 0, 0, 0),
        ("3", "spotify_tracks.csv", False, "unreadable", 0, 0, 0, 0),
    ]
    assert (
        len(manifest.filter("status = 'missing_columns'").first().missing_columns) == 19
    )
    store = StageOutputStore(spark, config.output_dir)
    assert (store.load(LANDED_TRACKS).count(), store.load(LANDED_REJECTS).count()) == (
        5,
        4,
    )


def test_ordered_part_files_match_single_file(spark, tmp_path):
    listings = [
        {**row, "artists": "two\nlines"} for row in generate_training_listings(60)
    ]
    single_file = Path(
        write_csv(tmp_path / "whole" / "7" / "spotify_tracks.csv", listings + listings)
    )
    lines = single_file.read_bytes().splitlines(keepends=True)
    parts_dir = tmp_path / "parts" / "delivery_id=7" / "file_name=spotify_tracks.csv"
    parts_dir.mkdir(parents=True)
    for part_no, start in enumerate(range(0, len(lines), 20)):
        (parts_dir / f"part-{part_no}").write_bytes(b"".join(lines[start : start + 20]))

    results = []
    for name in ("whole", "parts"):
        config = Config(str(tmp_path / "output"), taxonomy=FAMILIES)
        build_from_deliveries(spark, config, str(tmp_path / name))
        store = StageOutputStore(spark, config.output_dir)
        results.append(
            (
                collect_sorted_rows(store.load(CLEANED)),
                collect_sorted_rows(store.load(MANIFEST).drop("path")),
            )
        )
    assert results[0] == results[1]
    assert [row[:2] for row in results[0][0]] == [
        ("7", row_no) for row_no in range(2, 62)
    ]


def test_manifest_records_skipped_files_from_configured_sources(spark, tmp_path):
    primary_path = write_csv(tmp_path / "main.csv", [listing(1)])
    (tmp_path / "clips").mkdir()
    for name, content in {
        "a": "label\nrock\ntoo,many\n",
        "b": "tempo\n90\n",
        "c": "",
    }.items():
        (tmp_path / "clips" / name).write_text(content)
    config = Config(
        str(tmp_path / "output"),
        SourcePaths(primary_path, clips=str(tmp_path / "clips")),
    )
    build_cleaned_table(spark, config)

    store = StageOutputStore(spark, config.output_dir)
    statuses = {
        Path(row.path).name: row.status for row in store.load(MANIFEST).collect()
    }
    assert statuses == {
        "main.csv": "loaded",
        "a": "loaded",
        "b": "no_genre",
        "c": "unreadable",
    }
    assert collect_sorted_rows(store.load(REJECTED_RECORDS).select("record_text")) == [
        ("too,many",)
    ]
