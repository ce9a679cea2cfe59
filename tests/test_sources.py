"""Tests for reading raw CSV files and tables. All files, including malformed ones, are synthetic."""

import csv
import gzip
import random
from pathlib import Path

import pytest

from tests.catalogues import listing, create_raw_df, write_csv
from tests.support import collect_sorted_rows
from tuneloom.functions.csv import split_fields
from tuneloom.operators.columns import MissingColumnsError
from tuneloom.schema import TRACK_COLUMNS
from tuneloom.sources import csv_listings, tables
from tuneloom.sources.catalogue import SourcePaths, load_catalogue
from tuneloom.sources.csv_records import CsvFiles
from tuneloom.sources.csv_scan import scan_deliveries, scan_source
from tuneloom.sources.kinds import PRIMARY


@pytest.fixture
def files(table):
    """Return a factory that builds ``CsvFiles`` from ``{(delivery_id, file_name): records}``."""

    def build(contents):
        records = [
            (*file_key, text) for file_key, texts in contents.items() for text in texts
        ]
        rows = [(3 * index, *record) for index, record in enumerate(records)]
        schema = (
            "record_id long, delivery_id long, file_name string, record_text string"
        )
        return CsvFiles(table(schema, *reversed(rows)))

    return build


def _read_fields(spark, path):
    records_df = scan_source(spark, PRIMARY, path).records.orderBy("record_id")
    return [
        fields for (fields,) in records_df.select(split_fields("record_text")).collect()
    ]


def _write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


@pytest.mark.parametrize(
    ("block_bytes", "line_end"), [("256", "\n"), ("700", "\r\n"), ("1g", "\n")]
)
def test_parsed_records_are_independent_of_partition_size(
    spark, setting, tmp_path, block_bytes, line_end
):
    setting("spark.sql.files.maxPartitionBytes", block_bytes)
    rng = random.Random(4)
    rows = [
        [str(n), "".join(rng.choices('ab,"\n\né', k=rng.randrange(40)))]
        for n in range(120)
    ]
    rows.insert(50, ["spans blocks", "line\r\n" * 400])
    with open(tmp_path / "any.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([*rows[:9], [], *rows[9:]])

    assert _read_fields(spark, str(tmp_path / "any.csv")) == rows


def test_quote_inside_unquoted_field_is_literal(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "64")
    lines = ['1,12" Mix,a', '2,"two', 'lines",7" edit', "3,plain,b"] * 9
    expected = list(csv.reader(f"{line}\n" for line in lines))
    assert _read_fields(spark, _write_lines(tmp_path / "any.csv", *lines)) == expected


def test_unclosed_quote_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="never closed"):
        _read_fields(spark, _write_lines(tmp_path / "bad.csv", "a,b", '1,"open', "2,x"))


def test_deliveries_are_scanned_in_natural_sort_order(spark, tmp_path):
    for name in ("10", "9", "a b+c", "later/9"):
        _write_lines(tmp_path / name / "gtzan_features.csv", "label", f"from {name}")
    _write_lines(tmp_path / "9" / "notes.txt", "not a source")
    records_df = scan_deliveries(spark, str(tmp_path)).records.orderBy("record_id")
    records_df = records_df.filter("record_text != 'label'")
    assert [(row.delivery_id, row.record_text) for row in records_df.collect()] == [
        (name, f"from {name}") for name in ("9", "10", "a b+c", "later/9")
    ]


def test_flattens_multi_row_headers_and_pads_or_rejects_ragged_records(files):
    csv_files = files(
        {
            (1, "fma_tracks.csv"): [
                ",track,",
                ",title,genre",
                "track_id,,",
                '7,"a,b",NA',
                "8",
                "9,,,",
            ],
            (1, "fma_echonest.csv"): [",echonest"],
            (2, "fma_tracks.csv"): ["track_id,", "track_id,x"],
        }
    )
    assert collect_sorted_rows(
        csv_files.cells().select("record_id", "column_no", "column_name", "cell_text")
    ) == [
        *[(9, 1, "track_id", "7"), (9, 2, "track_title", "a,b"), (9, 3, "genre", None)],
        *[
            (12, 1, "track_id", "8"),
            (12, 2, "track_title", None),
            (12, 3, "genre", None),
        ],
        *[(24, 1, "track_id", "track_id"), (24, 2, "", "x")],
    ]
    assert collect_sorted_rows(csv_files.rejected_records()) == [
        (1, "fma_tracks.csv", 15, 4, 3, "9,,,")
    ]


def test_clip_ids_titles_and_flags_are_derived_per_file_schema(files, caplog):
    records_by_delivery = {
        1: [
            "filename,label,label,explicit",
            "a.wav,blues,ignored,2",
            ",jazz,ignored,0.0",
        ],
        2: ["class,explicit", "rock,2", "too,many,fields", "pop,yes"],
        3: ["track_id,artist,genre", "own,,folk"],
        4: ["tempo", "120"],
        5: ["class", "metal"],
    }
    clips_df = csv_listings.clip_listings(
        files(
            {
                (n, "gtzan_features.csv"): records
                for n, records in records_by_delivery.items()
            }
        )
    )
    actual_df = clips_df.select(
        "track_genre", "track_id", "track_name", "artists", "album_name", "explicit"
    )
    assert collect_sorted_rows(actual_df) == [
        ("blues", "gtzan_a.wav", "a.wav", "unknown", "GTZAN", 1.0),
        ("folk", "own", "own", None, "GTZAN", None),
        ("jazz", None, None, "unknown", "GTZAN", 0.0),
        ("metal", "gtzan_2", "gtzan_2", "unknown", "GTZAN", None),
        ("pop", "gtzan_1", "gtzan_1", "unknown", "GTZAN", 1.0),
        ("rock", "gtzan_0", "gtzan_0", "unknown", "GTZAN", 0.0),
    ]
    assert (
        "gtzan_features.csv of delivery 4: it has no column for track_genre"
        in caplog.text
    )


def test_archive_rows_join_only_within_same_delivery(files, caplog):
    csv_files = files(
        {
            (1, "fma_tracks.csv"): ["track_id,genre", "5,rock", "5,pop", ",jazz"],
            (1, "fma_echonest.csv"): ["track_id,energy", "5,0.1", ",0.2", "6,0.3"],
            (2, "fma_tracks.csv"): ["track_id,genre", "6,folk"],
            (3, "fma_echonest.csv"): ["track_id,energy", "5,0.4"],
        }
    )
    listings_df = csv_listings.archive_listings(csv_files).listings()
    assert collect_sorted_rows(
        listings_df.select("energy", "track_genre", "artists")
    ) == [*[(0.1, "pop", ""), (0.1, "rock", ""), (0.2, None, ""), (0.3, None, "")]]
    assert "Delivery 2 has no fma_echonest.csv" in caplog.text
    assert "Delivery 3 has no fma_tracks.csv" in caplog.text


def test_load_catalogue_combines_four_csv_files(spark, tmp_path, caplog):
    title = 'say "hi", ok\nagain'
    paths = SourcePaths(
        write_csv(
            tmp_path / "main.csv",
            [listing(0, track_id="007", track_name=title)],
            ("", *TRACK_COLUMNS),
        ),
        _write_lines(
            tmp_path / "meta.csv",
            ",track,track,artist",
            ",genre_top,title,name",
            "track_id,,,",
            "2,Hip-Hop,One,A",
        ),
        _write_lines(
            tmp_path / "audio.csv",
            ",echonest",
            ",audio_features",
            ",energy",
            "track_id,",
            "2,0.6",
            "3,0.4",
        ),
        _write_lines(
            tmp_path / "clips.csv", "tempo,label", "120,blues", "one,too,many"
        ),
    )
    listings_df = load_catalogue(spark, paths).listings()
    actual_df = listings_df.select(
        "source_dataset",
        "track_id",
        "track_name",
        "album_name",
        "energy",
        "track_genre",
    )
    assert collect_sorted_rows(actual_df) == [
        ("fma", "2", "One", "", 0.6, "Hip-Hop"),
        ("fma", "3", None, "", 0.4, None),
        ("gtzan", "gtzan_0", "gtzan_0", "GTZAN", None, "blues"),
        ("spotify", "007", title, "Album", 0.8, "rock"),
    ]
    assert "Rejected 1 records of gtzan_features.csv" in caplog.text


def test_reads_csv_directory_with_per_file_headers(spark, tmp_path):
    write_csv(tmp_path / "main.csv" / "b.csv", [listing(3)], TRACK_COLUMNS[::-1])
    write_csv(tmp_path / "main.csv" / "a.csv", [listing(1), listing(2)])
    listings_df = load_catalogue(
        spark, SourcePaths(str(tmp_path / "main.csv"))
    ).listings()
    assert [row.track_id for row in listings_df.orderBy("row_no").collect()] == [
        "t1",
        "t2",
        "t3",
    ]


def test_primary_source_must_exist_and_have_required_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="primary source is required"):
        load_catalogue(spark, SourcePaths(str(tmp_path / "absent.csv")))
    incomplete_path = write_csv(
        tmp_path / "main.csv", [listing(0)], TRACK_COLUMNS[1:-1]
    )
    with pytest.raises(MissingColumnsError, match="track_id, track_genre"):
        load_catalogue(spark, SourcePaths(incomplete_path))


@pytest.mark.parametrize(("good", "bad"), [("a.csv", "b.csv"), ("b.csv", "a.csv")])
def test_validates_columns_of_every_primary_file(spark, tmp_path, good, bad):
    write_csv(tmp_path / good, [listing(0)])
    write_csv(
        tmp_path / bad,
        [listing(1)],
        [c for c in TRACK_COLUMNS if c != "time_signature"],
    )
    write_csv(tmp_path / "c.csv", [listing(2)], TRACK_COLUMNS[1:])
    with pytest.raises(
        MissingColumnsError, match=f"2 of its files .*{bad}.*c.csv"
    ) as exc_info:
        load_catalogue(spark, SourcePaths(str(tmp_path)))
    assert exc_info.value.missing == ("track_id", "time_signature")


def test_reads_gzip_files_and_extensionless_directories_as_csv(spark, tmp_path):
    csv_path = Path(
        write_csv(tmp_path / "my export" / "a", [listing(1, track_name="two\nlines")])
    )
    gzip_path = csv_path.with_name("b.csv.gz")
    gzip_path.write_bytes(gzip.compress(csv_path.read_bytes()))
    for path, row_count in ((gzip_path, 1), (csv_path.parent, 2)):
        listings_df = load_catalogue(spark, SourcePaths(str(path))).listings()
        assert (
            collect_sorted_rows(listings_df.select("track_name"))
            == [("two\nlines",)] * row_count
        )


def test_skips_missing_and_unlabelled_optional_sources(spark, table, tmp_path, caplog):
    create_raw_df(spark, [listing(5), listing(9)]).drop("row_no").write.parquet(
        str(tmp_path / "main")
    )
    table("row_no long, tempo double", (1, 90.0)).write.parquet(str(tmp_path / "clips"))
    paths = SourcePaths(
        *(str(tmp_path / name) for name in ("main", "absent", "absent", "clips"))
    )
    listings_df = load_catalogue(spark, paths).listings()
    assert collect_sorted_rows(listings_df.select("row_no", "track_id")) == [
        (0, "t5"),
        (1, "t9"),
    ]
    assert "Skipping fma_echonest" in caplog.text
    assert "Skipping gtzan_features: it has no column for track_genre" in caplog.text


def test_archive_features_without_track_id_fall_back_to_row_index(table):
    archive = tables.build_archive_listings(
        table("row_no long, energy double", (70, 0.2), (30, 0.1)),
        table("row_no long, track_id long, genre string", (1, 1, "rock")),
    )
    actual_df = archive.listings().select("track_id", "energy", "track_genre")
    assert collect_sorted_rows(actual_df) == [("0", 0.1, None), ("1", 0.2, "rock")]
