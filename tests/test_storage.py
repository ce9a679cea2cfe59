"""Tests for stage outputs, table commits and scratch storage."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import collect_sorted_rows
from tuneloom.concurrency import run_concurrently
from tuneloom.sources.stages import CLEANED, SPLIT_TABLES, StageOutputStore
from tuneloom.storage import (
    exists,
    read_latest_commit,
    materialize,
    materialize_step,
    publish_commit,
    scratch_folder,
    get_checkpoint_dir,
)


def test_csv_export_round_trips_and_overwrites_previous_output(spark, table, tmp_path):
    # Synthetic strings chosen to cover CSV edge cases.
    rng = random.Random(8)
    texts = [
        None,
        "",
        " ",
        "NA",
        "None",
        "007",
        " padded\t",
        '""',
        "\\",
        'a\\"',
        "#x",
        "x" * 40_000,
    ]
    texts += [
        "".join(rng.choices('a ,"\\\n\r\t\0Ж🎵', k=rng.randint(1, 6)))
        for _ in range(400)
    ]
    numbers = [None, 0.1 + 0.2, -1e-300, 1e21]
    df = table(
        "first string, row_no long, number double, last string",
        *[(text, 2**62 + n, numbers[n % 4], text) for n, text in enumerate(texts)],
    )
    store = StageOutputStore(spark, str(tmp_path))
    store.save(CLEANED.as_csv, df)
    assert collect_sorted_rows(store.save(CLEANED.as_csv, df)) == collect_sorted_rows(
        df
    )

    exported_texts = []
    for path in Path(store.path(CLEANED.as_csv)).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            exported_texts += [record["last"] for record in csv.DictReader(file)]
    assert sorted(exported_texts) == sorted(text or "" for text in texts)


def test_empty_split_preserves_schema(spark, table, tmp_path):
    df = table(
        "track_id string, tempo double, split_name string", ("007", 1.0, "train")
    )
    store = StageOutputStore(spark, str(tmp_path))
    for input_df in (df, df.limit(0)):
        store.save(SPLIT_TABLES, input_df)
        external_df = store.load_splits("external")
        assert (external_df.count(), external_df.dtypes) == (0, df.dtypes)


def test_incomplete_output_is_treated_as_missing(spark, tmp_path):
    (tmp_path / CLEANED.folder).mkdir()
    with pytest.raises(FileNotFoundError, match="Run `tuneloom data` first"):
        StageOutputStore(spark, str(tmp_path)).load(CLEANED)


def test_duplicate_commit_version_is_rejected(spark, tmp_path):
    publish_commit(spark, str(tmp_path), 0, {"by": "first"})
    with pytest.raises(FileExistsError):
        publish_commit(spark, str(tmp_path), 0, {"by": "second"})
    assert read_latest_commit(spark, str(tmp_path)) == {"version": 0, "by": "first"}


def test_read_latest_commit_returns_highest_version(spark, tmp_path):
    assert read_latest_commit(spark, str(tmp_path)) is None
    for version in range(0, 60, 3):
        publish_commit(spark, str(tmp_path), version, {})
        assert read_latest_commit(spark, str(tmp_path)) == {"version": version}


def test_materialize_step_deletes_only_its_scratch_dirs_and_keeps_result(spark):
    existing_dir = scratch_folder(spark)
    step_dirs = []

    def step():
        step_dirs.extend(run_concurrently(spark, [lambda: scratch_folder(spark)] * 2))
        return materialize(spark.range(3))

    result_df = materialize_step(spark, step)
    assert [exists(spark, path) for path in (existing_dir, *step_dirs)] == [
        True,
        False,
        False,
    ]
    assert result_df.count() == 3


def test_materialize_writes_under_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
