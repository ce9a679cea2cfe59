"""End-to-end tests for the batch jobs and CLI, from CSV input to the evaluation report."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tests.catalogues import FAMILIES, generate_training_listings, listing, write_csv
from tests.support import collect_sorted_rows
from tuneloom.cli import main
from tuneloom.config import Config
from tuneloom.jobs import chain, dashboard, evaluation, model_ready
from tuneloom.jobs.deliveries import build_from_deliveries
from tuneloom.operators.cleaning import CleaningRules
from tuneloom.operators.columns import MissingColumnsError
from tuneloom.schema import TRACK_COLUMNS
from tuneloom.sources.stages import (
    CLEANED,
    MODEL_READY,
    REJECTED_RECORDS,
    SPLIT_TABLES,
    StageOutputStore,
)


@pytest.fixture(scope="module")
def config_file(spark, tmp_path_factory):
    """Run the first pipeline stage, resume from the second, and return the config path."""
    base_dir = tmp_path_factory.mktemp("chain")
    source_path = base_dir / "tracks.csv"
    settings = {
        "output_dir": str(base_dir / "output"),
        "sources": {"primary": write_csv(source_path, generate_training_listings(400))},
        "taxonomy": FAMILIES,
        "inputs": {
            "numeric": ["energy", "tempo_normalized"],
            "categorical": ["tempo_bucket"],
        },
        "models": {"dummy": {}, "logistic_regression": {"C": [1.0, 1.0]}},
    }
    config_path = base_dir / "config.json"
    config_path.write_text(json.dumps(settings))
    assert main(["all", "--config", str(config_path), "--to", "data"]) == 0
    source_path.write_text("the resumed chain must not read this")
    assert main(["all", "--config", str(config_path), "--from", "train"]) == 0
    return str(config_path)


@pytest.fixture
def config(config_file):
    return Config.from_file(config_file)


@pytest.fixture
def copy_without(config, tmp_path):
    """Return a factory for a config pointing to a copy of the outputs without the named directories."""

    def copy_outputs(*excluded):
        shutil.copytree(
            config.output_dir,
            tmp_path / "copy",
            ignore=shutil.ignore_patterns(*excluded),
        )
        return replace(config, output_dir=str(tmp_path / "copy"))

    return copy_outputs


def _read_reports(config, name):
    files = Path(config.output_dir, "reports", name).glob("part-*.json")
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def test_pipeline_writes_consistent_outputs(spark, config):
    assert collect_sorted_rows(
        chain.summarize_outputs(spark, config).drop("macro_f1")
    ) == [
        ("data", "cleaned", 400),
        ("evaluate", "external", 0),
        ("evaluate", "test", 60),
        ("train", "external", 0),
        ("train", "model_ready", 400),
        ("train", "runs", 3),
        ("train", "test", 60),
        ("train", "train", 280),
        ("train", "validation", 60),
    ]
    store = StageOutputStore(spark, config.output_dir)
    assert collect_sorted_rows(
        store.load(SPLIT_TABLES).drop("split_name")
    ) == collect_sorted_rows(store.load(MODEL_READY))


def test_unmet_validation_thresholds_are_reported_without_failing(config):
    (report,) = _read_reports(config, "validation")
    assert report["summary"] == {
        "raw_rows": 400,
        "cleaned_rows": 400,
        "raw_columns": 21,
        "cleaned_columns": 22,
        "usable_feature_count": 3,
        "duplicate_track_source_pairs": 0,
        "meets_minimum_rows": False,
        "meets_minimum_features": False,
    }
    assert report["source_distribution"] == {"spotify": 400}
    assert report["missing_values"]["tempo"] == 24


def test_empty_split_is_reported_without_metrics(config):
    (report,) = _read_reports(config, "evaluation")
    test = report["splits"]["test"]
    external = report["splits"]["external"]
    assert test["metrics"]["accuracy"] > 0.9
    assert test["confusion_matrix"]["labels"] == ["ambient_chill", "pop", "rock"]
    assert (external["row_count"], external["metrics"]) == (0, {})


def test_evaluation_rebuilds_missing_splits_with_same_result(
    spark, config, copy_without
):
    copy_config = copy_without("splits")
    evaluation.evaluate_promoted(spark, copy_config)
    assert _read_reports(copy_config, "evaluation") == _read_reports(
        config, "evaluation"
    )


def test_missing_input_error_names_upstream_command(spark, tmp_path):
    config = Config(str(tmp_path))
    with pytest.raises(FileNotFoundError, match="tuneloom data"):
        model_ready.build_splits(spark, config)
    with pytest.raises(FileNotFoundError, match="tuneloom train"):
        evaluation.evaluate_promoted(spark, config)


def test_failed_stage_stops_pipeline(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="primary source"):
        chain.run_stages(spark, Config(str(tmp_path)))
    assert not list(tmp_path.iterdir())


def test_dashboard_falls_back_to_cleaned_table_then_empty_dataframe(
    spark, copy_without, tmp_path
):
    fallback_df = dashboard.load_latest_tracks(spark, copy_without("model_ready"))
    empty_df = dashboard.load_latest_tracks(spark, Config(str(tmp_path / "absent")))
    assert (
        fallback_df.filter("energy_bucket = 'low'").count() > 0,
        empty_df.count(),
    ) == (True, 0)
    assert empty_df.dtypes == fallback_df.dtypes
    assert (
        dashboard.load_latest_metrics(spark, Config(str(tmp_path / "absent"))).count()
        == 0
    )


def test_prediction_error_lists_columns_missing_from_test_split(
    spark, config, copy_without
):
    copy_config = copy_without("splits")
    splits_df = StageOutputStore(spark, config.output_dir).load(SPLIT_TABLES)
    StageOutputStore(spark, copy_config.output_dir).save(
        SPLIT_TABLES, splits_df.drop("energy", "genre_family")
    )
    with pytest.raises(MissingColumnsError, match="energy, genre_family"):
        dashboard.predict_random_tracks(spark, copy_config)


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["overview", "--sources", "spotify"], "ambient_chill"),
        (["plot", "box"], "whisker_low"),
        (["plot", "scatter", "--sources", "spotify"], "Song"),
        (["metrics"], "top_3_accuracy"),
        (["search", "SONG 1"], "Song 1"),
        (["sample", "--size", "2"], "is_match"),
    ],
)
def test_dashboard_commands_print_their_table(config_file, capsys, command, shown):
    assert main([*command, "--config", config_file]) == 0
    assert shown in capsys.readouterr().out


def test_explain_track_returns_features_and_top_classes(spark, config):
    (sampled_track,) = dashboard.predict_random_tracks(spark, config, seed=3).collect()
    features_df, top_classes_df = dashboard.explain_track(
        spark, config, sampled_track.row_no
    )
    assert [row.feature for row in features_df.collect()] == [
        "energy",
        "tempo_normalized",
        "tempo_bucket",
    ]
    assert top_classes_df.first()[1:] == (
        1,
        sampled_track.prediction,
        sampled_track.confidence,
        sampled_track.is_match,
    )


def test_splits_can_be_exported_as_csv(spark, config, config_file):
    assert main(["export", "--table", "splits", "--config", config_file]) == 0
    store = StageOutputStore(spark, config.output_dir)
    assert collect_sorted_rows(store.load(SPLIT_TABLES.as_csv)) == collect_sorted_rows(
        store.load(SPLIT_TABLES)
    )


def test_missing_config_file_exits_with_error_message(tmp_path, caplog):
    assert main(["data", "--config", str(tmp_path / "absent.toml")]) == 1
    assert "absent.toml" in caplog.text


def test_invalid_delivery_files_do_not_block_valid_files(spark, tmp_path, caplog):
    # The incomplete and corrupted files are synthetic test data.
    deliveries_dir = tmp_path / "deliveries"
    write_csv(
        deliveries_dir / "10" / "spotify_tracks.csv",
        [listing(1, track_genre="pop"), listing(2)],
    )
    write_csv(
        deliveries_dir / "2" / "spotify_tracks.csv", [listing(1)], TRACK_COLUMNS[::-1]
    )
    write_csv(
        deliveries_dir / "3" / "spotify_tracks.csv", [listing(3)], TRACK_COLUMNS[2:]
    )
    (deliveries_dir / "3" / "gtzan_features.csv").write_text(
        "label\nambient\none,too many\n"
    )
    (deliveries_dir / "2" / "gtzan_features.csv").write_text('label\nrock\n"cut sho')
    config = Config(
        str(tmp_path / "output"),
        taxonomy=FAMILIES,
        cleaning=CleaningRules(min_class_rows=1),
    )

    build_from_deliveries(spark, config, str(deliveries_dir))
    store = StageOutputStore(spark, config.output_dir)
    assert collect_sorted_rows(
        store.load(CLEANED).select("track_id", "genre_family")
    ) == [
        ("gtzan_0", "ambient_chill"),
        ("t1", "rock"),
        ("t2", "rock"),
    ]
    assert store.load(REJECTED_RECORDS).first().record_text == "one,too many"
    warning = (
        "spotify_tracks.csv of delivery 3: it has no column for track_id, track_name"
    )
    assert warning in caplog.text
    assert (
        "2/gtzan_features.csv: it has a quoted field that is never closed"
        in caplog.text
    )
    assert _read_reports(config, "validation")[0]["summary"]["raw_rows"] == 4
