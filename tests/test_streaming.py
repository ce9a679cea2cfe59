"""Tests that streaming results match batch results after restarts and micro-batch replays."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.catalogues import (
    create_canonical_df,
    generate_training_listings,
    listing,
    create_raw_df,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from tuneloom.config import Config
from tuneloom.jobs.streams import run_stream
from tuneloom.ml.registry import ModelRegistry
from tuneloom.ml.training import Run, Trainer
from tuneloom.operators.columns import MissingColumnsError
from tuneloom.operators.features import FeatureStatistics, ModelInputs, with_features
from tuneloom.plans.statements import build_statement
from tuneloom.plans.streams import queries
from tuneloom.sources.tables import build_primary_listings
from tuneloom.storage import read_latest_commit
from tuneloom.streaming.listings import SCORED

STREAMED_TABLES = {
    "stream_ingest_tracks": "spotify_tracks",
    "stream_first_listing": "spotify_tracks",
    "stream_class_counts": "spotify_tracks",
    "stream_confusion_counts": "predictions",
    "stream_daily_metrics": "predictions",
}


def _uncommit_last_batch(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(output_dir).glob("streams/*/progress/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for path in commits_dir.glob(f"*{latest_commit.name}*"):
            path.unlink()


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_and_handles_out_of_order_rows(
    spark, small_data, tmp_path, name
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    input_dir = data_dir / f"{STREAMED_TABLES[name]}.parquet"
    input_dir.mkdir(parents=True)
    pq.write_table(
        pq.read_table(f"{small_data}/genre_aliases.parquet"),
        data_dir / "genre_aliases.parquet",
    )
    rows = pq.read_table(Path(small_data, input_dir.name))

    for part in (2, 0, 1):
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), input_dir / f"{part}.parquet"
        )
        result_df = getattr(queries, name)(spark, str(data_dir), output_dir)
        if part == 0:
            _uncommit_last_batch(output_dir)
    assert_matches_sql(result_df, build_statement(name), small_data)


@pytest.mark.parametrize(
    "run", [Run("logistic_regression"), Run("random_forest", {"n_estimators": 3})]
)
def test_stream_scoring_matches_batch_scoring(spark, tmp_path, monkeypatch, run):
    monkeypatch.setattr("tuneloom.ml.forest.MAX_BROADCAST_FOREST_BYTES", 0)
    config = Config(str(tmp_path / "output"))
    input_dir = str(tmp_path / "arrivals")
    listings = generate_training_listings(200)
    create_raw_df(spark, listings[:3]).write.parquet(input_dir)
    with pytest.raises(FileNotFoundError, match="No model has been promoted"):
        run_stream(spark, config, "scoring", input_dir)

    tracks_df = create_canonical_df(spark, listings)
    statistics = FeatureStatistics.measure(tracks_df)
    inputs = ModelInputs(["energy", "tempo_normalized"], [], "track_genre")
    trainer = Trainer(
        with_features(tracks_df, statistics), inputs, statistics=statistics
    )
    model = trainer.fit(run)
    ModelRegistry(spark, config.output_dir).add_and_promote(model)

    run_stream(spark, config, "scoring", input_dir)
    _uncommit_last_batch(config.output_dir)
    create_raw_df(spark, listings[3:]).write.parquet(input_dir, mode="append")
    streamed_df = run_stream(spark, config, "scoring", input_dir).read(SCORED)
    batch_df = model.score_listings(tracks_df, ["row_no", "track_id"])
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        batch_df.select(*streamed_df.columns)
    )


def test_resumed_scoring_query_reuses_model(spark, small_data, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    input_dir = data_dir / "spotify_tracks.parquet"
    input_dir.mkdir(parents=True)
    shutil.copyfile(
        f"{small_data}/genre_aliases.parquet", data_dir / "genre_aliases.parquet"
    )
    rows = pq.read_table(Path(small_data, input_dir.name))
    for index, part in enumerate((rows[:600], rows[600:])):
        pq.write_table(part, input_dir / f"{index}.parquet")
        streamed_df = queries.stream_score_tracks(spark, str(data_dir), output_dir)

    registry = ModelRegistry(spark, output_dir)
    assert read_latest_commit(spark, registry.root)["version"] == 0
    listings_df = build_primary_listings(spark.read.parquet(str(input_dir)))
    batch_df = registry.promoted().score_listings(listings_df, ["row_no", "track_id"])
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        batch_df.select(*streamed_df.columns)
    )


def test_stream_raises_on_missing_input_columns(spark, tmp_path):
    create_raw_df(spark, [listing(1)]).drop("key", "tempo").write.parquet(
        str(tmp_path / "arrivals")
    )
    with pytest.raises(MissingColumnsError, match="key, tempo"):
        run_stream(
            spark,
            Config(str(tmp_path / "output")),
            "ingest",
            str(tmp_path / "arrivals"),
        )
