"""The command line: one command for each job, stream and dashboard query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tuneloom.config import Config
from tuneloom.jobs import (
    chain,
    dashboard,
    dataset,
    evaluation,
    model_ready,
    streams,
    training,
)
from tuneloom.jobs.deliveries import build_from_deliveries, land_deliveries
from tuneloom.jobs.incremental import MergedTracks
from tuneloom.operators.drift import compute_source_drift
from tuneloom.operators.exploration import overview
from tuneloom.operators.joins import create_local_table
from tuneloom.plans.index import all_queries
from tuneloom.schema import ARCHIVE_SOURCE, CLIP_SOURCE
from tuneloom.session import get_session
from tuneloom.sources.stages import CLEANED, MODEL_READY, SPLIT_TABLES
from tuneloom.sources.tables import build_primary_listings

logger = logging.getLogger(__name__)

_EXPORTABLE_TABLES = {
    table.folder: table for table in (CLEANED, MODEL_READY, SPLIT_TABLES)
}
_PLOTS = {"box": dashboard.box_plot, "scatter": dashboard.scatter_plot}
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the config or input is missing or invalid."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tuneloom").setLevel(logging.INFO)
    try:
        if "config" in options:
            options["config"] = Config.from_file(options["config"])
        command(get_session(master), **options)
    except (FileNotFoundError, ValueError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tuneloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[..., Any], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--config", required=True, help="TOML, JSON or YAML file"
        )
        subparser.set_defaults(command=command)
        return subparser

    all_parser = add_command(
        "all", chain.run_stages, "run the data, train and evaluate stages"
    )
    all_parser.add_argument(
        "--from", dest="first", choices=chain.STAGES, default="data"
    )
    all_parser.add_argument(
        "--to", dest="last", choices=chain.STAGES, default="evaluate"
    )
    data_parser = add_command(
        "data", _build_data, "clean the raw sources and validate the result"
    )
    data_parser.add_argument(
        "--deliveries", help="read this folder of CSV deliveries instead"
    )
    land_parser = add_command(
        "land",
        land_deliveries,
        "store CSV deliveries uncleaned, with a manifest of files",
    )
    land_parser.add_argument(
        "folder", help="folder with one subfolder of CSV files per delivery"
    )
    add_command(
        "features", model_ready.build_splits, "derive the features and write the splits"
    )
    add_command(
        "train",
        training.train_and_promote,
        "rebuild the splits, train, promote the best model",
    )
    add_command(
        "tune",
        _show_tuning,
        "record every run with its fit on the train split; promote none",
    )
    add_command(
        "evaluate", evaluation.evaluate_promoted, "score the test and external splits"
    )
    add_command(
        "score",
        evaluation.label_unlabelled_listings,
        "predict the listings that have no genre",
    )
    add_command(
        "quarantine",
        dataset.store_dropped_rows,
        "store the listings that cleaning drops",
    )
    export_parser = add_command("export", _export_table, "copy a stored table to CSV")
    export_parser.add_argument(
        "--table", choices=_EXPORTABLE_TABLES, default=CLEANED.folder
    )
    merge_parser = add_command(
        "merge",
        _merge_delivery,
        "merge a delivery into the incrementally kept cleaned table",
    )
    merge_parser.add_argument(
        "delivery", help="Parquet table of primary listings, with row_no"
    )
    stream_parser = add_command(
        "stream", streams.run_stream, "keep a table up to date from arriving files"
    )
    stream_parser.add_argument("name", choices=streams.STREAMS)
    stream_parser.add_argument("path", help="folder in which Parquet files arrive")
    stream_parser.add_argument(
        "--interval", help="keep running at this pace, for example '1 minute'"
    )

    overview_parser = add_command(
        "overview", _show_overview, "show totals, sources and class sizes"
    )
    overview_parser.add_argument(
        "--sources", nargs="*", help="count the classes of only these sources"
    )
    plot_parser = add_command("plot", _show_plot, "show the numbers behind a plot")
    plot_parser.add_argument("kind", choices=_PLOTS)
    plot_parser.add_argument("--sources", nargs="*", help="plot only these sources")
    add_command("metrics", _show_metrics, "show the stored evaluation report")
    add_command(
        "drift",
        _show_drift,
        "show how far the external sources lie from the primary one",
    )
    add_command(
        "impact",
        _show_missing_input_impact,
        "show what the model loses when input columns are missing",
    )
    search_parser = add_command(
        "search", _show_search, "find test tracks by title or artist and predict them"
    )
    search_parser.add_argument("texts", nargs="+")
    sample_parser = add_command("sample", _show_sample, "predict random test tracks")
    sample_parser.add_argument("--size", type=int, default=1)
    sample_parser.add_argument("--seed", type=int)
    explain_parser = add_command(
        "explain", _show_explanation, "show a test track's inputs and likeliest classes"
    )
    explain_parser.add_argument("row_no", type=int)

    queries = all_queries()
    query_parser = subparsers.add_parser(
        "query",
        help="run a ready-made query over a folder of Parquet tables",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--save", help="write the whole result to this new Parquet table"
    )
    query_parser.set_defaults(command=_run_query)
    return parser


def _build_data(spark: SparkSession, config: Config, deliveries: str | None) -> None:
    if deliveries is None:
        dataset.build_cleaned_table(spark, config)
    else:
        build_from_deliveries(spark, config, deliveries)


def _export_table(spark: SparkSession, config: Config, table: str) -> None:
    dataset.export_csv(spark, config, _EXPORTABLE_TABLES[table])


def _merge_delivery(spark: SparkSession, config: Config, delivery: str) -> None:
    listings = build_primary_listings(
        spark.read.parquet(delivery), config.primary_source
    )
    MergedTracks(spark, config).merge(listings)


def _show_overview(
    spark: SparkSession, config: Config, sources: Sequence[str] | None
) -> None:
    summary = overview(
        dashboard.load_latest_tracks(spark, config), sources, config.inputs.target
    )
    _show(summary.orderBy(summary["section"].desc(), "sort_no").drop("sort_no"))


def _show_plot(
    spark: SparkSession, config: Config, kind: str, sources: list[str] | None
) -> None:
    _show(_PLOTS[kind](spark, config, sources))


def _show_metrics(spark: SparkSession, config: Config) -> None:
    _show(dashboard.load_latest_metrics(spark, config))


def _show_tuning(spark: SparkSession, config: Config) -> None:
    _show(
        training.tune_models(spark, config)
        .drop("features", "model_path")
        .orderBy("run_order")
    )


def _show_drift(spark: SparkSession, config: Config) -> None:
    tracks = dashboard.load_latest_tracks(spark, config)
    sources = [ARCHIVE_SOURCE, CLIP_SOURCE]
    drift = compute_source_drift(tracks, sources, primary_source=config.primary_source)
    _show(drift.orderBy(drift["ks_distance"].desc()))


def _show_missing_input_impact(spark: SparkSession, config: Config) -> None:
    _show(evaluation.measure_missing_input_impact(spark, config).orderBy("macro_f1"))


def _show_search(spark: SparkSession, config: Config, texts: Sequence[str]) -> None:
    searches = create_local_table(
        spark, enumerate(texts, start=1), "search_id long, query_text string"
    )
    hits = dashboard.predict_search_hits(spark, config, searches)
    _show(hits.drop("probabilities", "classes").orderBy("search_id", "match_no"))


def _show_sample(
    spark: SparkSession, config: Config, size: int, seed: int | None
) -> None:
    predictions = dashboard.predict_random_tracks(spark, config, size, seed)
    _show(predictions.drop("probabilities", "classes").orderBy("draw_no"))


def _show_explanation(spark: SparkSession, config: Config, row_no: int) -> None:
    for df in dashboard.explain_track(spark, config, row_no):
        _show(df)


def _run_query(spark: SparkSession, name: str, data_dir: str, save: str | None) -> None:
    result = all_queries()[name](spark, data_dir)
    if save is None:
        _show(result)
    else:
        result.write.parquet(save)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)
