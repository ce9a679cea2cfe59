"""Tables and reports passed between pipeline stages, stored under one output directory."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tuneloom.schema import SPLIT
from tuneloom.storage import exists, join_path, read_json, write_json

_SCHEMA_FILE = "_schema.json"

# Standard CSV, overriding every Spark default that would alter a value.
_LOSSLESS_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    # Cap the file size, because each multi-line CSV file is read by a single task.
    "csv": {
        **_LOSSLESS_CSV,
        "nullValue": "",
        "emptyValue": '""',
        "maxRecordsPerFile": 1_000_000,
    },
    "json": {"ignoreNullFields": False},
}
_READ_OPTIONS = {
    "csv": {
        **_LOSSLESS_CSV,
        "multiLine": True,
        "mode": "FAILFAST",
        # An unquoted empty field is always null. A null sentinel that never occurs in the data
        # ensures that a quoted empty field is read as an empty string.
        "nullValue": uuid.uuid4().hex,
        # Defaults to the NUL character, which would then be dropped when it precedes a quote.
        "charToEscapeQuoteEscaping": '"',
    },
    "json": {"mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Output:
    """A stage output: its directory, the command that writes it, and its file format."""

    folder: str
    command: str
    format: str = "parquet"
    partition_by: Sequence[str] = ()

    @property
    def as_csv(self) -> Output:
        """The CSV export of this table."""
        return Output(f"export/{self.folder}", "export", "csv", self.partition_by)


CLEANED = Output("cleaned", "data")
REJECTED_RECORDS = Output("rejected_records", "data")
MANIFEST = Output("manifest", "data")
LANDED_TRACKS = Output("landed/tracks", "land")
LANDED_REJECTS = Output("landed/rejected_records", "land")
LANDED_MANIFEST = Output("landed/manifest", "land")
QUARANTINE = Output("quarantine", "quarantine")
MODEL_READY = Output("model_ready", "features")
SPLIT_TABLES = Output("splits", "features", partition_by=(SPLIT,))
SCORED_LISTINGS = Output("scored_listings", "score")
VALIDATION_REPORT = Output("reports/validation", "data", "json")
RUN_REPORTS = Output("reports/runs", "train", "json")
TRAINING_SUMMARY = Output("reports/training", "train", "json")
EVALUATION_REPORT = Output("reports/evaluation", "evaluate", "json")
LOGGED_RUN_REPORTS = Output("reports/logged_runs", "query evaluation_report", "json")


class StageOutputStore:
    """Stores outputs with their schema, so that types are preserved even for empty outputs.

    Saving overwrites only that output's subdirectory under ``root``. The schema file is written
    last and serves as the completion marker.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, output: Output) -> str:
        """Return the directory of an output."""
        return join_path(self.root, output.folder)

    def has(self, output: Output) -> bool:
        """Return whether an output has been fully written."""
        return exists(self.spark, join_path(self.path(output), _SCHEMA_FILE))

    def save(self, output: Output, df: DataFrame) -> DataFrame:
        """Overwrite an output and return a DataFrame that reads the saved data."""
        df.write.options(**_WRITE_OPTIONS.get(output.format, {})).save(
            self.path(output),
            output.format,
            "overwrite",
            list(output.partition_by) or None,
        )
        schema_path = join_path(self.path(output), _SCHEMA_FILE)
        write_json(self.spark, schema_path, df.schema.jsonValue())
        return self.load(output)

    def load(self, output: Output) -> DataFrame:
        """Read a completed output, or raise an error naming the command that produces it."""
        path = self.path(output)
        if not self.has(output):
            raise FileNotFoundError(
                f"There is no finished output at {path}. Run `tuneloom {output.command}` first."
            )
        schema = StructType.fromJson(
            read_json(self.spark, join_path(path, _SCHEMA_FILE))
        )
        reader = self.spark.read.options(**_READ_OPTIONS.get(output.format, {}))
        return reader.load(path, output.format, schema)

    def load_splits(self, *names: str) -> DataFrame:
        """Read only the partitions of the named splits. Empty splits keep the full schema."""
        return self.load(SPLIT_TABLES).filter(col(SPLIT).isin(*names))
