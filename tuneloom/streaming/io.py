"""Streaming file sources and exactly-once table sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tuneloom.operators.columns import require_columns
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.storage import join_path, read_latest_commit, scratch_scope

LISTING_SCHEMA = """
    row_no long, track_id string, track_name string, artists string, album_name string,
    popularity int, duration_ms long, explicit string, danceability double, energy double, key int,
    loudness double, mode int, speechiness double, acousticness double, instrumentalness double,
    liveness double, valence double, tempo double, time_signature int, track_genre string,
    exported_at timestamp_ntz"""

PREDICTION_SCHEMA = """
    prediction_id long, run_id long, split_name string, track_id string, label string,
    prediction string, probabilities array<double>, scored_at timestamp_ntz"""

# Process a backlog in bounded batches, so that an interruption loses only the current batch's work.
MAX_FILES_PER_BATCH = 10_000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream.

    With an explicit schema, missing columns would silently be read as null, so existing files are
    validated against it first. Timestamps are timezone-naive and in UTC.
    """
    schema = StructType.fromDDL(schema_ddl)
    try:
        require_columns(spark.read.parquet(path), schema.names, f"The stream at {path}")
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", MAX_FILES_PER_BATCH
    )
    # The file source requires a directory or a glob. Use a glob so that a single file also works.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


class StreamTables:
    """Manages streaming sink tables and their checkpoints under one output directory.

    Without ``interval``, a stream processes the available files and stops. With an interval such
    as ``"1 minute"``, it keeps polling for new files. Scratch tables are deleted after each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        interval: str | None = None,
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.keep_versions = keep_versions
        self.root = join_path(output_dir, "streams")
        self.trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def append(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Start a query that appends a stream's rows to a table."""
        return self._writer(name, stream_df).format("parquet").start(self._path(name))

    def append_batches(
        self,
        name: str,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Start a query that appends each micro-batch after an arbitrary batch ``transform``.

        Each batch is written to its own directory, which is overwritten if the batch is replayed.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_dir = join_path(self._path(name), f"batch-{batch_id:012d}")
            with scratch_scope(self.spark):
                transform(batch_df).write.parquet(batch_dir, mode="overwrite")

        return self._writer(name, stream_df).foreachBatch(write_batch).start()

    def upsert(
        self,
        name: str,
        updates_df: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame, KeyedTable], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start a query that upserts the changed rows of a streaming aggregate into a keyed table.

        Each batch is committed with its batch ID as the version, so replays are idempotent.
        The optional ``transform`` takes a batch and the current table, and returns the rows to
        upsert. It must read the batch only once.
        """
        table = KeyedTable(self.spark, self._path(name), keys, self.keep_versions)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            committed_version = table.version()
            if batch_id < committed_version:
                raise ValueError(
                    f"The table {table.path} is ahead of its stream's progress."
                )
            if batch_id > committed_version:
                with scratch_scope(self.spark):
                    table.upsert(
                        transform(batch_df, table) if transform else batch_df, batch_id
                    )
            else:
                # The batch is already committed, but it must still run to update the state store.
                batch_df.write.format("noop").mode("append").save()

        return (
            self._writer(name, updates_df)
            .outputMode("update")
            .foreachBatch(upsert_batch)
            .start()
        )

    def read(self, name: str) -> DataFrame:
        """Read the committed rows of an append-only or keyed table."""
        path = self._path(name)
        if read_latest_commit(self.spark, path) is None:
            return self.spark.read.parquet(path, recursiveFileLookup=True)
        return KeyedTable.open(self.spark, path).read()

    def _path(self, name: str) -> str:
        return join_path(self.root, name, "table")

    def _writer(self, name: str, stream_df: DataFrame) -> DataStreamWriter:
        checkpoint_dir = join_path(self.root, name, "progress")
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_dir
        ).trigger(**self.trigger)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of the on-heap state store for streams started in this context.

    A state store provider that is already configured on the session takes precedence.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
