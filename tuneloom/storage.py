"""Hadoop file system utilities, and scratch tables in the shared checkpoint directory."""

from __future__ import annotations

import json
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def join_path(base_path: str, *segments: str) -> str:
    """Append path segments to a local path or a URI."""
    return "/".join((str(base_path).rstrip("/"), *segments))


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value, such as fitted parameters, to a single JSON file."""
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def publish_commit(
    spark: SparkSession, base_path: str, version: int, metadata: dict[str, Any]
) -> None:
    """Publish a new version under ``base_path`` by renaming a temporary commit file."""
    temp_path = join_path(base_path, "_commits", f"draft-{uuid.uuid4().hex}")
    write_json(spark, temp_path, {"version": version, **metadata})
    count = _count_commits(spark, base_path)
    is_stale = (
        count
        and read_json(spark, _get_commit_path(base_path, count - 1))["version"]
        >= version
    )
    fs, commit_path = resolve_hadoop_path(spark, _get_commit_path(base_path, count))
    has_conflict = is_stale or fs.exists(commit_path)
    if has_conflict or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], commit_path
    ):
        raise FileExistsError(
            f"Another writer has committed version {version} of {base_path}."
        )


def read_latest_commit(spark: SparkSession, base_path: str) -> dict[str, Any] | None:
    """Return the metadata and ``version`` from the latest :func:`publish_commit`, or ``None``."""
    count = _count_commits(spark, base_path)
    return read_json(spark, _get_commit_path(base_path, count - 1)) if count else None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tuneloom-")
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a uniquely named scratch directory under the checkpoint directory.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    path = join_path(get_checkpoint_dir(spark), f"tuneloom-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that were created in this context."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it.

    The table survives executor loss and, unlike a row-based checkpoint, supports column pruning
    on later reads.
    """
    return materialize_step(df.sparkSession, lambda: df)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], compression: str | None = None
) -> DataFrame:
    """Materialize the result of ``step``, then delete its intermediate scratch tables."""
    path = join_path(scratch_folder(spark), "table")
    with scratch_scope(spark):
        df = step()
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory. Use this when full rows are read repeatedly."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def _get_commit_path(base_path: str, commit_no: int) -> str:
    return join_path(base_path, "_commits", f"{commit_no:012d}.json")


def _count_commits(spark: SparkSession, base_path: str) -> int:
    """Count the consecutively numbered commits by exponential search, avoiding a file listing."""

    def is_missing(commit_no: int) -> bool:
        return not exists(spark, _get_commit_path(base_path, commit_no))

    low = high = 0
    while not is_missing(high):
        low, high = high + 1, 2 * high + 1
    return bisect_left(range(high), True, low, key=is_missing)
