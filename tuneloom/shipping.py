"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

import io
import uuid
import zipfile
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tuneloom.storage import join_path, scratch_folder, write_bytes

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to the executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    package = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    # Create the archive outside any scratch scope so executors that start later can still fetch it.
    scratch_dir = Context().run(scratch_folder, spark)
    path = join_path(scratch_dir, f"{package.name}-{uuid.uuid4().hex}.zip")
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)
