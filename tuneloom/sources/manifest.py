"""Build a manifest of the CSV files that a job has read, and report the rejected records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tuneloom.sources.adapters import DELIVERY
from tuneloom.sources.csv_records import FILE_KEY, CsvFiles
from tuneloom.sources.csv_scan import CsvScan
from tuneloom.sources.kinds import (
    ARCHIVE_FEATURES,
    ARCHIVE_METADATA,
    FILE_KINDS,
    PRIMARY,
)


def get_rejected_records(scan: CsvScan, files: CsvFiles) -> DataFrame:
    """Return records with too many fields, and all lines of files that end in a quoted field."""
    return files.rejected_records().unionByName(scan.stranded, allowMissingColumns=True)


def build_file_manifest(
    scan: CsvScan, files: CsvFiles, rejected_df: DataFrame
) -> DataFrame:
    """Return one row per scanned file, with its ``status`` and accepted and rejected record counts.

    The status is the first match among ``unreadable``, ``missing_columns`` (primary files only),
    ``no_partner`` (incomplete archive pair), ``no_genre`` and ``loaded``.
    """
    layouts = reduce(DataFrame.union, map(files.layouts, FILE_KINDS))
    record_counts = [
        df.groupBy(*FILE_KEY).count() for df in (files.records, rejected_df)
    ]
    delivery_window = f"OVER (PARTITION BY {DELIVERY})"
    status = f"""CASE
        WHEN missing IS NULL THEN 'unreadable'
        WHEN file_name = '{PRIMARY.file_name}' AND size(missing) > 0 THEN 'missing_columns'
        WHEN in_archive AND count(if(in_archive, missing, NULL)) {delivery_window} < 2 THEN 'no_partner'
        WHEN in_archive AND any(in_archive AND size(missing) > 0) {delivery_window} THEN 'no_genre'
        WHEN size(missing) > 0 THEN 'no_genre'
        ELSE 'loaded' END AS status"""
    archive_file_names = [ARCHIVE_FEATURES.file_name, ARCHIVE_METADATA.file_name]
    return (
        scan.files.join(
            layouts.select(*FILE_KEY, "missing", "header_records"),
            list(FILE_KEY),
            "left",
        )
        .join(record_counts[0].toDF(*FILE_KEY, "records"), list(FILE_KEY), "left")
        .join(
            record_counts[1].toDF(*FILE_KEY, "rejected_records"), list(FILE_KEY), "left"
        )
        .fillna(0, ["rejected_records"])
        .withColumn("in_archive", col("file_name").isin(archive_file_names))
        .selectExpr(
            *FILE_KEY,
            "is_compressed",
            status,
            "coalesce(records - header_records - rejected_records, 0) AS data_records",
            "rejected_records",
            "missing AS missing_columns",
            "fault",
            "path",
        )
    )
