"""Incrementally merge deliveries into the cleaned table instead of rebuilding it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tuneloom.config import Config
from tuneloom.jobs.dataset import load_taxonomy
from tuneloom.operators.cleaning import (
    drop_rare_classes,
    deduplicate_labelled_listings,
    mask_out_of_domain,
    track_key,
)
from tuneloom.schema import CLEANED_COLUMNS, FAMILY, ROW_NO
from tuneloom.sources.keyed_table import KeyedTable
from tuneloom.storage import join_path, materialize, scratch_scope


class MergedTracks:
    """An incrementally maintained cleaned table that matches a full rebuild in any merge order.

    A merge writes only inserted, updated or deleted tracks, plus the updated class counts. Two
    kinds of track are stored but filtered out on read. A track whose first listing has an invalid
    duration is kept as a tombstone, so a later listing cannot reinsert it. A track in a rare family
    is hidden until that family reaches ``min_class_rows``. The taxonomy must not change between
    merges.
    """

    def __init__(self, spark: SparkSession, config: Config):
        self.rules = config.cleaning
        self.taxonomy = load_taxonomy(spark, config)
        path = join_path(config.output_dir, "merged_tracks")
        self.table = KeyedTable(spark, path, ["track"], config.keep_versions)

    def read(self) -> DataFrame:
        """Return the cleaned table as of the last committed merge."""
        tracks = (
            self.table.read().filter("NOT is_deleted").select(ROW_NO, *CLEANED_COLUMNS)
        )
        return drop_rare_classes(
            tracks, self.rules.min_class_rows, sizes=self.table.summary()
        )

    def merge(self, listings: DataFrame) -> None:
        """Upsert one delivery of canonical listings. This operation is idempotent.

        ``row_no`` must order the listings across deliveries. Earlier deliveries are not reread;
        only four narrow columns of the target table are scanned.
        """
        is_initial_load = self.table.version() < 0
        with scratch_scope(self.table.spark):
            changes = self._changes(listings, is_initial_load)
            if is_initial_load or not changes.isEmpty():
                self._commit(changes, is_initial_load)

    def _commit(self, changes: DataFrame, is_initial_load: bool) -> None:
        increments = changes.filter("NOT is_deleted").selectExpr(
            FAMILY, "1L AS class_rows"
        )
        decrements = changes.filter("replaced_family IS NOT NULL").selectExpr(
            "replaced_family", "-1L"
        )
        partial_counts = (
            increments
            if is_initial_load
            else increments.union(decrements).union(self.table.summary())
        )
        class_counts = partial_counts.groupBy(FAMILY).agg(
            F.sum("class_rows").alias("class_rows")
        )
        self.table.upsert(changes.drop("replaced_family"), summary=class_counts)

    def _changes(self, listings: DataFrame, is_initial_load: bool) -> DataFrame:
        """Materialize incoming tracks that are new or precede the existing row by ``row_no``."""
        deduplicated = self.taxonomy.with_family(
            mask_out_of_domain(deduplicate_labelled_listings(listings))
        )
        is_deleted = (~self.rules.duration_is_possible()).alias("is_deleted")
        incoming = materialize(
            deduplicated.select(track_key(), ROW_NO, *CLEANED_COLUMNS, is_deleted)
        )
        if is_initial_load:
            return incoming.withColumn("replaced_family", lit(None).cast("string"))
        existing = self.table.lookup(incoming, [ROW_NO, FAMILY, "is_deleted"]).select(
            "track",
            col(ROW_NO).alias("stored_row_no"),
            when(~col("is_deleted"), col(FAMILY)).alias("replaced_family"),
        )
        upsert_condition = f"coalesce({ROW_NO} < stored_row_no, true)"
        joined = incoming.join(existing, "track", "left")
        return materialize(joined.filter(upsert_condition).drop("stored_row_no"))
