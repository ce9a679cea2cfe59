"""Combine the raw sources under the canonical schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tuneloom.functions.text import has_text
from tuneloom.operators.columns import project
from tuneloom.operators.joins import salted_join
from tuneloom.operators.ordering import keep_first
from tuneloom.schema import (
    CANONICAL_COLUMNS,
    GENRE,
    META_ROW_NO,
    METADATA_COLUMNS,
    ROW_NO,
    SOURCE,
    TRACK_COLUMNS,
    TRACK_KEY,
)

PAIR_KEY = "pair_key"
LISTING_COUNT = "listing_count"


@dataclass(frozen=True)
class Archive:
    """A source whose tracks are split across a feature table and a metadata table.

    Its listings are the left join of features to metadata on ``pair_key``, so keys duplicated on
    both sides fan out. Only :meth:`listings` performs this many-to-many join; the other methods
    reduce each side to one row per key first.
    """

    features: DataFrame
    """``row_no``, ``pair_key`` and the canonical columns before metadata is applied."""

    metadata: DataFrame
    """``meta_row_no``, ``pair_key``, title, artists, album and genre."""

    def listings(self) -> DataFrame:
        """Return all listings, with both feature and metadata columns."""
        # Null keys never match. Give each null-key row a unique secondary join key to avoid skew.
        features = self.features.withColumn("_keyless", _null_key_discriminator(ROW_NO))
        metadata = _prefix_metadata_columns(
            self.metadata.filter(col(PAIR_KEY).isNotNull())
        )
        metadata = metadata.withColumn("_keyless", _null_key_discriminator(META_ROW_NO))
        joined = salted_join(features, metadata, [PAIR_KEY, "_keyless"], "left")
        return _apply_metadata(joined).drop("_keyless", PAIR_KEY)

    def listings_with_match_count(self) -> DataFrame:
        """Return all listings, with the number of metadata rows that match each join key."""
        keyed_metadata = self.metadata.filter(col(PAIR_KEY).isNotNull())
        match_counts = keyed_metadata.groupBy(PAIR_KEY).agg(
            F.count("*").alias("match_count")
        )
        with_counts = Archive(
            self.features, salted_join(keyed_metadata, match_counts, [PAIR_KEY])
        )
        return with_counts.listings().fillna(0, ["match_count"])

    def condensed(self) -> DataFrame:
        """Deduplicate to the first listing per key, preferring labelled listings."""
        features = keep_first(self.features, [PAIR_KEY], [ROW_NO])
        flagged = self.metadata.withColumn("is_unlabelled", ~has_text(GENRE))
        metadata = keep_first(flagged, [PAIR_KEY], ["is_unlabelled", META_ROW_NO])
        return _apply_metadata(
            features.join(_prefix_metadata_columns(metadata), PAIR_KEY, "left")
        )

    def listing_counts(self) -> DataFrame:
        """Return the source, track ID and ``listing_count`` per key, using only the key columns."""
        all_keys = self.features.select(PAIR_KEY, *TRACK_KEY).unionByName(
            self.metadata.select(PAIR_KEY).dropna(), allowMissingColumns=True
        )
        pair_count = expr(f"count({SOURCE}) * greatest(count_if({SOURCE} IS NULL), 1)")
        track_key_exprs = (F.max(name).alias(name) for name in TRACK_KEY)
        counts = all_keys.groupBy(PAIR_KEY).agg(
            *track_key_exprs, pair_count.alias(LISTING_COUNT)
        )
        return counts.filter(col(LISTING_COUNT) > 0).drop(PAIR_KEY)

    def null_counts(self) -> DataFrame:
        """Return the source, listing count and per-column null counts for each key's listings."""
        features = count_nulls(self.features, [SOURCE, PAIR_KEY], TRACK_COLUMNS)
        metadata = count_nulls(self.metadata, [PAIR_KEY], METADATA_COLUMNS)
        totals = {
            name: expr(
                f"coalesce(m.{name} * f.row_count, f.{name})"
                if name in METADATA_COLUMNS
                else f"f.{name} * coalesce(m.row_count, 1)"
            )
            for name in ("row_count", *TRACK_COLUMNS)
        }
        joined = features.alias("f").join(metadata.alias("m"), PAIR_KEY, "left")
        return project(joined, [SOURCE], totals)


@dataclass(frozen=True)
class Catalogue:
    """The union of all raw sources. Tracks are never matched across sources."""

    flat: DataFrame
    """``row_no`` and the canonical columns of the sources that have one row per listing."""

    archive: Archive | None = None

    def listings(self) -> DataFrame:
        """Return all sources' listings with ``row_no``, ``meta_row_no`` and canonical columns."""
        columns = [ROW_NO, META_ROW_NO, *CANONICAL_COLUMNS]
        flat = self.flat.withColumn(META_ROW_NO, lit(None).cast("long")).select(
            *columns
        )
        if self.archive is None:
            return flat
        return flat.unionByName(self.archive.listings().select(*columns))

    def condensed(self) -> DataFrame:
        """Return the listings, pruning archive pairs that cannot be a track's first labelled one.

        Cleaning the result yields the same tracks as cleaning :meth:`listings`. There is at most
        one output row per source row.
        """
        flat = self.flat.select(ROW_NO, *CANONICAL_COLUMNS)
        if self.archive is None:
            return flat
        return flat.union(self.archive.condensed().select(*flat.columns))

    def listing_counts(self) -> DataFrame:
        """Return sources and track IDs; each row represents ``listing_count`` :meth:`listings`."""
        flat = self.flat.selectExpr(*TRACK_KEY, f"1L AS {LISTING_COUNT}")
        return (
            flat if self.archive is None else flat.union(self.archive.listing_counts())
        )

    def count(self) -> int:
        """Return the row count of :meth:`listings` without performing the join."""
        return self.listing_counts().agg(F.sum(LISTING_COUNT)).first()[0] or 0

    def null_counts(self) -> DataFrame:
        """Return ``row_count`` and each track column's null count for each source's listings."""
        counts = count_nulls(self.flat, [SOURCE], TRACK_COLUMNS)
        if self.archive is None:
            return counts
        sum_exprs = [
            expr(f"sum({name}) AS {name}") for name in ("row_count", *TRACK_COLUMNS)
        ]
        return (
            counts.unionByName(self.archive.null_counts())
            .groupBy(SOURCE)
            .agg(*sum_exprs)
        )


def count_nulls(df: DataFrame, keys: list[str], columns: tuple[str, ...]) -> DataFrame:
    """Return ``row_count`` and each column's null count per key, keeping the column names."""
    null_count_exprs = [expr(f"count(*) - count({name}) AS {name}") for name in columns]
    return df.groupBy(*keys).agg(expr("count(*) AS row_count"), *null_count_exprs)


def _null_key_discriminator(row_number_col: str) -> Column:
    return expr(f"if({PAIR_KEY} IS NULL, {row_number_col}, 0L)")


def _prefix_metadata_columns(metadata: DataFrame) -> DataFrame:
    return metadata.withColumnsRenamed(
        {name: f"meta_{name}" for name in METADATA_COLUMNS}
    )


def _apply_metadata(joined: DataFrame) -> DataFrame:
    resolved = {
        name: expr(f"if({META_ROW_NO} IS NULL, {name}, meta_{name})")
        for name in METADATA_COLUMNS
    }
    return joined.withColumns(resolved).drop(
        *(f"meta_{name}" for name in METADATA_COLUMNS)
    )
