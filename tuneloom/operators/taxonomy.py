"""Mapping of free-text genre labels to genre families.

A taxonomy is an *alias table* ``(entry_no, family, alias)``, where ``entry_no`` gives the order of
definition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct

from tuneloom.functions.text import has_text, normalize_label
from tuneloom.operators.joins import join_lookup, create_local_table, settle
from tuneloom.schema import FAMILY, GENRE, SOURCE


def build_alias_table(
    spark: SparkSession, families: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an alias table from ``{family: aliases}``. A family with no aliases uses its name."""
    pairs = [
        (family, alias)
        for family, names in families.items()
        for alias in names or [family]
    ]
    rows = [(entry_no, *map(str, pair)) for entry_no, pair in enumerate(pairs, start=1)]
    return create_local_table(spark, rows, "entry_no long, family string, alias string")


class Taxonomy:
    """A lookup from normalised label to genre family, built from an alias table.

    A family's own name counts as an alias defined just before its first entry. If a label is
    defined more than once, the last definition takes precedence.
    """

    def __init__(self, aliases: DataFrame):
        family_names = aliases.groupBy("family").agg(
            F.min("entry_no").alias("entry_no")
        )
        definitions = aliases.selectExpr(
            "entry_no", "1 AS step", "family", "alias"
        ).unionByName(
            family_names.selectExpr(
                "entry_no", "0 AS step", "family", "family AS alias"
            )
        )
        self.entries = settle(
            definitions.groupBy(normalize_label("alias").alias("label_key")).agg(
                expr("max_by(family, struct(entry_no, step)) AS family"),
                expr("count(*) AS definition_count"),
                expr("min(family) != max(family) AS is_clash"),
            )
        )

    def match(self, df: DataFrame, label: str = GENRE) -> DataFrame:
        """Add ``label_key``, ``genre_family`` and ``is_mapped``.

        Unmapped labels fall back to their normalised key as the family.
        """
        keyed_df = df.withColumn("label_key", normalize_label(label))
        lookup_df = self.entries.selectExpr("label_key", "family AS _family")
        return join_lookup(keyed_df, lookup_df, ["label_key"], "left").select(
            *df.columns,
            "label_key",
            expr(f"coalesce(_family, label_key) AS {FAMILY}"),
            expr("_family IS NOT NULL AS is_mapped"),
        )

    def with_family(self, df: DataFrame, label: str = GENRE) -> DataFrame:
        """Add or replace only the ``genre_family`` column."""
        return self.match(df.drop(FAMILY), label).drop("label_key", "is_mapped")

    def usage(self, df: DataFrame, label: str = GENRE) -> DataFrame:
        """Return every taxonomy key with its family, conflict flag and matching row count."""
        label_counts = df.groupBy(label).count()
        key_counts = label_counts.groupBy(
            normalize_label(label).alias("label_key")
        ).agg(F.sum("count").alias("listing_count"))
        return self.entries.join(key_counts, "label_key", "left").fillna(
            0, ["listing_count"]
        )

    def misses(self, df: DataFrame, label: str = GENRE) -> DataFrame:
        """Count rows and spellings per source and unmapped key, with the most frequent spelling."""
        label_counts = df.filter(has_text(label)).groupBy(SOURCE, label).count()
        unmapped_df = self.match(label_counts, label).filter(~col("is_mapped"))
        return unmapped_df.groupBy(SOURCE, "label_key").agg(
            F.sum("count").alias("row_count"),
            count("*").alias("spelling_count"),
            min_by(label, struct(-col("count"), label)).alias("top_spelling"),
        )
