"""Exact, reproducible, stratified train / validation / test splits.

Every row gets a seeded hash of its row number (``_ticket``), and each holdout split samples the
smallest hashes of each class. The hashes are uniform, so the cutoff falls in a narrow band that can
be computed in advance. Only that band, about ten times the square root of the class size, is
sorted. Rows are then assigned by comparing their hash with the cutoff, without being shuffled.
Sizes, quotas and cutoffs are DataFrames, so the approach scales to any number of classes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when, xxhash64

from tuneloom.operators.joins import (
    join_numeric_lookup,
    create_local_table,
    settle,
    summarize,
)
from tuneloom.operators.ordering import number_rows
from tuneloom.schema import (
    EXTERNAL,
    FAMILY,
    PRIMARY_SOURCE,
    ROW_NO,
    SOURCE,
    SPLIT,
    TEST,
    TRAIN,
    VALIDATION,
)

DEFAULT_SEED = 42

# By Hoeffding's inequality a cutoff lies outside a band of this half-width, in units of
# 1 / sqrt(class size), with a probability below 1e-21.
_BAND_HALF_WIDTH = 5.0


@dataclass(frozen=True)
class SplitRules:
    """The shares of the primary source that are held out. The rest is for training."""

    test_share: float = 0.15
    validation_share: float = 0.15

    def __post_init__(self):
        shares = (self.test_share, self.validation_share)
        if min(shares) < 0 or sum(shares) >= 1:
            raise ValueError(
                "Held-out shares must not be negative and must sum to less than 1."
            )

    def draws(self) -> list[tuple[str, Fraction]]:
        """Return each holdout split and its exact fraction of the rows left by earlier splits."""
        test = Fraction(str(self.test_share))
        validation = Fraction(str(self.validation_share))
        return [(TEST, test), (VALIDATION, validation / (1 - test))]


def sampling_hash(salt: str, seed: int, row_id: str = ROW_NO) -> Column:
    """Return a uniform 64-bit hash of each row id, independent for each salt and seed.

    The hash is one-to-one on 64-bit integers, so distinct row ids never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), col(row_id).cast("long"))


def allocate_quotas(sample_size: int, sizes: DataFrame, total: int) -> DataFrame:
    """Allocate each ``_stratum`` a ``quota`` of ``sample_size``, proportional to ``size / total``.

    Uses the largest remainder method, breaking ties by stratum name in ascending order.
    """
    numerator = f"cast(size AS decimal(19)) * cast({sample_size} AS decimal(18))"
    exprs = [
        f"{numerator} div {total} AS quota",
        f"bigint({numerator} % {total}) AS remainder",
    ]
    base_quotas = settle(sizes.selectExpr("_stratum", "size", *exprs))
    shortfall = sample_size - summarize(base_quotas, "sum(quota)")[0]
    ranked = number_rows(base_quotas, [desc("remainder"), "_stratum"], "place")
    return settle(
        ranked.selectExpr(
            "_stratum", "size", f"quota + int(place < {shortfall}) AS quota"
        )
    )


def assign_splits(
    tracks: DataFrame,
    label: str = FAMILY,
    rules: SplitRules = SplitRules(),
    seed: int = DEFAULT_SEED,
    primary_source: str = PRIMARY_SOURCE,
) -> DataFrame:
    """Add ``split_name``. Rows from non-primary sources are assigned to ``external``.

    Each holdout split samples its fraction of the remaining primary rows, rounded up. Sampling is
    stratified by ``label`` if every remaining class has at least two rows, and unstratified
    otherwise. ``row_no`` must be unique among the primary rows. The result does not depend on
    partitioning or row order.
    """
    is_primary = col(SOURCE).eqNullSafe(primary_source)
    df = tracks.withColumns(
        {
            SPLIT: when(is_primary, TRAIN).otherwise(EXTERNAL),
            "_class": coalesce(col(label).cast("string"), lit("")),
        }
    )
    sizes = _count_unassigned_by_class(df)
    if sizes.isEmpty():
        raise ValueError(
            f"There are no rows of the primary source {primary_source!r} to split."
        )

    for split_name, fraction in rules.draws():
        sizes = _count_unassigned_by_class(df) if sizes is None else sizes
        total, min_class_size = summarize(sizes, "coalesce(sum(size), 0)", "min(size)")
        sample_size = math.ceil(fraction * total)
        if sample_size == 0:
            continue
        if min_class_size >= 2:
            quotas = allocate_quotas(sample_size, sizes, total)
            df = _draw(df, split_name, seed, col("_class"), quotas)
            sizes = settle(
                quotas.selectExpr("_stratum", "size - quota AS size").filter("size > 0")
            )
        else:
            schema = "_stratum string, size long, quota long"
            quotas = create_local_table(
                df.sparkSession, [("", total, sample_size)], schema
            )
            df = _draw(df, split_name, seed, lit(""), quotas)
            sizes = None
    return df.drop("_class")


def _filter_unassigned(df: DataFrame) -> DataFrame:
    return df.filter(col(SPLIT) == TRAIN)


def _count_unassigned_by_class(df: DataFrame) -> DataFrame:
    return settle(
        _filter_unassigned(df).groupBy("_class").count().toDF("_stratum", "size")
    )


def _draw(
    df: DataFrame, split_name: str, seed: int, stratum: Column, quotas: DataFrame
) -> DataFrame:
    """Sample each stratum's quota of unassigned rows and assign them to ``split_name``."""
    hashed_df = df.withColumns(
        {"_stratum": stratum, "_ticket": sampling_hash(split_name, seed)}
    )
    cutoffs = _find_cutoffs(_filter_unassigned(hashed_df), quotas)
    is_sampled = (col(SPLIT) == TRAIN) & expr("_ticket <= _cutoff")
    return (
        join_numeric_lookup(hashed_df, cutoffs, "_stratum")
        .withColumn(SPLIT, when(is_sampled, split_name).otherwise(col(SPLIT)))
        .select(*df.columns)
    )


def _find_cutoffs(unassigned_df: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the largest sampled hash per stratum, searching only between ``low`` and ``high``."""

    def build_bound(sign: str, fallback: int) -> str:
        fraction = f"quota / size {sign} {_BAND_HALF_WIDTH}D / sqrt(size)"
        return (
            f"coalesce(try_cast(({fraction} - 0.5D) * pow(2, 64) AS long), {fallback}L)"
        )

    bands = quotas.filter("quota > 0").selectExpr(
        "_stratum",
        "quota",
        f"{build_bound('-', -(2**63))} AS low",
        f"{build_bound('+', 2**63 - 1)} AS high",
    )
    hashes = join_numeric_lookup(
        unassigned_df.select("_stratum", "_ticket"), bands, "_stratum"
    )
    cutoff_expr = expr("""
        get(sort_array(collect_list(_ticket) FILTER (WHERE _ticket >= low AND _ticket <= high)),
            int(quota - count_if(_ticket < low) - 1)) AS _cutoff""")
    cutoffs = settle(hashes.groupBy("_stratum", "quota").agg(cutoff_expr)).filter(
        "quota > 0"
    )
    if not cutoffs.filter("_cutoff IS NULL").isEmpty():
        raise ValueError(
            f"Cannot draw an exact split: is {ROW_NO} unique in the primary source?"
        )
    return cutoffs.drop("quota")
