"""Allow or block URLs by rule, falling back to a character n-gram classifier.

The rules label a subset of the URLs, which is used to train two character-level Markov models: one
on allowed URLs and one on blocked URLs. A URL's score is its log-likelihood ratio per character.
Scores are calibrated into probabilities on held-out labelled URLs.
"""

from __future__ import annotations

import math
import string
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tuneloom.llm.frames import (
    add_columns_by_slice,
    disable_broadcast,
    get_temp_column_name,
    materialize,
    stored_step,
    total,
    with_row_ids,
)
from tuneloom.operators.joins import filter_by_keys, create_local_table, salted_join
from tuneloom.storage import scratch_scope

ALLOW, BLOCK = "allow", "block"

LOOKUPS_PER_SALT = 100_000

_START, _END = "\x02", "\x03"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5
_SCORE_DECIMALS = 2
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks paths starting with ``path`` on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


class MarkovModel:
    """Predicts a character from the longest known context, smoothed by Witten-Bell interpolation.

    ``counts`` maps each n-gram to its count, and ``""`` to the total character count.
    """

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(counts)
        distinct_successors = Counter()
        total_successors = Counter()
        for ngram in filter(None, counts):
            distinct_successors[ngram[:-1]] += 1
            total_successors[ngram[:-1]] += counts[ngram]
        self._contexts = {
            ctx: (
                counts[ctx] + num_distinct,
                counts[ctx] + num_distinct - total_successors[ctx],
            )
            for ctx, num_distinct in distinct_successors.items()
        }

    def including(self, ngram_stats: Mapping[str, Sequence[int]]) -> MarkovModel:
        """Return a copy extended with n-grams from a larger model, preserving their weights.

        ``ngram_stats`` maps each n-gram to its count and its distinct and total successor counts.
        """
        model = MarkovModel({})
        model.counts, model._contexts = dict(self.counts), dict(self._contexts)
        for ngram, (count, num_distinct, num_successors) in ngram_stats.items():
            if count:
                model.counts[ngram] = count
            if num_distinct:
                model._contexts[ngram] = (
                    count + num_distinct,
                    count + num_distinct - num_successors,
                )
        return model

    def probability(self, ngram: str) -> float:
        """Return the probability of the last character given the preceding characters."""
        prob = 1 / (sys.maxunicode + 1)
        for start in range(len(ngram) - 1, -1, -1):
            if ngram[start:-1] not in self._contexts:
                break
            total_weight, escape_weight = self._contexts[ngram[start:-1]]
            prob = (
                self.counts.get(ngram[start:], 0) + escape_weight * prob
            ) / total_weight
        return prob


@dataclass(frozen=True)
class UrlModel:
    """Two Markov models and a linear calibration from score to the log odds of ``allow``.

    ``allowed`` and ``blocked`` hold the frequent n-grams in memory. The ``rare`` DataFrame holds
    the statistics of any remaining n-grams. Scores do not depend on where an n-gram is stored.
    """

    order: int
    allowed: MarkovModel
    blocked: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0
    rare: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        url_column: str = "url",
        verdict_column: str = "verdict",
        order: int = 4,
        rarest_share: float = 2e-5,
    ) -> UrlModel:
        """Fit on rows with a verdict, holding out a fifth of the URLs by hash for calibration.

        Contexts are up to ``order`` characters long, and no n-grams are pruned. ``rarest_share``
        only limits the broadcast size: an n-gram is broadcast if it occurs in at least that
        fraction of all positions, giving at most ``1 / rarest_share`` n-grams of each length. The
        rest stay in a table in shared storage.
        """
        labelled_df = df.select(
            coalesce(url_column, lit("")).alias("url"),
            (col(verdict_column) == ALLOW).alias("is_allowed"),
        ).dropna()
        is_held_out = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
        model = _fit_markov_models(
            labelled_df.filter(~is_held_out), order, rarest_share
        )
        with scratch_scope(df.sparkSession):
            scored_df = model.with_scores(labelled_df.filter(is_held_out))
            bins_df = scored_df.groupBy(
                F.round("url_score", _SCORE_DECIMALS), "is_allowed"
            ).count()
            histogram = np.array(sorted(bins_df.collect())).reshape(-1, 3)
        slope, intercept = _fit_platt_scaling(histogram)
        return replace(model, slope=slope, intercept=intercept)

    def scores(self, urls: Iterable[str]) -> list[float]:
        """Return each URL's log-likelihood ratio per character, or 0 if either class was unseen.

        Looking up rare n-grams runs a Spark job, so use :meth:`with_scores` for a column of URLs.
        """
        urls, ngram_stats = list(urls), []
        if self.rare is not None:
            ngrams = set(chain.from_iterable(self._missing_strings(urls)))
            keys_df = create_local_table(
                self.rare.sparkSession, zip(ngrams), "gram string"
            )
            ngram_stats = filter_by_keys(self.rare, keys_df, "gram").collect()
        return self._including(ngram_stats)._scores_in_memory(urls)

    def with_scores(self, df: DataFrame, url_column: str = "url") -> DataFrame:
        """Add ``url_score`` and ``allow_probability``, treating null URLs as empty strings.

        If the model has rare n-grams, the input is materialized and shuffled once to join each row
        with the statistics it needs.
        """
        spark = df.sparkSession
        url = coalesce(url_column, lit(""))
        broadcast_model = spark.sparkContext.broadcast(replace(self, rare=None))
        id_col = get_temp_column_name(df, "serial")
        stats_col = get_temp_column_name(df, "found")

        def find_missing_ngrams(urls: list[str]) -> Iterable[tuple]:
            return zip(broadcast_model.value._missing_strings(urls))

        def look_up_stats() -> DataFrame:
            missing_df = add_columns_by_slice(
                df, find_missing_ngrams, "grams array<string>", url
            )
            missing_df = materialize(missing_df.select(id_col, "grams"))
            keys_df = missing_df.select(id_col, explode("grams").alias("gram"))
            rare_df = disable_broadcast(self.rare)
            joined_df = salted_join(
                keys_df, rare_df, ["gram"], pairs_per_salt=LOOKUPS_PER_SALT
            )
            return joined_df.groupBy(id_col).agg(
                collect_list(struct(*rare_df.columns)).alias(stats_col)
            )

        def score_batch(
            urls: list[str], stats: Iterable[list | None] = ()
        ) -> Iterable[tuple]:
            model = broadcast_model.value._including(
                chain.from_iterable(filter(None, stats))
            )
            return zip(model._scores_in_memory(urls))

        inputs = [url]
        if self.rare is not None:
            df = with_row_ids(df, id_col)
            df = df.join(
                disable_broadcast(stored_step(spark, look_up_stats)), id_col, "left"
            )
            inputs.append(col(stats_col))
        scored_df = add_columns_by_slice(
            df, score_batch, "url_score double", *inputs
        ).drop(id_col, stats_col)
        log_odds = self.slope * col("url_score") + self.intercept
        return scored_df.withColumn("allow_probability", 1 / (1 + exp(-log_odds)))

    def _grams(self, url: str) -> Iterator[str]:
        """Yield the longest n-gram ending at each character and at the end marker."""
        text = _START + url + _END
        return (text[max(0, pos - self.order) : pos + 1] for pos in range(1, len(text)))

    def _missing_strings(self, urls: Iterable[str]) -> list[list[str]]:
        """Return the distinct n-grams needed to score each URL that are not in memory."""

        @cache
        def find_missing(ngram: str) -> list[str]:
            parts = (
                ngram[start:end] for start in range(len(ngram)) for end in (-1, None)
            )
            allowed = self.allowed.counts
            blocked = self.blocked.counts
            return [
                part for part in parts if part not in allowed and part not in blocked
            ]

        return [
            sorted(set(chain.from_iterable(map(find_missing, self._grams(url)))))
            for url in urls
        ]

    def _including(self, ngram_stats: Iterable[Mapping]) -> UrlModel:
        """Return a copy with the given :func:`_count_ngrams` rows added to the in-memory models."""
        rows = {row["gram"]: row for row in ngram_stats}
        allowed = self.allowed.including(
            {ngram: row["allowed"] for ngram, row in rows.items()}
        )
        blocked = self.blocked.including(
            {ngram: row["blocked"] for ngram, row in rows.items()}
        )
        return replace(self, allowed=allowed, blocked=blocked)

    def _scores_in_memory(self, urls: Iterable[str]) -> list[float]:
        """Score URLs whose rare n-grams have already been loaded into memory."""

        @cache
        def compute_log_ratio(ngram: str) -> float:
            return math.log(
                self.allowed.probability(ngram) / self.blocked.probability(ngram)
            )

        def score(url: str) -> float:
            return sum(map(compute_log_ratio, self._grams(url))) / (len(url) + 1)

        return [
            score(url) if self.allowed.counts and self.blocked.counts else 0.0
            for url in urls
        ]


def apply_rules(
    pages_df: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://``, with ASCII letters lowercased. If the URL is null or has no
    ``://``, host and path are empty. Ties between rules of equal length go to the first listed.
    """
    host, path = (
        regexp_extract(coalesce(url_column, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rule_name = verdict = when(lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        matches = rule.fits(col("host"), col("path"))
        rule_name = rule_name.when(matches, rule.name)
        verdict = verdict.when(matches, rule.verdict)
    parsed_df = pages_df.withColumns({"host": host, "path": path})
    return parsed_df.withColumns({"rule": rule_name, "verdict": verdict})


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    url_column: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Assign each row a ``verdict`` by rule, falling back to a model fitted on the matched rows.

    Adds the columns of :func:`apply_rules` and :meth:`UrlModel.with_scores`, replacing input
    columns of the same name. The model allows a URL whose probability is at least ``threshold``.
    The probability is 0.5 unless the training data contains both verdicts. Null URLs are scored as
    empty strings, long URLs are not truncated, and rows are not deduplicated. Empty input returns
    an empty DataFrame.
    """
    labelled_df = apply_rules(pages_df, rules, url_column)
    scored_df = UrlModel.fit(labelled_df, url_column).with_scores(
        labelled_df, url_column
    )
    predicted = when(col("allow_probability") >= threshold, ALLOW).otherwise(BLOCK)
    return scored_df.withColumn("verdict", coalesce("verdict", predicted))


def _fit_markov_models(
    labelled_df: DataFrame, order: int, rarest_share: float
) -> UrlModel:
    """Materialize the statistics of all n-grams and collect the frequent ones to the driver."""
    stats_df = stored_step(
        labelled_df.sparkSession, lambda: _count_ngrams(labelled_df, order)
    )
    count = col("allowed")[0] + col("blocked")[0]
    is_frequent = count >= total(stats_df.filter("gram = ''"), count) * rarest_share
    rare_df = stats_df.filter(~is_frequent)
    model = UrlModel(
        order,
        MarkovModel({}),
        MarkovModel({}),
        rare=None if rare_df.isEmpty() else rare_df,
    )
    return model._including(stats_df.filter(is_frequent).collect())


def _count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Compute ``allowed`` and ``blocked`` stats per ``gram`` for :meth:`MarkovModel.including`.

    Counts the longest n-gram at each position, then aggregates those counts by prefix.
    """
    text = concat(lit(_START), "url", lit(_END))
    longest_ngrams = regexp_extract_all(text, lit(f"(?s)(?=(.{{1,{order + 1}}}))."))
    prefixes = expr(
        "transform(sequence(0, length(longest)), size -> left(longest, size))"
    )
    counts_df = materialize(
        labelled_df.select("is_allowed", explode(longest_ngrams).alias("longest"))
        .groupBy("is_allowed", "longest")
        .count()
        .withColumn("gram", explode(prefixes))
        .groupBy("is_allowed", "gram")
        .agg(F.sum("count").alias("count"))
    )
    successors_df = counts_df.filter("gram != ''").selectExpr(
        "is_allowed",
        "left(gram, length(gram) - 1) AS gram",
        "1L AS kinds",
        "count AS followed",
    )

    def sum_stats(in_class: Column) -> Column:
        sums = (
            F.sum(when(in_class, col(name))) for name in ("count", "kinds", "followed")
        )
        return array(*map(zeroifnull, sums))

    is_allowed = col("is_allowed")
    return (
        counts_df.unionByName(successors_df, allowMissingColumns=True)
        .groupBy("gram")
        .agg(
            sum_stats(is_allowed).alias("allowed"),
            sum_stats(~is_allowed).alias("blocked"),
        )
    )


def _fit_platt_scaling(histogram: np.ndarray) -> tuple[float, float]:
    """Fit a log-odds slope and intercept to (score, class, count) rows, with balanced classes."""
    scores, labels, counts = histogram.T
    labels = labels.astype(int)
    class_sizes = np.bincount(labels, counts, 2)
    if not class_sizes.all() or np.ptp(scores) == 0:
        return 1.0, 0.0
    weights = counts / class_sizes[labels]
    targets = (labels * class_sizes[labels] + 1) / (class_sizes[labels] + 2)
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (weights * (targets - probs))
        )
    return float(coefficients[0]), float(coefficients[1])
