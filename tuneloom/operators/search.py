"""Batched, literal, case-insensitive substring search over track titles and artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import contains, explode, expr, lower, substring

from tuneloom.functions.literals import constant
from tuneloom.functions.text import trim_and_lower
from tuneloom.operators.joins import join_lookup, settle
from tuneloom.operators.ordering import top_per_group
from tuneloom.schema import ROW_NO

MATCHES_PER_SEARCH = 40
MAX_SCANNED_TERMS = 500
_PREFIX_LENGTH = 4


def search(
    tracks: DataFrame,
    searches: DataFrame,
    limit: int = MATCHES_PER_SEARCH,
    max_scanned_terms: int = MAX_SCANNED_TERMS,
) -> DataFrame:
    """Return the first ``limit`` matches for each ``(search_id, query_text)`` in ``row_no`` order.

    The result has ``search_id``, a 1-based ``match_no`` and the columns of ``tracks``. Queries are
    trimmed and case-insensitive, blank queries match nothing, and there are no wildcards. The
    tracks are scanned once for the whole batch, and queries are deduplicated before matching.
    """
    queries = settle(
        searches.select("search_id", trim_and_lower("query_text").alias("term")).filter(
            "term != ''"
        )
    )
    terms_df = queries.select("term").distinct()
    lowercase_df = tracks.withColumns(
        {"_title": lower("track_name"), "_artists": lower("artists")}
    )

    terms = [row.term for row in terms_df.limit(max_scanned_terms + 1).collect()]
    matches = (
        _match_by_scan(lowercase_df, terms)
        if len(terms) <= max_scanned_terms
        else _match_by_prefix_join(lowercase_df, terms_df)
    )
    top_matches = top_per_group(matches, ["term"], [ROW_NO], limit, "match_no")
    return join_lookup(top_matches, queries, ["term"]).select(
        "search_id", "match_no", *tracks.columns
    )


def _match_by_scan(lowercase_df: DataFrame, terms: list[str]) -> DataFrame:
    """Match a small list of terms by checking each one against every track."""
    matched_terms = F.filter(
        constant(terms, "array<string>"),
        lambda term: contains("_title", term) | contains("_artists", term),
    )
    return lowercase_df.withColumn("term", explode(matched_terms))


def _match_by_prefix_join(lowercase_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Match any number of terms with an equi-join, giving the same result as the scan.

    A string can only contain a term if it contains the term's prefix. Each track is exploded into
    its distinct character n-grams and joined on that prefix, then filtered on the full term.
    """

    def build_ngrams_expr(column: str) -> str:
        return f"""flatten(transform(
            sequence(0, length(coalesce({column}, ''))),
            at -> transform(sequence(1, {_PREFIX_LENGTH}), n -> substring({column}, at + 1, n))))"""

    track_ngrams = lowercase_df.withColumn(
        "_anchor",
        expr(
            f"explode(array_union({build_ngrams_expr('_title')}, {build_ngrams_expr('_artists')}))"
        ),
    )
    term_prefixes = terms_df.withColumn("_anchor", substring("term", 1, _PREFIX_LENGTH))
    candidates = join_lookup(track_ngrams, term_prefixes, ["_anchor"])
    return candidates.filter("contains(_title, term) OR contains(_artists, term)")
