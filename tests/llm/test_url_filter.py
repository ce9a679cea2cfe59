"""Tests for URL rules and character n-gram models. All URLs are synthetic."""

import math
import random
import sys
from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_rows_equal,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql
from tuneloom.llm import queries
from tuneloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    MarkovModel,
    UrlModel,
    UrlRule,
    apply_rules,
    classify_urls,
)

TOPICS = {
    ALLOW: ["science", "history", "library"],
    BLOCK: ["casino", "jackpot", "pills-4u"],
}


def generate_labelled_urls(verdict, host, count):
    rng = random.Random(host + verdict)
    paths = ("/".join(rng.choices(TOPICS[verdict], k=3)) for _ in range(count))
    return [(f"http://{host}/{path}/{rng.randrange(999)}", verdict) for path in paths]


def test_longest_matching_rule_takes_precedence(table):
    expected = [
        (
            "https://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("x://net/?to=http://a.org/fr/", "net", "/", "net/", BLOCK),
        ("http://example.net?a=/en/", "example.net", "", None, None),
        ("http://planet/", "planet", "/", None, None),
        ("http://É.org:80/fr/\n", "É.org:80", "/fr/\n", None, None),
        ("example.net/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = table("url string", *(row[:1] for row in expected))
    assert_rows_equal(apply_rules(pages, queries.URL_RULES), expected)


@pytest.mark.parametrize("context", ["", "a", "ab", "zb", "ra"])
def test_probabilities_sum_to_one_after_pruning_rare_ngrams(context):
    text = "abracadabra"
    counts = Counter(text[i:j] for i in range(11) for j in range(i, min(i + 3, 11) + 1))
    model = MarkovModel({ngram: count for ngram, count in counts.items() if count > 1})
    unseen_mass = (sys.maxunicode + 1 - 3) * model.probability(context + "?")
    assert sum(
        model.probability(context + char) for char in "abr"
    ) + unseen_mass == pytest.approx(1)
    assert model.probability("abr") > model.probability("br") > model.probability("r")


def test_unmatched_hosts_are_classified_by_character_model(table):
    rows = generate_labelled_urls(ALLOW, "good.test", 150) + generate_labelled_urls(
        BLOCK, "bad.test", 900
    )
    rows += generate_labelled_urls(ALLOW, "new.test", 50) + generate_labelled_urls(
        BLOCK, "new.test", 50
    )
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]
    classified = classify_urls(table("url string, truth string", *rows), rules)
    assert_rows_equal(classified.select("url", "verdict"), rows)
    error_expr = "abs(allow_probability - int(truth = 'allow'))"
    assert classified.selectExpr(f"avg({error_expr})").first()[0] < 0.1


def test_model_size_is_bounded_by_min_ngram_frequency(table):
    rows = generate_labelled_urls(ALLOW, "good.test", 200) + generate_labelled_urls(
        BLOCK, "bad.test", 200
    )
    model = UrlModel.fit(
        table("url string, verdict string", *rows), rarest_share=1 / 60
    )
    assert max(Counter(map(len, model.allowed.counts)).values()) <= 60
    allowed_score, blocked_score = model.scores(["/science/history", "/casino/jackpot"])
    assert allowed_score > 0 > blocked_score


def test_rare_blocked_name_stays_blocked_among_many_unrelated_urls(table):
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]
    name = "librarian-story"
    rows = [(f"http://{name}.bad.test/{page}", BLOCK) for page in range(3)]
    rows += [(f"http://{name}.test/", BLOCK)]
    for count in (150, 8000):
        unrelated_rows = generate_labelled_urls(
            ALLOW, "good.test", count
        ) + generate_labelled_urls(BLOCK, "bad.test", count)
        classified = classify_urls(
            table("url string, truth string", *rows, *unrelated_rows), rules
        )
        assert_rows_equal(
            classified.filter("rule IS NULL").select("verdict"), [(BLOCK,)]
        )


@pytest.mark.parametrize("rarest_share", [0, 1 / 60, 1])
def test_scores_use_all_counts_regardless_of_broadcast_threshold(
    table, monkeypatch, rarest_share
):
    monkeypatch.setattr("tuneloom.llm.url_filter.LOOKUPS_PER_SALT", 25)
    rows = generate_labelled_urls(ALLOW, "good.test", 40) + generate_labelled_urls(
        BLOCK, "bäd🙂\x03\n.test", 40
    )
    rows += [("http://new.test/casino", None)] * 60
    rows += [(None, None), ("", ALLOW), ("🙂x" * 5000, None)]
    examples = table("url string, verdict string", *rows)
    counts = {ALLOW: Counter(), BLOCK: Counter()}
    for url, verdict in (
        examples.dropna().filter("pmod(xxhash64(url), 5) != 0").collect()
    ):
        text = f"\x02{url}\x03"
        longest_ngrams = (text[i : i + 5] for i in range(len(text)))
        counts[verdict].update(
            ngram[:size] for ngram in longest_ngrams for size in range(len(ngram) + 1)
        )
    allow_model = MarkovModel(counts[ALLOW])
    block_model = MarkovModel(counts[BLOCK])

    def compute_score(url):
        text = f"\x02{url or ''}\x03"
        ngrams = [text[max(0, i - 4) : i + 1] for i in range(1, len(text))]
        ratios = (
            allow_model.probability(ngram) / block_model.probability(ngram)
            for ngram in ngrams
        )
        return sum(map(math.log, ratios)) / len(ngrams)

    model = UrlModel.fit(examples, rarest_share=rarest_share)
    pages = with_conflicting_columns(examples, "gram", "grams").repartition(3)
    scored = model.with_scores(pages)
    assert scored.columns == [*pages.columns, "url_score", "allow_probability"]
    assert_conflicting_columns_preserved(scored)
    assert_rows_equal(
        scored.select("url", "url_score"),
        [(url, compute_score(url)) for url, _ in rows],
    )
    assert model.scores(url or "" for url, _ in rows) == [
        compute_score(url) for url, _ in rows
    ]


@pytest.mark.parametrize("rules", [[], [UrlRule(BLOCK, "bad.test")]])
def test_edge_case_urls_are_allowed_by_default(table, rules):
    urls = [None, "", "://", "http://a.test/" + "🙂x" * 50_000, "same", "same"]
    rows = [(url, ALLOW) for url in urls] + generate_labelled_urls(
        BLOCK, "bad.test", 20
    ) * len(rules)
    pages = with_conflicting_columns(
        table("url string", *(row[:1] for row in rows)), "host", "verdict"
    )
    classified = classify_urls(pages, rules)
    assert_conflicting_columns_preserved(classified)
    assert_rows_equal(classified.select("url", "verdict"), rows)


def test_empty_input_returns_no_rows(table):
    assert classify_urls(table("url string"), queries.URL_RULES).collect() == []


def test_url_verdicts_query_applies_rules_and_classifies_unmatched_urls(
    spark, medium_data
):
    classified = queries.url_verdicts(spark, medium_data)
    rule_verdicts = classified.selectExpr(
        *classified.columns[:4], "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_matches_sql(rule_verdicts, queries.URL_RULES_SQL, medium_data)
    assert_rows_equal(
        classified.filter("rule IS NULL").select("verdict").distinct(),
        [(ALLOW,), (BLOCK,)],
    )
