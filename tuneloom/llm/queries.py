"""Predefined queries that run the text operators over a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). Where an operator returns long texts, the queries report digests.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from tuneloom.llm.decontamination import find_contamination
from tuneloom.llm.frames import utf8
from tuneloom.llm.html_text import extract_text
from tuneloom.llm.language_id import LanguageProfiles, identify_language
from tuneloom.llm.packing import tokenize_and_split, pack_pieces
from tuneloom.llm.simhash import near_duplicate_groups
from tuneloom.llm.substring_dedup import remove_repeated_windows
from tuneloom.llm.suffix_dedup import remove_repeated_bytes
from tuneloom.llm.tokens import TokenizerConfig
from tuneloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tuneloom.plans.data_folder import read_table

# DuckDB SQL for the contamination report and for rule-only URL classification.
BENCHMARK_CONTAMINATION_SQL = (
    files(__package__) / "benchmark_contamination.sql"
).read_text()
URL_RULES_SQL = (files(__package__) / "url_rules.sql").read_text()

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the rules or a model trained on them."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.drop("url")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    pieces = tokenize_and_split(
        _read_document_texts(spark, data_dir), TokenizerConfig.word_bpe()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: words covered and items matched."""
    contamination = find_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        length(utf8("text")).cast("long").alias("n_bytes"),
        (length(utf8("text")) - length("kept_bytes")).cast("long").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles learned from the 75% training split."""
    documents = read_table(spark, data_dir, "documents")
    profiles = LanguageProfiles.learn(documents.filter(~is_held_out()))
    predictions = identify_language(documents, profiles)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word windows that occur in an earlier document."""
    return remove_repeated_windows(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id (edges differ by <= 2 bits)."""
    return near_duplicate_groups(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language profile training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
