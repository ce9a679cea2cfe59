"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the schema of ``documents``. This module belongs to ``tuneloom.llm``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tuneloom.llm.decontamination import drop_contaminated
from tuneloom.llm.frames import stored_step
from tuneloom.llm.language_id import LanguageProfiles, filter_by_language
from tuneloom.llm.packing import tokenize_and_split, pack_pieces
from tuneloom.llm.simhash import drop_near_duplicates
from tuneloom.llm.suffix_dedup import remove_repeated_passages
from tuneloom.llm.tokens import TokenizerConfig
from tuneloom.plans.data_folder import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on the labelled documents and keep documents that match a profile.

    Drops texts that are null, contain no letters, or score no better than chance for every
    language. A text too short to score reliably is kept if one language covers all its letters.
    A null or wrong label does not exclude a document, but if none is labelled, all are dropped.
    """
    profiles = LanguageProfiles.learn(docs)
    return filter_by_language(
        docs, profiles, min_score=profiles.space.chance_level, keep_short=True
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance up to 2), keeping the lowest id in each cluster.

    Duplicate rows fall into one cluster, as do all null and empty texts.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of at least 200 bytes and update ``n_chars``.

    Documents reduced to whitespace are dropped. Documents with no such passage, including null
    and empty texts, are unchanged.
    """
    return remove_repeated_passages(docs, length_column="n_chars")


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words.

    All other documents, including null and empty texts, are unchanged.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, sequence id and offset.

    A null or empty text yields one piece containing only the end-of-text token.
    """
    packed_df = pack_pieces(tokenize_and_split(docs, TokenizerConfig.word_bpe()))
    checksum = crc32("ids").alias("ids_crc32")
    piece_columns = ["doc_id", "piece", "start", "length", checksum]
    return packed_df.select(*piece_columns, "sequence_id", "offset", "ids")


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet.

    Intermediate tables are released at the end. Empty input produces an empty result.
    """

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *filter_stages, (_, final_stage) = STAGES
        for _, stage in filter_stages:
            docs = stored_step(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return stored_step(spark, apply_stages)
