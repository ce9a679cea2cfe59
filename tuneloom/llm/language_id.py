"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. A trigram vector *binds* its letter vectors by
rotating each by its position and multiplying them. A profile *bundles* trigram vectors by summing
them, weighted by the square root of their counts so that a few frequent trigrams do not dominate.
A text is assigned the language whose profile has the highest cosine similarity to its own.
"""

from __future__ import annotations

import hashlib
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, posexplode, rint, sqrt

from tuneloom.llm.frames import (
    add_columns_by_row,
    chunk_by_size,
    map_rows,
    get_temp_column_name,
    materialize,
    utf8,
)
from tuneloom.storage import scratch_scope

UNDETERMINED = "und"

NGRAM_SIZE = 3
CHUNK_BYTES = 2**22
CHUNK_NGRAMS = 2**17

_LETTER_BITS = 21
_WORD_SEPARATOR = ord(" ")
_NGRAMS_PER_PRODUCT = 128
# Weights are scaled and rounded to integers so that profiles do not depend on summation order.
_WEIGHT_SCALE = 8


@dataclass(frozen=True)
class VectorSpace:
    """Random letter vectors derived from a seed. ``dimensions`` must be a multiple of 8."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 8 * NGRAM_SIZE or self.dimensions % 8:
            raise ValueError("The dimensions must be a multiple of 8, and at least 24.")

    @property
    def chance_level(self) -> float:
        """Three standard deviations of the cosine similarity of profiles that share no trigram."""
        return 3 / self.dimensions**0.5

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return bit-packed vectors for encoded trigrams. A set bit is -1, so a product is XOR."""
        shifts = _LETTER_BITS * np.arange(NGRAM_SIZE)[:, None]
        letters, letter_indices = np.unique(
            ngrams >> shifts & 2**_LETTER_BITS - 1, return_inverse=True
        )
        packed = b"".join([_letter_bits(self, letter) for letter in letters.tolist()])
        letter_vectors = np.frombuffer(packed, np.uint8).reshape(
            len(letters), self.dimensions // 8
        )
        ngram_vectors = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for position, indices in enumerate(letter_indices.reshape(NGRAM_SIZE, -1)):
            ngram_vectors ^= np.roll(letter_vectors, position, axis=1).take(
                indices, axis=0
            )
        return ngram_vectors

    def bundle(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a profile vector from distinct trigrams and their counts."""
        weights = np.rint(_WEIGHT_SCALE * np.sqrt(counts))
        exact_dtype = np.float32 if weights.sum() < 2**24 else np.float64
        ngram_vectors = self.bind(ngrams)
        negative_weights = np.zeros(self.dimensions)
        for start in range(0, len(ngrams), _NGRAMS_PER_PRODUCT):
            batch = slice(start, start + _NGRAMS_PER_PRODUCT)
            bits = np.unpackbits(ngram_vectors[batch], axis=1)
            negative_weights += weights[batch].astype(exact_dtype) @ bits.astype(
                exact_dtype
            )
        return weights.sum() - 2 * negative_weights


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels, each with a unit-length prototype vector, an alphabet and a variety.

    The variety is the effective number of trigrams, ``sum(weights)**2 / sum(weights**2)``. It
    equals the number of distinct trigrams when all are equally frequent.
    """

    space: VectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray
    alphabets: tuple[frozenset[int], ...]
    varieties: tuple[float, ...]

    @classmethod
    def learn(
        cls,
        documents: DataFrame,
        space: VectorSpace = VectorSpace(),
        text_column: str = "text",
        language_column: str = "lang",
        max_languages: int = 10_000,
    ) -> LanguageProfiles:
        """Fit one profile per language from the trigrams of the labelled documents.

        Rows with a null label or no letters are ignored, and duplicate rows are counted each time.
        ``max_languages`` limits the size of the broadcast model; more labels raise ``ValueError``.
        """
        labelled_df = documents.select(
            col(language_column).cast("string"), utf8(text_column)
        )
        counts_df = map_rows(
            labelled_df.dropna(),
            _count_ngrams_by_language,
            "lang string, gram long, n long",
        )

        def build_partial_profiles(rows: Iterable[tuple]) -> Iterator[tuple]:
            for chunk in chunk_by_size(rows, lambda _: 1, CHUNK_NGRAMS):
                for language, entries in _group_by_language(chunk).items():
                    yield language, space.bundle(*np.array(entries).T).astype(np.int64)

        last_letter = col("gram") % 2**_LETTER_BITS
        weight = rint(_WEIGHT_SCALE * sqrt("n")).cast("long")
        with scratch_scope(documents.sparkSession):
            totals_df = materialize(
                counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            )
            profiles_df = (
                map_rows(
                    totals_df, build_partial_profiles, "lang string, share array<long>"
                )
                .select("lang", posexplode("share"))
                .groupBy("lang", "pos")
                .agg(F.sum("col").alias("value"))
                .groupBy("lang")
                .agg(
                    expr(
                        "sort_array(collect_list(struct(pos, value))).value AS profile"
                    )
                )
            )
            stats_df = totals_df.groupBy("lang").agg(
                collect_set(last_letter).alias("alphabet"),
                (F.sum(weight) ** 2 / F.sum(weight * weight)).alias("variety"),
            )
            table = (
                profiles_df.join(stats_df, "lang")
                .orderBy("lang")
                .limit(max_languages + 1)
                .toArrow()
            )
        if len(table) > max_languages:
            raise ValueError(
                f"{language_column} has over max_languages={max_languages} values."
            )
        values = table["profile"].combine_chunks().flatten().to_numpy()
        profiles = values.reshape(len(table), space.dimensions).astype(float)
        prototypes = profiles / np.linalg.norm(profiles, axis=1, keepdims=True).clip(1)
        alphabets = tuple(map(frozenset, table["alphabet"].to_pylist()))
        varieties = tuple(table["variety"].to_pylist())
        return cls(
            space, tuple(table["lang"].to_pylist()), prototypes, alphabets, varieties
        )

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the nearest language and its cosine similarity, clipped to [0, 1].

        Ties resolve to the first language in sorted order.
        """
        ngrams = _encode_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = self.space.bundle(*np.unique(ngrams, return_counts=True))
        similarities = self.prototypes @ profile / max(np.linalg.norm(profile), 1)
        return self.languages[similarities.argmax()], float(
            similarities.max().clip(0, 1)
        )

    def too_short_to_rule_out(self, text: bytes, min_score: float) -> set[str]:
        """Return the languages for which ``text`` is too short to reliably reach ``min_score``.

        Only languages whose alphabet covers the text are included. A text with ``n`` distinct
        trigrams of a language scores about ``sqrt(n / variety)`` or higher. It is long enough once
        that estimate exceeds ``min_score`` by the chance level.
        """
        ngrams = np.unique(_encode_ngrams(text))
        letters = set((ngrams % 2**_LETTER_BITS).tolist())
        min_coverage = (min_score + self.space.chance_level) ** 2
        return {
            language
            for language, alphabet, variety in zip(
                self.languages, self.alphabets, self.varieties
            )
            if 0 < len(ngrams) < min_coverage * variety and letters <= alphabet
        }


def identify_language(
    documents: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed independently from each row's full text.

    Requires no shuffle. Null texts and texts with no letters get ``und`` and 0, as do all texts if
    ``profiles`` has no languages. Duplicate rows get identical results. Existing columns with the
    output names are overwritten. Empty input returns an empty DataFrame.
    """
    profiles_bc = documents.sparkSession.sparkContext.broadcast(profiles)
    schema_ddl = "lang_pred string, score double"
    return add_columns_by_row(
        documents,
        lambda text: profiles_bc.value.predict(text),
        schema_ddl,
        utf8(text_column),
    )


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    languages: Iterable[str] | None = None,
    min_score: float = 0.0,
    text_column: str = "text",
    keep_short: bool = False,
) -> DataFrame:
    """Keep the documents classified as one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all languages in ``profiles``. Null texts
    and texts with no letters are always dropped. With ``keep_short``, a text too short to reliably
    reach ``min_score`` is also kept if the alphabet of one of ``languages`` covers all its letters.
    """
    target_languages = set(profiles.languages if languages is None else languages) - {
        UNDETERMINED
    }
    profiles_bc = documents.sparkSession.sparkContext.broadcast(profiles)

    def should_keep(text: bytes) -> bool:
        language, score = profiles_bc.value.predict(text)
        if language in target_languages and score >= min_score:
            return True
        return keep_short and bool(
            target_languages & profiles_bc.value.too_short_to_rule_out(text, min_score)
        )

    keep_column = get_temp_column_name(documents, "kept")
    text_bytes = utf8(text_column)
    flagged_df = add_columns_by_row(
        documents,
        lambda text: (should_keep(text),),
        f"{keep_column} boolean",
        text_bytes,
    )
    return flagged_df.filter(col(keep_column)).drop(keep_column)


@lru_cache(maxsize=2**16)
def _letter_bits(space: VectorSpace, letter: int) -> bytes:
    return hashlib.shake_128(f"{space.seed}:{letter}".encode()).digest(
        space.dimensions // 8
    )


@cache
def _character_classes() -> np.ndarray:
    """Build a byte lookup table from code point to the first letter of its Unicode category."""
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    return np.frombuffer(categories[::2].encode(), np.uint8)


def _encode_ngrams(text: bytes) -> np.ndarray:
    """Encode trigrams of lowercased letters and marks as integers, with one space around words."""
    padded_text = f" {text.decode(errors='replace').lower()} "
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.int32)
    classes = _character_classes().take(code_points)
    is_letter = classes == ord("L")
    if not is_letter.any():
        return np.empty(0, np.int64)
    in_word = is_letter | (classes == ord("M"))
    symbols = np.where(in_word, code_points, _WORD_SEPARATOR)[
        in_word | np.append(True, in_word[:-1])
    ]
    symbols = symbols.astype(np.int64)
    return (
        symbols[:-2] << 2 * _LETTER_BITS | symbols[1:-1] << _LETTER_BITS | symbols[2:]
    )


def _group_by_language(rows: Iterable[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row[1:])
    return groups


def _count_ngrams_by_language(rows: Iterable[tuple]) -> Iterator[tuple]:
    for chunk in chunk_by_size(rows, lambda row: 64 + len(row[1]), CHUNK_BYTES):
        for language, texts in _group_by_language(chunk).items():
            all_ngrams = np.concatenate([_encode_ngrams(text) for (text,) in texts])
            ngrams, counts = np.unique(all_ngrams, return_counts=True)
            yield from (
                (language, *entry) for entry in zip(ngrams.tolist(), counts.tolist())
            )
