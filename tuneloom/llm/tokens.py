"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tuneloom.storage import read_bytes

TOKEN_DTYPE = np.dtype("<u4")
WORD_VOCABULARY_FILE = "word_bpe_49k.json"

CACHED_BYTES = 96 * 2**20
_ENTRY_OVERHEAD_BYTES = 130
_WORDS_PER_ENCODE_CALL = 128


@dataclass(frozen=True)
class TokenizerConfig:
    """Configuration for a tokenizer file at a local path or URI.

    Set ``by_word`` only if the tokenizer drops whitespace, so that a text's token ids are the
    concatenation of its words' ids. Workers then cache the ids per word, which is much faster.
    """

    path: str
    by_word: bool = False

    @classmethod
    def word_bpe(cls, folder: str | None = None) -> TokenizerConfig:
        """Configure the lowercasing end-of-word BPE in ``folder`` (default ``$TOKENIZER_DIR``)."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY_FILE),
            True,
        )

    def encoder(self, spark: SparkSession) -> Encoder:
        """Create an encoder, broadcasting the tokenizer file so executors need no local copy."""
        uri = (
            self.path if "://" in self.path else f"file://{os.path.abspath(self.path)}"
        )
        return Encoder(
            spark.sparkContext.broadcast(read_bytes(spark, uri)), self.by_word
        )


@dataclass(frozen=True)
class Encoder:
    """Encodes UTF-8 texts as token ids packed as ``TOKEN_DTYPE``, without adding special tokens."""

    definition: Broadcast
    by_word: bool

    def __call__(self, texts: Sequence[bytes]) -> list[bytes]:
        worker = _get_worker_state(self.definition.value)
        return (
            worker.encode_by_word(texts)
            if self.by_word
            else list(map(worker.encode, texts))
        )


class _WorkerState:
    """A tokenizer and a token id cache of the first words seen, which include the frequent ones."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE).tobytes()

    def encode_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        cache = self._known
        word_lists = [text.split() for text in texts]
        uncached_words = list(set(chain.from_iterable(word_lists)).difference(cache))
        for start in range(0, len(uncached_words), _WORDS_PER_ENCODE_CALL):
            self._learn(uncached_words[start : start + _WORDS_PER_ENCODE_CALL])
        encoded = [b"".join(map(cache.__getitem__, words)) for words in word_lists]
        while self._known_bytes > CACHED_BYTES:
            word, ids = cache.popitem()
            self._known_bytes -= len(word) + len(ids) + _ENTRY_OVERHEAD_BYTES
        return encoded

    def _learn(self, words: list[bytes]) -> None:
        decoded = b" ".join(words).decode(errors="replace").split(" ")
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_DTYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * TOKEN_DTYPE.itemsize
        )
        self._known.update(
            zip(words, [ids[start:end] for start, end in pairwise(offsets.tolist())])
        )
        self._known_bytes += (
            sum(map(len, words)) + len(ids) + len(words) * _ENTRY_OVERHEAD_BYTES
        )


_get_worker_state = lru_cache(maxsize=1)(_WorkerState)
