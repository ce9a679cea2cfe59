"""Find the positions in a corpus whose hash occurs more than once.

A corpus has one position per word, too many to shuffle as individual rows. Instead, each task
numbers the hash occurrences in a chunk of rows and packs them into one message per hash bucket.
Each bucket compares its hashes and sends the indices of the duplicates (*hits*) back to the source
chunk, where they are mapped to rows.

Each chunk is deduplicated locally before the shuffle and emits one occurrence per hash. This limits
skew: even a passage found in a third of all documents reaches its bucket only once per chunk, and
the bucket retains a single copy.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tuneloom.llm.arrays import mark_run_starts
from tuneloom.llm.frames import ROW_KEY, chunk_by_size, map_rows, get_shuffle_partitions

MAX_TASKS = 200_000

_HITS_PER_MESSAGE = 4096
_SIGHTINGS, _HITS, _ROW = range(3)
_APPROX_DTYPE = np.dtype([("hash", "<u4"), ("number", "<u4")])
_EXACT_DTYPE = np.dtype(
    [("hash", "<u8"), ("check", "<u8"), ("number", "<u4"), ("owner", "<i8")]
)
_MESSAGE_SCHEMA = "bucket int, chunk long, kind int, content binary, owner long, variant long, end long"


class _ShuffleMessage(NamedTuple):
    """A message carrying hash occurrences, hit indices, or one row's metadata, key and end offset."""

    bucket: int
    chunk: int
    kind: int
    content: bytes | None
    owner: int = 0
    variant: int = 0
    end: int = 0


@dataclass(frozen=True)
class RepeatSearch:
    """A duplicate-hash search over rows of ``ROW_KEY`` followed by input columns.

    ``sight`` maps a row's input columns to metadata bytes and an array of uniform 64-bit hashes.
    ``summarize`` maps that metadata and the sorted indices of the duplicate hashes to bytes.

    By default the search is approximate: it reports every duplicate hash, with a false positive
    rate of up to 1 in 2,000, since only the bucket and 32 more bits are compared. If ``decisive``
    is set, ``sight`` must return a second array of hashes. All 128 bits are then compared, and a
    hash is reported only if it also occurs under a smaller ``owner``.
    """

    sight: Callable[..., tuple]
    summarize: Callable[[bytes | None, np.ndarray], bytes]
    decisive: bool = False
    chunk_sightings: int = 1_000_000
    bucket_sightings: int = 2_000_000

    def run(self, df: DataFrame, expected_occurrences: float) -> DataFrame:
        """Return ``ROW_KEY`` and ``found``, with one row per key that has a non-empty summary."""
        min_partitions = get_shuffle_partitions(df)
        num_buckets = max(
            min_partitions, math.ceil(expected_occurrences / self.bucket_sightings)
        )
        num_partitions = max(min_partitions, min(num_buckets, MAX_TASKS))
        # Sort so that chunk boundaries and ids are deterministic across task retries.
        messages = map_rows(
            df.sortWithinPartitions(*ROW_KEY),
            partial(self._send, num_buckets),
            _MESSAGE_SCHEMA,
        )
        by_bucket = messages.repartitionById(
            num_partitions, "bucket"
        ).sortWithinPartitions("bucket", "kind")
        matched = map_rows(by_bucket, self._match, _MESSAGE_SCHEMA)
        by_chunk = matched.repartition(min_partitions, "chunk").sortWithinPartitions(
            "chunk", "end"
        )
        return map_rows(
            by_chunk, self._report, "owner long, variant long, found binary"
        ).distinct()

    @property
    def _record(self) -> np.dtype:
        return _EXACT_DTYPE if self.decisive else _APPROX_DTYPE

    def _send(
        self, num_buckets: int, rows: Iterable[tuple]
    ) -> Iterator[_ShuffleMessage]:
        """Deduplicate each chunk locally and route the remaining occurrences to hash buckets."""
        hashed_rows = ((*row[:2], *self.sight(*row[2:])) for row in rows)
        chunks = chunk_by_size(
            (row for row in hashed_rows if len(row[3])),
            _estimate_row_bytes,
            self.chunk_sightings,
        )
        for chunk_id, chunk_rows in enumerate(
            chunks, TaskContext.get().partitionId() << 32
        ):
            owners, variants, metadata, *keys = zip(*chunk_rows)
            sizes = list(map(len, keys[0]))
            columns = dict(zip(("hash", "check"), map(np.concatenate, keys)))
            columns |= {
                "number": np.arange(sum(sizes)),
                "owner": np.repeat(owners, sizes),
            }
            is_duplicate, is_pending = self._judge(columns)

            # Row metadata and local hits pass through unchanged, so they can go to any bucket.
            for *row, end in zip(metadata, owners, variants, np.cumsum(sizes).tolist()):
                yield _ShuffleMessage(
                    hash((chunk_id, end)) % num_buckets, chunk_id, _ROW, *row, end
                )
            hits = np.flatnonzero(is_duplicate).astype("<u4")
            for offset in range(0, len(hits), _HITS_PER_MESSAGE):
                payload = hits[offset : offset + _HITS_PER_MESSAGE].tobytes()
                yield _ShuffleMessage(
                    hash((chunk_id, offset)) % num_buckets, chunk_id, _HITS, payload
                )

            occurrences = np.empty(np.count_nonzero(is_pending), self._record)
            for name in self._record.names:
                occurrences[name] = columns[name][is_pending]
            bucket_ids = (columns["hash"][is_pending] >> 32) * np.uint64(
                num_buckets
            ) >> 32
            for bucket_id, payload in _partition_records(
                occurrences, bucket_ids.astype(np.min_scalar_type(num_buckets))
            ):
                yield _ShuffleMessage(bucket_id, chunk_id, _SIGHTINGS, payload)

    def _match(self, messages: Iterable[tuple]) -> Iterator[tuple]:
        """Find duplicates within each bucket and route the hits back to their source chunks."""
        batch_bytes = self.bucket_sightings * _APPROX_DTYPE.itemsize
        for (bucket_id, kind), group in groupby(messages, itemgetter(0, 2)):
            if kind != _SIGHTINGS:
                yield from group
                continue
            records, source_chunks = np.empty(0, self._record), np.empty(0, np.int64)
            for batch in chunk_by_size(
                group, lambda message: 256 + len(message[3]), batch_bytes
            ):
                _, chunk_ids, _, payloads, *_ = zip(*batch)
                sizes = [len(payload) // records.itemsize for payload in payloads]
                records = np.frombuffer(
                    b"".join([records.tobytes(), *payloads]), records.dtype
                )
                source_chunks = np.append(source_chunks, np.repeat(chunk_ids, sizes))
                is_duplicate, is_pending = self._judge(records)
                for chunk_id, hits in _partition_records(
                    records["number"][is_duplicate], source_chunks[is_duplicate]
                ):
                    yield _ShuffleMessage(bucket_id, chunk_id, _HITS, hits)
                records, source_chunks = (
                    np.compress(is_pending, records),
                    source_chunks[is_pending],
                )

    def _report(self, messages: Iterable[tuple]) -> Iterator[tuple]:
        """Map each chunk's hits back to its rows and yield the non-empty summaries."""
        for _, group in groupby(messages, itemgetter(1)):
            chunk_messages = list(map(_ShuffleMessage._make, group))
            packed_hits = b"".join(
                message.content for message in chunk_messages if message.kind == _HITS
            )
            is_hit = np.zeros(chunk_messages[-1].end, bool)
            offset = 0
            is_hit[np.frombuffer(packed_hits, "<u4")] = True
            for row in (message for message in chunk_messages if message.kind == _ROW):
                indices = np.flatnonzero(is_hit[offset : row.end])
                offset = row.end
                if len(indices) and (summary := self.summarize(row.content, indices)):
                    yield row.owner, row.variant, summary

    def _judge(self, occurrences: dict | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the known duplicates and of the occurrences needed for later comparisons."""
        keys = (
            [occurrences["hash"], occurrences["check"]]
            if self.decisive
            else [occurrences["hash"]]
        )
        order = np.lexsort(keys) if self.decisive else np.argsort(keys[0])
        is_run_start = mark_run_starts(*(key[order] for key in keys))
        is_duplicate = np.empty_like(is_run_start)
        is_pending = np.empty_like(is_run_start)
        if self.decisive:
            owners = occurrences["owner"][order]
            min_owners = np.minimum.reduceat(owners, np.flatnonzero(is_run_start))
            is_duplicate[order] = owners > min_owners[np.cumsum(is_run_start) - 1]
            return is_duplicate, ~is_duplicate
        is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
        is_pending[order] = is_run_start
        return is_duplicate, is_pending


def _estimate_row_bytes(row: tuple) -> int:
    return 32 + sum(map(len, row[3:]))


def _partition_records(
    records: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Partition records by key, returning each key with its serialized records."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    offsets = np.flatnonzero(mark_run_starts(keys))
    partitions = np.split(records.take(order), offsets)[1:]
    return zip(keys[offsets].tolist(), map(np.ndarray.tobytes, partitions))
