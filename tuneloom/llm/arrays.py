"""NumPy helpers for sliding-window hashes and spans, stored as half-open ``[start, end)`` rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypeVar

import numpy as np
from xxhash import xxh3_64_intdigest

SPANS_TYPE = "array<struct<start: int, end: int>>"

Items = TypeVar("Items", bound=Sequence)


def hash_each(items: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each item."""
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective, non-linear mixing function to 64-bit values."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def compute_window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` items by combining the hashes of its two halves."""
    if length == 1:
        return hashes
    shift = length // 2
    half_hashes = compute_window_hashes(hashes, length - shift)
    return mix64(half_hashes[:-shift]) + half_hashes[shift:]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def expand_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in span order."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    if not len(starts):
        return np.empty((0, 2), np.int32)
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    merged = np.empty((len(gaps) + 1, 2), np.int32)
    merged[0, 0], merged[1:, 0] = starts[0], starts[gaps + 1]
    merged[:-1, 1], merged[-1, 1] = max_ends[gaps], max_ends[-1]
    return merged


def deserialize_spans(serialized: bytes | None) -> np.ndarray:
    """Deserialize the bytes of a :func:`merge_spans` result. Null input produces no spans."""
    return np.frombuffer(serialized or b"", np.int32).reshape(-1, 2)


def spans_to_rows(spans: np.ndarray) -> list[tuple[int, int]]:
    """Convert spans to a list of tuples matching the ``SPANS_TYPE`` column type."""
    return list(map(tuple, spans.tolist()))


def between(items: Items, spans: np.ndarray) -> list[Items]:
    """Return the slices of ``items`` outside ``spans``, which must already be merged."""
    boundaries = [0, *spans.ravel().tolist(), len(items)]
    return [items[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
