"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

For any two positions, some shift smaller than the period moves both into the cover sample. Once the
sampled suffixes are ranked, two suffixes that match over one period can be compared by rank,
regardless of the length of their common prefix. Buckets of suffixes can then be sorted one at a
time, without materializing the full suffix array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

# A minimum difference cover modulo 32: every residue is the difference of two of these values.
PERIOD = 32
DIFFERENCE_COVER = np.array([0, 1, 2, 3, 7, 11, 19])

_WORD_BYTES = 8
_SAMPLED = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFTS = (_SAMPLED[:, None] & _SAMPLED[None]).argmax(axis=2)
_COVER_INDEXES = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_SPLITTER_SAMPLE_SIZE = 63


class SuffixSorter:
    """Sorts a text's suffixes, keeping the text, 7 ranks per 32 bytes and one bucket in memory."""

    def __init__(self, text: bytes):
        self._size = len(text)
        self._text = text + bytes(PERIOD + _WORD_BYTES)
        self._words = np.ndarray(self._size + PERIOD, ">u8", self._text, strides=(1,))
        self._rank_sample()

    def buckets(self, suffixes: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the given start positions in suffix order, at most ``bucket_size`` at a time."""
        stack = [suffixes]
        while stack:
            bucket = stack.pop()
            if len(bucket) <= bucket_size:
                yield self._sort(bucket)
                continue
            sample = self._sort(bucket[:: max(1, len(bucket) // _SPLITTER_SAMPLE_SIZE)])
            chunks = np.array_split(bucket, -(-len(bucket) // bucket_size))
            splitter = sample[len(sample) // 2]
            is_before = np.concatenate(
                [self._precede(chunk, splitter) for chunk in chunks]
            )
            stack += [bucket[~is_before], bucket[is_before]]

    def tied_neighbours(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of suffixes whose first ``length`` bytes match the next suffix."""
        prefixes = self._word_at(suffixes) >> np.uint64(
            8 * max(0, _WORD_BYTES - length)
        )
        candidates = np.flatnonzero(prefixes[:-1] == prefixes[1:])
        substrings = np.ndarray(
            self._size - length + 1, f"S{length}", self._text, strides=(1,)
        )
        return candidates[
            substrings[suffixes[candidates]] == substrings[suffixes[candidates + 1]]
        ]

    def _rank_sample(self) -> None:
        """Rank the sample by prefix doubling. Whole-period steps keep lookups within the sample."""
        sample = (np.arange(0, self._size, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        self._ranks = np.zeros(len(sample) + 1, np.int32)
        sample, boundaries = self._sort_by_period(sample[sample < self._size])
        step = PERIOD
        while True:
            self._ranks[_sample_index(sample)] = np.cumsum(boundaries[:-1])
            if not _break_ties(
                sample, boundaries, lambda tied, _: self._rank_at(tied + step)
            ):
                return
            step *= 2

    def _sort(self, bucket: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all tied groups together by rank."""

        def compare_to_pivot(tied: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
            group_sizes = np.bincount(group_ids)
            pivots = tied[np.cumsum(group_sizes) - (group_sizes + 1) // 2]
            return np.sign(self._compare_tied(tied, pivots[group_ids]))

        suffixes, boundaries = self._sort_by_period(bucket)
        while _break_ties(suffixes, boundaries, compare_to_pivot):
            pass
        return suffixes

    def _sort_by_period(self, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        suffixes = bucket.astype(np.int64)
        boundaries = np.zeros(len(suffixes) + 1, bool)
        boundaries[[0, -1]] = True
        for offset in range(0, PERIOD, _WORD_BYTES):
            _break_ties(suffixes, boundaries, partial(self._word_after, offset))
        return suffixes, boundaries

    def _precede(self, suffixes: np.ndarray, splitter: np.integer) -> np.ndarray:
        is_before = np.empty(len(suffixes), bool)
        tied = np.arange(len(suffixes))
        for offset in range(0, PERIOD, _WORD_BYTES):
            words = self._word_at(suffixes[tied] + offset)
            pivot = self._words[splitter + offset]
            is_before[tied] = words < pivot
            tied = tied[words == pivot]
        is_before[tied] = self._compare_tied(suffixes[tied], splitter) < 0
        return is_before

    def _compare_tied(
        self, left: np.ndarray, right: np.ndarray | np.integer
    ) -> np.ndarray:
        shift = _SHIFTS[left % PERIOD, right % PERIOD]
        return self._rank_at(left + shift) - self._rank_at(right + shift)

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Look up ranks. Padding positions rank lowest, so the shorter tied suffix sorts first."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - positions)

    def _word_at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _word_after(self, offset: int, tied: np.ndarray, _: np.ndarray) -> np.ndarray:
        return self._word_at(tied + offset)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEXES[positions & (PERIOD - 1)]
    )


def _break_ties(
    suffixes: np.ndarray,
    boundaries: np.ndarray,
    key: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> bool:
    """Sort each group of tied suffixes in place by ``key``. Return whether there were any ties.

    ``boundaries`` marks the start of each group and the end of the array. ``key`` is called with
    the tied suffixes and their group ids.
    """
    tied_indices = np.flatnonzero(~(boundaries[:-1] & boundaries[1:]))
    if not len(tied_indices):
        return False
    tied = suffixes[tied_indices]
    group_ids = np.cumsum(boundaries[tied_indices]) - 1
    keys = key(tied, group_ids)
    order = np.argsort(keys)
    if group_ids[-1]:
        order = order[
            np.sort(group_ids[order] << 32 | np.arange(len(order))) & 0xFFFFFFFF
        ]
    suffixes[tied_indices], keys = tied[order], keys[order]
    boundaries[tied_indices[1:]] |= keys[1:] != keys[:-1]
    return True
