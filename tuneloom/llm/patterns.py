"""Plan packing from a length histogram using non-negative least squares (Krell et al., 2021).

A *pattern* is a small combination of lengths that fills a sequence exactly. A plan gives each
pattern's repeat count. Its size and cost depend only on the capacity, not the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# The (length, copies) pairs of one sequence, longest first.
Pattern = tuple[tuple[int, int], ...]
Plan = list[tuple[Pattern, int]]

_ENUMERATION_ROUNDS = 10
_CANDIDATES_PER_LENGTH = 12
_FIT_STEPS = 150
_NEGLIGIBLE_REPEATS = 0.05


def plan_packing(histogram: np.ndarray, pattern_size: int = 6, seed: int = 0) -> Plan:
    """Build a plan that packs exactly ``histogram[n]`` items of each length n >= 1.

    The histogram's last index is the capacity. The fitted repeat counts are rounded and residual
    items are packed with best-fit decreasing. Rounding can leave long items with no short items to
    pair with, so several strategies are tried, from round-to-nearest to increasingly conservative
    ones. Returns the first plan with the fewest sequences.
    """
    capacity = len(histogram) - 1
    patterns, repeats = fit_patterns(histogram, pattern_size, seed)
    nearest = np.rint(repeats)
    floored = np.floor(repeats + _NEGLIGIBLE_REPEATS)
    roundings = [
        nearest,
        floored,
        *(floored * (patterns[:, 0] * n > capacity) for n in (3, 2)),
    ]
    plans = []
    for rounded_repeats in roundings:
        plan, residual = _allocate_items(patterns, rounded_repeats, histogram)
        plans.append(plan + best_fit_decreasing(residual))
    return min(plans, key=sequence_count)


def sequence_count(plan: Plan) -> int:
    """Return the number of sequences in ``plan``."""
    return sum(repeats for _, repeats in plan)


def fit_patterns(
    histogram: np.ndarray, pattern_size: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns, as zero-padded descending lengths, and their real-valued repeat counts.

    The repeat counts minimize the squared error between the items used and the histogram, with each
    length weighted by its inverse count. There are too many patterns to fit at once, so fitting
    alternates with generating new patterns for the lengths that still have residual items.
    """
    rng = np.random.default_rng(seed)
    weights = np.append(0, 1 / np.maximum(histogram[1:], 1))
    patterns = np.empty((0, pattern_size), np.int64)
    repeats = np.empty(0)
    for _ in range(_ENUMERATION_ROUNDS):
        residual = histogram - _count_used_items(patterns, repeats, len(histogram))
        new_patterns = _generate_candidate_patterns(
            histogram, residual, weights, pattern_size, rng
        )
        patterns, first_indices = np.unique(
            np.vstack([patterns, new_patterns]), axis=0, return_index=True
        )
        initial_repeats = np.append(repeats, np.zeros(len(new_patterns)))[first_indices]
        repeats = _solve_least_squares(patterns, histogram, weights, initial_repeats)
        is_used = repeats > _NEGLIGIBLE_REPEATS
        patterns = patterns[is_used]
        repeats = repeats[is_used]
    return patterns, repeats


def best_fit_decreasing(histogram: np.ndarray) -> Plan:
    """Pack with best-fit decreasing, grouping equal-length items and identical sequences."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, Pattern, int]] = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, pattern, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            copies = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // copies)
            insort(
                groups,
                (
                    free_space - copies * length,
                    (*pattern, (length, copies)),
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(groups, (free_space, pattern, num_sequences - num_filled))
            remaining -= num_filled * copies
    return [(pattern, num_sequences) for _, pattern, num_sequences in groups if pattern]


def _count_used_items(
    patterns: np.ndarray, repeats: np.ndarray, histogram_size: int
) -> np.ndarray:
    """Count the items of each length that the patterns use at the given repeat counts."""
    usage = np.bincount(
        patterns.ravel(), np.repeat(repeats, patterns.shape[1]), histogram_size
    )
    usage[0] = 0
    return usage


def _generate_candidate_patterns(
    histogram: np.ndarray,
    residual: np.ndarray,
    weights: np.ndarray,
    pattern_size: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the pattern that reduces the squared error fastest for each residual length.

    Considers all patterns of one or two lengths, plus a random sample of larger ones.
    """
    capacity = len(histogram) - 1
    residual_lengths = np.flatnonzero(residual > _NEGLIGIBLE_REPEATS)
    if not len(residual_lengths):
        return np.empty((0, pattern_size), np.int64)
    probabilities = residual[residual_lengths] / residual[residual_lengths].sum()
    candidates = []
    for num_sampled in range(pattern_size - 1):
        first_lengths = np.repeat(
            residual_lengths, _CANDIDATES_PER_LENGTH if num_sampled else 1
        )
        patterns = np.zeros((len(first_lengths), pattern_size), np.int64)
        patterns[:, 0] = first_lengths
        patterns[:, 2 : 2 + num_sampled] = rng.choice(
            residual_lengths, (len(first_lengths), num_sampled), p=probabilities
        )
        patterns[:, 1] = capacity - patterns.sum(axis=1)
        patterns = patterns[patterns[:, 1] >= 0]
        candidates.append(
            patterns[(patterns[:, 1] == 0) | (histogram[patterns[:, 1]] > 0)]
        )
    patterns = np.vstack(candidates)
    slopes = (weights * residual)[patterns].sum(axis=1) / np.sqrt(
        weights[patterns].sum(axis=1)
    )
    patterns = patterns[
        np.argsort(-slopes, kind="stable")[: np.count_nonzero(slopes > 0)]
    ]
    return -np.sort(-patterns[np.unique(patterns[:, 0], return_index=True)[1]])


def _solve_least_squares(
    patterns: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
    initial_repeats: np.ndarray,
) -> np.ndarray:
    """Fit non-negative repeat counts using accelerated projected gradient descent.

    Each pattern's step size is scaled by a bound on its curvature.
    """
    weighted_usage = weights * _count_used_items(
        patterns, np.ones(len(patterns)), len(histogram)
    )
    curvature = weighted_usage[patterns].sum(axis=1)
    repeats = lookahead = initial_repeats
    for step in range(_FIT_STEPS):
        weighted_error = weights * (
            _count_used_items(patterns, lookahead, len(histogram)) - histogram
        )
        next_repeats = np.maximum(
            lookahead - weighted_error[patterns].sum(axis=1) / curvature, 0
        )
        repeats, lookahead = next_repeats, next_repeats + (
            next_repeats - repeats
        ) * step / (step + 3)
    return repeats


def _allocate_items(
    patterns: np.ndarray, rounded_repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Plan, np.ndarray]:
    """Allocate items to patterns and return the plan and the residual histogram.

    Patterns with the longest items go first, and repeat counts are capped by the remaining items.
    """
    remaining, plan = histogram.tolist(), []
    for index in np.flatnonzero(rounded_repeats)[::-1]:
        pattern = tuple(Counter(filter(None, patterns[index].tolist())).items())
        repeats = min(
            int(rounded_repeats[index]),
            *(remaining[length] // copies for length, copies in pattern),
        )
        if repeats:
            plan.append((pattern, repeats))
            for length, copies in pattern:
                remaining[length] -= repeats * copies
    return plan, np.array(remaining)
