"""Flat-array decision trees and Gini split finding for random forests.

A node's random feature subset is determined by its path from the root, and ties between splits are
broken by order. A node therefore gets the same split whether it is computed from its rows in one
task or from their histogram.

Throughout, ``codes`` are feature bin indices and a ``slot`` indexes a node's feature subset.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from tuneloom.ml.kernels import mix_seeds

# Bins <= `threshold` go to node `left`, the rest to `left + 1`. In a terminal node, `left` is either
# LEAF, with the class stored in `feature`, or GRAFT if the subtree continues in another array.
NODE_DTYPE = np.dtype([("feature", "<i4"), ("threshold", "<i4"), ("left", "<i4")])
LEAF, GRAFT = 0, -1

# Maximum number of rows for growing a subtree in a single task.
MAX_ENTRIES = 2**27
_TIE_TOLERANCE = 1e-9
# For nodes with at least this many rows, building a histogram is faster than sorting.
_HISTOGRAM_ROWS = 400
# Smaller nodes are sorted in batches of about this many rows to fit the CPU cache.
_SORTED_ROWS = 2048


def resolve_max_features(max_features: str | float | None, width: int) -> int:
    """Resolve ``sqrt``, ``log2``, ``all``, a fraction or a count to the feature subset size."""
    presets = {
        None: width,
        "all": width,
        "sqrt": math.isqrt(width),
        "log2": int(math.log2(width)),
    }
    if max_features in presets:
        return max(1, presets[max_features])
    if isinstance(max_features, float) and 0 < max_features <= 1:
        return max(1, int(max_features * width))
    if isinstance(max_features, int) and max_features >= 1:
        return min(max_features, width)
    raise ValueError(
        f"max_features is 'sqrt', 'log2', 'all', a share or a count: {max_features!r}"
    )


def permute_features(seeds: np.ndarray, width: int) -> np.ndarray:
    """Return a random permutation of the feature indices for each node seed."""
    return mix_seeds(seeds[:, None], np.arange(2, width + 2)).argsort(axis=1)


def derive_child_seeds(seeds: np.ndarray) -> np.ndarray:
    """Return the seeds of each node's left and right child, interleaved."""
    return mix_seeds(seeds[:, None], np.arange(2)).ravel()


def find_leaves(
    nodes: np.ndarray, start_nodes: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Return the terminal nodes that rows reach. ``start_nodes`` has an entry or column per row."""
    leaves = np.array(start_nodes, np.int64, order="C")
    flat_leaves, active = leaves.ravel(), np.arange(leaves.size)
    current, offsets = flat_leaves, active % max(1, len(codes)) * codes.shape[1]
    while len(active):
        node = nodes.take(current)
        is_split = node["left"] > LEAF
        # Compact the active set only once enough rows have reached a leaf to justify the cost.
        if 4 * np.count_nonzero(is_split) < 3 * len(active):
            flat_leaves[active], pending = current, np.flatnonzero(is_split)
            active, current, offsets = (
                array.take(pending) for array in (active, current, offsets)
            )
            continue
        values = codes.take(offsets + node["feature"], mode="clip")
        current = np.where(
            is_split, node["left"] + (values > node["threshold"]), current
        )
    return leaves


def partition_rows_by_leaf(
    nodes: np.ndarray,
    root: int,
    columns: np.ndarray,
    rows: np.ndarray,
    node_mask: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty terminal node and its row indices, visiting only nodes in ``node_mask``.

    For small trees, this is much faster than :func:`find_leaves`.
    """
    stack = [(root, rows)] if node_mask[root] else []
    while stack:
        node, rows = stack.pop()
        feature, threshold, left = nodes[node].tolist()
        if not len(rows):
            continue
        if left <= LEAF:
            yield node, rows
            continue
        goes_right = columns[feature].take(rows) > threshold
        children = ((left, ~goes_right), (left + 1, goes_right))
        stack += [
            (child, rows.compress(mask)) for child, mask in children if node_mask[child]
        ]


def build_class_histogram(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple:
    """Return the classes present and a weighted ``[class, slot, bin]`` histogram.

    ``values[slot, row]`` holds the bin indices.
    """
    is_present = np.bincount(labels) > 0
    classes = np.flatnonzero(is_present)
    offsets = ((is_present.cumsum() - 1) * 256).take(labels)
    hist = np.empty((len(classes), len(values), 256))
    for slot, codes in enumerate(values):
        hist[:, slot] = np.bincount(
            offsets + codes, weights, len(classes) * 256
        ).reshape(-1, 256)
    return classes, hist


def sum_by_bin(values: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum ``weights`` per ``[slot, bin]``, or count rows if no weights are given."""
    return np.array([np.bincount(codes, weights, 256) for codes in values])


def concatenate(trees: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate trees into one node array and return it with their root indices."""
    sizes = [len(tree) for tree in trees]
    nodes = np.concatenate(trees)
    roots = np.cumsum([0, *sizes[:-1]])
    nodes["left"] += np.repeat(roots, sizes) * (nodes["left"] > LEAF)
    return nodes, roots


@dataclass(frozen=True, eq=False)
class GiniSplitter:
    """Splits random forest nodes by Gini impurity, weighting each row by its bootstrap count."""

    class_weights: np.ndarray
    width: int
    subset: int
    max_depth: float = math.inf
    min_samples_leaf: int = 1

    @property
    def attempts(self) -> int:
        """The number of subsets that cover all features. A node tries each until it can split."""
        return math.ceil(self.width / self.subset)

    def features(self, seeds: np.ndarray, attempts: np.ndarray | int) -> np.ndarray:
        """Return each node's feature subset. The last attempt is padded with earlier features."""
        idx = (
            np.reshape(attempts, (-1, 1)) * self.subset + np.arange(self.subset)
        ) % self.width
        return np.take_along_axis(permute_features(seeds, self.width), idx, axis=1)

    def cut_histogram(
        self, classes: np.ndarray, histogram: np.ndarray, counts: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the slot and threshold of the best split, or None if there is no valid split.

        ``histogram[class, slot, bin]`` holds bootstrap counts and ``counts[slot, bin]`` holds
        example counts.
        """
        n_left = counts.cumsum(axis=1)
        valid = (counts > 0) & (
            np.minimum(n_left, n_left[:, -1:] - n_left) >= self.min_samples_leaf
        )
        if not valid.any():
            return None
        # Each row appears once per slot, so a single cumulative sum across all slots is enough.
        cells = np.flatnonzero(counts > 0)
        totals = histogram[:, 0].sum(axis=1, keepdims=True)
        left = histogram.reshape(len(classes), -1).take(cells, axis=1).cumsum(axis=1)
        left -= totals * (cells >> 8)
        weights = self.class_weights[classes] / (self.class_weights[classes] @ totals)
        purity = sum(
            weights**2 @ side**2 / np.maximum(weights @ side, 1e-300)
            for side in (left, totals - left)
        )
        purity[~valid.take(cells)] = -np.inf
        slot, code = divmod(
            cells[(purity >= purity.max() - _TIE_TOLERANCE).argmax()], 256
        )
        return slot, code + (1 + np.flatnonzero(counts[slot, code + 1 :])[0]) // 2

    def grow(
        self,
        codes: np.ndarray,
        labels: np.ndarray,
        bootstrap_counts: np.ndarray,
        counts: np.ndarray,
        seed: int,
        depth: int = 0,
    ) -> np.ndarray:
        """Grow the subtree of a node at ``depth`` breadth-first, vectorised over each level.

        Each row represents ``counts`` identical examples, sampled ``bootstrap_counts`` times in
        total.
        """
        classes, labels = np.unique(labels, return_inverse=True)
        labels = labels.astype(np.min_scalar_type(len(classes)))
        columns, bootstrap_counts = np.ascontiguousarray(
            codes.T
        ), bootstrap_counts.astype(float)
        splitter = replace(self, class_weights=self.class_weights[classes])
        rows = np.arange(len(codes))
        node_ids = np.zeros(len(codes), np.int64)
        seeds = np.array([seed]).astype(np.uint64)
        levels = []
        n_nodes = 0
        while len(rows):
            cells = node_ids * len(classes) + labels.take(rows)
            totals = np.bincount(
                cells, bootstrap_counts.take(rows), len(seeds) * len(classes)
            )
            totals = totals.reshape(len(seeds), -1) * splitter.class_weights
            sizes = np.diff(np.searchsorted(node_ids, np.arange(len(seeds) + 1)))
            nodes = np.zeros(len(seeds), NODE_DTYPE)
            nodes["feature"] = classes[totals.argmax(axis=1)]
            is_impure = np.count_nonzero(totals, axis=1) > 1
            can_split = is_impure & (depth + len(levels) < self.max_depth)
            if self.min_samples_leaf > 1:
                can_split &= (
                    np.bincount(node_ids, counts.take(rows))
                    >= 2 * self.min_samples_leaf
                )
            is_split = np.zeros(len(seeds), bool)
            for attempt in range(self.attempts):
                is_pending = can_split & ~is_split
                if not is_pending.any():
                    break
                subsets = np.zeros((len(seeds), self.subset), np.int64)
                subsets[is_pending] = self.features(seeds[is_pending], attempt)
                for batch, batch_rows in _batch_nodes(is_pending, sizes, rows):
                    values = _gather_subset_codes(
                        columns, subsets[batch], sizes[batch], batch_rows
                    )
                    data = (
                        array.take(batch_rows)
                        for array in (labels, bootstrap_counts, counts)
                    )
                    found, slots, thresholds = splitter._cut(
                        values, *data, sizes[batch], totals[batch]
                    )
                    ids = batch[found]
                    nodes["feature"][ids], nodes["threshold"][ids] = (
                        subsets[ids, slots],
                        thresholds,
                    )
                    is_split[ids] = True

            n_nodes += len(seeds)
            left_child = 2 * np.arange(np.count_nonzero(is_split))
            nodes["left"][is_split] = n_nodes + left_child
            levels.append(nodes)
            rows = rows[is_split.repeat(sizes)]
            splits = nodes[is_split]
            sizes = sizes[is_split]
            values = columns.take(
                (splits["feature"].astype(int) * len(codes)).repeat(sizes) + rows
            )
            seeds = derive_child_seeds(seeds[is_split])
            node_ids = left_child.repeat(sizes) + (
                values > splits["threshold"].repeat(sizes)
            )
            order = node_ids.astype(np.min_scalar_type(len(seeds))).argsort(
                kind="stable"
            )
            rows = rows.take(order)
            node_ids = node_ids.take(order)
        return np.concatenate(levels)

    def _cut(
        self,
        values: np.ndarray,
        labels: np.ndarray,
        bootstrap_counts: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
        totals: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Find splits like :meth:`_cut_rows`, but use a histogram for a single large node."""
        if sizes[0] < _HISTOGRAM_ROWS:
            weights = bootstrap_counts * self.class_weights.take(labels)
            return self._cut_rows(values, sizes, labels, weights, counts, totals)
        classes, hist = build_class_histogram(values, labels, bootstrap_counts)
        bin_counts = (
            sum_by_bin(values, counts)
            if self.min_samples_leaf > 1
            else hist.sum(axis=0) > 0
        )
        split = self.cut_histogram(classes, hist, bin_counts)
        return tuple(
            np.array([(0, *split)] if split else [], np.int64).reshape(-1, 3).T
        )

    def _cut_rows(
        self,
        values: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the splittable nodes with their best slots and thresholds.

        ``values[slot, row]`` is the row's bin for its node's feature in that slot, and
        ``totals[node, label]`` is the weight of each class. Rows are grouped by node, with
        ``sizes`` rows per node. Each slot is sorted by node and bin, so that cumulative sums give
        the left-child statistics of every candidate split.
        """
        node_ids = np.arange(len(sizes)).repeat(sizes)
        node_weights = totals.sum(axis=1)
        class_probs = totals / node_weights[:, None]
        weights = weights / node_weights.repeat(sizes)
        starts = np.cumsum(sizes) - sizes

        bits = len(labels).bit_length()
        key_type = np.int32 if len(sizes) << 8 + bits < 2**31 else np.int64
        keys = values.astype(key_type) << bits
        keys |= (node_ids << 8 + bits | np.arange(len(labels))).astype(key_type)
        keys.sort(axis=1)
        order = (keys & (1 << bits) - 1).astype(np.intp)
        codes = keys >> bits & 0xFF
        sorted_weights = weights.take(order)

        def cumsum_by_node(increments: np.ndarray, node_sums: np.ndarray) -> np.ndarray:
            increments[:, starts[1:]] -= node_sums[:-1]
            return increments.cumsum(axis=1)

        # Sum in class order to get the cumulative weight of each row's class up to that row.
        by_class = labels.take(order).argsort(axis=1, kind="stable")
        by_class += np.arange(len(values))[:, None] * len(labels)
        class_left = np.empty(sorted_weights.shape)
        class_left.ravel()[by_class.ravel()] = (
            sorted_weights.take(by_class).cumsum(axis=1).ravel()
        )
        class_offsets = (
            class_probs.T.cumsum().reshape(class_probs.T.shape) - class_probs.T
        )
        class_left -= (class_offsets[labels, node_ids] + weights / 2).take(order)

        # Moving a row across a split changes only its class's term in the sum of squared weights.
        left_delta = 2 * sorted_weights * class_left
        right_delta = (2 * weights * class_probs[node_ids, labels]).take(
            order
        ) - left_delta
        sum_squares = (class_probs**2).sum(axis=1)
        left_weight = cumsum_by_node(sorted_weights, np.ones(len(sizes)))
        right_squares = sum_squares.repeat(sizes) - cumsum_by_node(
            right_delta, sum_squares
        )
        purity = cumsum_by_node(left_delta, sum_squares) / np.maximum(
            left_weight, 1e-12
        )
        purity += right_squares / np.maximum(1 - left_weight, 1e-12)

        # Every valid split has positive purity, so 0 marks invalid split positions.
        purity[:, :-1] *= codes[:, :-1] != codes[:, 1:]
        purity[:, starts + sizes - 1] = 0
        if self.min_samples_leaf > 1:
            n_total = np.bincount(node_ids, counts)
            n_left = cumsum_by_node(counts.astype(float).take(order), n_total)
            purity *= (
                np.minimum(n_left, n_total.repeat(sizes) - n_left)
                >= self.min_samples_leaf
            )

        best_per_slot = np.maximum.reduceat(purity, starts, axis=1)
        tie_threshold = best_per_slot.max(axis=0) - _TIE_TOLERANCE
        slots = (best_per_slot >= tie_threshold).argmax(axis=0)
        slot_purity = purity[slots.repeat(sizes), np.arange(len(labels))]
        candidates = np.flatnonzero(slot_purity >= tie_threshold.repeat(sizes))
        found = np.flatnonzero(tie_threshold > 0)
        split_idx = candidates[np.searchsorted(candidates, starts[found])]
        slots = slots[found]
        return (
            found,
            slots,
            (codes[slots, split_idx] + codes[slots, split_idx + 1]) // 2,
        )


def _gather_subset_codes(
    columns: np.ndarray, subsets: np.ndarray, sizes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Gather ``[slot, row]`` bin indices, given each node's feature subset and row count."""
    if len(sizes) == 1:
        return np.array([columns[feature].take(rows) for feature in subsets[0]])
    offsets = (subsets.T * columns.shape[1]).repeat(sizes, axis=1)
    return columns.take(np.add(offsets, rows, out=offsets))


def _batch_nodes(
    node_mask: np.ndarray, sizes: np.ndarray, rows: np.ndarray
) -> Iterator[tuple]:
    """Yield the selected nodes and their rows: large nodes individually, small nodes in batches."""
    is_small = sizes < _HISTOGRAM_ROWS
    ends = sizes.cumsum()
    for node in np.flatnonzero(node_mask & ~is_small):
        yield np.array([node]), rows[ends[node] - sizes[node] : ends[node]]
    small_nodes = np.flatnonzero(node_mask & is_small)
    if len(small_nodes):
        starts = sizes[small_nodes].cumsum() - sizes[small_nodes]
        boundaries = 1 + np.flatnonzero(np.diff(starts // _SORTED_ROWS))
        rows = rows[(node_mask & is_small).repeat(sizes)]
        yield from zip(
            np.split(small_nodes, boundaries), np.split(rows, starts[boundaries])
        )
