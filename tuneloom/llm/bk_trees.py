"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), batched in flat arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tuneloom.llm.arrays import expand_spans

# Exceeds the maximum Hamming distance, so each (parent, distance) pair has a unique edge key.
_EDGE_KEY_STRIDE = 128


def build_trees(fingerprints: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return each node's parent index, given its root index. A root is its own parent.

    A parent has at most one child per distance. In each iteration, the first node with a given edge
    key becomes the child and the rest move into its subtree. Fingerprints must be unique per tree.
    """
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    while len(pending):
        edges = _edge_keys(fingerprints, pending, parents[pending])
        _, first_indices, inverse_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse_indices]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return parents


class BKForest:
    """A searchable collection of BK-trees, built from node fingerprints and parent indices."""

    def __init__(self, fingerprints: np.ndarray, parents: np.ndarray):
        edges = _edge_keys(fingerprints, np.arange(len(parents)), parents)
        self._fingerprints = fingerprints
        self._children = np.argsort(edges)
        self._edges = edges[self._children]

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and node indices of matches within ``radius``, one tree level at a time.

        By the triangle inequality, a query at Hamming distance d from a node can only match in
        subtrees with an edge distance from d - radius to d + radius. All other subtrees are pruned.
        """
        query_indices = np.arange(len(queries))
        nodes = roots
        while len(query_indices):
            distances = np.bitwise_count(
                queries[query_indices] ^ self._fingerprints[nodes]
            ).astype(int)
            is_match = distances <= radius
            yield query_indices[is_match], nodes[is_match]
            min_keys = nodes * _EDGE_KEY_STRIDE + np.maximum(distances - radius, 1)
            max_keys = nodes * _EDGE_KEY_STRIDE + np.minimum(distances + radius, 64)
            starts = np.searchsorted(self._edges, min_keys)
            ends = np.searchsorted(self._edges, max_keys, side="right")
            query_indices = np.repeat(query_indices, ends - starts)
            nodes = self._children[expand_spans(starts, ends)]


def _edge_keys(
    fingerprints: np.ndarray, nodes: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    return parents * _EDGE_KEY_STRIDE + np.bitwise_count(
        fingerprints[nodes] ^ fingerprints[parents]
    )
