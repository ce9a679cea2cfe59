"""Distributed random forest training with no limit on tree depth or row count.

Fully grown trees have about as many nodes as there are rows, too many to shuffle a histogram for
each. Following PLANET (Panda et al., 2009), each tree is therefore built in two phases:

* Nodes with more than ``branch_rows`` rows form the *trunk*. They are split level by level, using
  histograms by node, feature, bin and class that Spark aggregates in one pass for many trees.
* The rows of each remaining node are shuffled to one task, which builds that *subtree* locally.

Both phases use the same bootstrap sample and split criterion, so ``branch_rows`` affects only where
a split is computed, never which split is chosen. Rows and histograms are shuffled as serialized
blocks of arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, xxhash64

from tuneloom.ml import kernels, trees
from tuneloom.ml.examples import ClassWeight, TrainingSet, with_codes
from tuneloom.ml.forest import PART_SCHEMA, TRUNK, Forest
from tuneloom.ml.trees import GRAFT, LEAF, NODE_DTYPE, GiniSplitter
from tuneloom.operators.joins import create_local_table
from tuneloom.storage import checkpoint, materialize_step

SUBTREE_ROWS = 100_000
# Trees are built in groups with about this many trunk nodes, which bounds the broadcast size.
TRUNK_NODES_PER_GROUP = 2**20

_SAMPLE_ROWS_PER_TASK = 500_000
_BLOCK_BYTES = 2**26
_BATCH_BYTES = 2**22
_MAX_TASKS = 200_000
# An unexpanded trunk node and the state needed to split it. The `bud` column in the schemas below
# is an index into an array of these frontier nodes.
_FRONTIER_NODE_DTYPE = np.dtype(
    [(name, "<i8") for name in ("tree", "node", "seed", "depth", "attempt", "rows")]
)
_FRONTIER_BLOCK_SCHEMA = "bud int, block binary"
_DECISION_SCHEMA = "bud long, vote long, is_pure boolean, cut array<long>"


def fit_forest(
    examples: TrainingSet,
    seed: int,
    n_estimators: int = 100,
    max_depth: int | None = None,
    min_samples_leaf: int = 1,
    max_features: str | float | None = "sqrt",
    class_weight: ClassWeight = "balanced",
    branch_rows: int = SUBTREE_ROWS,
) -> Forest:
    """Fit Gini trees on bootstrap samples, with up to 255 quantile thresholds per feature.

    Without ``max_depth``, nodes are split until pure, unless a leaf would have fewer than
    ``min_samples_leaf`` in-bag examples.
    """
    if (
        min(n_estimators, min_samples_leaf) < 1
        or not 0 < branch_rows <= trees.MAX_ENTRIES
    ):
        raise ValueError(
            f"Counts must be positive, and branch_rows at most {trees.MAX_ENTRIES}."
        )
    spark = examples.rows.sparkSession
    n_features = examples.width
    edges = examples.bin_edges(256)
    splitter = GiniSplitter(
        examples.class_weights(class_weight),
        n_features,
        trees.resolve_max_features(max_features, n_features),
        math.inf if max_depth is None else max_depth,
        min_samples_leaf,
    )

    def deduplicate() -> DataFrame:
        grouped = with_codes(examples.rows, edges).groupBy("codes", "label")
        df = grouped.agg(
            count("*").alias("copies"), xxhash64("codes", "label").alias("key")
        )
        return checkpoint(
            df.repartition(examples.task_count, "key").sortWithinPartitions("key")
        )

    def build_trees() -> DataFrame:
        distinct_df = examples.prepared("distinct codes", deduplicate)
        step = max(
            1, TRUNK_NODES_PER_GROUP // math.ceil(4 * examples.count / branch_rows)
        )
        groups = (
            range(n_estimators)[i : i + step] for i in range(0, n_estimators, step)
        )
        builders = (
            _TreeBuilder(splitter, seed % 2**63, group, branch_rows) for group in groups
        )
        *earlier, last = [
            partial(builder.grow, distinct_df, examples.count) for builder in builders
        ]
        return reduce(
            DataFrame.union, [*(materialize_step(spark, fn) for fn in earlier), last()]
        )

    return Forest(
        materialize_step(spark, build_trees), edges, n_estimators, examples.class_count
    )


@dataclass(frozen=True)
class _TreeBuilder:
    """Builds the trees whose IDs are in ``numbers``, indexing them internally by position."""

    rules: GiniSplitter
    seed: int
    numbers: range
    branch_rows: int

    def grow(self, distinct_df: DataFrame, max_rows: int) -> DataFrame:
        """Build trunks and subtrees from distinct ``codes`` and ``label`` with their ``copies``."""
        spark = distinct_df.sparkSession
        sample = checkpoint(distinct_df.mapInArrow(self._sample, kernels.BLOCK_SCHEMA))
        trunks, subtree_roots = self._grow_trunks(sample, max_rows)
        rows = [
            (tree_id, TRUNK, trunk.tobytes())
            for tree_id, trunk in zip(self.numbers, trunks)
        ]
        if not len(subtree_roots):
            return create_local_table(spark, rows, PART_SCHEMA)

        # Partition explicitly: building subtrees costs far more than the input size suggests.
        target_tasks = int(subtree_roots["rows"].sum()) // _SAMPLE_ROWS_PER_TASK
        num_partitions = max(
            spark.sparkContext.defaultParallelism, min(target_tasks, _MAX_TASKS)
        )
        # Range-partition the subtree roots so that each tree's subtrees are stored contiguously.
        subtree_roots = np.sort(subtree_roots, order=["tree", "node"])
        partition_id = expr(f"int(bud * {num_partitions}L div {len(subtree_roots)})")
        state_bc = _broadcast_tree_state(sample, trunks, subtree_roots)
        subtrees = (
            sample.mapInArrow(partial(self._members, state_bc), _FRONTIER_BLOCK_SCHEMA)
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("bud")
            .mapInArrow(partial(self._grow_branches, state_bc), PART_SCHEMA)
        )
        return subtrees.union(create_local_table(spark, rows, PART_SCHEMA))

    def _sample(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield blocks of codes, labels, draws and in-bag counts, with rows on the last axis."""
        block_rows = max(1, _BLOCK_BYTES // (self.rules.width + 2 * len(self.numbers)))
        for batch in kernels.rebatch(batches, block_rows):
            counts = zip(
                *map(self._draw, kernels.slice_batches([batch], 16 * len(self.numbers)))
            )
            columns = np.ascontiguousarray(kernels.unpack_codes(batch["codes"]).T)
            block = [
                columns,
                kernels.narrow(batch["label"].to_numpy()),
                *map(np.hstack, counts),
            ]
            yield pa.record_batch({"block": [kernels.pack(*block)]})

    def _draw(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Draw a Poisson bootstrap sample for each tree, seeded by each example's content hash.

        Duplicates are merged so that they cannot inflate a node's row count, but are still sampled
        independently: ``in_bag`` of them are selected, a total of ``draws`` times.
        """
        pmf = np.array([math.exp(-1) / math.factorial(k) for k in range(16)])
        row_seeds = kernels.mix_seeds(
            batch["key"].to_numpy().astype(np.uint64), self.seed
        )
        uniform = (
            kernels.mix_seeds(row_seeds[:, None], np.array(self.numbers)) / 2.0**64
        )
        draws = np.searchsorted(pmf.cumsum(), uniform)
        in_bag = np.minimum(draws, 1)
        copies = batch["copies"].to_numpy()
        for row in np.flatnonzero(copies > 1):
            rng = np.random.default_rng(row_seeds[row])
            counts = rng.multinomial(copies[row], pmf, self.numbers.stop)[self.numbers]
            draws[row], in_bag[row] = (
                counts @ np.arange(len(pmf)),
                copies[row] - counts[:, 0],
            )
        return kernels.narrow(draws.T), kernels.narrow(in_bag.T)

    def _grow_trunks(self, sample: DataFrame, max_rows: int) -> tuple[list, np.ndarray]:
        """Split large nodes, one pass per level, and return the trunks and subtree roots."""
        seeds = kernels.mix_seeds(
            np.array([self.seed], np.uint64), np.array(self.numbers)
        )
        roots = enumerate(seeds.astype(np.int64))
        trunks = [[(0, 0, GRAFT)] for _ in self.numbers]
        frontier = np.array(
            [(tree, 0, seed, 0, 0, max_rows) for tree, seed in roots],
            _FRONTIER_NODE_DTYPE,
        )
        subtree_roots = []
        while True:
            trunk_arrays = [np.array(trunk, NODE_DTYPE) for trunk in trunks]
            subtree_roots.append(frontier[frontier["rows"] <= self.branch_rows])
            to_split = frontier[frontier["rows"] > self.branch_rows]
            if not len(to_split):
                return trunk_arrays, np.concatenate(subtree_roots)
            decisions = self._decide_level(sample, trunk_arrays, to_split)
            expanded = (
                self._apply(trunks, to_split[i], *rest)
                for i, *rest in sorted(decisions)
            )
            frontier = np.array(
                [node for nodes in expanded for node in nodes], _FRONTIER_NODE_DTYPE
            )

    def _decide_level(
        self, sample: DataFrame, trunks: list[np.ndarray], frontier: np.ndarray
    ) -> list:
        """Collect one split decision per frontier node. The histograms stay on the executors."""
        state_bc = _broadcast_tree_state(sample, trunks, frontier)
        num_partitions = min(
            len(frontier), sample.sparkSession.sparkContext.defaultParallelism
        )
        decisions = (
            sample.mapInArrow(partial(self._count, state_bc), _FRONTIER_BLOCK_SCHEMA)
            .repartitionById(num_partitions, "bud")
            .sortWithinPartitions("bud")
            .mapInArrow(self._decide, _DECISION_SCHEMA)
        )
        try:
            return decisions.collect()
        finally:
            state_bc.destroy()

    def _apply(
        self,
        trunks: list,
        bud: np.void,
        vote: int,
        is_pure: bool,
        split: list[int] | None,
    ) -> list[tuple]:
        """Apply a split decision to its trunk in place and return the new frontier nodes."""
        tree, node, seed, depth, attempt, n_rows = bud.tolist()
        trunk = trunks[tree]
        seeds = np.array([seed]).astype(np.uint64)
        can_split = not is_pure and depth < self.rules.max_depth
        if can_split and split:
            (slot, threshold), sizes, votes = split[:2], split[2:4], split[4:]
            left = len(trunk)
            trunk[node] = (
                self.rules.features(seeds, attempt)[0, slot],
                threshold,
                left,
            )
            if depth + 1 >= self.rules.max_depth:
                trunk += [(label, 0, LEAF) for label in votes]
                return []
            trunk += [(0, 0, GRAFT)] * 2
            children = zip(
                (left, left + 1),
                trees.derive_child_seeds(seeds).astype(np.int64),
                sizes,
            )
            return [
                (tree, i, child_seed, depth + 1, 0, size)
                for i, child_seed, size in children
            ]
        if can_split and attempt + 1 < self.rules.attempts:
            return [(tree, node, seed, depth, attempt + 1, n_rows)]
        trunk[node] = (vote, 0, LEAF)
        return []

    def _count(
        self, state_bc: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator:
        """Build each block's partial histograms by frontier node, class, feature slot and bin."""
        frontier = state_bc.value[-1]

        def build_histograms(
            bud: int, rows: np.ndarray, columns: np.ndarray, *arrays: np.ndarray
        ) -> tuple:
            node, (labels, draws, in_bag) = frontier[bud : bud + 1], arrays
            subset = self.rules.features(
                node["seed"].astype(np.uint64), node["attempt"]
            )[0]
            values = np.array([columns[feature].take(rows) for feature in subset])
            classes, sums = trees.build_class_histogram(
                values, labels, draws.astype(float)
            )
            duplicates = np.flatnonzero(in_bag > 1)
            row_counts = trees.sum_by_bin(values)
            in_bag = row_counts + trees.sum_by_bin(
                values[:, duplicates], in_bag[duplicates] - 1
            )
            return bud, kernels.pack(
                *map(kernels.narrow, (classes, sums, in_bag, row_counts))
            )

        return _batch_blocks(
            build_histograms(*group) for group in _iter_frontier_rows(state_bc, batches)
        )

    def _decide(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge partial histograms and yield a split decision for each frontier node.

        Each holds the weighted majority class and the best split, with each child's size and class.
        """
        weights = self.rules.class_weights
        for frontier_idx, blocks in _group_blocks_by_node(batches):
            draws = np.zeros((len(weights), self.rules.subset, 256))
            in_bag, row_counts = np.zeros((2, self.rules.subset, 256), np.int64)
            for classes, block_draws, block_in_bag, block_row_counts in blocks:
                draws[classes] += block_draws
                in_bag += block_in_bag.astype(np.int64)
                row_counts += block_row_counts
            totals = draws[:, 0].sum(axis=1)
            classes = np.flatnonzero(totals)
            if split := self.rules.cut_histogram(classes, draws[classes], in_bag):
                slot, sides = split[0], (slice(split[1] + 1), slice(split[1] + 1, None))
                votes = [
                    (draws[:, slot, side].sum(axis=1) * weights).argmax()
                    for side in sides
                ]
                split = [
                    *split,
                    *(row_counts[slot, side].sum() for side in sides),
                    *votes,
                ]
            decision = [
                [frontier_idx],
                [int((totals * weights).argmax())],
                [len(classes) == 1],
            ]
            splits = pa.array([split], pa.list_(pa.int64()))
            yield pa.record_batch(
                [*decision, splits], names=["bud", "vote", "is_pure", "cut"]
            )

    def _members(
        self, state_bc: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator:
        return _batch_blocks(
            (frontier_idx, kernels.pack(columns.take(rows, axis=1), *arrays))
            for frontier_idx, rows, columns, *arrays in _iter_frontier_rows(
                state_bc, batches
            )
        )

    def _grow_branches(
        self, state_bc: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator:
        for frontier_idx, blocks in _group_blocks_by_node(batches):
            tree, node, seed, depth, _, _ = state_bc.value[-1][frontier_idx].tolist()
            # Shuffle order varies. Rows are distinct, so a block's first row is a unique sort key.
            blocks = sorted(
                blocks, key=lambda block: (block[0][:, 0].tobytes(), block[1][0])
            )
            columns, *arrays = map(np.hstack, zip(*blocks))
            nodes = self.rules.grow(columns.T, *arrays, seed, depth).tobytes()
            yield pa.record_batch(
                {"tree": [self.numbers[tree]], "graft": [node], "nodes": [nodes]}
            )


def _iter_frontier_rows(
    state_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Group each block's sampled rows by frontier node.

    Yields the frontier index, the row indices, the whole block's codes, and the selected rows'
    labels, draws and in-bag counts.
    """
    nodes, roots, node_to_frontier, reaches_frontier, _ = state_bc.value
    for columns, labels, *counts in kernels.iter_blocks(batches):
        for root, draws, in_bag in zip(roots, *counts):
            sampled = np.flatnonzero(draws > 0)
            for node, rows in trees.partition_rows_by_leaf(
                nodes, root, columns, sampled, reaches_frontier
            ):
                arrays = (array.take(rows) for array in (labels, draws, in_bag))
                yield node_to_frontier[node], rows, columns, *arrays


def _batch_blocks(blocks: Iterable[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
    """Buffer (frontier index, serialized block) pairs into record batches of bounded size."""
    schema = pa.schema({"bud": pa.int32(), "block": pa.binary()})
    buffer = []
    buffered_bytes = 0
    for frontier_idx, block in blocks:
        buffer.append({"bud": int(frontier_idx), "block": block})
        buffered_bytes += len(block)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _group_blocks_by_node(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Yield each frontier index with its deserialized blocks. Input must be sorted by ``bud``."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["bud"].to_pylist(), batch["block"])
    )
    for frontier_idx, group in groupby(rows, itemgetter(0)):
        yield frontier_idx, (kernels.unpack(block) for _, block in group)


def _broadcast_tree_state(
    sample: DataFrame, trunks: list[np.ndarray], frontier: np.ndarray
) -> Broadcast:
    """Broadcast the state needed to route rows to frontier nodes.

    The value holds the trunk nodes, the root indices, each node's frontier index (or -1), a mask of
    the nodes on a path to the frontier, and the frontier itself.
    """
    nodes, roots = trees.concatenate(trunks)
    node_to_frontier = np.full(len(nodes), -1)
    node_to_frontier[roots[frontier["tree"]] + frontier["node"]] = np.arange(
        len(frontier)
    )
    reaches_frontier = node_to_frontier >= 0
    left = nodes["left"]
    for node in np.flatnonzero(left > LEAF)[::-1]:
        reaches_frontier[node] = (
            reaches_frontier[left[node]] or reaches_frontier[left[node] + 1]
        )
    sc = sample.sparkSession.sparkContext
    return sc.broadcast((nodes, roots, node_to_frontier, reaches_frontier, frontier))
