"""Histogram-based multiclass gradient-boosted trees (Friedman, 2001; Chen and Guestrin, 2016).

Each stage adds one regression tree per class to a softmax model. Features are binned once, and each
pass over the data builds the histograms for one level of all the stage's trees. Training therefore
takes ``stages * depth`` passes, regardless of the number of classes. Executors aggregate the
histograms and choose the splits.

Three optimizations speed up a pass without changing any sums: block storage of rows, feature
bundling, and histogram subtraction (the larger child is computed as its parent minus its sibling).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from tuneloom.ml import kernels, trees
from tuneloom.ml.examples import Classifier, ClassWeight, TrainingSet, with_codes
from tuneloom.shipping import ship_package
from tuneloom.storage import checkpoint, join_path, read_json, write_json

# Each pass reapplies the stages added since the margins were last checkpointed.
STAGES_PER_CHECKPOINT = 5

# L2 regularization keeps a leaf value finite when the class probability is close to 0 or 1.
_LEAF_PENALTY = 1.0
# Quantize gradients to this step so that their sums do not depend on task order.
_QUANTIZATION_STEP = 2.0**-20
_BLOCK_ROWS = 2**15
# A bundle's histogram should fit in the CPU's L1 cache.
_BINS_PER_BUNDLE = 1024
# Up to this many nodes per tree, evaluating every split on every row is faster than traversal.
_SMALL_TREE_NODES = 127
_SPLIT_SCHEMA = "node long, feature long, threshold long, left_step double, right_step double, sums binary"


@dataclass(frozen=True, eq=False)
class Stage:
    """One boosting stage: the nodes of one tree per class (roots first) and their leaf values."""

    nodes: np.ndarray
    steps: np.ndarray

    def leaves(self, columns: np.ndarray, class_count: int) -> np.ndarray:
        """Return each row's leaf index in each class's tree, given ``columns[feature, row]``."""
        roots = np.broadcast_to(
            np.arange(class_count)[:, None], (class_count, columns.shape[1])
        )
        if len(self.nodes) > _SMALL_TREE_NODES * class_count:
            return trees.find_leaves(self.nodes, roots, np.ascontiguousarray(columns.T))
        current_nodes = roots.astype(np.min_scalar_type(len(self.nodes)), order="C")
        classes = self.classes(class_count)
        for node, (feature, threshold, left) in enumerate(self.nodes.tolist()):
            if left:
                row_nodes = current_nodes[classes[node]]
                goes_right = columns[feature] > threshold
                row_nodes += (row_nodes == node) * (
                    goes_right + row_nodes.dtype.type(left - node)
                )
        return current_nodes

    def classes(self, class_count: int) -> list[int]:
        """Return the class index of the tree that each node belongs to."""
        classes = list(range(len(self.nodes)))
        for node, left in enumerate(self.nodes["left"].tolist()):
            if left >= class_count:
                classes[left] = classes[left + 1] = classes[node]
        return classes

    def with_cuts(self, splits: Sequence[tuple]) -> Stage:
        """Return a copy of the stage with two new leaves under each split node."""
        parents, features, thresholds, *leaf_values = map(
            np.array, zip(*sorted(splits))
        )
        nodes = np.concatenate(
            [self.nodes, np.zeros(2 * len(splits), trees.NODE_DTYPE)]
        )
        nodes["feature"][parents], nodes["threshold"][parents] = features, thresholds
        nodes["left"][parents] = len(self.nodes) + 2 * np.arange(len(splits))
        return Stage(nodes, np.append(self.steps, np.column_stack(leaf_values)))


@dataclass(frozen=True, eq=False)
class BoostedTrees(Classifier):
    """A fitted ensemble: quantile bin edges per feature, initial margins and boosting stages."""

    kind: ClassVar[str] = "boosting"

    edges: np.ndarray
    priors: np.ndarray
    stages: Sequence[Stage]

    def with_scores(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)

        @arrow_udf("array<double>")
        def predict_probabilities(features: pa.Array) -> pa.Array:
            codes = kernels.bin_features(kernels.as_matrix(features), self.edges)
            margins = np.repeat(self.priors[:, None], len(codes), axis=1)
            margins = _update_margins(
                margins, self.stages, np.ascontiguousarray(codes.T)
            )
            return kernels.as_lists(_softmax(margins).T)

        return df.withColumn("scores", predict_probabilities("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        stages = [
            list(zip(stage.nodes.tolist(), stage.steps.tolist()))
            for stage in self.stages
        ]
        payload = {
            "edges": self.edges.tolist(),
            "priors": self.priors.tolist(),
            "stages": stages,
        }
        write_json(spark, join_path(path, "boosting.json"), payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        payload = read_json(spark, join_path(path, "boosting.json"))
        stages = [
            Stage(
                np.array(list(map(tuple, nodes)), trees.NODE_DTYPE),
                np.array(leaf_values),
            )
            for nodes, leaf_values in (zip(*stage) for stage in payload["stages"])
        ]
        return cls(np.array(payload["edges"]), np.array(payload["priors"]), stages)


def fit_boosted_trees(
    examples: TrainingSet,
    seed: int,
    n_estimators: int = 100,
    learning_rate: float = 0.1,
    max_depth: int = 3,
    min_samples_leaf: int = 1,
    max_features: str | float | None = None,
    subsample: float = 1.0,
    class_weight: ClassWeight = None,
    max_bins: int = 32,
) -> BoostedTrees:
    """Minimise log loss by Newton boosting, resampling a ``subsample`` fraction for each stage."""
    if not (0 < subsample <= 1 and 2 <= max_bins <= 256 and min_samples_leaf >= 1):
        raise ValueError(
            "Need 0 < subsample <= 1, 2 <= max_bins <= 256, min_samples_leaf >= 1."
        )
    class_weights = examples.class_weights(class_weight)
    edges = examples.bin_edges(max_bins)
    priors = np.log(
        class_weights * examples.class_sizes / (class_weights @ examples.class_sizes)
    )
    subset_size = trees.resolve_max_features(max_features, examples.width)
    bundles = _FeatureBundles.plan(edges)
    booster = _Booster(
        class_weights,
        bundles,
        subset_size,
        min_samples_leaf,
        subsample,
        learning_rate,
        seed % 2**63,
    )
    block_rows = max(
        1, min(_BLOCK_ROWS, kernels.MAX_MATRIX_CELLS // max(len(priors), len(edges)))
    )
    df = checkpoint(
        with_codes(examples.rows, edges)
        .select("codes", "label", xxhash64("features", "label").alias("key"))
        .repartition(examples.task_count)
        .mapInArrow(
            partial(_build_initial_blocks, bundles, priors, block_rows),
            kernels.BLOCK_SCHEMA,
        )
    )
    stages, pending = [], []
    for stage_index in range(n_estimators):
        if len(pending) == STAGES_PER_CHECKPOINT:
            df = checkpoint(
                df.mapInArrow(partial(_update_block_margins, pending), df.schema)
            )
            pending = []
        pending.append(booster.grow(df, tuple(pending), stage_index, max_depth))
        stages.append(pending[-1])
    return BoostedTrees(edges, priors, stages)


@dataclass(frozen=True, eq=False)
class _FeatureBundles:
    """Groups of features that share a histogram, with one bin per combination of bin codes."""

    bins: int
    codes: Sequence[np.ndarray]
    """The possible bin codes of each feature. Duplicate bin edges result in fewer codes."""
    members: Sequence[Sequence[int]]

    @classmethod
    def plan(cls, edges: np.ndarray) -> _FeatureBundles:
        """Greedily pack features into bundles in descending order of cardinality."""
        codes = [
            np.append(np.unique(row, return_index=True)[1], len(row)) for row in edges
        ]
        members, bin_count = [], math.inf
        for feature in sorted(
            range(len(codes)), key=lambda feature: -len(codes[feature])
        ):
            if bin_count * len(codes[feature]) > _BINS_PER_BUNDLE:
                members.append([])
                bin_count = 1
            members[-1].append(feature)
            bin_count *= len(codes[feature])
        return cls(edges.shape[1] + 1, codes, members)

    def cells(self, columns: np.ndarray) -> np.ndarray:
        """Encode ``columns[feature, row]`` as joint bin indices, ``bundle_bins[bundle, row]``."""
        bundle_bins = np.zeros((len(self.members), columns.shape[1]), np.uint16)
        for bin_ids, features in zip(bundle_bins, self.members):
            for feature in features:
                ranks = np.searchsorted(self.codes[feature], np.arange(self.bins))
                bin_ids[:] = bin_ids * len(self.codes[feature]) + ranks.take(
                    columns[feature]
                )
        return bundle_bins

    def by_feature(self, hists: np.ndarray) -> np.ndarray:
        """Marginalize ``hists[n, bundle, bin]`` into ``marginals[n, feature, code]``."""
        marginals = np.zeros((len(hists), len(self.codes), self.bins))
        for bundle, features in enumerate(self.members):
            joint = hists[
                :, bundle, : math.prod(len(self.codes[feature]) for feature in features)
            ]
            for feature in features:
                grid = joint.reshape(len(hists), len(self.codes[feature]), -1)
                marginals[:, feature, self.codes[feature]], joint = grid.sum(
                    axis=2
                ), grid.sum(axis=1)
        return marginals


@dataclass(frozen=True, eq=False)
class _Booster:
    """Holds the hyperparameters of a training run and executes its passes over the data."""

    class_weights: np.ndarray
    bundles: _FeatureBundles
    subset: int
    min_samples_leaf: int
    subsample: float
    learning_rate: float
    seed: int

    def grow(
        self, df: DataFrame, pending: Sequence[Stage], stage_index: int, depth: int
    ) -> Stage:
        """Grow all classes' trees together. The margins in ``df`` exclude ``pending`` stages."""
        class_count = len(self.class_weights)
        stage_seed = kernels.mix_seeds(np.array([self.seed], np.uint64), stage_index)
        stage = Stage(np.zeros(class_count, trees.NODE_DTYPE), np.zeros(class_count))
        scan_nodes = list(range(class_count))
        siblings = {}
        for level in range(1, depth + 1):
            # For very wide levels, leave the histograms on the executors and scan all children.
            hist_size = (
                (len(scan_nodes) + len(siblings))
                * 3
                * len(self.bundles.codes)
                * self.bundles.bins
            )
            keep_hists = level < depth and hist_size <= kernels.MAX_MATRIX_CELLS
            build_histograms = partial(
                self._histograms, pending, stage, scan_nodes, stage_seed
            )
            splits = (
                df.mapInArrow(build_histograms, "node long, sums binary")
                .repartition("node")
                .sortWithinPartitions("node")
                .mapInArrow(
                    partial(self._choose_cuts, stage_seed, siblings, keep_hists),
                    _SPLIT_SCHEMA,
                )
                .collect()
            )
            if not splits:
                break
            stage = stage.with_cuts([split[:-1] for split in splits])
            scan_nodes, siblings = self._children(stage, splits)
        return stage

    def _children(
        self, stage: Stage, splits: Sequence[tuple]
    ) -> tuple[list[int], dict[int, tuple]]:
        """Return the leaves to scan and ``{leaf: (sibling, parent histogram)}`` for subtraction."""
        scan_nodes, siblings = [], {}
        for node, feature, threshold, *_, parent_hist in splits:
            left = int(stage.nodes["left"][node])
            if parent_hist is None:
                scan_nodes += [left, left + 1]
                continue
            counts = self._read_sums(parent_hist)[2, feature]
            left_is_larger = int(2 * counts[: threshold + 1].sum() > counts.sum())
            scan_nodes.append(left + left_is_larger)
            siblings[scan_nodes[-1]] = (left + 1 - left_is_larger, parent_hist)
        return scan_nodes, siblings

    def _read_sums(self, hist_bytes: bytes) -> np.ndarray:
        return np.frombuffer(hist_bytes).reshape(3, -1, self.bundles.bins)

    def _histograms(
        self,
        pending: Sequence[Stage],
        stage: Stage,
        scan_nodes: Sequence[int],
        stage_seed: np.ndarray,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield this task's gradient, Hessian and row count histograms for ``scan_nodes``."""
        buffer: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        class_count = len(self.class_weights)
        shape = (len(self.bundles.members), _BINS_PER_BUNDLE)
        classes = stage.classes(class_count)
        for keys, *block in kernels.iter_blocks(batches):
            if self.subsample < 1:
                sampled = np.flatnonzero(
                    kernels.mix_seeds(keys, stage_seed) / 2.0**64 <= self.subsample
                )
                block = [array.take(sampled, axis=-1) for array in block]
            labels, bundle_bins, columns, margins = block
            probs = _softmax(_update_margins(margins, pending, columns))
            weights = self.class_weights[labels]
            leaves = stage.leaves(columns, class_count)
            root_counts = (
                _count_bundle_bins(bundle_bins) if scan_nodes[0] < class_count else None
            )
            for node in scan_nodes:
                node_data = [
                    bundle_bins,
                    labels == classes[node],
                    probs[classes[node]],
                    weights,
                ]
                if node >= class_count:
                    row_indices = np.flatnonzero(leaves[classes[node]] == node)
                    node_data = [
                        array.take(row_indices, axis=-1) for array in node_data
                    ]
                if node not in buffer:
                    buffer[node] = np.zeros(shape, complex), np.zeros(shape, np.int64)
                (sums, counts), grad_hess = buffer[
                    node
                ], _compute_gradients_and_hessians(*node_data[1:])
                for bundle_sums, bin_ids in zip(sums, node_data[0]):
                    np.add.at(bundle_sums, bin_ids.astype(np.intp), grad_hess)
                counts += (
                    root_counts
                    if node < class_count
                    else _count_bundle_bins(node_data[0])
                )
                if 3 * sums.size * len(buffer) > kernels.MAX_MATRIX_CELLS:
                    yield self._hand_over(buffer)
        if buffer:
            yield self._hand_over(buffer)

    def _hand_over(
        self, buffer: dict[int, tuple[np.ndarray, np.ndarray]]
    ) -> pa.RecordBatch:
        stats = np.array(
            [stat for z, counts in buffer.values() for stat in (z.real, z.imag, counts)]
        )
        hists = self.bundles.by_feature(stats).reshape(len(buffer), -1)
        batch = pa.record_batch(
            {"node": list(buffer), "sums": [hist.tobytes() for hist in hists]}
        )
        buffer.clear()
        return batch

    def _choose_cuts(
        self,
        stage_seed: np.ndarray,
        siblings: Mapping[int, tuple],
        keep_hists: bool,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Merge partial histograms, which arrive sorted by node, and find each node's best split."""
        partials = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        splits, serialized_hists = [], []
        for scanned_node, group in groupby(partials, itemgetter(0)):
            hists = {
                scanned_node: sum(
                    self._read_sums(hist_bytes) for _, hist_bytes in group
                )
            }
            if scanned_node in siblings:
                sibling, parent_hist = siblings[scanned_node]
                hists[sibling] = self._read_sums(parent_hist) - hists[scanned_node]
            for node, hist in hists.items():
                if split := self._best_cut(kernels.mix_seeds(stage_seed, node), hist):
                    splits.append((node, *split))
                    serialized_hists.append(hist.tobytes() if keep_hists else None)
        if splits:
            names = [field.split()[0] for field in _SPLIT_SCHEMA.split(",")]
            yield pa.record_batch(
                [*map(np.array, zip(*splits)), pa.array(serialized_hists, pa.binary())],
                names,
            )

    def _best_cut(self, seed: np.ndarray, hist: np.ndarray) -> tuple | None:
        """Return the best split's feature, threshold and leaf values, or None if it has no gain."""
        features = np.sort(
            trees.permute_features(seed, hist.shape[1])[0, : self.subset]
        )
        left = hist[:, features].cumsum(axis=2)
        gradient, hessian, counts = np.stack([left, left[..., -1:] - left], axis=1)
        leaf_values = gradient / (hessian + _LEAF_PENALTY)
        gains = (gradient * leaf_values).sum(axis=0)
        gains = (gains - gains[:, -1:]) * (counts.min(axis=0) >= self.min_samples_leaf)
        feature_index, code = np.unravel_index(gains.argmax(), gains.shape)
        # All K classes are updated at once, so scale each Newton step by (K - 1) / K.
        shrinkage = self.learning_rate * (1 - 1 / len(self.class_weights))
        split = (
            features[feature_index],
            code,
            *(shrinkage * leaf_values[:, feature_index, code]),
        )
        return split if gains[feature_index, code] > 0 else None


def _compute_gradients_and_hessians(
    is_positive: np.ndarray, probs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each row's gradient and Hessian as a complex number, so one sum accumulates both."""
    grad_hess = np.empty(len(probs), complex)
    grad_hess.real = (
        np.rint((is_positive - probs) * weights / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )
    grad_hess.imag = (
        np.rint(probs * (1 - probs) * weights / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    )
    return grad_hess


def _count_bundle_bins(bundle_bins: np.ndarray) -> np.ndarray:
    return np.array(
        [np.bincount(bin_ids, minlength=_BINS_PER_BUNDLE) for bin_ids in bundle_bins]
    )


def _update_margins(
    margins: np.ndarray, stages: Sequence[Stage], columns: np.ndarray
) -> np.ndarray:
    """Add the stages' leaf values to the margins in place."""
    for stage in stages:
        for class_margins, leaves in zip(margins, stage.leaves(columns, len(margins))):
            class_margins += stage.steps.take(leaves)
    return margins


def _softmax(margins: np.ndarray) -> np.ndarray:
    """Convert the margins to probabilities in place."""
    margins -= margins.max(axis=0)
    exp_margins = np.exp(margins, out=margins)
    return np.divide(exp_margins, sum(exp_margins), out=exp_margins)


def _build_initial_blocks(
    bundles: _FeatureBundles,
    priors: np.ndarray,
    block_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of keys, labels, bundle bins, codes and margins, with rows on the last axis."""
    for batch in kernels.rebatch(batches, block_rows):
        keys = batch["key"].to_numpy().astype(np.uint64)
        labels = batch["label"].to_numpy()
        columns = np.ascontiguousarray(kernels.unpack_codes(batch["codes"]).T)
        margins = np.repeat(priors[:, None], len(batch), axis=1)
        yield _pack_block(
            keys, kernels.narrow(labels), bundles.cells(columns), columns, margins
        )


def _update_block_margins(
    stages: Sequence[Stage], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for *passthrough, columns, margins in kernels.iter_blocks(batches):
        yield _pack_block(
            *passthrough, columns, _update_margins(margins, stages, columns)
        )


def _pack_block(*arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"block": [kernels.pack(*arrays, compress=False)]})
