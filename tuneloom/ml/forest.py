"""A fitted random forest, stored as a DataFrame of tree parts, with three scoring strategies.

Each tree consists of a trunk (its upper levels) and the subtrees attached to it (see
:mod:`tuneloom.ml.forest_growth`). A forest within the broadcast limit is broadcast whole, and a
larger one in batches of trees. If a single tree exceeds the limit, rows are shuffled to subtrees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
)

from tuneloom.ml import kernels, trees
from tuneloom.ml.examples import MAX_ROWS_PER_TASK, Classifier, with_codes
from tuneloom.operators.joins import join_lookup, salted_join, settle
from tuneloom.shipping import ship_package
from tuneloom.storage import (
    checkpoint,
    join_path,
    materialize,
    materialize_step,
    read_json,
    write_json,
)

MAX_BROADCAST_FOREST_BYTES = 256 * 2**20
VISITS_PER_TASK = 100_000
_BLOCK_ROWS = 2**15

# `graft` is the index of the trunk node that a subtree attaches to, or TRUNK for the trunk itself.
PART_SCHEMA = "tree long, graft long, nodes binary"
TRUNK = -1


@dataclass(frozen=True, eq=False)
class Forest(Classifier):
    """A random forest that scores classes by vote fraction. Trees with an empty sample abstain."""

    kind: ClassVar[str] = "forest"

    parts: DataFrame
    edges: np.ndarray
    """The quantiles of each feature, used as candidate split thresholds."""
    tree_count: int
    class_count: int

    def with_scores(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        return self._vote_in_place(df) if self._shared else self._vote_by_vector(df)

    def save(self, spark: SparkSession, path: str) -> None:
        self.parts.write.parquet(join_path(path, "parts"))
        metadata = dict(
            edges=self.edges.tolist(), trees=self.tree_count, classes=self.class_count
        )
        write_json(spark, join_path(path, "forest.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        metadata = read_json(spark, join_path(path, "forest.json"))
        parts = spark.read.schema(PART_SCHEMA).parquet(join_path(path, "parts"))
        return cls(
            parts, np.array(metadata["edges"]), metadata["trees"], metadata["classes"]
        )

    def whole_trees(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Collect all nodes and root indices, or return None if over the broadcast limit."""
        if (
            self.parts.agg(F.sum(length("nodes"))).first()[0]
            > MAX_BROADCAST_FOREST_BYTES
        ):
            return None
        return _assemble_trees(self.parts)

    @cached_property
    def _shared(self) -> Broadcast | None:
        assembled = self.whole_trees()
        return assembled and self.parts.sparkSession.sparkContext.broadcast(assembled)

    def _vote_in_place(self, df: DataFrame) -> DataFrame:
        trees_bc = self._shared
        edges = self.edges
        class_count = self.class_count

        @arrow_udf("array<double>")
        def predict_proba(features: pa.Array) -> pa.Array:
            codes = kernels.bin_features(kernels.as_matrix(features), edges)
            return _normalize_votes(
                _add_votes(*trees_bc.value, codes, np.zeros((len(codes), class_count)))
            )

        return df.withColumn("scores", predict_proba("features"))

    def _vote_by_vector(self, df: DataFrame) -> DataFrame:
        binned_df = materialize(with_codes(df, self.edges))
        tree_sizes = self.parts.groupBy("tree").agg(
            F.sum(length("nodes")).alias("bytes")
        )
        max_tree_bytes = tree_sizes.agg(F.max("bytes")).first()[0]
        if max_tree_bytes <= MAX_BROADCAST_FOREST_BYTES:
            trees_per_batch = max(1, MAX_BROADCAST_FOREST_BYTES // (4 * max_tree_bytes))
            score_fn = partial(self._score_in_turns, binned_df, trees_per_batch)
        else:
            score_fn = partial(self._score_vectors, binned_df)
        scores = materialize_step(df.sparkSession, score_fn)
        uniform_scores = array_repeat(lit(1 / self.class_count), self.class_count)
        scored_df = salted_join(binned_df, scores, ["codes"], "left")
        return scored_df.select(
            *df.columns, coalesce("scores", uniform_scores).alias("scores")
        )

    def _score_in_turns(self, binned_df: DataFrame, trees_per_batch: int) -> DataFrame:
        """Score each distinct vector, broadcasting ``trees_per_batch`` trees at a time."""
        sc = binned_df.sparkSession.sparkContext
        class_count = self.class_count
        count_dtype = np.min_scalar_type(self.tree_count)
        max_width = max(class_count, len(self.edges))
        block_rows = max(1, min(_BLOCK_ROWS, kernels.MAX_MATRIX_CELLS // max_width))

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in kernels.rebatch(batches, block_rows):
                block = kernels.pack(kernels.unpack_codes(batch["codes"]))
                yield pa.record_batch({"block": [block]})

        def count_votes(
            trees_bc: Broadcast, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, packed in zip(
                    batch["number"].to_pylist(), batch["block"]
                ):
                    (codes,) = kernels.unpack(packed)
                    votes = np.zeros((len(codes), class_count), count_dtype)
                    block = kernels.pack(_add_votes(*trees_bc.value, codes, votes))
                    yield pa.record_batch({"voted": [block_id], "block": [block]})

        def merge_votes(code_block: pa.Table, vote_blocks: pa.Table) -> pa.Table:
            (codes,) = kernels.unpack(code_block["block"][0])
            votes = sum(kernels.unpack(block)[0] for block in vote_blocks["block"])
            return pa.table(
                {"codes": kernels.pack_codes(codes), "scores": _normalize_votes(votes)}
            )

        waves = max(
            1,
            math.ceil(binned_df.count() / (sc.defaultParallelism * MAX_ROWS_PER_TASK)),
        )
        vectors = (
            binned_df.select("codes")
            .distinct()
            .repartition(sc.defaultParallelism * waves)
        )
        blocks = vectors.mapInArrow(pack_blocks, kernels.BLOCK_SCHEMA)
        blocks = checkpoint(blocks.withColumn("number", monotonically_increasing_id()))
        vote_dfs = []
        for start in range(0, self.tree_count, trees_per_batch):
            parts = self.parts.filter(
                col("tree").between(start, start + trees_per_batch - 1)
            )
            trees_bc = sc.broadcast(_assemble_trees(parts))
            try:
                votes = blocks.mapInArrow(
                    partial(count_votes, trees_bc), "voted long, block binary"
                )
                vote_dfs.append(checkpoint(votes))
            finally:
                trees_bc.destroy()
        groups = blocks.groupBy("number").cogroup(
            reduce(DataFrame.union, vote_dfs).groupBy("voted")
        )
        return groups.applyInArrow(merge_votes, "codes binary, scores array<double>")

    def _score_vectors(self, binned_df: DataFrame) -> DataFrame:
        """Score distinct vectors by shuffling them to subtrees. Votes are keyed by a compact ID."""
        distinct_df = binned_df.select("codes").distinct()
        vectors = materialize(
            distinct_df.withColumn("vector", monotonically_increasing_id())
        )
        trunks = self.parts.filter(col("graft") == TRUNK)
        step = max(
            1,
            MAX_BROADCAST_FOREST_BYTES // trunks.agg(F.max(length("nodes"))).first()[0],
        )
        traversals = [
            _traverse_trunks(
                vectors, trunks.filter(col("tree").between(start, start + step - 1))
            )
            for start in range(0, self.tree_count, step)
        ]
        votes = self._finish_visits(reduce(DataFrame.union, traversals))
        grouped_counts = votes.groupBy("vector", "vote").count().groupBy("vector")
        vote_counts = grouped_counts.agg(
            expr("map_from_entries(collect_list(struct(vote, count))) AS tally"),
            expr("sum(count) AS voters"),
        )
        fraction_expr = "class -> coalesce(try_element_at(tally, class), 0) / voters"
        scores_expr = (
            f"transform(sequence(0, {self.class_count - 1}), {fraction_expr}) AS scores"
        )
        return vote_counts.join(vectors, "vector").selectExpr("codes", scores_expr)

    def _finish_visits(self, traversals: DataFrame) -> DataFrame:
        """Finish the traversals and return every ``vector`` and ``vote`` pair.

        To mitigate skew, hot subtrees are salted and replicated once per salt value.
        """
        subtree_keys = ["tree", "graft"]
        pending_df = traversals.filter("vote IS NULL")
        num_salts = ceil(count("*") / VISITS_PER_TASK).alias("salts")
        salt_counts = settle(pending_df.groupBy(*subtree_keys).agg(num_salts))
        salted_df = join_lookup(pending_df, salt_counts, subtree_keys).selectExpr(
            *subtree_keys, "pmod(xxhash64(vector), salts) AS salt", "vector", "codes"
        )
        replicas = self.parts.join(salt_counts, subtree_keys).selectExpr(
            "tree AS own_tree",
            "graft AS own_graft",
            "explode(sequence(0L, salts - 1))",
            "nodes",
        )

        def predict_subtree(rows: pa.Table, subtree: pa.Table) -> pa.Table:
            if not (len(rows) and len(subtree)):
                return pa.table(
                    {"vector": rows["vector"][:0], "vote": pa.array([], pa.int32())}
                )
            nodes = _read_nodes(subtree)[0]
            codes = kernels.unpack_codes(rows["codes"])
            leaves = trees.find_leaves(nodes, np.zeros(len(rows), int), codes)
            return pa.table(
                {"vector": rows["vector"], "vote": nodes["feature"][leaves]}
            )

        groups = salted_df.groupBy(*subtree_keys, "salt").cogroup(
            replicas.groupBy(*replicas.columns[:3])
        )
        trunk_votes = traversals.filter("vote IS NOT NULL").select("vector", "vote")
        return groups.applyInArrow(predict_subtree, "vector long, vote int").union(
            trunk_votes
        )


def _read_nodes(parts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return trees.concatenate(
        [np.frombuffer(buf, trees.NODE_DTYPE) for buf in parts["nodes"].to_pylist()]
    )


def _assemble_trees(parts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Assemble trees into node and root arrays. Requires all parts and consecutive tree IDs."""
    table = parts.toArrow().sort_by([("graft", "ascending"), ("tree", "ascending")])
    nodes, roots = _read_nodes(table)
    tree_ids, grafts = (table[name].to_numpy() for name in ("tree", "graft"))
    n_trees = np.count_nonzero(grafts == TRUNK)
    nodes[roots[tree_ids[n_trees:] - tree_ids[0]] + grafts[n_trees:]] = nodes[
        roots[n_trees:]
    ]
    return nodes, roots[:n_trees]


def _add_votes(
    nodes: np.ndarray, roots: np.ndarray, codes: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    """Add the votes of assembled trees to ``votes[row, class]``, in place."""
    for root in roots[nodes["left"][roots] != trees.GRAFT]:
        leaves = trees.find_leaves(nodes, np.full(len(codes), root), codes)
        votes[np.arange(len(codes)), nodes["feature"][leaves]] += 1
    return votes


def _normalize_votes(votes: np.ndarray) -> pa.Array:
    votes[~votes.any(axis=1)] = 1
    return kernels.as_lists(votes / votes.sum(axis=1, keepdims=True))


def _traverse_trunks(vectors: DataFrame, trunks: DataFrame) -> DataFrame:
    """Materialize each vector's result per trunk: a leaf's ``vote`` or a subtree's ``graft``."""
    table = trunks.toArrow()
    sc = vectors.sparkSession.sparkContext
    trunks_bc = sc.broadcast((*_read_nodes(table), table["tree"].to_pylist()))

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, roots, tree_ids = trunks_bc.value
        for batch in batches:
            codes = kernels.unpack_codes(batch["codes"])
            for root, tree_id in zip(roots, tree_ids):
                leaves = trees.find_leaves(nodes, np.full(len(codes), root), codes)
                votes = pa.array(
                    nodes["feature"][leaves], mask=nodes["left"][leaves] == trees.GRAFT
                )
                columns = [
                    *batch.columns,
                    np.full(len(codes), tree_id),
                    leaves - root,
                    votes,
                ]
                yield pa.record_batch(
                    columns, names=["codes", "vector", "tree", "graft", "vote"]
                )

    schema = "codes binary, vector long, tree long, graft long, vote int"
    try:
        return materialize(vectors.mapInArrow(traverse, schema))
    finally:
        trunks_bc.destroy()
