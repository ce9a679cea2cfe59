"""Connected components of a graph with 64-bit node IDs."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from tuneloom.llm.frames import materialize

_STEPS_PER_ORDER = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between ``left`` and ``right``.

    ``component`` is a representative node shared by all nodes in the component. Each iteration
    merges nodes with the same minimum neighbour (including the node itself), until no edges remain.
    Nodes are initially ordered by value, which collapses stars centred on their smallest node.
    Later orderings are random, so the expected iteration count is logarithmic in the node count.
    """
    edges_df = materialize(edges_df.filter("left != right"))
    labels_df = edges_df.selectExpr("left AS node", "left AS component").limit(0)
    for step in count():
        if edges_df.isEmpty():
            break
        seed = step // _STEPS_PER_ORDER
        priority = xxhash64(lit(seed), "other") if seed else col("other")
        endpoints = array("left", "right")
        mapping_df = materialize(
            edges_df.select(explode(endpoints).alias("node"), endpoints.alias("ends"))
            .select("node", explode("ends").alias("other"))
            .groupBy("node")
            .agg(min_by("other", priority).alias("component"))
        )
        edges_df = _relabel_nodes(
            _relabel_nodes(edges_df, "left", mapping_df), "right", mapping_df
        ).filter("left != right")
        canonical_edges_df = edges_df.selectExpr(
            "least(left, right) AS left", "greatest(left, right) AS right"
        )
        edges_df = materialize(canonical_edges_df.distinct())
        labels_df = (
            _relabel_nodes(labels_df, "component", mapping_df) if step else mapping_df
        )
    return labels_df


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Update ``labels`` in place within a task, so connected indices share their minimum label."""
    while len(left):
        left, right = labels[left], labels[right]
        labels_differ = left != right
        left = left[labels_differ]
        right = right[labels_differ]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels[:] = compressed_labels


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df.toDF(column, "merged"), column, "left")
    return joined_df.withColumn(column, coalesce("merged", column)).select(*df.columns)
