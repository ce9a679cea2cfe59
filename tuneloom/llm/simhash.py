"""Group near-duplicate documents by searching their SimHash fingerprints in sharded BK-trees.

Fingerprints within Hamming distance ``radius`` match on at least one of ``radius + 1`` bit blocks,
so they share a *cell*: a block and its value. Oversized cells are split recursively on their
remaining bits. Each cell is hash-partitioned into shards, each shard builds one BK-tree, and that
tree is replicated to shards of the same cell, which query it with their own fingerprints. Trees are
distributed through a shuffle because together they contain every fingerprint and would not fit on
a single machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import groupby, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tuneloom.llm.arrays import expand_spans
from tuneloom.llm.bk_trees import BKForest, build_trees
from tuneloom.llm.components import connected_components, merge_labels
from tuneloom.llm.frames import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    add_columns_by_row,
    chunk_by_size,
    map_rows,
    row_key,
    get_shuffle_partitions,
    get_temp_column_name,
    materialize,
    stored_step,
    utf8,
)
from tuneloom.operators.joins import salted_join

COPIES_PER_SALT = 100_000
NODES_PER_FOREST = 2**16
PROBES_PER_SEARCH = 2**11

_CELL_KEY = ["mask", "bits"]
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_OFFSETS = np.arange(0, 8 * 256, 256)


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting settings and the maximum Hamming distance between near duplicates.

    A cell holds at most ``cell_size`` distinct fingerprints, and a tree about ``shard_size``. These
    two settings affect performance only, not the result.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    cell_size: int = 8192
    shard_size: int = 512

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.shard_size) < 1 or not 0 <= self.radius < 64:
            raise ValueError("Sizes must be positive, and the radius from 0 to 63.")

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed integer."""
        words = text.lower().split()
        shifted = (
            words[start:] for start in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8")
        byte_bins = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
        bit_counts = (
            np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
            @ _BITS_OF_BYTE
        )
        bits = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
        return int.from_bytes(bits.tobytes(), "little", signed=True)


def near_duplicate_groups(
    documents: DataFrame,
    config: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with too few words
    forms a single shingle. Null or empty text has fingerprint 0 and is matched like any other. Long
    texts are not truncated. Rows with duplicate ids are treated as separate documents. Null ids are
    ignored when choosing ``component_id``, so it is null only if every id in the group is null.
    Other input columns are ignored. Empty input produces empty output.
    """
    groups = _assign_groups(documents, config, id_column, text_column)
    return groups.select(
        nullif("owner", lit(NULL_ID_SENTINEL)).alias(id_column),
        "fingerprint",
        nullif("keeper.owner", lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept, with nulls ordered last. Ties on id, including duplicate
    rows, are broken deterministically by row content.
    """
    groups = _assign_groups(documents, config, id_column, text_column)
    canonical_keys = materialize(groups.select("keeper.*").distinct())
    owner_column, variant_column, tiebreak_column, rank_column = (
        get_temp_column_name(documents, stem) for stem in ("id", "text", "tie", "place")
    )
    row_hash = xxhash64(to_json(struct("*").withField(text_column, lit(0))))
    key_columns = dict(
        zip((owner_column, variant_column), row_key(id_column, text_column))
    )
    # Each task emits one row per key, and the join reuses the window's shuffle.
    return (
        documents.withColumns({tiebreak_column: row_hash, **key_columns})
        .withColumn(
            rank_column,
            row_number().over(
                Window.partitionBy(*key_columns).orderBy(tiebreak_column)
            ),
        )
        .filter(col(rank_column) == 1)
        .join(canonical_keys.toDF(*key_columns), list(key_columns), "left_semi")
        .drop(*key_columns, tiebreak_column, rank_column)
    )


def find_near_duplicate_edges(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Return edges (``left``, ``right``) that connect distinct near-duplicate fingerprints.

    Each task emits a star graph per group instead of every matching pair. The resulting connected
    components are the same.
    """
    num_partitions = get_shuffle_partitions(fingerprints)
    members = (
        _partition_into_cells(fingerprints, config)
        .withColumn("shard", pmod(xxhash64("fingerprint"), "shards"))
        .repartition(num_partitions, *_CELL_KEY, "shard")
        .sortWithinPartitions(*_CELL_KEY, "shard", "fingerprint")
        .select(*_CELL_KEY, "shard", "shards", "fingerprint")
    )
    schema = (
        "mask long, bits long, shard long, shards long, nodes binary, parents binary"
    )
    replicated_trees = (
        map_rows(members, _build_shard_trees, schema)
        .withColumn("receiver", explode(sequence("shard", col("shards") - 1)))
        .repartition(num_partitions, *_CELL_KEY, "receiver")
        .sortWithinPartitions(*_CELL_KEY, "receiver", "shard")
        .select(*_CELL_KEY, "receiver", "nodes", "parents")
    )
    return map_rows(
        replicated_trees,
        partial(_search, radius=config.radius),
        "left long, right long",
    )


def _assign_groups(
    documents: DataFrame, config: SimHash, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``ROW_KEY``, ``fingerprint`` and ``keeper``, the smallest key in its group.

    These canonical keys are computed by aggregation, then joined back with salting to handle skew
    from large duplicate groups.
    """
    join_with_salt = partial(salted_join, pairs_per_salt=COPIES_PER_SALT)

    def compute_groups() -> DataFrame:
        texts = documents.select(
            *row_key(id_column, text_column), utf8(text_column).alias("text")
        )
        rows = add_columns_by_row(
            texts, lambda text: (config.fingerprint(text),), "fingerprint long", "text"
        )
        rows = materialize(rows.drop("text"))
        distinct = materialize(
            rows.groupBy("fingerprint").agg(F.min(struct(*ROW_KEY)).alias("least"))
        )
        components = connected_components(
            find_near_duplicate_edges(distinct.select("fingerprint"), config)
        )
        labelled = materialize(
            distinct.join(
                components.toDF("fingerprint", "component"), "fingerprint", "left"
            ).withColumn("component", coalesce("component", "fingerprint"))
        )
        canonical_keys = materialize(
            labelled.groupBy("component").agg(F.min("least").alias("keeper"))
        )
        lookup = materialize(
            join_with_salt(labelled, canonical_keys, ["component"]).select(
                "fingerprint", "keeper"
            )
        )
        return join_with_salt(rows, lookup, ["fingerprint"])

    return stored_step(documents.sparkSession, compute_groups)


def _partition_into_cells(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Partition fingerprints into cells of bounded size, dropping singleton cells."""

    def split_cell(mask: int) -> tuple:
        return (_refine_mask(mask, config.radius),)

    # A cell with at most `radius` free bits cannot be split, but never exceeds this size.
    max_size = min(max(config.cell_size, 2**config.radius), NULL_ID_SENTINEL)
    block_masks = array(
        *(lit(mask).cast("long") for mask in _refine_mask(0, config.radius))
    )
    pending = fingerprints.withColumn("masks", block_masks)
    assigned = []
    while True:
        members = pending.select("fingerprint", explode("masks").alias("mask"))
        members = members.withColumn("bits", expr("fingerprint & mask"))
        sizes = materialize(members.groupBy(*_CELL_KEY).count().filter("count > 1"))
        num_shards = ceil(col("count") / config.shard_size).alias("shards")
        assigned.append(
            members.join(
                sizes.filter(f"count <= {max_size}").select(*_CELL_KEY, num_shards),
                _CELL_KEY,
            )
        )
        oversized_cells = sizes.filter(f"count > {max_size}")
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
        refined_masks = add_columns_by_row(
            oversized_cells, split_cell, "masks array<long>", "mask"
        )
        pending = materialize(
            members.join(refined_masks, _CELL_KEY).select("fingerprint", "masks")
        )


@cache
def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` with each of ``radius + 1`` blocks of its free bits, as signed integers."""
    free_bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(free_bits[block :: radius + 1]) for block in range(radius + 1)]


def _build_shard_trees(members: Iterable[tuple]) -> Iterator[tuple]:
    """Yield one BK-tree per shard, serialized as its fingerprints and their parent indices."""
    by_shard = groupby(members, lambda row: row[:4])
    shards = ((key, [row[4] for row in rows]) for key, rows in by_shard)
    for chunk in chunk_by_size(shards, lambda shard: len(shard[1]), NODES_PER_FOREST):
        sizes = np.array([len(nodes) for _, nodes in chunk])
        offsets = np.cumsum(sizes) - sizes
        fingerprints = np.array(
            [node for _, nodes in chunk for node in nodes], np.int64
        )
        roots = np.repeat(offsets, sizes)
        parents = (build_trees(fingerprints.view(np.uint64), roots) - roots).astype(
            np.int32
        )
        for (key, nodes), offset in zip(chunk, offsets.tolist()):
            tree_slice = slice(offset, offset + len(nodes))
            yield *key, fingerprints[tree_slice].tobytes(), parents[
                tree_slice
            ].tobytes()


def _count_nodes(trees: list[tuple[bytes, bytes]]) -> int:
    return sum(len(nodes) for nodes, _ in trees) // 8


def _search(trees: Iterable[tuple], radius: int) -> Iterator[list[int]]:
    """Query each tree a shard receives with the shard's own fingerprints (its last tree's nodes)."""
    tree_groups = (
        [row[3:] for row in rows] for _, rows in groupby(trees, lambda row: row[:3])
    )
    for chunk in chunk_by_size(tree_groups, _count_nodes, NODES_PER_FOREST):
        nodes, parents = zip(*(tree for group in chunk for tree in group))
        sizes = np.array([len(packed) // 8 for packed in nodes])
        roots = np.cumsum(sizes) - sizes
        fingerprints = np.frombuffer(b"".join(nodes), np.uint64)
        forest = BKForest(
            fingerprints,
            np.frombuffer(b"".join(parents), np.int32) + np.repeat(roots, sizes),
        )
        tree_counts = np.array([len(group) for group in chunk])
        probe_trees = np.repeat(np.cumsum(tree_counts) - 1, tree_counts)
        probes = expand_spans(
            roots[probe_trees], roots[probe_trees] + sizes[probe_trees]
        )
        search_roots = np.repeat(roots, sizes[probe_trees])

        values, codes = np.unique(fingerprints.view(np.int64), return_inverse=True)
        labels = np.arange(len(values))
        for offset in range(0, len(probes), PROBES_PER_SEARCH):
            batch = slice(offset, offset + PROBES_PER_SEARCH)
            levels = forest.search(
                fingerprints[probes[batch]], search_roots[batch], radius
            )
            probe_indices, matched_nodes = map(np.concatenate, zip(*levels))
            merge_labels(
                labels, codes[probes[batch][probe_indices]], codes[matched_nodes]
            )
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        yield from np.column_stack([values[labels[linked]], values[linked]]).tolist()
