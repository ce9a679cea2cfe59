"""Tests for SimHash fingerprints, BK-trees, connected components and near-duplicate removal."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_rows_equal,
    generate_edge_case_texts,
    generate_text,
    read_table_rows,
    create_text_df,
    with_conflicting_columns,
)
from tuneloom.llm import queries
from tuneloom.llm.bk_trees import BKForest, build_trees
from tuneloom.llm.components import connected_components
from tuneloom.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def generate_clustered_fingerprints(seed, count):
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(4)] + [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


def expected_groups(rows):
    """Return (doc_id, fingerprint, minimum doc_id in the group) for each row."""
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    min_ids = {}
    for group in brute_force.find_near_duplicate_groups(
        [fingerprint for _, fingerprint in fingerprints], 2
    ):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in fingerprints
            if fingerprint in group and doc_id is not None
        ]
        min_ids.update(dict.fromkeys(group, min(doc_ids, default=None)))
    return [
        (doc_id, fingerprint, min_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_has_one_child_per_distance_and_finds_all_neighbours(radius):
    fingerprints = np.array(generate_clustered_fingerprints(radius, 400), np.uint64)
    roots = np.zeros(len(fingerprints), int)
    parents = build_trees(fingerprints, roots)
    edges = set(zip(parents, np.bitwise_count(fingerprints ^ fingerprints[parents])))
    assert len(edges) == len(fingerprints)
    levels = BKForest(fingerprints, parents).search(fingerprints, roots, radius)
    actual_pairs = {pair for level in levels for pair in zip(*level)}
    assert actual_pairs == set(
        zip(
            *np.nonzero(
                np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
            )
        )
    )


@pytest.mark.parametrize(
    "method",
    [SimHash(), SimHash(radius=3, shard_size=16), SimHash(cell_size=60, shard_size=8)],
)
def test_near_duplicate_edges_form_same_groups_as_brute_force(table, method):
    fingerprints = [
        to_signed_int64(value) for value in generate_clustered_fingerprints(7, 600)
    ]
    edges = find_near_duplicate_edges(
        table("fingerprint long", *zip(fingerprints)), method
    ).collect()
    assert brute_force.partition(
        fingerprints, edges
    ) == brute_force.find_near_duplicate_groups(fingerprints, method.radius)


def test_connected_components_on_chain_and_star_graphs(table):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(500, n) for n in range(100, 400)]
        + [(-1, -2)]
    )
    nodes_by_component = {}
    for node, component in connected_components(
        table("left long, right long", *edges)
    ).collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.partition(
        nodes, edges
    )


def test_edge_cases_match_brute_force(spark):
    long_text = generate_text("long", 3000)
    rows = [
        *generate_edge_case_texts(),
        (30, long_text),
        (31, f"{long_text} more"),
        (32, "ONE"),
        (33, "Two Wörds"),
    ]
    result = near_duplicate_groups(
        with_conflicting_columns(create_text_df(spark, rows), "fingerprint")
    )
    assert_rows_equal(
        result,
        [
            (doc_id, to_signed_int64(fingerprint), min_id)
            for doc_id, fingerprint, min_id in expected_groups(rows)
        ],
    )


def test_salting_large_duplicate_groups_preserves_results(spark, monkeypatch):
    monkeypatch.setattr("tuneloom.llm.simhash.COPIES_PER_SALT", 2)
    rows = [
        (100 - n, f"{generate_text('long', 800)} {generate_text(n, 3)}")
        for n in range(30)
    ]
    rows += [(200 + n % 20, "one of many copies") for n in range(30)] + [
        (None, None),
        (1, "alone"),
    ]
    expected = [
        (doc_id, to_signed_int64(fingerprint), min_id)
        for doc_id, fingerprint, min_id in expected_groups(rows)
    ]
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, min_id in expected
                if min_id == expected[0][2]
            }
        )
        > 2
    )
    assert_rows_equal(near_duplicate_groups(create_text_df(spark, rows)), expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 40) for seed in range(3))
    rows = [
        (7, first),
        (4, first),
        (4, first),
        (None, first),
        (4, second),
        (None, third),
    ]
    documents = with_conflicting_columns(
        create_text_df(spark, [*rows, (None, third), (9, None), (8, "")])
    )
    result = drop_near_duplicates(documents)
    assert result.columns == documents.columns
    assert_conflicting_columns_preserved(result)
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(4, first), (4, second), (None, third), (8, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_text_df(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, small_data):
    groups = expected_groups(read_table_rows(small_data, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in groups
    ]
    assert_rows_equal(queries.near_duplicates(spark, small_data), expected)
