"""Tests for the shuffle that finds duplicate hashes, using unusually small chunks and buckets."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import assert_rows_equal
from tuneloom.llm.arrays import mix64
from tuneloom.llm.repeats import RepeatSearch


@pytest.mark.parametrize("decisive", [False, True])
def test_matches_brute_force_with_many_chunks_and_hot_key(table, decisive):
    def compute_hashes(values):
        hashes = mix64(np.array(values, np.uint64))
        return (None, hashes, hashes) if decisive else (None, hashes)

    rng = random.Random(2)
    population = [*range(1, 6000), *[7] * 3000]
    rows = [
        (n % 150, n, rng.choices(population, k=rng.randrange(40))) for n in range(200)
    ]
    rows += rows[:20] * 2

    counts, min_owner = Counter(), {}
    for owner, _, values in sorted(rows):
        counts.update(values)
        min_owner = dict.fromkeys(values, owner) | min_owner
    expected = {
        (
            owner,
            variant,
            bytes(position for position, is_repeat in enumerate(flags) if is_repeat),
        )
        for owner, variant, values in rows
        if any(
            flags := [
                min_owner[value] < owner if decisive else counts[value] > 1
                for value in values
            ]
        )
    }
    search = RepeatSearch(
        compute_hashes,
        lambda _, positions: bytes(positions.tolist()),
        decisive,
        500,
        100,
    )
    df = table("owner long, variant long, values array<long>", *rows).repartition(3)
    assert_rows_equal(search.run(df, counts.total()), expected)
