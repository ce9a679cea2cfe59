"""Tests for exact distributed quantiles, using NumPy as the reference."""

import numpy as np
import pytest

from tuneloom.operators.quantiles import exact_quantiles

QUANTILES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "odd": 0.937, "highest": 1.0}


def _generate_distributions():
    rng = np.random.default_rng(7)
    return {
        "normal": rng.normal(size=1001),
        "narrow": 1e6 + rng.random(2000) * 1e-6,
        "one value is a third": np.concatenate(
            [np.full(500, 0.5), 0.5 + rng.normal(size=1000) / 1e5]
        ),
        "far apart": np.array([-1e300, -1.0, -0.0, 0.0, 5e-324, 1e-300, 1.0, 1e300]),
        "whole numbers": rng.integers(0, 4, 100).astype(float),
        "constant": np.full(10, 3.3),
        "single": np.array([-2.0]),
        "even": np.array([1.0, 2.0, 3.0, 4.0]),
    }


@pytest.mark.parametrize("max_sorted_values", [1_000_000, 5])
def test_quantiles_are_exact(table, max_sorted_values):
    groups = _generate_distributions()
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = table("name string, value double", *rows, ("even", None), ("only null", None))
    results = exact_quantiles(
        df.repartition(3), ["name"], QUANTILES, max_sorted_values
    ).collect()

    assert {row.name for row in results} == set(groups)
    for name, count, *quantiles in results:
        assert count == len(groups[name])
        expected = np.quantile(groups[name], list(QUANTILES.values()))
        assert quantiles == pytest.approx(expected, rel=1e-14, abs=0)


def test_empty_input_returns_no_rows(table):
    assert (
        exact_quantiles(table("name string, value double"), ["name"], QUANTILES).count()
        == 0
    )
