"""Tests for the moment sums aggregated in each SVM training pass."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tuneloom.ml import kernels, svm


def test_sum_moments_aggregates_margin_violations_without_copying_batch():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 50))
    labels = rng.integers(0, 3, 20_000)
    weights = rng.random(20_000) + 0.5
    columns = {
        "features": kernels.as_lists(features),
        "label": labels,
        "weight": weights,
    }
    batch = pa.record_batch(columns)
    hyperplanes = [(0, np.zeros(51)), (1, rng.normal(size=51)), (2, np.zeros(51))]

    tracemalloc.start()
    (moments,) = svm._sum_moments(hyperplanes, 52, [batch])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < features.nbytes / 2

    for (class_index, hyperplane), sums in zip(
        hyperplanes, moments["amount"].to_numpy().reshape(3, 52, 52)
    ):
        rows = np.column_stack(
            [features, np.ones(20_000), np.where(labels == class_index, 1, -1)]
        )
        violates_margin = rows[:, -1] * (rows[:, :-1] @ hyperplane) < 1
        assert sums == pytest.approx(
            (rows.T * weights * violates_margin) @ rows, abs=1e-7
        )
