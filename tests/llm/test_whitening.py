"""Whitening against a plain eigendecomposition, and on odd tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import whitening

SPECTRA = {
    "spread": np.arange(1, 33.0),
    "tied": np.array([5, 5, 5, 3, 2, 2, 0, 0.0]),
    "one strong": np.append(np.ones(20), 1e6),
    "falling": 10.0 ** -np.arange(12),
    "equal": np.ones(5),
    "zero": np.zeros(4),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_components_are_eigenvectors(name):
    values = SPECTRA[name]
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 6)
    scale = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1][:6]).max() <= 1e-13 * scale
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(vectors.shape[1])).max() < 1e-13


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((6, 6)))
    values = np.array([3, 1, 1e-9, -1e-9, -2, -5])
    assert np.allclose(whitening.polar_factor(turn @ np.diag(values) @ turn.T), turn @ np.diag(np.sign(values)) @ turn.T, atol=1e-6)


def test_vectors_are_whitened(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 5)) * [9, 4, 2, 1, 0] + 50
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    rows = [(k, v, 1.0) for k, v in enumerate([*vectors.tolist(), vectors[0].tolist(), *odd])]
    table = spark.createDataFrame(rows, "id long, embedding array<double>, whitened double").repartition(7)
    model = whitening.fit(table, components=5)
    assert model.n == 301 and model.varying.tolist() == [True] * 4 + [False]
    found = {row["id"]: row["w"] for row in table.select("id", whitening.whitened(F.col("embedding"), model).alias("w")).collect()}
    assert found[0] == found[300] and all(found[k] is None for k in range(301, 307))
    values = np.array([found[k][:4] for k in range(301)])
    assert np.allclose(np.cov(values.T, bias=True), np.eye(4)) and all(found[k][4] is None for k in range(301))
    assert whitening.identity_error(table, model) < 1e-9


def test_an_empty_table_gives_an_empty_model(spark):
    table = spark.createDataFrame([(1, None)], "id long, embedding array<float>")
    model = whitening.fit(table)
    assert model.n == 0 and whitening.identity_error(table, model) is None
    assert table.select(whitening.whitened(F.col("embedding"), model)).collect() == [(None,)]
