"""Whitened vectors against exact sums and a dense eigendecomposition."""

import math
from fractions import Fraction

import numpy as np
import pytest

from basketlab.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, component string, n int, vector string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "other", 3, None) for i, v in enumerate(vectors)], SCHEMA).repartition(4)


def plain_covariance(x):
    """Exact means and covariance in fractions, as floats at the end."""
    n = len(x)
    sums = [sum(column) for column in zip(*x)]
    centred = [[Fraction(v * n - s, n) for v, s in zip(row, sums)] for row in x]
    d = len(sums)
    return sums, np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(d)] for i in range(d)])


@pytest.mark.parametrize("scales", [[1, 1, 1, 1, 1], [5000, 50, 1, 0.2, 0.1]])
def test_components_of_unlike_columns(spark, scales):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 5)) @ draw.normal(size=(5, 5)) * scales + 7).tolist()
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = whiten(table(spark, [*vectors, *odd])).collect()
    x = [[math.floor(64 * c) + 1000000 for c in v] for v in vectors]
    sums, covariance = plain_covariance(x)
    values, basis = np.linalg.eigh(covariance)
    values, basis = values[::-1], basis[:, ::-1]
    assert len(rows) == 300 * 5 and {r["n"] for r in rows} == {300}
    found = np.zeros((300, 5))
    for r in rows:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == sum((300 * v - s) ** 2 for v, s in zip(x[r["vec_id"]], sums))
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-7)
        assert r["identity_error"] < 1e-9
    expected = (np.array(x) - np.array(sums) / 300) @ basis / np.sqrt(values)
    signs = np.sign((found * expected).sum(0))
    assert np.abs(found - expected * signs).max() < 1e-5
    assert np.abs(found.T @ found / 300 - np.eye(5)).max() < 1e-9


def test_dependent_columns_give_fewer_components(spark):
    draw = np.random.default_rng(5)
    base = draw.integers(-50, 50, size=(200, 2))
    vectors = np.column_stack([base[:, 0], base[:, 1], base.sum(1), np.full(200, 4)]).astype(float)
    rows = whiten(table(spark, vectors.tolist())).collect()
    assert {r["component"] for r in rows} == {1, 2} and len(rows) == 400
    assert rows[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(table(spark, vectors)).collect() == []
