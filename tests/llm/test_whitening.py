"""Exact components against numpy's, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from plantlens.llm.whitening import characteristic_polynomial, largest_roots, null_vectors, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def frame(spark, vectors: list):
    return spark.createDataFrame([(k, None if v is None else [x if x is None else float(x) for x in v], 1, None) for k, v in enumerate(vectors)], SCHEMA)


def test_matches_numpy_and_leaves_out_unusable_rows(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(60, 6)) * [5, 3, 2, 1, 0.5, 0.1]).astype(np.float32).tolist()
    good += good[:3] + [[40000.0, 1, 2, 3, 4, 5]]
    odd = [None, [], [1, 2, 3, 4, 5, None], [math.nan] * 6, [math.inf, 0, 0, 0, 0, 0], [1, 2]]
    rows = whitened_embeddings(frame(spark, good + odd).repartition(4), 4).collect()
    assert sorted({row["vec_id"] for row in rows}) == list(range(len(good))) and len(rows) == 4 * len(good)
    x = np.floor(np.array(good, np.float32).astype(float) * 1024) + 100000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(4):
        own = np.array([row["whitened"] for row in sorted(rows, key=lambda row: row["vec_id"]) if row["component"] == k + 1])
        expected = (x - x.mean(axis=0)) @ axes[:, -1 - k] / math.sqrt(values[-1 - k])
        assert np.allclose(own * np.sign(own @ expected), expected, atol=1e-7)
        assert math.isclose(next(row["explained"] for row in rows if row["component"] == k + 1), values[-1 - k] / values.sum(), rel_tol=1e-9)
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*whole)]
    exact = {k: sum((len(whole) * v - s) ** 2 for v, s in zip(row, sums)) for k, row in enumerate(whole)}
    assert {row["vec_id"]: int(row["deviation"]) for row in rows} == exact
    assert {row["n"] for row in rows} == {len(good)} and max(row["identity_error"] for row in rows) < 1e-9


@pytest.mark.parametrize(
    "matrix",
    [np.diag([5, 5, 5, 2, 0]), np.diag([7, 0, 0, 0]), np.array([[4]]), np.array([[2, 0, 1], [0, 3, 0], [1, 0, 2]]), np.ones((5, 5), int) + 3 * np.eye(5, dtype=int)],
)
def test_equal_and_missing_roots(spark, matrix):
    coefficients = characteristic_polynomial(spark, matrix.astype(object))
    assert np.allclose(np.array(coefficients, float), np.poly(matrix.astype(float)), atol=1e-6)
    roots, shift = largest_roots(coefficients, len(matrix))
    expected = [x for x in np.linalg.eigvalsh(matrix.astype(float))[::-1] if x > 1e-9]
    assert np.allclose([root / (1 << shift) for root in roots], expected)
    axes = null_vectors(matrix.astype(object), roots, shift)
    assert np.allclose(axes @ axes.T, np.eye(len(roots))) and np.allclose(matrix @ axes.T, axes.T * expected)


def test_vectors_without_spread_give_no_rows(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 4):
        assert whitened_embeddings(frame(spark, vectors)).collect() == []
