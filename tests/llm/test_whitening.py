"""Whitened embeddings against numpy's own eigenvectors and exact whole numbers."""

import numpy as np
import pytest
from panelkit.llm import whitening


@pytest.fixture
def table(spark):
    schema = "vec_id long, embedding array<float>, component string, n int"
    return lambda rows: spark.createDataFrame([(i, vector, "clash", 0) for i, vector in rows], schema)


def test_whitened_vectors(table):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [(1, None), (2, []), (3, [1.0] * 5), (4, [None] + [1.0] * 5), (5, [float("nan")] * 6), (6, [1.0] * 5 + [float("-inf")]), (7, [3e38] * 6)]
    rows = [*enumerate(vectors, 10), (None, vectors[0]), (10, vectors[0])]
    got = whitening.whiten(table(rows + odd), 4).collect()
    x = [[int(np.floor(64 * float(c))) + 1_000_000 for c in vector] for _, vector in rows]
    n, sums = len(x), [sum(column) for column in zip(*x, strict=True)]
    centred = np.array(x) - np.array(sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 4 * n and {r["n"] for r in got} == {n}
    for k in range(4):
        own = [r for r in got if r["component"] == k + 1]
        assert sorted(r["deviation"] for r in own) == sorted(sum((n * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x)
        want = np.sort(centred @ axes[:, k] / values[k] ** 0.5)
        found = np.sort([r["whitened"] for r in own])
        assert np.allclose(found, want, atol=1e-9) or np.allclose(found, -want[::-1], atol=1e-9)
        assert np.allclose([r["explained"] for r in own], values[k] / values.sum(), rtol=1e-9)
        assert all(0 <= r["identity_error"] < 1e-9 for r in own)


def test_tables_without_variance(table):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3, [(1, [])]):
        assert whitening.whiten(table(rows)).collect() == []
    got = whitening.whiten(table([(1, [1.0, 2.0]), (2, [2.0, 2.0])])).collect()
    assert [(r["component"], abs(round(r["whitened"], 9)), r["explained"]) for r in got] == [(1, 1, 1)] * 2


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 2, 1, 1e-3, 0, 0, 0], [3] * 8, [9, 9 - 1e-9, 9 - 2e-9, 1, 1e-7], [4], [0, 0, 0], np.linspace(1, 2, 60)])
def test_leading_components(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_components(matrix, 6)
    want = [v for v in sorted(values, reverse=True) if v][:6]
    assert np.allclose(found, want, rtol=1e-9, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12) and np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)


def test_counts_of_eigenvalues():
    matrix = np.diag([3.0, 1.0, 1.0, -2.0]) + np.eye(4, k=1) * 0.1 + np.eye(4, k=-1) * 0.1
    own = np.linalg.eigvalsh(matrix)
    shifts = np.array([-3.0, 0.0, 1.0, 2.0, 4.0])
    above = whitening.eigenvalues_above(*whitening.tridiagonal(matrix), shifts)
    assert above.tolist() == [int((own > s).sum()) for s in shifts]
