"""Whitening against dense linear algebra."""

import numpy as np
import pytest

from fareflow.llm.whitening import refined_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<double>, component string"


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41), np.repeat(7.0, 30), [5.0], [0.0, 0.0], np.r_[3 + 1e-9 * np.arange(5), np.arange(20.0)], np.r_[np.ones(4) - 1e-6 * np.arange(4), np.zeros(20)],
])
def test_eigenvectors_in_double_precision(values):
    """Spread, equal, clustered and missing eigenvalues."""
    values = np.sort(np.asarray(values, float))[::-1] * 1e4
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    got, vectors = refined_eigenvectors(matrix)
    size = max(values.max(), 1)
    assert np.abs(got - values).max() < 1e-13 * size
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-9


def test_matches_dense_algebra(spark):
    """Made-up vectors; those that can't count and a repeated row among them."""
    rng = np.random.default_rng(2)
    x = (rng.standard_normal((600, 12)) * np.arange(1, 13)) @ rng.standard_normal((12, 12)) + 5
    x[7] = x[8]
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1e300] * 12, [1.0] * 5]
    rows = [(i, v, "x") for i, v in enumerate([*x.tolist(), *odd])] + [(3, x[3].tolist(), "x")]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).toPandas()

    whole = np.vstack([x, x[3]])
    whole = np.floor(1024 * whole).astype(np.int64) + 100_000
    n, sums = len(whole), whole.sum(0)
    centred = whole - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * n and set(got.n) == {n}
    assert got.identity_error.max() < 1e-10
    for component, own in got.groupby("component"):
        assert np.allclose(own.explained, values[-component] / values.sum(), rtol=1e-9)
        expected = centred @ axes[:, -component] / np.sqrt(values[-component])
        found = own.set_index("vec_id").whitened
        sign = np.sign(found[0] * expected[0])
        assert all(np.allclose(found[i], sign * expected[i], atol=1e-8) for i in range(600))
    exact = [int(((n * v - sums) ** 2).sum()) for v in whole]
    assert all(int(d) == exact[i] for i, d in zip(got.vec_id, got.deviation))


def test_sums_beyond_64_bits(spark):
    rows = [(i, [float(2**41 * (-1) ** i), 0.0], "x") for i in range(4)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {int(r.deviation) for r in got} == {(4 * 2**51) ** 2} and {r.component for r in got} == {1}


def test_too_little_to_whiten(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], "x")], SCHEMA)
    assert whiten(few).count() == 0
    assert whiten(few.limit(0)).count() == 0
    assert len(whiten(few.limit(0)).columns) == 7
