"""Whitened components against an eigendecomposition in plain NumPy, on small made-up vectors with odd ones among them."""

import numpy as np
import pytest

from emberwise.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, n long, x string"  # the last two clash with names used inside


def rows(vectors):
    return [(i, None if v is None else [None if e is None else float(e) for e in v], 1, "x") for i, v in enumerate(vectors)]


def test_components_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    good = rng.normal(size=(300, 9)) @ rng.normal(size=(9, 9)) * 3
    good[:, 8] = good[:, 0]  # one direction without variance
    good[100:130] = good[5]
    odd = [None, [], [1.0, None] + [0.0] * 7, [float("nan")] * 9, [float("inf")] * 9, [1.0, 2.0], [1e30] * 9]
    frame = spark.createDataFrame(rows([*good, *odd]), COLUMNS).repartition(5)
    found = whitening.whiten(frame, 6).orderBy("vec_id", "component").toPandas()

    x = np.floor(64 * np.float32(good).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, s = len(fit), fit.sum(0)
    z = (n * fit - s) / n
    values, vectors = np.linalg.eigh(z.T @ z / n)
    expected = (n * x - s) / n @ vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    assert found.vec_id.tolist() == np.repeat(np.arange(300), 6).tolist() and set(found.n) == {n} and n == 270
    assert found.deviation.tolist() == np.repeat(((n * x - s) ** 2).sum(1), 6).tolist()
    assert np.abs(found.whitened).to_numpy() == pytest.approx(np.abs(expected).ravel(), abs=1e-9)
    assert found.explained[:6].to_numpy() == pytest.approx(values[::-1][:6] / values.sum(), rel=1e-9)
    assert found.identity_error.max() < 1e-9


def test_rank_bounds_the_components(spark):
    line = spark.createDataFrame(rows([[i, 2 * i, 0] for i in range(5)]), COLUMNS)
    assert whitening.whiten(line).select("component").distinct().count() == 1
    assert whitening.whiten(spark.createDataFrame(rows([[1, 2]] * 4), COLUMNS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], COLUMNS)).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    found = whitening.whiten(spark.createDataFrame(rows([[0, 0], [2.0 ** 50, 1], [0, 5]]), COLUMNS)).collect()
    assert {r.deviation for r in found} == {None} and {r.n for r in found} == {3}


@pytest.mark.parametrize("size,rank", [(1, 1), (6, 3), (40, 40), (33, 33)])
def test_factor_and_rotations(size, rank):
    a = np.random.default_rng(size).normal(size=(size, rank)) * np.logspace(0, -4, rank)
    v = a @ a.T
    l, order = whitening.pivoted_cholesky(v)
    assert np.allclose(l @ l.T, v[order][:, order], atol=1e-12) and np.allclose(l, np.tril(l)) and l.shape[1] == rank
    values, vectors = whitening.components(v)
    assert np.allclose(v @ vectors, vectors * values, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-9)
    assert (np.diff(values) <= 0).all()
