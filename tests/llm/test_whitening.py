"""Whitening against numpy's eigendecomposition of the whole covariance."""

from __future__ import annotations

import numpy as np

from effortgrid.llm.whitening import Spectrum, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_spectrum_follows_every_vector():
    rng = np.random.default_rng(3)
    x = rng.integers(-40, 40, (300, 12)).astype(float)
    x[:, 5] = x[:, 4]  # a direction without variance
    x[100:140] = x[100]
    parts = [Spectrum(12) for _ in range(3)]
    for k, row in enumerate(x[:200]):
        parts[k % 2].add(row)
    parts[2].add_block(x[200:205])
    parts[2].add_block(x[205:])
    parts[0].join(parts[1])
    parts[0].join(parts[2])
    scatter = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
    found = parts[0]
    assert np.allclose(found.vectors @ np.diag(found.values) @ found.vectors.T, scatter, atol=1e-8 * np.trace(scatter))
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(12), atol=1e-9)


def test_equals_decomposition_of_the_whole(spark):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(500, 8)) @ rng.normal(size=(8, 8)) / 4).astype(np.float32)
    rows = [(k, v.tolist(), "other") for k, v in enumerate(data)]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 3]
    rows += [(1000 + k, v, None) for k, v in enumerate(odd)] + [(2000 + k, rows[7][1], None) for k in range(300)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 4 * 800 and {r.vec_id for r in got} == {*range(500), *range(2000, 2300)}
    x = np.floor(256 * data.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    for k in range(4):
        mine = {r.vec_id: r for r in got if r.component == k + 1}
        expected = (x - total / n) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        found = np.array([mine[i].whitened for i in range(500)])
        assert np.allclose(found, expected * np.sign(found @ expected), atol=1e-9)
        assert np.isclose(mine[0].explained, values[-1 - k] / values.sum(), rtol=1e-9)
        assert [mine[i].deviation for i in range(500)] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9


def test_without_variance(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5], None), (2, [0.5, 0.5], None), (3, None, None)], SCHEMA)
    assert whiten(same).count() == 0 and whiten(same.where("false")).columns == whiten(same).columns
