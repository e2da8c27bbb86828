"""Whitening of made-up vectors against numpy's eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import whitening


def test_factor_and_rotation():
    rng = np.random.default_rng(3)
    base = rng.standard_normal((9, 5)) * [1e4, 1e2, 1, 1e-1, 1e-3]
    factor = whitening.pivoted_cholesky(base @ base.T)
    assert factor.shape == (9, 5) and np.allclose(factor @ factor.T, base @ base.T, rtol=1e-12)
    columns = whitening.orthogonal_columns(base)
    norms = np.linalg.norm(columns, axis=0)
    assert np.allclose(norms, np.linalg.svd(base, compute_uv=False), rtol=1e-12)
    assert np.allclose((columns / norms).T @ (columns / norms), np.eye(5), atol=1e-12)


def test_whitened_vectors(spark):
    """Repeated vectors count once; odd ones are left out."""
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 3).tolist()
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6]
    rows = [(i, v, "x") for i, v in enumerate(good + good[:40] + odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string").select("vec_id", "x", whitening.on_grid(F.col("embedding")).alias("grid"))
    model = whitening.fit_whitening(vectors, vec_col="grid", components=4)
    grid = np.floor(64 * np.array(good)).astype(np.int64) + 1_000_000
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums) / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1][:4], components[:, ::-1][:, :4]
    assert model.n == n and np.allclose(model.eigenvalues, values, rtol=1e-10) and model.identity_error < 1e-10
    got = {r.vec_id: r.w for r in whitening.with_whitened(vectors, model, vec_col="grid", out_col="w").collect()}
    assert [i for i in got if got[i] is None] == list(range(340, 347))
    for i, own in enumerate(np.concatenate((grid, grid[:40]))):
        want = ((own - sums / n) @ components) / np.sqrt(values)
        assert got[i].deviation == sum(int(n * x - s) ** 2 for x, s in zip(own, sums, strict=True))
        assert np.allclose(np.abs(got[i]["values"]), np.abs(want), atol=1e-8)


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]] * 3, [[1.0, 2.0], [3.0, 2.0]]])
def test_few_dimensions(spark, rows):
    """No row has no model; equal rows span no dimension, and two rows span one."""
    vectors = spark.createDataFrame([(v,) for v in rows], "v array<double>").select(whitening.on_grid(F.col("v")).alias("v"))
    model = whitening.fit_whitening(vectors, vec_col="v")
    assert (model is None) == (not rows)
    if rows:
        found = whitening.with_whitened(vectors, model, vec_col="v", out_col="w").collect()
        assert {len(r.w["values"]) for r in found} == {len({tuple(v) for v in rows}) - 1}
