"""Whitening against a dense eigendecomposition in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from tintlab.llm import jobs
from tintlab.llm.whitening import leading_eigenpairs

SCHEMA = "vec_id long, embedding array<float>, x string"


def _table(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def _usable(rows, length):
    return [(i, v) for i, v, _ in rows if v is not None and len(v) == length and None not in v and np.isfinite(v).all()]


def _rows():
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(2, 0.5, 20) + 5).astype(np.float32).astype(float)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(vectors)]
    rows += [(i + 1000, vectors[7].tolist(), None) for i in range(200)]  # one vector many times
    bad = [None, [], [1.0, 2.0], [None] + [1.0] * 19, [float("nan")] + [1.0] * 19, [float("-inf")] + [1.0] * 19]
    return rows + [(2000 + i, v, "bad") for i, v in enumerate(bad)] + [(5, vectors[5].tolist(), "a"), (None, vectors[6].tolist(), "no id")]


def test_equals_dense_computation(spark, tmp_path):
    rows = _rows()
    got = jobs.whitened_embeddings(spark, _table(spark, tmp_path, rows)).toPandas()
    used = _usable(rows, 20)
    x = np.floor(64 * np.array([v for _, v in used])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 16 * len(used) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    expected = (x - sums / n) @ vectors[:, :16] / np.sqrt(values[:16])
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    for c in range(16):
        part = got[got["component"] == c + 1]
        assert part["explained"].iloc[0] == pytest.approx(values[c] / values.sum(), rel=1e-10)
        ids = np.array([-1 if i is None else i for i, _ in used])
        mine = np.array(sorted(zip(part["vec_id"].fillna(-1), part["deviation"], part["whitened"], strict=True)))
        plain = np.array(sorted(zip(ids, deviation, expected[:, c], strict=True)))
        assert (mine[:, :2] == plain[:, :2]).all()
        assert min(np.abs(mine[:, 2] - s * plain[:, 2]).max() for s in (1, -1)) < 1e-8


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0], [3.0, 2.0]], 1), ([None, []], 0)])
def test_too_little_to_vary(spark, tmp_path, vectors, components):
    got = jobs.whitened_embeddings(spark, _table(spark, tmp_path, [(i, v, None) for i, v in enumerate(vectors)]))
    assert got.count() == components * len(vectors)


@pytest.mark.parametrize("d, values", [(400, 1 / np.arange(1, 401)), (200, np.r_[[5.0] * 6, np.linspace(1, 0.9, 194)]), (5, np.array([3.0, 3, 3, 0, 0]))])
def test_eigenpairs_reach_rounding_error(d, values):
    q = np.linalg.qr(np.random.default_rng(1).standard_normal((d, d)))[0]
    matrix = (q * values) @ q.T
    found, vectors = leading_eigenpairs(lambda v: matrix @ v, d, 16)
    assert np.abs(found - values[:16]).max() < 1e-12 * values[0]
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12 * values[0]
