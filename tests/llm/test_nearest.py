"""Nearest neighbours against all distances."""

from __future__ import annotations

import numpy as np
import pytest

from tintlab.llm import jobs
from tintlab.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def _exact(rows, k=10):
    """query id -> [(distance, id)] over the rows with a usable vector."""
    used = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, q in used:
        if i % 100 == 0:
            out[i] = sorted({(float(np.sqrt(((v - q) ** 2).sum())), j) for j, v in used if j != i})[:k]
    return out


def _found(spark, tmp_path, rows):
    spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    out = {}
    for r in jobs.nearest_embeddings(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def _same(got, expected):
    assert got.keys() == {q for q, near in expected.items() if near}
    for q, near in got.items():
        assert [i for _, i in near] == [i for _, i in expected[q]]
        assert np.allclose([s for s, _ in near], [s for s, _ in expected[q]], rtol=1e-12, atol=0)


def test_copies_ties_and_unusable_vectors(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((250, 8)).astype(np.float32))]
    rows += [(1000 + i, rows[3][1]) for i in range(301)]  # one vector many times, queries among them
    rows += [rows[100], (None, rows[4][1]), (5000, None), (5100, [0.0] * 8), (5200, [None] + [1.0] * 7), (5300, [float("nan")] * 8), (5400, [])]
    _same(_found(spark, tmp_path, rows), _exact(rows))


@pytest.mark.parametrize("n", [0, 1, 2, 6])
def test_fewer_candidates_than_asked(spark, tmp_path, n):
    rows = [(100 * i, [float(i + 1), 1.0]) for i in range(n)]
    _same(_found(spark, tmp_path, rows), _exact(rows))


@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_recall_over_several_shards(spark, spread):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, 32))
    x = (centres[rng.integers(0, 40, 4000)] + spread * rng.standard_normal((4000, 32))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, v array<float>")
    got = nearest_neighbours(table, table.filter("vec_id % 100 = 0"), k=10, shard_size=1000).toPandas()
    distance = ((x[::100, None].astype(float) - x[None]) ** 2).sum(axis=2)
    distance[np.arange(40), np.arange(0, 4000, 100)] = np.inf
    true = {(100 * q, i) for q, near in enumerate(np.argsort(distance, axis=1)[:, :10]) for i in near}
    assert len(got) == 400
    assert len(true & set(zip(got["query_id"], got["vec_id"], strict=True))) >= 0.95 * 400
