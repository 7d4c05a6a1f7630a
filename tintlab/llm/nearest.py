"""Approximate nearest neighbours: a small-world graph per shard, with the shards' results merged.

Equal vectors become one node, which keeps only as many ids as an answer can name, so a
vector that a third of all rows share is as cheap as any other. A hash of the vector deals
the nodes to shards of about ``shard_size``. Each shard's graph is built in one task and
written as one row of flat arrays (:mod:`tintlab.llm.hnsw`).

Queries come in blocks. Every block meets every shard, in a task of its own, and Spark keeps
the best of what the shards found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tintlab.llm import hnsw
from tintlab.session import stage

FOUND_SCHEMA = "query_id long, vec_id long, score double"
QUERY_BLOCK = 4096


def _flat(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """All values as the one list of a one-row column."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _build(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("first_id")
    vectors, ids = _matrix(nodes["v"]), nodes["ids"].combine_chunks()
    graph = hnsw.build(vectors.astype(np.float32))
    return pa.table(
        {
            "shard": nodes["shard"].slice(0, 1),
            "vectors": _flat(vectors.ravel(), nodes.schema.field("v").type.value_type),
            "ids": _flat(ids.flatten().to_numpy(), pa.int64()),
            "n_ids": _flat(ids.value_lengths().to_numpy(), pa.int32()),
            "layer_sizes": _flat(np.array([len(m) for m in graph.members]), pa.int32()),
            "members": _flat(np.concatenate(graph.members), pa.int32()),
            "neighbours": _flat(np.concatenate([n.ravel() for n in graph.neighbours]), pa.int32()),
        }
    )


def build_index(vectors: DataFrame, k: int = 10, shard_size: int = 8192) -> DataFrame:
    """One row per shard: its distinct vectors, their smallest ``k + 1`` ids, and the graph, all as flat arrays.

    ``vectors`` has (vec_id, v), with vectors of one length and no null ids.
    """
    ranked = vectors.withColumn("_rank", F.dense_rank().over(Window.partitionBy("v").orderBy("vec_id"))).filter(F.col("_rank") <= k + 1)
    nodes = stage(ranked.groupBy("v").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "nodes")
    shards = max(1, -(-nodes.count() // shard_size))
    dealt = nodes.select(F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int").alias("shard"), F.col("ids")[0].alias("first_id"), "ids", "v")
    lists = ", ".join(f"{c} array<int>" for c in ("n_ids", "layer_sizes", "members", "neighbours"))
    schema = f"shard int, vectors {vectors.schema['v'].dataType.simpleString()}, ids array<long>, {lists}"
    return stage(dealt.groupBy("shard").applyInArrow(_build, schema), "graphs")


def _best(queries: np.ndarray, query_ids: np.ndarray, nodes: np.ndarray, vectors: np.ndarray, ids: np.ndarray, n_ids: np.ndarray, k: int):
    """The ``k`` nearest ids among the nodes found for each query, by exact distance; never the query's own."""
    query, at = np.nonzero(nodes >= 0)
    node = nodes[query, at]
    score = np.sqrt(((vectors[node].astype(float) - queries[query].astype(float)) ** 2).sum(axis=1))
    n = n_ids[node]
    first = np.cumsum(n_ids) - n_ids
    found = ids[np.arange(n.sum()) + np.repeat(first[node] - np.cumsum(n) + n, n)]
    query, score = np.repeat(query, n), np.repeat(score, n)
    other = found != query_ids[query]
    query, score, found = query[other], score[other], found[other]
    order = np.lexsort((found, score, query))
    query, score, found = query[order], score[order], found[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query_ids[query[kept]], found[kept], score[kept]


def _search(k: int, ef: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(index) and len(queries):
            row = {c: index[c].combine_chunks().flatten().to_numpy() for c in index.column_names if c not in ("shard", "block")}
            vectors, sizes = row["vectors"].reshape(len(row["n_ids"]), -1), row["layer_sizes"]
            ends = np.cumsum(sizes)[:-1]
            members = np.split(row["members"], ends)
            width = len(row["neighbours"]) // len(row["members"])
            graph = hnsw.Graph(members, np.split(row["neighbours"].reshape(-1, width), ends))
            light, least = vectors.astype(np.float32), min(k + 1, len(vectors))
            q, query_ids = _matrix(queries["v"]), queries["query_id"].to_numpy()
            for lo in range(0, len(q), 128):
                part = q[lo : lo + 128]
                nodes = hnsw.search(light, graph, part.astype(np.float32), ef)
                for i in np.flatnonzero((nodes >= 0).sum(axis=1) < least):  # the graph came apart there
                    exact = np.argsort(((vectors - part[i]) ** 2).sum(axis=1), kind="stable")[:ef]
                    nodes[i] = -1
                    nodes[i, : len(exact)] = exact
                parts.append(_best(part, query_ids[lo : lo + 128], nodes, vectors, row["ids"], row["n_ids"], k))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*parts, strict=True)), strict=True)))

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, ef: int = 200, shard_size: int = 8192) -> DataFrame:
    """The ``k`` nearest found for each query by Euclidean distance: query_id, rank (from 1), vec_id, score.

    Both tables have (vec_id, v), with vectors of one length. A query never finds its own id. Ties go to the
    smaller id. Rows without an id take no part; of rows that repeat one the nearest counts. With fewer than
    ``k`` others, all are returned. ``ef`` is the number of nodes kept during a search: more find more.
    """
    index = build_index(vectors.filter("vec_id IS NOT NULL"), k, shard_size)
    asked = stage(queries.filter("vec_id IS NOT NULL").select(F.col("vec_id").alias("query_id"), "v").distinct(), "queries")
    shards, blocks = index.count(), max(1, -(-asked.count() // QUERY_BLOCK))
    in_blocks = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("shard", "block")
    right = in_blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(shards, 1) - 1)))).groupBy("shard", "block")
    found = left.cogroup(right).applyInArrow(_search(k, ef), FOUND_SCHEMA).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
