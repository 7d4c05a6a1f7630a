"""How two tokenizers cut the same documents, and how often their tokens stand for one another.

Tokens of both kinds are grouped between the byte offsets at which both end, and all A
and B tokens of a group are linked (:mod:`tintlab.llm.aligner`). The count of a link, a
pair of an A and a B id, is the number of documents that hold it.

Most links join an A id with the B id of the same bytes. That B id is known beforehand,
so these links are counted in one vector as long as the vocabulary and never take part in
a shuffle of pairs; only the other links do.

Documents then look their links' counts up. The vectors and the most frequent other
links, a fixed number, are broadcast. Links rarer than those are joined with their
documents, so no link that many documents hold ever decides the size of a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tintlab.llm.aligner import Aligner
from tintlab.llm.words import text_slices
from tintlab.session import stage

ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "same array<int>, same_links array<long>, other array<long>, other_links array<long>"
)
_aligners: dict[int, Aligner] = {}


def _aligner(vocabularies: Broadcast) -> Aligner:
    """The worker's aligner, kept from task to task."""
    key = hash(vocabularies.value)
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*vocabularies.value)
    return _aligners[key]


def _lists(values: np.ndarray, owner: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def _align_batches(vocabularies: Broadcast):
    def align(batches):
        aligner = _aligner(vocabularies)
        for batch in batches:
            for lo, hi, _, _ in text_slices(batch["text"], 1 << 20):
                found, n = aligner.align(batch["text"].slice(lo, hi - lo).to_pylist()), hi - lo
                a = found.key // aligner.n_b
                same = found.key % aligner.n_b == aligner.same[a]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(lo, n),
                        "n_a": found.n_a,
                        "n_b": found.n_b,
                        "n_groups": found.n_groups,
                        "n_links": found.n_links,
                        "groups": pa.array(found.groups, pa.string()),
                        "same": _lists(a[same], found.doc[same], n, pa.int32()),
                        "same_links": _lists(found.links[same], found.doc[same], n, pa.int64()),
                        "other": _lists(found.key[~same], found.doc[~same], n, pa.int64()),
                        "other_links": _lists(found.links[~same], found.doc[~same], n, pa.int64()),
                    }
                )

    return align


class TokenAlignment:
    """Aligns documents between a byte-level BPE in JSON form (A) and a piece model (B).

    Both files are read where the program runs and sent to the tasks.
    """

    def __init__(self, docs: DataFrame, tokenizer_file: str, piece_file: str):
        with open(tokenizer_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
            files = a.read(), b.read()
        here = Aligner(*files)
        self.n_a, self.n_b, self.docs = here.n_a, here.n_b, docs
        self._files = docs.sparkSession.sparkContext.broadcast(files)

    def aligned(self) -> DataFrame:
        """One row per document: doc_id, numbers of tokens, groups and links, the groups and its distinct links.

        ``groups`` reads ``a1,a2|b1;a3|b2,b3`` with decimal ids. ``same`` holds the A ids linked with the B id
        of the same bytes, ``other`` all other links as ``a * n_b + b``; the lists beside them say how often each
        occurs. Null and empty texts, and texts that B doesn't give back byte by byte, have no tokens. Rows that
        repeat an id count as documents of their own. Other columns are ignored.
        """
        rows = self.docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        return rows.mapInArrow(_align_batches(self._files), ALIGNED_SCHEMA)

    def with_counts(self, aligned: DataFrame, most: int = 200_000) -> DataFrame:
        """Adds n_best (links whose count is the highest of their A id, ties included) and count_sum (over links).

        ``aligned`` holds rows of :meth:`aligned`, written to files before; it is read several times.
        ``most`` bounds the links that are broadcast; it doesn't change the result.
        """
        spark = aligned.sparkSession
        same = _vector(aligned.select("same").mapInArrow(_count_same(self.n_a), "a int, n long").groupBy("a").agg(F.sum("n").alias("n")), self.n_a)
        others = stage(aligned.select(F.explode("other").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n")), "links")
        a = (F.col("link") / self.n_b).cast("int").alias("a")
        best = np.maximum(same, _vector(others.groupBy(a).agg(F.max("n").alias("n")), self.n_a))
        frequent = others.orderBy(F.desc("n"), "link").limit(most).toArrow().sort_by("link")
        table = spark.sparkContext.broadcast((same, best, frequent["link"].to_numpy(), frequent["n"].to_numpy()))
        kept = [c for c in aligned.columns if c not in ("same", "same_links", "other", "other_links")]
        schema = aligned.select(*kept).withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long"), "rare": F.lit(None).cast("array<struct<link:long,links:long>>")}).schema
        scored = aligned.mapInArrow(_look_up(table, self.n_b, kept), schema)
        if frequent.num_rows < most:
            return scored.drop("rare")
        scored = stage(scored.withColumn("_row", F.monotonically_increasing_id()), "counted")
        top = spark.createDataFrame(pa.table({"a": np.arange(self.n_a, dtype=np.int32), "best": best}))
        counts = others.withColumn("a", a).join(F.broadcast(top), "a").select("link", "n", (F.col("n") == F.col("best")).alias("is_best"))
        rare = (
            scored.select("_row", F.inline("rare")).join(counts, "link").groupBy("_row")
            .agg(F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_sum"))
        )
        more = {c: F.col(c) + F.coalesce(m, F.lit(0)) for c, m in (("n_best", "more_best"), ("count_sum", "more_sum"))}
        return scored.join(rare, "_row", "left").select(*kept, *(x.alias(c) for c, x in more.items()))


def _vector(counts: DataFrame, size: int) -> np.ndarray:
    """Counts by A id, at most one row for each, as a vector."""
    rows = counts.toArrow()
    out = np.zeros(size, np.int64)
    out[rows["a"].to_numpy()] = rows["n"].to_numpy()
    return out


def _count_same(n_a: int):
    def count(batches):
        total = np.zeros(n_a, np.int64)
        for batch in batches:
            total += np.bincount(batch["same"].flatten(), minlength=n_a)
        used = np.flatnonzero(total)
        yield pa.record_batch({"a": pa.array(used, pa.int32()), "n": total[used]})

    return count


def _sums(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Sum of the values that belong to each list."""
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])


def _look_up(table: Broadcast, n_b: int, kept: list[str]):
    def look_up(batches):
        same_n, best, link, link_n = table.value
        for batch in batches:
            same, other = (batch[c].flatten().to_numpy() for c in ("same", "other"))
            same_links, other_links = (batch[c].flatten().to_numpy() for c in ("same_links", "other_links"))
            at = np.minimum(np.searchsorted(link, other), max(len(link) - 1, 0))
            known = link[at] == other if len(link) else np.zeros(len(other), bool)
            n = np.where(known, link_n[at], 0) if len(link) else np.zeros(len(other), np.int64)
            is_best = known & (n == best[other // n_b])
            rare = np.concatenate([[0], np.cumsum(~known)])[np.concatenate([[0], np.cumsum(batch["other"].value_lengths().to_numpy())])]
            rows = pa.StructArray.from_arrays([pa.array(other[~known]), pa.array(other_links[~known])], ["link", "links"])
            yield pa.record_batch(
                {
                    **{c: batch[c] for c in kept},
                    "n_best": _sums(same_links * (same_n[same] == best[same]), batch["same"]) + _sums(other_links * is_best, batch["other"]),
                    "count_sum": _sums(same_links * same_n[same], batch["same"]) + _sums(other_links * n, batch["other"]),
                    "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), rows),
                }
            )

    return look_up
