"""Packing documents into shards of one fixed capacity by best-fit decreasing.

Documents with equal texts form a group that is never divided. Groups are sorted
by size, and each goes to the open shard with the least room that still holds it,
found in a balanced search tree of the shards' remaining capacities.

Single groups are packed one by one down to a small share of a shard. The many
groups below that share are first bundled by a hash of their text into parcels of
about that share, so the packing itself handles a bounded number of items
(``parcels_per_shard`` times the shards, twice at most) whatever the corpus size.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from tintlab.session import stage


class CapacityTree:
    """Balanced search tree (a treap) of (remaining capacity, shard) pairs."""

    def __init__(self, seed: int = 1):
        self.root, self._random = None, random.Random(seed)

    def _split(self, node, key):
        """The pairs below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[2], rest = self._split(node[2], key)
            return node, rest
        low, node[1] = self._split(node[1], key)
        return low, node

    def _join(self, a, b):
        if a is None or b is None:
            return a or b
        if a[3] > b[3]:
            a[2] = self._join(a[2], b)
            return a
        b[1] = self._join(a, b[1])
        return b

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        self.root = self._join(self._join(low, [(room, shard), None, None, self._random.random()]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the pair with the least room of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        node = high
        while node[1] is not None:
            node = node[1]
        first, rest = self._split(high, (node[0][0], node[0][1] + 1))
        self.root = self._join(low, rest)
        return first[0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each item, opening a new shard of ``capacity`` when none has room."""
    tree, shards, out = CapacityTree(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, shard = tree.take_tightest(sizes[i]) or (capacity, shards)
        shards = max(shards, shard + 1)
        out[i] = shard
        tree.add(max(0, room - sizes[i]), shard)
    return out


def tightest_packing(sizes: list[int], shards: int, tries: int = 12) -> list[int]:
    """Best-fit decreasing with the smallest capacity found that needs no more than ``shards`` shards.

    An item larger than an even share sets the capacity and has its shard to itself as far as others fit elsewhere.
    """
    if not sizes:
        return []
    alone = sorted(sizes, reverse=True)
    total, fixed = sum(sizes), 0
    while fixed < min(shards - 1, len(alone)) and alone[fixed] * (shards - fixed) > total:
        total -= alone[fixed]  # larger than an even share of what is left: it takes a shard of its own
        fixed += 1
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    rest = [sizes[i] for i in order[fixed:]]
    low = -(-total // (shards - fixed))
    high, best = low, None
    while best is None:
        packed = best_fit_decreasing(rest, high)
        if not rest or max(packed) < shards - fixed:
            best = packed
        else:
            low, high = high, high + max(1, high // 256)
    for _ in range(tries):
        if high - low <= max(1, high // 20_000):
            break
        middle = (low + high) // 2
        packed = best_fit_decreasing(rest, middle)
        if max(packed) < shards - fixed:
            best, high = packed, middle
        else:
            low = middle
    out = [0] * len(sizes)
    for k, i in enumerate(order):
        out[i] = k if k < fixed else best[k - fixed] + fixed
    return out


def assign_shards(docs: DataFrame, shards: int = 40, overhead: int = 16, parcels_per_shard: int = 128) -> DataFrame:
    """Give every document a shard so that the shards hold nearly equal bytes and equal texts stay together.

    A document counts with the UTF-8 bytes of its text plus ``overhead``; a null
    text has none and goes with the empty ones. A group larger than an even share
    still goes to one shard, and the others share the rest evenly.

    Returns one row per input row: doc_id, size, text_crc32, shard (from 0) and
    slot (0, 1, 2, ... within the shard). Repeated ids are further documents.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stage(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        "shards",
    )
    spark = docs.sparkSession
    n_rows, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    parcels = shards * parcels_per_shard
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    # At most ``parcels`` groups can hold that share of all bytes or more.
    single = [(r["group"], r["bytes"]) for r in groups.filter(F.col("bytes") * parcels >= total).collect()] if total else []
    small = groups.filter(F.col("bytes") * parcels < total).groupBy(F.pmod("group", F.lit(parcels)).alias("parcel")).agg(F.sum("bytes").alias("bytes"))
    bundles = [(r["parcel"], r["bytes"]) for r in small.collect()]
    single.sort()
    bundles.sort()
    packed = tightest_packing([b for _, b in single + bundles], shards)
    single_shards = spark.createDataFrame([(g, s) for (g, _), s in zip(single, packed, strict=False)], "group long, _single int")
    parcel_shards = spark.createDataFrame([(p, s) for (p, _), s in zip(bundles, packed[len(single) :], strict=True)], "parcel long, _bundled int")
    placed = (
        rows.join(F.broadcast(single_shards), "group", "left")
        .withColumn("parcel", F.pmod("group", F.lit(parcels)))
        .join(F.broadcast(parcel_shards), "parcel", "left")
        .withColumn("shard", F.coalesce("_single", "_bundled"))
    )
    return _numbered(placed, max(8, n_rows // (shards * 250_000)))


def _numbered(placed: DataFrame, parts: int) -> DataFrame:
    """Add gapless slots: each shard is numbered in ``parts`` parts side by side, then each part is moved behind those before it."""
    placed = placed.select("doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).alias("part"))
    sizes = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = W.Window.partitionBy("shard").orderBy("part").rowsBetween(W.Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = W.Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("slot", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["shard", "part"])  # shards times parts rows
        .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("start")).alias("slot"))
    )


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``docs`` as Parquet under ``path``, one ``_shard=N`` folder per shard, in files of neighbouring slots."""
    text = F.coalesce("text", F.lit(""))
    keys = assigned.select(
        F.col("doc_id").alias("_id"), F.col("text_crc32").alias("_crc"), F.col("size").alias("_size"), F.col("shard").alias("_shard"), F.col("slot").alias("_slot")
    ).dropDuplicates(["_id", "_crc", "_size"])
    overhead = F.col("_size") - F.octet_length(text)
    joined = docs.join(keys, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.crc32(text) == F.col("_crc")) & (overhead >= 0))
    (
        joined.repartition("_shard", F.floor(F.col("_slot") / rows_per_file))
        .sortWithinPartitions("_shard", "_slot")
        .drop("_id", "_crc", "_size", "_slot")
        .write.partitionBy("_shard").parquet(path)
    )
