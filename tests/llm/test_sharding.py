"""Best-fit-decreasing packing and the shards made from it."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict

from tintlab.llm.sharding import assign_shards, best_fit_decreasing, tightest_packing, write_shards


def plain_packing(sizes, capacity):
    """Best-fit decreasing by a search through all open shards."""
    rooms, out = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fitting = [(r, s) for s, r in enumerate(rooms) if r >= sizes[i]]
        if not fitting:
            rooms.append(capacity)
            fitting = [(capacity, len(rooms) - 1)]
        shard = min(fitting)[1]
        rooms[shard] = max(0, rooms[shard] - sizes[i])
        out[i] = shard
    return [out[i] for i in range(len(sizes))]


def test_same_packing_as_plain_search():
    rng = random.Random(8)
    for _ in range(60):
        sizes = [rng.randint(1, 50) for _ in range(rng.randint(0, 80))]
        assert best_fit_decreasing(sizes, 60) == plain_packing(sizes, 60)
    packed = tightest_packing([1000] + [7] * 300, 4)
    loads = defaultdict(int)
    for size, shard in zip([1000] + [7] * 300, packed, strict=True):
        loads[shard] += size
    assert sorted(loads.values()) == [700, 700, 700, 1000]


def test_shards_are_even_gapless_and_keep_copies_together(spark, docs_of):
    rng = random.Random(9)
    texts = ["é" * rng.randint(0, 300) + str(i) for i in range(600)] + ["copy " * 40] * 60 + [None, "", "", None]
    out = assign_shards(docs_of(texts), shards=7).collect()
    assert len(out) == len(texts)
    loads, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in out:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 16
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id] or ""].add(r.shard)
    assert set(loads) == set(range(7))
    assert max(loads.values()) - min(loads.values()) < 0.02 * max(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shards"
    docs = docs_of(texts)
    write_shards(docs, assign_shards(docs, shards=7), path)
    assert spark.read.parquet(path).count() == len(texts)


def test_empty_table(docs_of):
    assert assign_shards(docs_of(["a"]).filter("false")).count() == 0
