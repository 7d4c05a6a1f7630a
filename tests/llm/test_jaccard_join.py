"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tintlab.llm.jaccard_join import SHORT_LIST, near_duplicate_classes, prefix_rows
from tintlab.llm.words import text_slices


def shingles(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain(rows, size, percent):
    sets, best = [shingles(t, size) for _, t in rows], {i: i for i, _ in rows}
    links = [
        (rows[a][0], rows[b][0])
        for a in range(len(rows))
        for b in range(a)
        if sets[a] and sets[b] and (rows[a][0] == rows[b][0] or 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    ]
    moved = True
    while moved:
        moved = False
        for a, b in links:
            if best[a] != best[b]:
                best[a] = best[b] = min(best[a], best[b])
                moved = True
    return sorted((i, len(s), best[i]) for (i, _), s in zip(rows, sets, strict=True))


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 50)])
def test_same_as_all_pairs(docs_of, size, percent):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(60)]
    rows, base = [], []
    for i in range(220):
        if base and rng.random() < 0.7:
            words = list(rng.choice(base[-12:]))
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = rng.choices(vocabulary, k=rng.randint(1, 90))
        base.append(words)
        rows.append((i, " ".join(words).upper() if i % 7 == 0 else "\n".join(words)))
    rows += [(400, None), (401, ""), (402, " \n"), (403, "a b"), (404, "A b"), (405, "a"), (3, rows[3][1]), (4, rows[90][1]), (500, "x y z " * 4000)]
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_classes(docs_of(rows), size, percent).collect())
    assert got == plain(rows, size, percent)


def test_large_family_and_empty_table(docs_of):
    words = [f"w{i}" for i in range(100)]
    family = [" ".join(words[:k] + [f"new{k}"] + words[k + 1 :]) for k in range(90)]
    out = near_duplicate_classes(docs_of(family)).collect()
    assert {r.component_id for r in out} == {0}
    assert near_duplicate_classes(docs_of(["a"]).filter("false")).count() == 0


def test_family_of_mostly_unlinked_copies(docs_of):
    """Many copies of one text that differ a little too much, cut into several blocks; only few of them link."""
    rng = random.Random(9)
    base, rows = [f"w{i}" for i in range(120)], []
    for i in range(260):
        words = list(rows[rng.randrange(len(rows))][1].split() if i % 5 == 4 else base)
        for k in rng.sample(range(120), 2 if i % 5 == 4 else 6):
            words[k] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    expected = plain(rows, 4, 85)
    assert 100 < len({c for *_, c in expected}) < 255
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_classes(docs_of(rows), 4, 85).collect())
    assert got == expected


def test_phrases_that_many_runs_of_rows_hold_once_stay_out_of_the_prefixes(docs_of):
    shared = " ".join(f"common{i}" for i in range(34))
    texts = [f"{shared} " + " ".join(f"own{d}x{i}" for i in range(75)) for d in range(40)]
    lists = prefix_rows(docs_of(texts).repartition(40, "doc_id"), 5, 80).select(F.explode("prefix").alias("shingle")).groupBy("shingle").count()
    assert lists.agg(F.max("count")).first()[0] <= SHORT_LIST


def test_texts_are_worked_through_in_slices_of_a_megabyte():
    slices = list(text_slices(pa.array(["x" * 1000] * 5000)))
    assert [lo for lo, *_ in slices[1:]] == [hi for _, hi, *_ in slices[:-1]] and slices[-1][1] == 5000
    assert max(offsets[-1] - offsets[0] for *_, offsets in slices) <= 1 << 20


def test_slices_are_small_beside_a_worker():
    slices = list(text_slices(pa.array(["x" * 1000] * 5000)))
    assert max(offsets[-1] - offsets[0] for *_, offsets in slices) <= 1 << 18
