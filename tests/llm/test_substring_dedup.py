"""Repeated-passage removal against a plain search over all windows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tintlab.llm.substring_dedup import id_blocks, remove_repeated_passages


def plain(rows, window):
    """(doc_id, kept words) by a dictionary of every window seen so far."""
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        words = (text or "").encode().split()
        cut = set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            if key in seen:
                cut.update(range(at, at + window))
            seen.add(key)
        out.append((i, len(words), len(cut), b" ".join(w for k, w in enumerate(words) if k not in cut).decode()))
    return sorted(out)


def rows_of(df):
    return sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in df.collect())


def test_same_as_plain_search(docs_of):
    rng = random.Random(3)
    passages = [" ".join(rng.choice("abcdé") for _ in range(rng.randint(3, 30))) for _ in range(12)]
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(rng.choice(passages) for _ in range(rng.randint(0, 6)))) for i in range(150)]
    rows += [(3, None), (7, ""), (9, "  \n"), (11, rows[11][1]), (200, "a " * 3000), (201, "x" * 5000)]
    for window, block in ((5, 700), (5, 1 << 20), (20, 2000), (1, 500)):
        assert rows_of(remove_repeated_passages(docs_of(rows), window, block)) == plain(rows, window)


def test_empty_table(docs_of):
    assert remove_repeated_passages(docs_of([("x", "y")][:0] or [(0, "a")]).filter("false")).count() == 0


def test_factors_name_the_removed_words(docs_of):
    a, b = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    out = {r.doc_id: r for r in remove_repeated_passages(docs_of([a, b, f"new {a} {b} end"])).collect()}
    assert out[2].kept_text == "new end"
    assert sum(f.length for f in out[2].factors) == 60


def test_factors_stand_whole_in_their_reference_block(docs_of):
    rng = random.Random(5)
    passages = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(5, 40))) for _ in range(15)]
    docs = docs_of([(i, " ".join(rng.choice(passages) for _ in range(rng.randint(0, 5)))) for i in range(120)])
    block, n = id_blocks(docs, 1500)
    assert n > 3
    texts = {r.doc_id: (r.block, f" {r.text} ") for r in docs.withColumn("block", block).collect()}
    factors = 0
    for row in remove_repeated_passages(docs, 5, 1500).collect():
        own, text = texts[row.doc_id]
        for f in row.factors:
            factors += 1
            words = f" {' '.join(text.split()[f.start : f.start + f.length])} "
            assert f.length >= 5 and f.reference_block <= own
            assert any(words in t for b, t in texts.values() if b == f.reference_block)
    assert factors > 100


def test_blocks_are_even_in_bytes(docs_of):
    docs = docs_of([(i, "a" * (40 if i < 3000 else 4000)) for i in range(3300)])
    block, n = id_blocks(docs, 100_000)
    sizes = [r.b for r in docs.groupBy(block.alias("k")).agg(F.sum(F.octet_length("text")).alias("b")).collect()]
    assert len(sizes) == n == 14
    assert max(sizes) < 200_000


def test_other_columns_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(1, text, "x", 3), (1, text, "y", None), (None, text, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, seeds int")
    out = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert out == [(0, 0), (1, 25), (1, 25)]
