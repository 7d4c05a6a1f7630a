"""Shared-line removal against a plain dictionary of lines."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tintlab.llm.line_dedup import remove_repeated_lines


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def plain(rows, min_chars, min_docs):
    held = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            held[key(line)].add(i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(held[key(x)]) < min_docs or max(held[key(x)]) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("batches", [1, 6])
def test_same_as_plain_search(docs_of, batches):
    rng = random.Random(2)
    pool = ["".join(rng.choice("abÉé XY") for _ in range(rng.randint(2, 9))) for _ in range(60)]
    rows = [(i, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice(pool) + rng.choice(["", " ", "\r"]) for _ in range(rng.randint(0, 12)))) for i in range(200)]
    rows += [(5, rows[5][1]), (300, None), (301, ""), (302, "\n\n"), (303, "aaaaaaaa\n" * 500)]
    out = remove_repeated_lines(docs_of(rows), 5, 3, batches).collect()
    assert sorted((r.row.doc_id, r.text, r.n_lines, r.n_dropped) for r in out) == plain(rows, 5, 3)


def test_empty_table_and_clashing_columns(docs_of):
    assert remove_repeated_lines(docs_of(["a"]).filter("false")).count() == 0
    odd = docs_of(["one line that is long enough"] * 3).selectExpr("*", "1 AS id", "2 AS lines", "3 AS dropped", "4 AS n_lines")
    assert sorted(r.n_dropped for r in remove_repeated_lines(odd).collect()) == [0, 1, 1]
