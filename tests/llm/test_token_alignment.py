"""Token alignment against a plain version that goes token by token."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import pytest

from tintlab.llm.token_alignment import TokenAlignment
from tintlab.session import stage

tokenizers = pytest.importorskip("tokenizers")
sentencepiece = pytest.importorskip("sentencepiece")

TEXTS = [
    "It's a plain sentence, with two  spaces and CAPITALS.",
    "It's a plain sentence again.\n\n  Indented line\t tabbed ",
    "déjà vu, señor; größer 漢字かな ก็ดี 😀😃👩‍👧",
    "a ",
    " ",
    "\n",
    "",
    None,
    "the piece marker ▁ comes back as a space",
    "x <s> y </s> <|endoftext|> z",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 200,
    "ñ漢😀" * 700,
    "word " * 5000,
    "It's a plain sentence again.\n\n  Indented line\t tabbed ",
]


@pytest.fixture(scope="module")
def files():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(texts, files):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text."""
    from tokenizers import pre_tokenizers

    a = tokenizers.Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    keep = [*range(33, 127), *range(161, 173), *range(174, 256)]
    assert {chr(i) for i in keep} <= set(pre_tokenizers.ByteLevel.alphabet())
    byte = {chr(i): i for i in keep} | {chr(256 + k): i for k, i in enumerate(i for i in range(256) if i not in keep)}
    docs = []
    for text in texts:
        groups, whole = [], (" " + (text or "")).encode()
        enc, ids = a.encode(" " + (text or ""), add_special_tokens=False), b.encode(text or "")
        left = [(i, bytes(byte[c] for c in t)) for i, t in zip(enc.ids, enc.tokens, strict=True)]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in ids]
        if text and b"".join(t for _, t in left) == whole == b"".join(t for _, t in right):
            ends = [set(accumulate(len(t) for _, t in side)) for side in (left, right)]
            both = sorted(ends[0] & ends[1])
            at, where = [0, 0], [0, 0]
            for end in both:
                group = ([], [])
                for s, side in enumerate((left, right)):
                    while at[s] < end:
                        group[s].append(side[where[s]][0])
                        at[s] += len(side[where[s]][1])
                        where[s] += 1
                groups.append(group)
        docs.append(groups)
    links = [Counter((x, y) for g in groups for x in g[0] for y in g[1]) for groups in docs]
    held = Counter(pair for link in links for pair in link)
    best: dict[int, int] = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    return [
        (
            sum(len(g[0]) for g in groups),
            sum(len(g[1]) for g in groups),
            len(groups),
            link.total(),
            sum(n for p, n in link.items() if held[p] == best[p[0]]),
            sum(n * held[p] for p, n in link.items()),
            ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups),
        )
        for groups, link in zip(docs, links, strict=True)
    ]


@pytest.mark.parametrize("most", [200_000, 5])
def test_equals_the_plain_version(docs_of, files, most):
    alignment = TokenAlignment(docs_of(TEXTS), *files)
    counted = alignment.with_counts(stage(alignment.aligned()), most=most)
    got = [tuple(r)[1:] for r in counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").orderBy("doc_id").collect()]
    assert got == _plain(TEXTS, files)


def test_empty_table_and_extra_columns(docs_of, files):
    docs = docs_of(["one two", "one two"]).withColumnRenamed("source", "same").withColumnRenamed("lang", "n_a")
    alignment = TokenAlignment(docs, *files)
    both = alignment.with_counts(stage(alignment.aligned())).collect()
    assert both[0][1:] == both[1][1:]
    none = TokenAlignment(docs.limit(0), *files)
    assert none.with_counts(stage(none.aligned())).count() == 0
