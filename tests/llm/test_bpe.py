"""Chunked encoding gives the ids of the tokenizer on the whole text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tintlab.llm.bpe import ChunkEncoder, encode_documents

ODD = ["", None, " ", "\n\n \t", " a", "a ", "  The   cat's\n\nhat \x0b\x0c x ", "x" * 3000, "é É é ́ á", "I'll don 't '", "1 23 4,5 !! ?? a!", "ΟΔΟΣ Σ ΑΣ",
       "a<|endoftext|>b <|endoftext|> <|startoftext|>", "a b　c   d", "emoji 😀😀 👩‍👩‍👧 ok", "日本語 の テキスト", "a" + " " * 40 + "b" + "\n" * 9 + "c", "\r\n a\r\nb"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cut_bits", [0, 2])
def test_same_ids_as_whole_texts(docs_of, name, cut_bits):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice(["the ", "The\n", "cat", "'s ", " 12", "é", "!", "  ", "\t", "Zebra ", "<|endoftext|>"]) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    t = Tokenizer.from_file(path)
    for r in encode_documents(docs_of(texts), path, cut_bits).collect():
        ids = t.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids, repr(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.decoded == t.decode(ids, skip_special_tokens=False)


def test_empty_table(docs_of):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert encode_documents(docs_of(["a"]).filter("false"), path).count() == 0


def test_few_texts_at_once_go_to_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        coder = ChunkEncoder(f.read(), 0, most=6000)
    tokenizer, sizes = coder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    coder.tokenizer = Watched()
    for start in (0, 2500, 5000, 0):  # known chunks, new ones, and again after all were forgotten
        text = " ".join(f"word{i}" for i in range(start, start + 5000))
        ids, _ = coder.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(coder.keys) <= 6000
    assert max(sizes) <= 1024
