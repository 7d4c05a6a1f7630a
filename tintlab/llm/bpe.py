"""Subword encoding and decoding that encodes every distinct chunk of text once.

Texts are cut into content-defined chunks: a cut lies before the white space that
follows a word whose rolling hash ends in ``cut_bits`` zero bits, so equal
passages are cut alike wherever they stand. Chunks are told apart by the hash of
their bytes; one that was met before, in this or another document, takes its ids
from a table that lives as long as the Python worker.

Chunks encoded alone can differ from the text encoded as a whole only where they
join. Each kind of join (white space and the characters on both sides) is tested
once by encoding real words on both sides together and apart. Where the two
disagree the cut is given up, and the longer chunk is encoded instead, so the ids
are those of the tokenizer on the whole text.

The tokenizers spend 5 to 15 microseconds on a word. Natural vocabulary repeats
most at single words, so ``cut_bits`` is 0 by default: a cut at every word.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tintlab.llm.words import hash_words, mix, text_slices

ENCODED_SCHEMA = "doc_id long, n_tokens long, token_ids binary, decoded string"
_LONGEST_GAP = 7
_TEXTS_AT_ONCE = 1024
_encoders: dict[tuple[int, int], ChunkEncoder] = {}


class ChunkEncoder:
    """A tokenizer with the ids of the chunks it has met, at most ``most`` of them."""

    def __init__(self, definition: str, cut_bits: int, most: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut_bits, self.most, self.joins = cut_bits, most, {}
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        # The tokenizer's own result for a text takes far more room than its ids.
        parts = (texts[i : i + _TEXTS_AT_ONCE] for i in range(0, len(texts), _TEXTS_AT_ONCE))
        return [e.ids for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def _separable(self, data: np.ndarray, left: tuple[int, int], right: tuple[int, int]) -> bool:
        a, b = data[left[0] : left[1]].tobytes().decode(), data[left[1] : right[1]].tobytes().decode()
        whole, one, two = self._ids([a + b, a, b])
        return whole == one + two

    def _cuts(self, data: np.ndarray, words, gaps: np.ndarray) -> np.ndarray:
        """Whether a chunk may begin at each word (given that a document may)."""
        n = len(words.hashes)
        cut = np.ones(n, bool)
        cut[1:] = (words.hashes[:-1] & np.uint64((1 << self.cut_bits) - 1)) == 0
        inner = np.ones(n, bool)
        inner[words.first[:-1][words.first[:-1] < n]] = False
        at = np.flatnonzero(cut & inner)
        before, after = data[words.ends[at - 1] - 1].astype(np.int64), data[words.starts[at]].astype(np.int64)
        # Characters of several bytes count with a second byte.
        before += np.where(before < 128, 0, data[np.maximum(words.ends[at - 1] - 2, 0)].astype(np.int64) << 8)
        after += np.where(after < 128, 0, data[np.minimum(words.starts[at] + 1, len(data) - 1)].astype(np.int64) << 8)
        gap = (data[words.ends[at - 1]].astype(np.int64) << 1) + (gaps[at] > 1)
        kinds, example, which = np.unique((before << 32) + (after << 16) + gap, return_index=True, return_inverse=True)
        for kind, i in zip(kinds.tolist(), at[example], strict=True):
            if kind not in self.joins:
                self.joins[kind] = self._separable(data, (words.starts[i - 1], words.ends[i - 1]), (words.starts[i], words.ends[i]))
        cut[at] = np.array([self.joins[k] for k in kinds.tolist()], bool)[which] if len(at) else True
        return (cut & (gaps <= _LONGEST_GAP)) | ~inner

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in a row, and where each document's ids begin."""
        words = hash_words(data, offsets)
        n = len(words.hashes)
        if not n:
            # Without a word there is nothing to cut; a tokenizer may still give ids to white space.
            ids = self._ids([data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            return np.array([i for x in ids for i in x], np.uint32), np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
        full = np.diff(words.first) > 0
        begin = np.concatenate([words.starts[:1], words.ends[:-1]])
        begin[words.first[:-1][full]] = offsets[:-1][full]
        gaps = words.starts - begin
        first = np.flatnonzero(self._cuts(data, words, gaps))
        lo, hi = begin[first], np.append(begin[first[1:]], 0)
        chunk_of = np.searchsorted(first, words.first)  # first chunk of each document
        hi[chunk_of[1:][full] - 1] = offsets[1:][full]  # a document's last chunk keeps the white space at its end
        keys = self._keys(data, words, first, lo, hi)
        ids, sizes = self._known(data, keys, lo, hi)
        ends = np.concatenate([[0], np.cumsum(sizes)])[chunk_of]
        for i in np.flatnonzero(~full & (np.diff(offsets) > 0)):  # only white space
            if extra := self._ids([data[offsets[i] : offsets[i + 1]].tobytes().decode()])[0]:
                ids = np.insert(ids, ends[i], np.array(extra, np.uint32))
                ends[i + 1 :] += len(extra)
        return ids, ends

    def _keys(self, data: np.ndarray, words, first: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Hash of each chunk's words and of all white space in it."""
        n = len(words.hashes)
        begin = np.concatenate([lo[:1], words.ends[:-1]])
        begin[first] = lo
        packed = np.zeros(n, np.uint64)
        gaps = words.starts - begin
        for k in range(min(_LONGEST_GAP, int(gaps.max()))):
            packed = np.where(gaps > k, packed * np.uint64(256) + data[np.minimum(begin + k, len(data) - 1)], packed)
        for i in np.flatnonzero(gaps > _LONGEST_GAP):
            packed[i] = np.uint64(hash(data[begin[i] : words.starts[i]].tobytes()) % 2**64)
        parts = mix(words.hashes + mix(packed))
        place = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
        keys = np.add.reduceat(mix(parts + place.astype(np.uint64)), first)
        tail = hi - words.ends[np.append(first[1:], n) - 1]
        for i in np.flatnonzero(tail > 0):
            keys[i] += np.uint64(hash(data[hi[i] - tail[i] : hi[i]].tobytes()) % 2**64)
        return keys

    def _known(self, data: np.ndarray, keys: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks in order, encoding those not met before, and how many each has."""
        distinct, example, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > self.most:
            self._forget()
        place = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != distinct[inside]
        if new.any():
            ids = self._ids([data[lo[i] : hi[i]].tobytes().decode() for i in example[new]])
            sizes = np.array([len(x) for x in ids], np.int64)
            at = len(self.pool) + np.cumsum(sizes) - sizes
            self.pool = np.concatenate([self.pool, np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))])
            self.keys, self.at, self.size = (np.insert(old, place[new], more) for old, more in ((self.keys, distinct[new]), (self.at, at), (self.size, sizes)))
        place = np.searchsorted(self.keys, distinct)[which]
        at, sizes = self.at[place], self.size[place]
        ends = np.cumsum(sizes)
        return self.pool[np.arange(ends[-1]) + np.repeat(at - ends + sizes, sizes)], sizes


def _encode_batches(definition, cut_bits: int):
    def encode(batches):
        key = (hash(definition.value), cut_bits)
        if key not in _encoders:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
            _encoders[key] = ChunkEncoder(definition.value, cut_bits)
        coder = _encoders[key]
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch["text"]):
                ids, ends = coder.encode(data, offsets)
                per_doc = np.split(ids, ends[1:-1])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(lo, hi - lo),
                        "n_tokens": pa.array(np.diff(ends)),
                        "token_ids": pa.array([x.astype("<u4").tobytes() for x in per_doc], pa.binary()),
                        "decoded": pa.array(coder.tokenizer.decode_batch([x.tolist() for x in per_doc], skip_special_tokens=False), pa.string()),
                    }
                )

    return encode


def encode_documents(docs: DataFrame, tokenizer_file: str, cut_bits: int = 0) -> DataFrame:
    """Encode every whole text and decode it again.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the calling program can
    read; its content is sent to the tasks. No special tokens are added, and
    texts are neither cut off nor padded.

    Returns one row per input row: doc_id, n_tokens, token_ids (unsigned 32-bit
    little-endian integers, packed) and decoded (special tokens kept). A null text
    counts as empty and has no ids. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_encode_batches(definition, cut_bits), ENCODED_SCHEMA)
