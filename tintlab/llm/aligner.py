"""Aligning the tokens of a byte-level BPE (A) and a byte-fallback piece model (B) on the same text.

Every text is read with one space before it. Neither vocabulary has a token with a
space after another character, so a text can be cut before each space that follows
one: the pieces, about a word each, get the same tokens alone as within the text.
A worker therefore tokenizes and aligns each distinct piece once and keeps the result.

Byte offsets at which tokens of both kinds end cut the tokens into groups. All A and B
tokens of a group are linked. A link's key is ``a * n_b + b``, with n_b the size of B's vocabulary.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np

_CUT = re.compile(r"(?<=\S)(?= )")
# How the byte-level vocabulary splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = "▁"


def _byte_tokens(definition: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level vocabulary in JSON form, special tokens left out.

    Its tokens are written with one printable character for each byte: Latin-1 characters
    stand for themselves where printable, the other bytes for the characters from U+0100 on.
    """
    spec = json.loads(definition)
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}


def _piece_bytes(pieces) -> list[bytes]:
    """The bytes each piece stands for; control pieces stand for none."""
    return [
        bytes([int(pieces.id_to_piece(i)[3:5], 16)])
        if pieces.is_byte(i)
        else b"" if pieces.is_control(i) or pieces.is_unknown(i) else pieces.id_to_piece(i).replace(_SPACE, " ").encode()
        for i in range(pieces.get_piece_size())
    ]


@dataclass
class Alignment:
    """Aligned tokens of several texts. Per text: token, group and link counts and the groups
    as text. Links are distinct within a text: ``doc``, ``key`` and how often they occur."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    doc: np.ndarray
    key: np.ndarray
    links: np.ndarray


class Aligner:
    """Both tokenizers with the aligned pieces met so far, at most ``most`` of them."""

    def __init__(self, definition: str, piece_model: bytes, most: int = 400_000):
        import sentencepiece
        import tiktoken

        tokens = _byte_tokens(definition)
        self._a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=tokens, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._b_bytes = _piece_bytes(self._b)
        self.n_a, self.n_b = max(tokens.values()) + 1, len(self._b_bytes)
        self._size_a = np.zeros(self.n_a, np.int64)
        self._size_a[list(tokens.values())] = [len(t) for t in tokens]
        self._size_b = np.array([len(t) for t in self._b_bytes])
        whole = {t: i for i, t in enumerate(self._b_bytes) if t and not self._b.is_byte(i)}
        #: For each A id the B id of the same bytes, or -1.
        self.same = np.full(self.n_a, -1, np.int64)
        self.same[list(tokens.values())] = [whole.get(t, -1) for t in tokens]
        self._lone_space = [self._b.piece_to_id(_SPACE)]
        # Every id as text after each of the marks that can stand before it.
        self._marked = np.array([f"{mark}{i}" for mark in ";,|" for i in range(max(self.n_a, self.n_b))], object).reshape(3, -1)
        self._most = most
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._groups = np.zeros(0, object)
        # Per piece: A tokens, B tokens, groups, links, distinct links, 1 if its bytes came out wrong.
        self._counts = np.zeros((0, 6), np.int64)
        self._at = np.zeros(0, np.int64)
        self._keys, self._often = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Tokenize and align pieces not met before."""
        # The piece model puts a space before what it gets, except before nothing.
        b = [ids or self._lone_space for ids in self._b.encode([p[1:] for p in pieces], num_threads=1)]
        wrong = [b"".join(map(self._b_bytes.__getitem__, ids)) != p.encode() for ids, p in zip(b, pieces, strict=True)]
        b = [[] if w else ids for ids, w in zip(b, wrong, strict=True)]
        a = [[] if w else self._a.encode_ordinary(p) for p, w in zip(pieces, wrong, strict=True)]
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        flat_a, flat_b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        end_a, end_b = np.cumsum(self._size_a[flat_a]), np.cumsum(self._size_b[flat_b])
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        in_a, in_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        first_a, first_b = (np.searchsorted(x, np.arange(len(common) + 1)) for x in (in_a, in_b))
        size_a, size_b = np.diff(first_a), np.diff(first_b)
        owner = np.repeat(np.arange(len(pieces)), n_a)[first_a[:-1]]

        # Links of ordinary groups, all at once; those of large ones are counted without listing them.
        large = size_a * size_b > 4096
        n = np.where(large, 0, size_a * size_b)
        group = np.repeat(np.arange(len(common)), n)
        place = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
        keys = [flat_a[first_a[group] + place // size_b[group]] * self.n_b + flat_b[first_b[group] + place % size_b[group]]]
        piece, often = [owner[group]], [np.ones(len(group), np.int64)]
        for g in np.flatnonzero(large):
            ids_a, times_a = np.unique(flat_a[first_a[g] : first_a[g + 1]], return_counts=True)
            ids_b, times_b = np.unique(flat_b[first_b[g] : first_b[g + 1]], return_counts=True)
            keys.append((ids_a[:, None] * self.n_b + ids_b).ravel())
            often.append(np.outer(times_a, times_b).ravel())
            piece.append(np.full(len(keys[-1]), owner[g]))
        piece = np.concatenate(piece)
        order = np.argsort(piece, kind="stable")
        kept = np.bincount(piece, minlength=len(pieces))

        # The groups as text: all tokens with the mark before each, group by group, A before B.
        mark_a, mark_b = np.ones(len(flat_a), np.int64), np.ones(len(flat_b), np.int64)
        mark_a[first_a[:-1]], mark_b[first_b[:-1]] = 0, 2
        shown = np.concatenate([self._marked[mark_a, flat_a], self._marked[mark_b, flat_b]])
        shown = shown[np.argsort(np.concatenate([2 * in_a, 2 * in_b + 1]), kind="stable")].tolist()
        ends = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        groups = np.empty(len(pieces), object)
        groups[:] = ["".join(shown[lo:hi]) for lo, hi in pairwise(ends)]

        n_links = np.bincount(owner, weights=size_a * size_b, minlength=len(pieces)).astype(np.int64)
        counts = [n_a, n_b, np.bincount(owner, minlength=len(pieces)), n_links, kept, np.array(wrong, np.int64)]
        self._index.update(zip(pieces, range(len(self._groups), len(self._groups) + len(pieces)), strict=True))
        self._groups = np.concatenate([self._groups, groups])
        self._counts = np.concatenate([self._counts, np.stack(counts, axis=1)])
        self._at = np.concatenate([self._at, len(self._keys) + np.cumsum(kept) - kept])
        self._keys = np.concatenate([self._keys, np.concatenate(keys)[order]])
        self._often = np.concatenate([self._often, np.concatenate(often)[order]])

    def align(self, texts: list[str | None]) -> Alignment:
        """Align whole texts. Null and empty texts, and those whose B tokens stand for other bytes, have no tokens."""
        cut = [_CUT.split(" " + t) if t else [] for t in texts]
        if len(self._index) > self._most:
            self._forget()
        if new := set().union(*cut) - self._index.keys():
            self._learn(list(new))
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        piece = np.fromiter(map(self._index.__getitem__, chain.from_iterable(cut)), np.int64, int(sizes.sum()))
        doc = np.repeat(np.arange(len(texts)), sizes)
        if (wrong := self._counts[piece, 5] > 0).any():
            keep = ~np.isin(doc, doc[wrong])
            piece, doc = piece[keep], doc[keep]
        first = np.searchsorted(doc, np.arange(len(texts) + 1))
        totals = np.diff(np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(self._counts[piece], axis=0)])[first], axis=0)
        words = self._groups[piece].tolist()
        groups = ["".join(words[lo:hi])[1:] for lo, hi in pairwise(first.tolist())]

        kept = self._counts[piece, 4]
        at = np.arange(kept.sum()) + np.repeat(self._at[piece] - np.cumsum(kept) + kept, kept)
        often, pairs = self._often[at], self.n_a * self.n_b
        where = np.repeat(doc, kept) * pairs + self._keys[at]
        found, links = np.unique(where, return_counts=True)
        more = np.flatnonzero(often > 1)
        np.add.at(links, np.searchsorted(found, where[more]), often[more] - 1)
        return Alignment(*totals.T[:4], groups, found // pairs, found % pairs, links)
