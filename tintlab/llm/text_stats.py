"""Structure counts of whole texts, computed for many documents at once."""

from __future__ import annotations

import numpy as np

from tintlab.llm.words import Words, mix, sequence_hashes

SYMBOLS = b"#*$%&|<>"
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_UPPER, _DIGIT, _MARK = (np.zeros(256, bool) for _ in range(3))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_MARK[list(b"!?.,;:|()[]{}\"'/\\-_=+~^@`")] = True


def per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def repeated_words(words: Words, window: int = 3) -> np.ndarray:
    """Per document, the words that lie in a run of ``window`` words found at least twice in it."""
    hashes, n = sequence_hashes(words.hashes, window), len(words.hashes)
    if not len(hashes):
        return np.zeros(len(words.first) - 1, np.int64)
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    at = np.flatnonzero(np.arange(window, len(hashes) + window) <= words.first[1:][doc[: len(hashes)]])
    keys = hashes[at] ^ mix(doc[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    again = at[order[same[1:] | same[:-1]]]
    inside = np.zeros(n, bool)
    for k in range(window):
        inside[again + k] = True
    return per_document(inside, words.first)


def text_counts(data: np.ndarray, offsets: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """Counts per document: words, characters in words, symbols, repeated lines and words, and letter classes."""
    lo, hi = int(offsets[0]), int(offsets[-1])
    part, bounds = data[lo:hi], offsets - lo
    edge = np.zeros(hi - lo + 1, np.int8)
    edge[words.starts - lo] += 1
    edge[words.ends - lo] -= 1
    in_word = np.cumsum(edge, dtype=np.int8)[:-1].astype(bool)
    lines = np.zeros((2, len(offsets) - 1), np.int64)
    for i in range(len(offsets) - 1):
        full = [x for x in data[offsets[i] : offsets[i + 1]].tobytes().split(b"\n") if x.strip()]
        lines[:, i] = len(full), len(full) - len(set(full))
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_document(in_word & ((part & 0xC0) != 0x80), bounds),
        "n_symbols": per_document(_SYMBOL[part], bounds),
        "n_lines": lines[0],
        "n_dup_lines": lines[1],
        "n_repeat_words": repeated_words(words),
        "n_upper": per_document(_UPPER[part], bounds),
        "n_digits": per_document(_DIGIT[part], bounds),
        "n_marks": per_document(_MARK[part], bounds),
    }
