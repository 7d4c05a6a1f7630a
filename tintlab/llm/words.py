"""Word splitting and hashing of Arrow text columns, vectorised over many documents at once.

A word is a maximal run of bytes other than the ASCII white space ``\\x20`` and
``\\x09``-``\\x0D``; UTF-8 never uses those bytes inside a character. Every word
gets a 64-bit hash of its bytes, and hashes of several consecutive words are
built from these. Two different word sequences share a 64-bit hash with a
chance of about one in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32
_PIECE = 1 << 18
_powers: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept from call to call."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, _PIECE + 1)

        def table(base: int) -> np.ndarray:
            steps = np.full(size, base % 2**64, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        _powers = (table(_BASE), table(pow(_BASE, -1, 2**64)))
    return _powers


@dataclass
class Words:
    """Words of consecutive documents: byte range and hash of each, and the first word of each document."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more entry than documents
    stems: tuple[np.ndarray, ...] = ()  # for each stem length, the hash of a longer word's first bytes, else 0


def _split(data: np.ndarray, breaks: np.ndarray, fold: np.ndarray, stems: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    ink = ~_SPACE[data]
    begins = ink.copy()
    begins[1:] &= ~ink[:-1]
    begins[breaks] = ink[breaks]
    ends = ink.copy()
    ends[:-1] &= ~ink[1:] | begins[1:]
    lo, hi = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((fold[data].astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    whole = mix((sums[hi] - sums[lo]) * inverse[lo] + (hi - lo).astype(np.uint64))
    cut = [np.where(hi - lo > n, mix((sums[np.minimum(lo + n, hi)] - sums[lo]) * inverse[lo] - np.uint64(n)), np.uint64(0)) for n in stems]
    return lo, hi, whole, *cut


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, stems: tuple[int, ...] = ()) -> Words:
    """Words of the documents ``data[offsets[i]:offsets[i + 1]]``; ``lower`` hashes A-Z as a-z.

    ``stems`` lists byte lengths at which longer words are also hashed in part.

    Works through the bytes in pieces cut at white space or document ends, so
    the working memory does not grow with the length of a document.
    """
    fold, at, end = (_LOWER if lower else _SAME), int(offsets[0]), int(offsets[-1])
    parts = []
    while at < end:
        to = min(end, at + _PIECE)
        while to < end and not _SPACE[data[to]]:
            gap = np.flatnonzero(_SPACE[data[to : to + 4096]])
            to = min(end, to + (int(gap[0]) if len(gap) else 4096))
        inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to)] - at
        lo, hi, *h = _split(data[at:to], inner, fold, stems)
        parts.append((lo + at, hi + at, *h))
        at = to
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64), (none.astype(np.uint64),) * len(stems))
    lo, hi, h, *cut = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(lo, hi, h, np.searchsorted(lo, offsets), tuple(cut))


def text_slices(column: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of rows with about ``max_bytes`` of text; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, to, data, offsets[row : to + 1]
        row = to


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words (empty when there are fewer)."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total, width, done = None, 1, 0
    span, step = hashes, _BASE
    while n >> (width.bit_length() - 1):  # spans of 1, 2, 4, ... words, combined by the bits of n
        if n & width:
            part = span[done : done + size]
            total = part.copy() if total is None else total + part * np.uint64(pow(_BASE, done, 2**64))
            done += width
        span = span[: len(span) - width] + span[width:] * np.uint64(step)
        step, width = step * step % 2**64, width * 2
    return mix(total + np.uint64(n))


def join_kept_words(data: np.ndarray, offsets: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """The text of each document with only the words marked in ``keep``, joined by single spaces."""
    lo, hi = int(offsets[0]), int(offsets[-1])
    starts, ends = words.starts[keep] - lo, words.ends[keep] - lo
    counts = np.concatenate([[0], np.cumsum(keep)])[words.first]
    follows = np.ones(len(starts), np.int64)  # a kept word brings one separator, unless it is its document's last
    last = counts[1:][counts[1:] > counts[:-1]] - 1
    follows[last] = 0
    edge = np.zeros(hi - lo + 2, np.int8)
    edge[starts] += 1
    edge[ends + follows] -= 1
    inside = np.cumsum(edge, dtype=np.int8)[: hi - lo].astype(bool)
    flat = data[lo:hi][inside]
    flat = np.where(_SPACE[flat], np.uint8(0x20), flat)
    sizes = np.concatenate([[0], np.cumsum(ends - starts + follows)])
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sizes[counts].astype(np.int64)), pa.py_buffer(flat)).cast(pa.string())
