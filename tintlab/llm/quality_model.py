"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

The score is the logistic of ``w0 + sum w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j``.
The pairwise term is computed in linear time as half of
``sum_f (sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2``.

Inputs are the hashed lower-cased words (log counts, scaled to unit length),
structure statistics in steps (share of symbols, capitals, digits, punctuation,
repeated lines and words, word length, text length) and the stated character
count. The model is fitted on a bounded sample of labelled rows; every document
is scored on its whole text inside the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tintlab.llm.sparse import SparseRows, hashed_counts, labelled_sample, with_rows
from tintlab.llm.text_stats import text_counts
from tintlab.llm.words import hash_words, text_slices

_STEPS = 24
_STATISTICS = 10


@dataclass
class FactorisationMachine:
    """Weights (one per column) and factors (one row per column)."""

    bits: int
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, x: SparseRows) -> np.ndarray:
        """Linear-time scores between 0 and 1."""
        scaled = self.factors[x.column] * x.value[:, None]
        pairs = 0.5 * (x.sums(scaled) ** 2 - x.sums(scaled**2)).sum(1)
        return 1 / (1 + np.exp(-np.clip(x.sums(self.weights[x.column] * x.value) + pairs, -30, 30)))


def _steps(counts: dict[str, np.ndarray], n_chars: np.ndarray) -> list[np.ndarray]:
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    shares = [
        counts["n_symbols"] / words / 3,
        counts["n_upper"] / chars,
        counts["n_digits"] / chars,
        counts["n_marks"] / chars * 2,
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        counts["n_repeat_words"] / words,
        counts["word_chars"] / words / 16,
        counts["n_lines"] / words,
    ]
    steps = [np.ceil(np.clip(s, 0, 1) * (_STEPS - 2)).astype(np.int64) for s in shares]
    def log(n):
        return np.minimum(np.log2(np.maximum(n, 0) + 1), _STEPS - 2).astype(np.int64)

    return [*steps, log(counts["n_words"]), np.where(np.isnan(n_chars), _STEPS - 1, log(np.nan_to_num(n_chars)))]


def document_features(texts: pa.Array, n_chars: pa.Array, bits: int):
    """Sparse rows of runs of documents, in order."""
    stated = n_chars.cast(pa.float64()).to_numpy(zero_copy_only=False).astype(float)
    for lo, hi, data, offsets in text_slices(texts):
        words = hash_words(data, offsets, lower=True)
        row, column, count = hashed_counts(words, bits)
        value = np.log1p(count)
        value /= np.sqrt(np.bincount(row, value**2, hi - lo))[row]
        statistics = _steps(text_counts(data, offsets, words), stated[lo:hi])
        rows, n = np.arange(hi - lo), 1 << bits
        yield with_rows(
            hi - lo,
            np.concatenate([row, *[rows] * _STATISTICS]),
            np.concatenate([column, *(n + k * _STEPS + s for k, s in enumerate(statistics))]),
            np.concatenate([value, np.full(_STATISTICS * (hi - lo), 0.5)]),
        )


def fit_machine(x: SparseRows, y: np.ndarray, bits: int, factors: int = 8, epochs: int = 8, rate: float = 0.1, decay: float = 1e-4) -> FactorisationMachine:
    """Adaptive-gradient fit of the log loss on rows held in memory."""
    size = (1 << bits) + _STATISTICS * _STEPS
    used, column, seen = np.unique(x.column, return_inverse=True, return_counts=True)
    x, rng = SparseRows(x.first, column, x.value), np.random.default_rng(7)
    p = np.concatenate([np.zeros((len(used), 1)), rng.normal(0, 0.05, (len(used), factors))], 1)
    p[seen < 3] = 0  # a word of one or two rows says nothing about others
    moved, grow = np.full(p.shape, 1e-6), (seen >= 3)[:, None]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 256)):
            b = x.take(rows)
            model = FactorisationMachine(bits, p[:, 0], p[:, 1:])
            error = np.repeat(model.scores(b) - y[rows], np.diff(b.first)) * b.value / len(rows)
            scaled = p[b.column, 1:] * b.value[:, None]
            total = np.repeat(b.sums(scaled), np.diff(b.first), axis=0)
            slopes = [np.bincount(b.column, error, len(used))]
            slopes += [np.bincount(b.column, error * s, len(used)) for s in (total - scaled).T]
            g = (np.stack(slopes, 1) + decay * p) * grow
            moved += g**2
            p -= rate * g / np.sqrt(moved)
    full = np.zeros((size, factors + 1), np.float32)
    full[used] = p
    return FactorisationMachine(bits, full[:, 0].copy(), full[:, 1:].copy())


def _sample_features(bits: int):
    def features(batches):
        for batch in batches:
            at = 0
            for x in document_features(batch["text"], batch["n_chars"], bits):
                n = len(x.first) - 1
                yield pa.record_batch(
                    {
                        "_label": batch["_label"].slice(at, n),
                        "columns": pa.array([c.astype(np.int32).tobytes() for c in np.split(x.column, x.first[1:-1])], pa.binary()),
                        "values": pa.array([v.tobytes() for v in np.split(x.value, x.first[1:-1])], pa.binary()),
                    }
                )
                at += n

    return features


def train_quality_model(docs: DataFrame, labels: DataFrame, max_fit_rows: int = 4_000, bits: int = 17) -> FactorisationMachine:
    """Fit on at most ``max_fit_rows`` rows of ``docs`` that ``labels`` (doc_id, quality 0 or 1) covers.

    Only their features travel to the driver, about 2 KB a row. With no labelled
    row the model scores every text 0.5.
    """
    sample = labelled_sample(docs.select("doc_id", "text", "n_chars"), labels, "quality", max_fit_rows)
    rows = sample.select("text", "n_chars", "_label").mapInArrow(_sample_features(bits), "_label double, columns binary, values binary").collect()
    if not rows:
        size = (1 << bits) + _STATISTICS * _STEPS
        return FactorisationMachine(bits, np.zeros(size, np.float32), np.zeros((size, 1), np.float32))
    rows.sort(key=lambda r: (r["columns"], r["values"], r["_label"]))  # the same fit whatever order the tasks end in
    columns = [np.frombuffer(r["columns"], np.int32) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(c) for c in columns])])
    x = SparseRows(first, np.concatenate(columns), np.concatenate([np.frombuffer(r["values"], np.float32) for r in rows]))
    return fit_machine(x, np.array([r["_label"] for r in rows]), bits)


def quality_score(docs: DataFrame, model: FactorisationMachine) -> Column:
    """The quality (0 to 1) of each row of ``docs`` from its whole ``text`` and its ``n_chars``.

    Null and empty texts are scored on their structure alone; a null ``n_chars`` is a case of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array, n_chars: pa.Array) -> pa.Array:
        parts = [shared.value.scores(x) for x in document_features(text, n_chars, shared.value.bits)]
        return pa.array(np.concatenate([np.zeros(0), *parts]).astype(float))

    return score(F.col("text"), F.col("n_chars"))
