"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

Grades run from 0 (none) upwards. One weight per feature serves all grades; only
the ordered thresholds differ: ``P(grade > k) = logistic(w.x - threshold_k)``. The
expected severity is the sum of these probabilities.

Features are the distinct lower-cased words of the text, and the first bytes of
longer words, so that other forms of a known stem count too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tintlab.llm.sparse import SparseRows, hashed_counts, with_rows
from tintlab.llm.words import hash_words, text_slices

STEMS = (6, 7, 8)
_PLAIN = np.array([32 if chr(c) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else c for c in range(256)], np.uint8)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class SeverityModel:
    """One weight per hashed feature and one threshold per grade above 0."""

    bits: int
    weights: np.ndarray
    thresholds: np.ndarray

    def exceed(self, x: SparseRows) -> np.ndarray:
        """Chance of each row to lie above each grade but the last."""
        return _logistic(x.sums(self.weights[x.column] * x.value)[:, None] - self.thresholds)


def text_features(texts: pa.Array, bits: int):
    """Sparse rows of runs of texts, in order."""
    for lo, hi, data, offsets in text_slices(texts):
        plain = _PLAIN[data[offsets[0] : offsets[-1]]]  # punctuation parts words
        row, column, _ = hashed_counts(hash_words(plain, offsets - offsets[0], lower=True, stems=STEMS), bits)
        yield with_rows(hi - lo, row, column, np.ones(len(row)))


def fit_ordinal(x: SparseRows, grades: np.ndarray, bits: int, epochs: int = 20, rate: float = 1.0, decay: float = 0.3) -> SeverityModel:
    """Adaptive-gradient fit of the ordinal likelihood on rows held in memory."""
    top, rng = max(1, int(grades.max(initial=0))), np.random.default_rng(11)
    used, column, seen = np.unique(x.column, return_inverse=True, return_counts=True)
    x = SparseRows(x.first, column, x.value)
    free = (seen >= 8) & (used != 0)  # rarer words say little about other texts; the thresholds stand for the intercept
    w, w_moved = np.zeros(len(used)), np.ones(len(used))
    t, t_moved = np.concatenate([[2.0], np.zeros(top - 1)]), np.ones(top)  # first threshold, then logs of the steps
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(grades)), max(1, len(grades) // 128)):
            b, y = x.take(rows), grades[rows].astype(int)
            cuts = np.cumsum(np.concatenate([t[:1], np.exp(t[1:])]))
            above = np.concatenate([np.ones((len(rows), 1)), SeverityModel(bits, w, cuts).exceed(b), np.zeros((len(rows), 1))], 1)
            upper, lower = above[np.arange(len(rows)), y], above[np.arange(len(rows)), y + 1]
            slope = (upper + lower - 1) / len(rows)
            g = (np.bincount(b.column, np.repeat(slope, np.diff(b.first)) * b.value, len(w)) + decay * w / len(rows)) * free
            w_moved += g**2
            w -= rate * g / np.sqrt(w_moved)
            chance = np.maximum(upper - lower, 1e-9) * len(rows)
            at = np.zeros(top + 2)
            np.add.at(at, y, upper * (1 - upper) / chance)
            np.add.at(at, y + 1, -lower * (1 - lower) / chance)
            g = np.cumsum(at[1:-1][::-1])[::-1] * np.concatenate([[1.0], np.exp(t[1:])])
            t_moved += g**2
            t -= rate * g / np.sqrt(t_moved)
    full = np.zeros(1 << bits, np.float32)
    full[used] = w
    return SeverityModel(bits, full, np.cumsum(np.concatenate([t[:1], np.exp(t[1:])])))


def _sample_features(bits: int):
    def features(batches):
        for batch in batches:
            at = 0
            for x in text_features(batch["text"], bits):
                n = len(x.first) - 1
                columns = [c.astype(np.int32).tobytes() for c in np.split(x.column, x.first[1:-1])]
                yield pa.record_batch({"grade": batch["grade"].slice(at, n), "columns": pa.array(columns, pa.binary())})
                at += n

    return features


def train_severity_model(graded: DataFrame, max_fit_rows: int = 10_000, bits: int = 18) -> SeverityModel:
    """Fit on at most ``max_fit_rows`` rows of ``graded`` (text, grade as a whole number from 0), chosen by a hash of the text.

    Only hashed features travel to the driver, a few KB a row. Rows without a
    grade are left out; without any graded row every text is given severity near 0.
    """
    chosen = graded.filter("grade IS NOT NULL").select("text", F.col("grade").cast("int").alias("grade")).orderBy(F.xxhash64("text"), "grade").limit(max_fit_rows)
    rows = sorted((r["columns"], r["grade"]) for r in chosen.mapInArrow(_sample_features(bits), "grade int, columns binary").collect())
    if not rows:
        return SeverityModel(bits, np.zeros(1 << bits, np.float32), np.array([30.0]))
    columns = [np.frombuffer(c, np.int32) for c, _ in rows]
    x = SparseRows(np.concatenate([[0], np.cumsum([len(c) for c in columns])]), np.concatenate(columns), np.ones(sum(map(len, columns)), np.float32))
    return fit_ordinal(x, np.array([g for _, g in rows]), bits)


def expected_severity(docs: DataFrame, model: SeverityModel) -> Column:
    """Expected grade of each row of ``docs`` from its whole ``text``; null and empty texts get that of a text without known words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def severity(text: pa.Array) -> pa.Array:
        parts = [shared.value.exceed(x).sum(1) for x in text_features(text, shared.value.bits)]
        return pa.array(np.concatenate([np.zeros(0), *parts]).astype(float))

    return severity(F.col("text"))
