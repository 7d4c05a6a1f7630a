"""Hashed sparse text features, and the bounded labelled sample that the text models are fitted on."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tintlab.llm.words import Words


@dataclass
class SparseRows:
    """Rows of (column, value) entries; ``first`` has one more item than rows and every row has an entry."""

    first: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def sums(self, per_entry: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_entry, self.first[:-1], axis=0)

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = np.diff(self.first)[rows]
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(first[-1]) - np.repeat(first[:-1], sizes) + np.repeat(self.first[:-1][rows], sizes)
        return SparseRows(first, self.column[at], self.value[at])


def hashed_counts(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, column, count) of the distinct hashed words and stems, ordered by document.

    Columns 1 to 2^bits - 1; column 0 is left free.
    """
    doc = np.repeat(np.arange(len(words.first) - 1, dtype=np.int64), np.diff(words.first))
    keys = []
    for h in (words.hashes, *words.stems):
        used = h != 0
        keys.append((doc[used] << bits) | np.maximum(h[used] >> np.uint64(64 - bits), np.uint64(1)).astype(np.int64))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return keys >> bits, keys & ((1 << bits) - 1), counts


def with_rows(n_rows: int, row: np.ndarray, column: np.ndarray, value: np.ndarray) -> SparseRows:
    """Sparse rows from entries in any order; each row also gets column 0 with value 1, the intercept."""
    row = np.concatenate([np.arange(n_rows), row])
    column = np.concatenate([np.zeros(n_rows, np.int64), column])
    value = np.concatenate([np.ones(n_rows), value])
    order = np.argsort(row, kind="stable")
    return SparseRows(np.searchsorted(row[order], np.arange(n_rows + 1)), column[order], value[order].astype(np.float32))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` documents with a label, chosen by a hash of their id: the columns of ``docs`` and ``_label``.

    Labels of documents that ``docs`` doesn't hold take no place in the sample.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("_labelled_id"), F.col(label).cast("double").alias("_label"))
        .filter("_labelled_id IS NOT NULL AND _label IS NOT NULL")
        .join(docs.select(F.col("doc_id").alias("_labelled_id")), "_labelled_id", "left_semi")
        .groupBy("_labelled_id").agg(F.max("_label").alias("_label"))
        .orderBy(F.xxhash64("_labelled_id"), "_labelled_id")
        .limit(max_rows)
    )
    return docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_labelled_id"]).drop("_labelled_id")
