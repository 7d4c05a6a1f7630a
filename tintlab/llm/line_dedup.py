"""Removal of lines that many documents share, with an index kept as levelled sorted runs.

The index holds one entry per line key: in how many documents it was met and the
largest id among them. Documents arrive in batches. A batch's keys are merge-joined
against the stored runs, and those that a run already settles (in enough documents,
with a larger id) are left out; the others are written as a new sorted run. When a
level holds ``fanout`` runs they are merged into one run of the next level, so a key
is rewritten only a logarithmic number of times.

Everything here is DataFrame operations. Keys travel as 96 bits of hash, never as
text, and are counted before they are shuffled, so a line found in every document
costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tintlab.session import run_folder, stage

_KEY = ["k1", "k2"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_ID = -(2**63)


def line_key(line: Column) -> Column:
    """The line without ASCII white space at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(" \t\n\u000b\f\r")), _UPPER, _LOWER)


class LineRuns:
    """Sorted runs of line keys under ``folder``; levels[i] lists the runs of level i."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, fanout: int = 4):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, entries: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        path, self._written = f"{self.folder}/run-{self._written}", self._written + 1
        entries.sortWithinPartitions(*_KEY).write.parquet(path)
        self.levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths)

    @staticmethod
    def merge(entries: DataFrame) -> DataFrame:
        return entries.groupBy(*_KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))

    def add(self, lines: DataFrame) -> None:
        """Add the keys (id, k1, k2) of a batch; a document's lines must come in one batch."""
        batch = lines.groupBy(*_KEY).agg(F.count_distinct("id").alias("n_docs"), F.max("id").alias("last_id"))
        stored = [p for level in self.levels for p in level]
        if stored:
            settled = self._read(stored).filter(F.col("n_docs") >= self.min_docs).select(*(F.col(k).alias(f"s_{k}") for k in _KEY), F.col("last_id").alias("s_last"))
            same = (F.col("k1") == F.col("s_k1")) & (F.col("k2") == F.col("s_k2")) & (F.col("s_last") > F.col("last_id"))
            batch = batch.join(settled.hint("merge"), same, "left_anti")
        self._write(batch, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self.merge(self._read(full)), level + 1)
            level += 1

    def entries(self) -> DataFrame:
        """One entry per key over all runs."""
        return self.merge(self._read([p for level in self.levels for p in level]))


def remove_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """Drop every line found in at least ``min_docs`` documents, except in the largest doc_id that holds it.

    Lines count as equal by ``line_key``; keys of fewer than ``min_chars``
    characters always stay. Other lines keep their order.

    Returns one row per input row: ``row`` (a struct of its other columns), text
    (a null text becomes empty), n_lines and n_dropped. A null or
    empty text is one empty line. Rows that repeat an id are one document for the
    counts. A null id ranks below all others.
    """
    others = [c for c in docs.columns if c != "text"]
    spark = docs.sparkSession
    keyed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"),
        "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )
    split = keyed.select("id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    keys = split.filter(F.char_length("line") >= min_chars).select("id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
    lines = stage(keys.filter(F.char_length("key") >= min_chars).select("id", "text_hash", "pos", F.xxhash64("key").alias("k1"), F.hash("key").alias("k2")), "lines")

    # Falling ids let the first batches settle the frequent keys.
    cuts = sorted(set(lines.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 10_000)).first()[0] or []), reverse=True)
    runs = LineRuns(spark, run_folder(spark, "line-runs"), min_docs)
    for upper, lower in zip([None, *cuts], [*cuts, None], strict=True):
        part = lines if upper is None else lines.filter(F.col("id") < upper)
        runs.add(part if lower is None else part.filter(F.col("id") >= lower))
    shared = stage(runs.entries().filter(F.col("n_docs") >= min_docs), "shared-lines")

    dropped = (
        lines.join(shared, _KEY)
        .filter(F.col("id") < F.col("last_id"))
        .groupBy("id", "text_hash")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    texts = keyed.withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n", -1)).drop("text")
    joined = texts.join(dropped, ["id", "text_hash"], "left")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped"), lambda i: F.get("lines", i))
    return joined.select(
        "row",
        F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
