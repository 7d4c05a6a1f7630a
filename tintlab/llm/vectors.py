"""Which rows of an embeddings table can be used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, v) of the rows with a vector of finite entries that has the same length as most; repeated rows stay."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).alias("v"))
    rows = rows.filter(F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size("v") > 0))  # NaN is above infinity
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.filter(F.size("v") == (length["n"] if length else 0))
