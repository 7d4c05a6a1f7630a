"""Product codes that are probably misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
# Codes are compared by what is left of their first characters; longer codes differ early enough or are checked anyway.
_INDEXED = 32


def _with_one_less(text: Column) -> Column:
    """The text itself and the text without each of its characters."""
    return F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.concat(F.substr(text, F.lit(1), i), F.substr(text, i + 2)))


def _deletions(codes: DataFrame, name: str) -> DataFrame:
    """(key, code): a hash of each text that up to two deletions leave of the code's start."""
    start = F.substr(F.col("product_code"), F.lit(1), F.lit(_INDEXED))
    left = F.array_distinct(F.flatten(F.transform(_with_one_less(start), _with_one_less)))
    return codes.withColumn("left", F.explode(left)).select(F.xxhash64("left").alias("key"), F.col("product_code").alias(name))


def similar_codes(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """(product_code, suggested_code, distance): for each unknown code the known ones at the smallest edit distance, up to two.

    Two codes at that distance have a text in common after at most two deletions in each. Codes are therefore
    joined on such texts, a few hundred for each code at most, and only the pairs that meet are compared.
    """
    unknown, known = (c.select("product_code").filter("product_code IS NOT NULL").distinct() for c in (unknown, known))
    met = _deletions(unknown, "product_code").join(_deletions(known, "suggested_code"), "key").select("product_code", "suggested_code").distinct()
    near = met.withColumn("distance", F.levenshtein("product_code", "suggested_code", MAX_EDITS)).filter("distance >= 0")
    least = near.groupBy("product_code").agg(F.min("distance").alias("distance"))
    return near.join(least, ["product_code", "distance"]).select("product_code", "suggested_code", F.col("distance").cast("bigint").alias("distance"))


def suggest_codes(unknown: DataFrame, known: DataFrame, qc_batch: DataFrame, qa_batch: DataFrame) -> DataFrame:
    """Every unknown code with its suggestions (one row with NULL if there are none) and the batch rows that use it."""
    out = unknown.join(similar_codes(unknown, known), "product_code", "left")
    for name, batch in (("qc_rows", qc_batch), ("qa_rows", qa_batch)):
        out = out.join(batch.groupBy("product_code").agg(F.count(F.lit(1)).alias(name)), "product_code", "left")
    return out.select("product_code", "suggested_code", "distance", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("qc_rows", "qa_rows")))
