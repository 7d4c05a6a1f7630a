"""Wide-to-long reshapes and the latest-round selection over inspections.

The unpivots use ``stack`` (a Generate node): one scan of the table, no shuffle,
and the generated rows stay in the same task as their source row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tintlab.schemas import CHEMICAL_SLOTS, CRITERIA_LABELS, D_COLUMNS, DIM7


def _stack(pairs: list[tuple[Column, Column]], names: tuple[str, str]) -> Column:
    """``stack(n, k1, v1, k2, v2, ...)`` producing columns ``names``."""
    args: list[Column] = []
    for k, v in pairs:
        args.extend([k, v])
    return F.stack(F.lit(len(pairs)), *args).alias(*names)


def chemicals_long(qc: DataFrame) -> DataFrame:
    """One row per used chemical slot (name non-NULL and non-empty) of each inspection row."""
    keep = ["inspection_date", *DIM7, "product_code", "lot", "base", "remarks", "note"]
    pairs = [(F.col(chem), F.col(qty)) for chem, qty in CHEMICAL_SLOTS]
    return (
        qc.select(*keep, _stack(pairs, ("chemical_name", "quantity_pct")))
        .filter(F.col("chemical_name").isNotNull() & (F.col("chemical_name") != ""))
    )


def criteria_long(qc: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per tested criterion T1..T9 (NULL results give no row) of each inspection row."""
    keep = ["inspection_date", *DIM7, "product_code", "lot", "base", "note"] + list(extra or [])
    pairs = [(F.lit(label), F.col(col)) for col, label in CRITERIA_LABELS]
    return qc.select(*keep, _stack(pairs, ("criteria_name", "test_result"))).filter(F.col("test_result").isNotNull())


def measurements_long(qc: DataFrame, keep: list[str]) -> DataFrame:
    """One row per non-NULL measurement of each inspection row, named by its column."""
    pairs = [(F.lit(c), F.col(c)) for c in D_COLUMNS]
    return qc.select(*keep, _stack(pairs, ("measurement", "value"))).filter(F.col("value").isNotNull())


def latest_order() -> list[Column]:
    """The latest round of a lot first: highest round (NULL lowest), then latest upload."""
    return [F.col("qc_number").desc_nulls_last(), F.col("upload_timestamp").desc_nulls_last()]


def latest_round_per_lot(qc: DataFrame) -> DataFrame:
    """The latest row of every (product_code, lot), NULL code and lot forming groups of their own.

    ``row_number() = 1`` is planned with a window group limit: each task first
    keeps only its own best row per lot before the shuffle, so a lot with a huge
    number of rows (or the NULL lot of a busy product) sends one row per task
    through the exchange instead of all of them.
    """
    w = Window.partitionBy("product_code", "lot").orderBy(*latest_order())
    return qc.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def flag_latest_round(qc: DataFrame) -> DataFrame:
    """Every row, with ``is_latest`` = 1 on exactly one latest row per (product_code, lot).

    Each lot's latest row is found by a partial aggregation, rows of the same round and upload time being
    told apart by their content, and joined back. Rows that are equal in everything are counted, and one of
    them gets the flag. No lot is ever sorted, and nothing runs before the result is used. Only the lot groups
    these rows, so a query that doesn't read the other columns doesn't shuffle them either.
    """
    lot, columns = ["product_code", "lot"], qc.columns
    # Hashing skips NULLs, so their places tell rows apart, too.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    rank = F.struct("qc_number", "upload_timestamp", F.xxhash64(*columns), nulls).alias("_rank")
    latest = qc.select(*lot, rank).groupBy(*lot).agg(F.max("_rank").alias("_latest")).withColumnsRenamed({c: f"_{c}" for c in lot})
    same_lot = F.col("product_code").eqNullSafe(F.col("_product_code")) & F.col("lot").eqNullSafe(F.col("_lot"))
    joined = qc.select("*", rank).join(latest, same_lot, "left")
    others = joined.filter(F.col("_rank") != F.col("_latest")).select(*columns, F.lit(0).alias("is_latest"))
    copies = joined.filter(F.col("_rank") == F.col("_latest")).groupBy(*lot).agg(F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(c) for c in columns if c not in lot])
    numbered = copies.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_i"))
    return others.unionByName(numbered.select(*columns, (F.col("_i") == 1).cast("int").alias("is_latest")))
