"""Product master lookup and enrichment of form rows.

The lookup has one row per product code, so it is as large as the product
catalogue, not as the fact tables. It is broadcast only when its measured size
is below a bound (:func:`join_small`); otherwise the join stays a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tintlab.operators.joins import join_small
from tintlab.schemas import DIM7


def ref_lookup(product_ref: DataFrame) -> DataFrame:
    """One row per non-blank product code with the seven attributes of its latest row.

    The winner is the row with the greatest ``updated_at``; the attributes of that
    one row travel together (``max_by`` over a struct), so values of different
    rows are never mixed. Ties on ``updated_at`` are broken by the attribute
    values themselves, which makes the result deterministic. The aggregate runs
    map-side first, so a code with many rows costs one row per task in the shuffle.
    """
    attrs = F.struct(*[F.col(c) for c in DIM7])
    order = F.struct(F.col("updated_at"), F.col("_attrs"))
    return (
        product_ref.filter(F.col("product_code").isNotNull() & (F.col("product_code") != ""))
        .select("product_code", "updated_at", attrs.alias("_attrs"))
        .groupBy("product_code")
        .agg(F.max_by("_attrs", order).alias("_a"))
        .select("product_code", *[F.col(f"_a.{c}").alias(c) for c in DIM7])
    )


def _with_lookup(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    lk = lookup.select(
        F.col("product_code").alias("_ref_code"),
        F.lit(True).alias("_matched"),
        *[F.col(c).alias(f"_ref_{c}") for c in DIM7],
    )
    return join_small(rows, lk, rows["product_code"] == lk["_ref_code"], "left")


def enrich_qc(qc: DataFrame, lookup: DataFrame) -> DataFrame:
    """QC rows take all seven attributes from the master; unknown or NULL codes get NULL."""
    joined = _with_lookup(qc, lookup)
    return joined.select([F.col(f"_ref_{c}").alias(c) if c in DIM7 else F.col(c) for c in qc.columns])


def enrich_qa(qa: DataFrame, lookup: DataFrame) -> DataFrame:
    """Complaint rows with a known code take all seven attributes from the master,
    NULLs included; rows with an unknown or NULL code keep the form's values."""
    joined = _with_lookup(qa, lookup)
    matched = F.col("_matched").isNotNull()
    return joined.select(
        [F.when(matched, F.col(f"_ref_{c}")).otherwise(F.col(c)).alias(c) if c in DIM7 else F.col(c) for c in qa.columns]
    )


def missing_codes(rows: DataFrame, product_ref: DataFrame) -> DataFrame:
    """Distinct non-NULL product codes of ``rows`` that match no master code exactly."""
    codes = rows.select("product_code").filter(F.col("product_code").isNotNull()).distinct()
    ref_codes = product_ref.select("product_code").distinct()
    return join_small(codes, ref_codes, "product_code", "left_anti")
