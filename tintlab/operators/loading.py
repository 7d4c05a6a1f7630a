"""Batch-versus-table comparisons and the snapshot plans of the load modes.

A load never edits stored files: an upsert adds the batch and the keys that it
replaces, a deletion builds the new content of the months it touches as one plan,
and insert-only loading just adds the batch rows that are new.

The batch is the small side. Its distinct keys are broadcast once a count has
shown they fit (:func:`tintlab.operators.joins.join_small`), so the stored table
is only scanned and filtered against a hash set, never shuffled; comparisons
that need stored keys first reduce them to the ones the batch carries. Past the
bound every join falls back to a shuffle join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tintlab.operators.enrich import missing_codes
from tintlab.operators.joins import fits_broadcast, join_small
from tintlab.schemas import STATUS_FAIL


def batch_keys(batch: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL key values of a batch."""
    return batch.select(key).filter(F.col(key).isNotNull()).distinct()


def batch_keys_fit(batch: DataFrame, key: str) -> bool:
    """Whether the batch's distinct keys are within the broadcast bound (one count).

    Stored keys matched against the batch are a subset of these, so the same
    decision holds for them.
    """
    return fits_broadcast(batch_keys(batch, key))


def existing_keys(batch: DataFrame, stored: DataFrame, key: str, fits: bool | None = None) -> DataFrame:
    """Distinct non-NULL batch keys that equal a stored key exactly.

    The stored key column is filtered against the batch keys first, so only
    stored keys that the batch carries ever reach a shuffle.
    """
    fits = batch_keys_fit(batch, key) if fits is None else fits
    return join_small(stored.select(key), batch_keys(batch, key), key, "left_semi", fits=fits).distinct()


def rows_with_stored_key(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Batch rows (repeats kept) whose key is stored."""
    fits = batch_keys_fit(batch, key)
    return join_small(batch, existing_keys(batch, stored, key, fits), key, "left_semi", fits=fits)


def flag_stored(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Batch rows with ``_hit`` true when their non-NULL key is stored, NULL otherwise."""
    fits = batch_keys_fit(batch, key)
    hits = existing_keys(batch, stored, key, fits).withColumn("_hit", F.lit(True))
    return join_small(batch, hits, key, "left", fits=fits)


def upsert_counts(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """One row: ``updated`` = batch rows whose non-NULL key is stored, ``inserted`` = the other batch rows."""
    return flag_stored(batch.select(key), stored, key).agg(
        F.count_if(F.col("_hit").isNotNull()).alias("updated"),
        F.count_if(F.col("_hit").isNull()).alias("inserted"),
    )


def load_counts(batch: DataFrame, stored: DataFrame, mode: str, upsert_key: str, row_key: str) -> dict[str, int]:
    """What a load does to a table, in rows: the batch's, those updated, inserted and skipped, stored ones removed, and the table's afterwards."""
    n, before = batch.count(), stored.count()
    updated = skipped = removed = 0
    if mode == "upsert":
        updated = rows_with_stored_key(batch.select(upsert_key), stored, upsert_key).count()
        removed = join_small(stored.select(upsert_key), batch_keys(batch, upsert_key), upsert_key, "left_semi").count()
    elif mode == "insert_only":
        skipped = rows_with_stored_key(batch.select(row_key), stored, row_key).count()
    else:
        removed = before
    return {
        "batch_rows": n, "updated": updated, "inserted": n - updated - skipped, "skipped": skipped,
        "removed": removed, "table_rows": before - removed + n - skipped,
    }


def delete_by_keys(stored: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key matches no value of ``keys`` (NULL stored keys never match, so they stay)."""
    return join_small(stored, batch_keys(keys, key), key, "left_anti")


def upsert_snapshot(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key the batch does not carry, plus every batch row."""
    return delete_by_keys(stored, batch, key).unionByName(batch)


def rows_without_stored_key(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Batch rows (repeats kept) whose key is NULL or not stored."""
    fits = batch_keys_fit(batch, key)
    return join_small(batch, existing_keys(batch, stored, key, fits), key, "left_anti", fits=fits).select(batch.columns)


def insert_only_snapshot(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """All stored rows, plus the batch rows whose key is not stored."""
    return stored.unionByName(rows_without_stored_key(batch, stored, key))


QC_SKIPPED_COLUMNS = ["qc_unique_id", "case_id", "product_code", "lot", "qc_number", "status"]
QA_SKIPPED_COLUMNS = ["unique_id", "case_id", "complaint_date", "store_name"]


def qc_upload_summary(batch: DataFrame, stored: DataFrame, product_ref: DataFrame) -> DataFrame:
    """The counts a QC upload reports before it loads, as one row.

    The batch profile and the stored-key hits are one aggregate; the number of
    codes missing from the master joins it as a scalar subquery.
    """
    flagged = flag_stored(batch, stored, "qc_unique_id")
    failed = F.count_if(F.col("status") == STATUS_FAIL)
    prof = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("qc_unique_id").alias("distinct_keys"),
        F.countDistinct("lot").alias("distinct_lots"),
        failed.alias("failed"),
        (F.count(F.lit(1)) - failed).alias("passed"),
        F.count("chemical_1").alias("with_chemical"),
        F.count_if(F.col("_hit").isNotNull()).alias("existing"),
    )
    missing = missing_codes(batch, product_ref).agg(F.count(F.lit(1)))
    return prof.withColumn("missing_codes", missing.scalar()).select(
        "rows",
        "distinct_keys",
        "distinct_lots",
        "failed",
        "passed",
        "with_chemical",
        "missing_codes",
        "existing",
        (F.col("rows") - F.col("existing")).alias("new"),
    )


def qa_upload_summary(batch: DataFrame, stored: DataFrame, product_ref: DataFrame) -> DataFrame:
    """The counts a complaint upload reports before it loads, as one row."""
    flagged = flag_stored(batch, stored, "case_id")
    prof = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("problem").isNull()).alias("missing_problem"),
        F.count_if(F.col("action_details").isNull()).alias("missing_action"),
        F.count_if(F.col("person_in_charge").isNull()).alias("missing_pic"),
        F.countDistinct("case_id").alias("distinct_cases"),
        F.countDistinct("region").alias("distinct_regions"),
        F.count_if(F.col("_hit").isNotNull()).alias("existing_case_rows"),
    )
    missing = missing_codes(batch, product_ref).agg(F.count(F.lit(1)))
    return prof.withColumn("missing_codes", missing.scalar()).select(
        "rows",
        "missing_problem",
        "missing_action",
        "missing_pic",
        "distinct_cases",
        "distinct_regions",
        "missing_codes",
        "existing_case_rows",
        (F.col("rows") - F.col("existing_case_rows")).alias("new_rows"),
    )
