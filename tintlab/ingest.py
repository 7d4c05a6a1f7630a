"""Loading form extracts into the warehouse tables.

An ingest run: check the extract's headers (stop before any work when one is
missing), normalise and enrich the batch, report what the load will do, write
the changes for the chosen mode and commit them as a new version of the
table (:class:`~tintlab.sources.store.SnapshotStore`). The batch's load time is
fixed once per run, so every row of a batch carries the same timestamp however
many Spark jobs the run takes.

Modes:

* ``upsert`` — QC: replace stored rows with the same ``qc_unique_id``;
  complaints: replace *every* stored row of each ``case_id`` in the batch
  (stores absent from the batch included; NULL case ids never match).
* ``insert_only`` — append only rows whose key (``qc_unique_id`` / ``unique_id``)
  is not stored; the skipped rows are returned.
* ``reset`` — the batch replaces the whole table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tintlab.operators import loading
from tintlab.operators.enrich import enrich_qa, enrich_qc, missing_codes, ref_lookup
from tintlab.operators.joins import join_small
from tintlab.operators.forms import normalize_qa, normalize_qc, normalize_ref, require_headers
from tintlab.schemas import (
    DIM7,
    QA_EXTRACT,
    QA_TABLE,
    QC_EXTRACT,
    QC_TABLE,
    REF_EXTRACT,
    REF_TABLE,
    FormLayout,
)
from tintlab.session import stage as stage_frame
from tintlab.sources.store import SnapshotStore

MODES = ("upsert", "insert_only", "reset")


@dataclass
class IngestResult:
    table: str
    mode: str
    snapshot: DataFrame
    version: int | None
    counts: dict[str, int] = field(default_factory=dict)
    missing_codes: DataFrame | None = None
    skipped: DataFrame | None = None


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stage(df: DataFrame) -> DataFrame:
    """Stage a normalised form batch (see :func:`tintlab.session.stage`).

    A normalised batch is a stack of wide projections; staging it once means the
    counts, the code checks and the snapshot write all read the same rows without
    normalising again, and the joins that follow are planned against a plain scan
    rather than the whole cleaning expression tree.
    """
    return stage_frame(df, "staged_batches")


def prepare_qc_batch(raw: DataFrame, product_ref: DataFrame, load_time: dt.datetime, layout: FormLayout = QC_EXTRACT) -> DataFrame:
    require_headers(raw, layout)
    return enrich_qc(stage(normalize_qc(raw, load_time, layout)), ref_lookup(product_ref))


def prepare_qa_batch(raw: DataFrame, product_ref: DataFrame, load_time: dt.datetime, layout: FormLayout = QA_EXTRACT) -> DataFrame:
    require_headers(raw, layout)
    return enrich_qa(stage(normalize_qa(raw, load_time, layout)), ref_lookup(product_ref))


def _load(store: SnapshotStore, table: str, batch: DataFrame, mode: str, upsert_key: str, row_key: str, shown: list[str], tag: str | None) -> IngestResult:
    """Load a prepared batch; everything is compared with, and committed on top of, one version of the table."""
    based_on = store.version(table)
    stored = store.read(table, version=based_on)
    skipped = None
    if mode == "upsert":
        version = store.upsert(table, batch, upsert_key, tag, based_on)
    elif mode == "insert_only":
        skipped = loading.rows_with_stored_key(batch, stored, row_key).select(shown)
        version = store.append(table, loading.rows_without_stored_key(batch, stored, row_key), tag, based_on)
    else:
        version = store.commit(table, batch, tag, based_on)
    result = IngestResult(table, mode, store.read(table, version=version), version, skipped=skipped)
    if tag is None:  # no one reads a micro-batch's report
        result.counts = loading.load_counts(batch, stored, mode, upsert_key, row_key)
        result.missing_codes = missing_codes(batch, store.read(REF_TABLE))
    return result


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")


def ingest_qc(
    store: SnapshotStore,
    raw: DataFrame,
    mode: str,
    load_time: dt.datetime | None = None,
    layout: FormLayout = QC_EXTRACT,
    tag: str | None = None,
) -> IngestResult:
    """Load a raw QC extract into ``qc_inspections`` in the given mode."""
    _check_mode(mode)
    batch = prepare_qc_batch(raw, store.read(REF_TABLE), load_time or now_utc(), layout)
    return _load(store, QC_TABLE, batch, mode, "qc_unique_id", "qc_unique_id", loading.QC_SKIPPED_COLUMNS, tag)


def ingest_qa(
    store: SnapshotStore,
    raw: DataFrame,
    mode: str,
    load_time: dt.datetime | None = None,
    layout: FormLayout = QA_EXTRACT,
    tag: str | None = None,
) -> IngestResult:
    """Load a raw complaint extract into ``qa_complaints`` in the given mode."""
    _check_mode(mode)
    batch = prepare_qa_batch(raw, store.read(REF_TABLE), load_time or now_utc(), layout)
    return _load(store, QA_TABLE, batch, mode, "case_id", "unique_id", loading.QA_SKIPPED_COLUMNS, tag)


def delete_rows(store: SnapshotStore, table: str, keys: DataFrame, key: str) -> DataFrame:
    """Delete the rows whose key is among ``keys``, rewriting only the months that hold one; returns the table."""
    version = store.rewrite(
        table,
        lambda rows: join_small(rows, loading.batch_keys(keys, key), key, "left_semi"),
        lambda rows: loading.delete_by_keys(rows, keys, key),
    )
    return store.read(table, version=version)


def refresh_product_attributes(store: SnapshotStore) -> None:
    """Give stored inspections and complaints the attributes that the master now holds for their code.

    Rows with an unknown or NULL code keep theirs. Only months with an outdated row are rewritten.
    """
    lookup = stage(ref_lookup(store.read(REF_TABLE)))
    held = F.struct(*DIM7)
    for table in (QC_TABLE, QA_TABLE):
        store.rewrite(
            table,
            lambda rows: enrich_qa(rows.withColumn("_held", held), lookup).filter(~F.col("_held").eqNullSafe(held)),
            lambda rows: enrich_qa(rows, lookup),
        )


def nightly_load(store: SnapshotStore, ref_raw: DataFrame, qc_raw: DataFrame, qa_raw: DataFrame) -> list[IngestResult]:
    """Load the master, then inspections and complaints by upsert with the new master's attributes.

    All headers are checked before anything is written. Each result carries its counts and unknown codes.
    """
    for raw, layout in ((ref_raw, REF_EXTRACT), (qc_raw, QC_EXTRACT), (qa_raw, QA_EXTRACT)):
        require_headers(raw, layout)
    return [replace_product_master(store, ref_raw), ingest_qc(store, qc_raw, "upsert"), ingest_qa(store, qa_raw, "upsert")]


def replace_product_master(
    store: SnapshotStore,
    raw: DataFrame,
    load_time: dt.datetime | None = None,
    layout: FormLayout = REF_EXTRACT,
) -> IngestResult:
    """Replace ``product_ref`` with a master extract, unless the extract has no usable row.

    Stored complaints and inspections keep the attributes they were loaded with.
    """
    require_headers(raw, layout)
    batch = stage(normalize_ref(raw, load_time or now_utc(), layout))
    counts, version = master_counts(batch, store.read(REF_TABLE)), None
    if counts["batch_rows"]:
        version = store.commit(REF_TABLE, batch)
    return IngestResult(REF_TABLE, "overwrite", store.read(REF_TABLE), version, counts)


def master_counts(batch: DataFrame, stored: DataFrame) -> dict[str, int]:
    """The counts of a new master (see :func:`tintlab.operators.loading.load_counts`); one without rows changes nothing."""
    counts = loading.load_counts(batch, stored, "reset", "product_code", "product_code")
    return counts if counts["batch_rows"] else counts | {"removed": 0, "table_rows": counts["removed"]}


def compare_loads(
    qc_raw: DataFrame, qa_raw: DataFrame, ref_raw: DataFrame, qc: DataFrame, qa: DataFrame, product_ref: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """What each way of loading the extracts would do to the tables, without loading them.

    Returns one row per table and mode with its counts and all product codes that the master lacks, and for
    inspections and complaints the rows that insert-only loading would skip. All headers are checked first.
    """
    for raw, layout in ((qc_raw, QC_EXTRACT), (qa_raw, QA_EXTRACT), (ref_raw, REF_EXTRACT)):
        require_headers(raw, layout)
    now, rows, codes, skipped = now_utc(), [], [], {}
    loads = (
        (QC_TABLE, stage(normalize_qc(qc_raw, now)), qc, "qc_unique_id", "qc_unique_id", loading.QC_SKIPPED_COLUMNS),
        (QA_TABLE, stage(normalize_qa(qa_raw, now)), qa, "case_id", "unique_id", loading.QA_SKIPPED_COLUMNS),
    )
    for table, batch, stored, upsert_key, row_key, shown in loads:
        rows += [{"table_name": table, "mode": m} | loading.load_counts(batch, stored, m, upsert_key, row_key) for m in MODES]
        codes.append(missing_codes(batch, product_ref).agg(F.sort_array(F.collect_set("product_code")).alias("missing_codes")).withColumn("table_name", F.lit(table)))
        skipped[table] = loading.rows_with_stored_key(batch, stored, row_key).select(shown)
    rows.append({"table_name": REF_TABLE, "mode": "overwrite"} | master_counts(stage(normalize_ref(ref_raw, now)), product_ref))
    counts = ["batch_rows", "updated", "inserted", "skipped", "removed", "table_rows"]
    report = qc.sparkSession.createDataFrame([tuple(r.values()) for r in rows], ", ".join(["table_name string", "mode string", *(f"{c} bigint" for c in counts)]))
    report = report.join(codes[0].unionByName(codes[1]), "table_name", "left")
    return report.withColumn("missing_codes", F.coalesce("missing_codes", F.array().cast("array<string>"))), skipped


def upload_report(result: IngestResult) -> DataFrame:
    """One row about a load: its counts, the product codes missing from the master (sorted) and the rows now stored."""
    codes = result.missing_codes.agg(F.sort_array(F.collect_set("product_code")).alias("missing_codes"))
    return codes.crossJoin(result.snapshot.agg(F.count(F.lit(1)).alias("snapshot_rows"))).select(  # one row each
        *(F.lit(result.counts[name]).cast("bigint").alias(name) for name in ("updated", "inserted")),
        F.size("missing_codes").cast("bigint").alias("missing_code_count"),
        "missing_codes",
        "snapshot_rows",
    )


def clear_table(store: SnapshotStore, table: str) -> int:
    """Empty a table (an empty snapshot with its schema) and return how many rows it held."""
    stored = store.read(table)
    removed = stored.count()
    store.commit(table, stored.limit(0))
    return removed
