"""Streaming jobs over a tables folder, run to completion on what has landed.

Each job treats one extract or table file of ``tables_dir`` as the landing
location of a stream, processes it with an available-now trigger into a fresh
store under the session's checkpoint folder (checkpoint included), and returns
the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tintlab.schemas import QA_TABLE, QC_TABLE, REF_TABLE
from tintlab.session import run_folder
from tintlab.sources.store import SnapshotStore
from tintlab.sources.tables import read_form_table, table_path
from tintlab.streaming import alerts, ingest, kpis


def _landing(tables_dir: str, name: str) -> str:
    # A file stream source reads folders or globs; the one-character class makes
    # the glob match exactly this file.
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _store(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[SnapshotStore, str]:
    root = run_folder(spark, purpose)
    base = {t: table_path(tables_dir, t) for t in (QC_TABLE, QA_TABLE, REF_TABLE)}
    return SnapshotStore(spark, f"{root}/tables", base=base), f"{root}/checkpoint"


def stream_qc_form_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, cp = _store(spark, tables_dir, "stream_qc_form_upsert")
    ingest.start_qc_form_upsert(spark, _landing(tables_dir, "qc_form_batch"), store, cp).awaitTermination()
    return store.read(QC_TABLE)


def stream_qc_form_upsert_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert QC extracts in the order they landed, one micro-batch each; later ones correct earlier ones.

    Every extract is put into the landing folder as it was and the stream picks it up
    from its checkpoint, as a scheduled run would.
    """
    store, cp = _store(spark, tables_dir, "stream_qc_form_upsert_batches")
    landing = run_folder(spark, "landing")
    # Sorted into extracts once, so that each is read without the others.
    extracts = run_folder(spark, "extracts")
    read_form_table(spark, tables_dir, "qc_form_landings").write.partitionBy("landed_on").parquet(extracts)
    landed = spark.read.parquet(extracts)
    for (day,) in landed.select("landed_on").distinct().sort("landed_on").collect():
        landed.filter(F.col("landed_on") == day).drop("landed_on").write.parquet(f"{landing}/{day}")
        ingest.start_qc_form_upsert(spark, f"{landing}/*", store, cp).awaitTermination()
    return store.read(QC_TABLE)


def stream_qa_form_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, cp = _store(spark, tables_dir, "stream_qa_form_upsert")
    ingest.start_qa_form_upsert(spark, _landing(tables_dir, "qa_form_batch"), store, cp).awaitTermination()
    return store.read(QA_TABLE)


def stream_first_pass_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, cp = _store(spark, tables_dir, "stream_first_pass_yield")
    kpis.start_first_pass_yield(spark, _landing(tables_dir, QC_TABLE), store, cp).awaitTermination()
    return kpis.first_pass_yield_table(store)


def stream_failures_by_criterion(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, cp = _store(spark, tables_dir, "stream_failures_by_criterion")
    kpis.start_failures_by_criterion(spark, _landing(tables_dir, QC_TABLE), store, cp).awaitTermination()
    return kpis.failures_by_criterion_table(store)


def stream_repeat_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots that failed two inspection rounds in a row, alerted while the inspections stream in."""
    root = run_folder(spark, "stream_repeat_failure_alerts")
    source = kpis.inspection_stream(spark, _landing(tables_dir, QC_TABLE))
    alerts.start_repeat_failure_alerts(source, f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    return alerts.read_alerts(spark, f"{root}/alerts")
