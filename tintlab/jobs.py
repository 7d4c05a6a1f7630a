"""Runnable jobs over a tables folder.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the warehouse
tables (``qc_inspections``, ``qa_complaints``, ``product_ref``) and the incoming
form extracts (``qc_form_batch``, ``qa_form_batch``, ``ref_form_batch``) as
``<name>.parquet``. Jobs return a DataFrame; reports are lazy plans that the
caller writes or collects.

Jobs that change a table (ingest, delete, clear, master replacement) commit the
new snapshot to a fresh :class:`SnapshotStore` under the session's checkpoint
folder, starting from the tables in ``tables_dir`` (which are only read), and
return the committed snapshot. Their load time is the moment the job runs.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tintlab import ingest as _ingest
from tintlab.operators import codes, forms, loading
from tintlab.operators import reshape
from tintlab.operators.components import linked_case_groups as _linked_case_groups
from tintlab.operators.enrich import enrich_qa, enrich_qc, missing_codes, ref_lookup as _ref_lookup
from tintlab.plans import audits, history, metrics, patterns, reports
from tintlab.schemas import (
    QA_EXTRACT,
    QA_TABLE,
    QC_EXTRACT,
    QC_TABLE,
    REF_EXTRACT,
    REF_TABLE,
)
from tintlab.session import run_folder, stage
from tintlab.sources.store import SnapshotStore
from tintlab.sources.tables import read_form_table, read_table, table_path

_log = logging.getLogger(__name__)

QC_FORM = "qc_form_batch"
QA_FORM = "qa_form_batch"
REF_FORM = "ref_form_batch"


def _qc(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, QC_TABLE)


def _qa(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, QA_TABLE)


def _ref(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, REF_TABLE)


def _load_time() -> dt.datetime:
    return _ingest.now_utc()


def _qc_batch(spark: SparkSession, d: str) -> DataFrame:
    return _ingest.stage(forms.normalize_qc(read_form_table(spark, d, QC_FORM), _load_time()))


def _qa_batch(spark: SparkSession, d: str) -> DataFrame:
    return _ingest.stage(forms.normalize_qa(read_form_table(spark, d, QA_FORM), _load_time()))


def _ref_batch(spark: SparkSession, d: str) -> DataFrame:
    return _ingest.stage(forms.normalize_ref(read_form_table(spark, d, REF_FORM), _load_time()))


def _store(spark: SparkSession, d: str, purpose: str) -> SnapshotStore:
    base = {t: table_path(d, t) for t in (QC_TABLE, QA_TABLE, REF_TABLE)}
    return SnapshotStore(spark, run_folder(spark, purpose), base=base)


def _publish(rows: DataFrame, name: str) -> DataFrame:
    """Write rows that belong to a job's report, make them the view ``name`` and log where they are."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    written = rows.sparkSession.read.parquet(path)
    written.createOrReplaceTempView(name)
    _log.info("%s: %d rows in %s", name, written.count(), path)
    return written


def _report(result: _ingest.IngestResult) -> DataFrame:
    """Log a load's counts, publish all its unknown codes and skipped rows, and return the table."""
    _log.info("%s, %s: %s", result.table, result.mode, ", ".join(f"{name} {n}" for name, n in result.counts.items()))
    for name, rows in (("missing_codes", result.missing_codes), ("skipped_rows", result.skipped)):
        if rows is not None:
            _publish(rows, f"{result.table}_{name}")
    return result.snapshot


# ---- form extracts -------------------------------------------------------


def form_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The QC extract with the reader's null tokens applied to every raw cell."""
    return forms.apply_reader_nulls(read_form_table(spark, tables_dir, QC_FORM))


def drop_empty_form_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The QC extract after null tokens, without rows whose every column is NULL."""
    return forms.drop_empty_rows(forms.apply_reader_nulls(read_form_table(spark, tables_dir, QC_FORM)))


def validate_form_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per form (qa, qc, ref): whether its required headers are present, and which are missing."""
    checks = [
        forms.check_headers(read_form_table(spark, tables_dir, QA_FORM), QA_EXTRACT),
        forms.check_headers(read_form_table(spark, tables_dir, QC_FORM), QC_EXTRACT),
        forms.check_headers(read_form_table(spark, tables_dir, REF_FORM), REF_EXTRACT),
    ]
    return spark.createDataFrame(
        [(c.form, c.ok, c.missing) for c in checks], "form string, ok boolean, missing array<string>"
    )


def qc_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _qc_batch(spark, tables_dir)


def qa_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _qa_batch(spark, tables_dir)


def ref_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ref_batch(spark, tables_dir)


def qa_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forms.qa_stats(_qa_batch(spark, tables_dir))


def qc_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forms.qc_stats(_qc_batch(spark, tables_dir))


def ref_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forms.ref_stats(_ref_batch(spark, tables_dir))


# ---- enrichment ----------------------------------------------------------


def ref_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ref_lookup(_ref(spark, tables_dir))


def qc_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_qc(_qc_batch(spark, tables_dir), _ref_lookup(_ref(spark, tables_dir)))


def qa_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_qa(_qa_batch(spark, tables_dir), _ref_lookup(_ref(spark, tables_dir)))


def qc_missing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_codes(_qc_batch(spark, tables_dir), _ref(spark, tables_dir))


def qa_missing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_codes(_qa_batch(spark, tables_dir), _ref(spark, tables_dir))


def qc_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forms.preview(_qc_batch(spark, tables_dir), "qc_unique_id", forms.QC_PREVIEW_COLUMNS, lambda rows: enrich_qc(rows, _ref_lookup(_ref(spark, tables_dir))))


def qa_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forms.preview(_qa_batch(spark, tables_dir), "unique_id", complete=lambda rows: enrich_qa(rows, _ref_lookup(_ref(spark, tables_dir))))


def ref_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forms.preview(_ref_batch(spark, tables_dir), "product_code")


# ---- batch against stored table -----------------------------------------


def existing_qa_case_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.existing_keys(_qa_batch(spark, tables_dir), _qa(spark, tables_dir), "case_id")


def existing_qa_unique_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.existing_keys(_qa_batch(spark, tables_dir), _qa(spark, tables_dir), "unique_id")


def existing_qc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.existing_keys(_qc_batch(spark, tables_dir), _qc(spark, tables_dir), "qc_unique_id")


def qc_upsert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.upsert_counts(_qc_batch(spark, tables_dir), _qc(spark, tables_dir), "qc_unique_id")


def qa_upsert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.upsert_counts(_qa_batch(spark, tables_dir), _qa(spark, tables_dir), "case_id")


def qc_skipped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = loading.rows_with_stored_key(_qc_batch(spark, tables_dir), _qc(spark, tables_dir), "qc_unique_id")
    return rows.select(loading.QC_SKIPPED_COLUMNS)


def qa_skipped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = loading.rows_with_stored_key(_qa_batch(spark, tables_dir), _qa(spark, tables_dir), "unique_id")
    return rows.select(loading.QA_SKIPPED_COLUMNS)


def qc_upload_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = enrich_qc(_qc_batch(spark, tables_dir), _ref_lookup(_ref(spark, tables_dir)))
    return loading.qc_upload_summary(batch, _qc(spark, tables_dir), _ref(spark, tables_dir))


def qa_upload_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = enrich_qa(_qa_batch(spark, tables_dir), _ref_lookup(_ref(spark, tables_dir)))
    return loading.qa_upload_summary(batch, _qa(spark, tables_dir), _ref(spark, tables_dir))


# ---- table changes -------------------------------------------------------


def qa_delete_by_unique_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete stored complaints whose unique_id the complaint extract carries; commit and return the table."""
    store = _store(spark, tables_dir, "qa_delete")
    return _ingest.delete_rows(store, QA_TABLE, _qa_batch(spark, tables_dir), "unique_id")


def qc_delete_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete stored inspections whose qc_unique_id the QC extract carries; commit and return the table."""
    store = _store(spark, tables_dir, "qc_delete")
    return _ingest.delete_rows(store, QC_TABLE, _qc_batch(spark, tables_dir), "qc_unique_id")


def clear_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty the complaint and inspection tables; one row per table with the rows it held."""
    store = _store(spark, tables_dir, "clear")
    removed = [(t, _ingest.clear_table(store, t)) for t in (QA_TABLE, QC_TABLE)]
    return spark.createDataFrame(removed, "table_name string, rows_removed bigint")


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each warehouse table; a table that is missing or unreadable counts 0.

    Each count runs inside its own guard (three small jobs), so a damaged table
    shows as 0 instead of failing the whole status panel.
    """
    counts = []
    for t in (QA_TABLE, QC_TABLE, REF_TABLE):
        try:
            n = spark.read.parquet(table_path(tables_dir, t)).count()
        except Exception:
            n = 0
        counts.append((t, n))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _ingest_qc(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    store = _store(spark, tables_dir, f"ingest_qc_{mode}")
    return _report(_ingest.ingest_qc(store, read_form_table(spark, tables_dir, QC_FORM), mode))


def _ingest_qa(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    store = _store(spark, tables_dir, f"ingest_qa_{mode}")
    return _report(_ingest.ingest_qa(store, read_form_table(spark, tables_dir, QA_FORM), mode))


def ingest_qc_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_qc(spark, tables_dir, "upsert")


def ingest_qc_upsert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the QC extract by upsert and report the upload in one row: counts, unknown codes and the table's new size."""
    store = _store(spark, tables_dir, "ingest_qc_report")
    return _ingest.upload_report(_ingest.ingest_qc(store, read_form_table(spark, tables_dir, QC_FORM), "upsert"))


def ingest_qc_insert_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_qc(spark, tables_dir, "insert_only")


def ingest_qc_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_qc(spark, tables_dir, "reset")


def ingest_qa_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_qa(spark, tables_dir, "upsert")


def ingest_qa_insert_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_qa(spark, tables_dir, "insert_only")


def ingest_qa_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_qa(spark, tables_dir, "reset")


def replace_product_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir, "replace_master")
    return _report(_ingest.replace_product_master(store, read_form_table(spark, tables_dir, REF_FORM)))


def upload_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each way of loading the waiting extracts would do; the tables stay as they are.

    The rows that insert-only loading would skip become the views ``qc_inspections_skipped_rows`` and
    ``qa_complaints_skipped_rows``.
    """
    raw = (read_form_table(spark, tables_dir, f) for f in (QC_FORM, QA_FORM, REF_FORM))
    report, skipped = _ingest.compare_loads(*raw, _qc(spark, tables_dir), _qa(spark, tables_dir), _ref(spark, tables_dir))
    for table, rows in skipped.items():
        _publish(rows, f"{table}_skipped_rows")
    named = report.withColumn("mode", F.when(F.col("mode") == "reset", "reset_all").otherwise(F.col("mode")))
    return named.select("table_name", "mode", "batch_rows", "updated", "inserted", "skipped", "removed", "missing_codes", "table_rows")


# ---- reports -------------------------------------------------------------


def chemicals_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.chemicals_long(_qc(spark, tables_dir))


def criteria_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.criteria_long(_qc(spark, tables_dir))


def latest_round_per_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.latest_round_per_lot(_qc(spark, tables_dir))


def qc_chemical_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qc_chemical_summary(_qc(spark, tables_dir))


def qc_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qc_overview(_qc(spark, tables_dir))


def qa_qc_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qa_qc_linked(_qa(spark, tables_dir), _qc(spark, tables_dir))


def qa_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qa_base(_qa(spark, tables_dir))


def qc_first_pass_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qc_first_pass_yield(_qc(spark, tables_dir))


def qc_failure_by_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qc_failure_by_criteria(_qc(spark, tables_dir))


def qc_failure_by_criteria_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qc_failure_by_criteria_unique(_qc(spark, tables_dir))


def qc_max_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qc_max_rounds(_qc(spark, tables_dir))


def qc_monthly_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qc_monthly_failure(_qc(spark, tables_dir))


def qc_failure_with_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qc_failure_with_country(_qc(spark, tables_dir), _qa(spark, tables_dir))


def qc_repeat_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qc_repeat_offenders(_qc(spark, tables_dir))


def qa_problem_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qa_problem_summary(_qa(spark, tables_dir))


def qc_color_with_chemicals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qc_color_with_chemicals(_qc(spark, tables_dir))


def qc_lot_criteria_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qc_lot_criteria_pivot(_qc(spark, tables_dir))


# ---- KPIs ----------------------------------------------------------------


def kpi_first_pass_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.kpi_first_pass_yield(_qc(spark, tables_dir))


def kpi_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.kpi_failures(_qc(spark, tables_dir))


def kpi_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.kpi_completion(_qa(spark, tables_dir))


def kpi_criteria_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.kpi_criteria_totals(_qc(spark, tables_dir))


def kpi_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.kpi_date_range(_qc(spark, tables_dir), dt.date(2024, 1, 1), dt.date(2024, 6, 1))


# ---- audits and analyses -------------------------------------------------


def complaint_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.complaint_risk_summary(_qa(spark, tables_dir), _qc(spark, tables_dir))


def lot_round_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.lot_round_history(_qc(spark, tables_dir))


def chemical_usage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.chemical_usage_by_month(_qc(spark, tables_dir))


def orphan_codes_in_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_codes_in_tables(_qc(spark, tables_dir), _qa(spark, tables_dir), _ref(spark, tables_dir))


def master_duplicate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.master_duplicate_codes(_ref(spark, tables_dir))


def stale_product_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.stale_product_attributes(_qc(spark, tables_dir), _qa(spark, tables_dir), _ref(spark, tables_dir))


def complaint_lots_without_inspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.complaint_lots_without_inspection(_qa(spark, tables_dir), _qc(spark, tables_dir))


def monthly_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.monthly_quality_scorecard(_qc(spark, tables_dir), _qa(spark, tables_dir))


def measurement_profile_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.measurement_profile_by_code(_qc(spark, tables_dir))


def approx_distinct_lots_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.approx_distinct_lots_by_month(_qc(spark, tables_dir))


def approx_measurement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.approx_measurement_quantiles(_qc(spark, tables_dir))


def linked_case_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _linked_case_groups(_qa(spark, tables_dir), _qc(spark, tables_dir))


def failures_by_criterion_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fail/pass/tested counts per criterion over every inspection round."""
    return audits.failures_by_criterion_month(_qc(spark, tables_dir))


def rounds_to_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots per month of first inspection by the round at which they first passed."""
    return audits.rounds_to_pass(_qc(spark, tables_dir))


def adjustment_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each failed criterion passed in the next round, by the chemical used."""
    return audits.adjustment_outcomes(_qc(spark, tables_dir))


def out_of_control_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laboratory readings more than three standard deviations from their product's mean."""
    return audits.out_of_control_readings(_qc(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each rule of the stored tables; the rows themselves become the view ``rule_violations``."""
    report, offending = audits.data_quality_report(_qc(spark, tables_dir), _qa(spark, tables_dir))
    offending.createOrReplaceTempView("rule_violations")
    return report


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dashboard figures of 2024 per product series and brand."""
    months = (dt.date(2024, 1, 1), dt.date(2024, 12, 1))
    return metrics.dashboard_kpis(_qc(spark, tables_dir), _qa(spark, tables_dir), ("product_series", "brand"), months)


def attributes_at_inspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inspection with the product attributes that the master held on its date."""
    return history.attributes_at_inspection(_qc(spark, tables_dir), _ref(spark, tables_dir))


def complaints_around_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed inspection with the complaints about its product in the 30 days before and after."""
    return history.complaints_around_failures(_qc(spark, tables_dir), _qa(spark, tables_dir), days=30)


def time_to_first_complaint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long lots stay free of complaints, for lots that ever failed and lots that never did."""
    return history.time_to_first_complaint(_qc(spark, tables_dir), _qa(spark, tables_dir))


def open_complaint_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints without complete follow-up, with the inspection results of their lot."""
    return history.open_complaint_worklist(_qa(spark, tables_dir), _qc(spark, tables_dir))


def measurement_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slow shifts in a product's readings, by two-sided cumulative sums."""
    return patterns.measurement_drift(_qc(spark, tables_dir))


def criteria_failing_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of test criteria that fail in the same lots."""
    return patterns.criteria_failing_together(_qc(spark, tables_dir))


def quality_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspection figures with subtotals for every combination of month and four product attributes."""
    return patterns.quality_cube(_qc(spark, tables_dir))


def round_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots by the results of their rounds in order, such as failed, adjusted, passed."""
    return patterns.round_paths(_qc(spark, tables_dir))


def distinct_lots_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lots inspected in every range of months, estimated from stored monthly sketches."""
    return patterns.distinct_lots_by_range(stage(patterns.monthly_lot_sketches(_qc(spark, tables_dir)), "lot-sketches"))


def suggest_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For product codes in the waiting extracts that the master lacks, the most similar ones that it holds."""
    qc, qa, ref = _qc_batch(spark, tables_dir), _qa_batch(spark, tables_dir), _ref(spark, tables_dir)
    unknown = stage(missing_codes(qc.select("product_code").union(qa.select("product_code")), ref), "unknown-codes")
    return codes.suggest_codes(unknown, ref, qc, qa)


def master_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the waiting master extract would add, remove or change, and the stored rows concerned."""
    return audits.master_change_impact(_ref_batch(spark, tables_dir), _ref(spark, tables_dir), _qc(spark, tables_dir), _qa(spark, tables_dir))


def report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the tables and reports as views for SQL and list what each holds."""
    return reports.describe_views(spark, reports.register_views(_qc(spark, tables_dir), _qa(spark, tables_dir), _ref(spark, tables_dir)))


def refresh_product_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the product attributes of stored rows up to the master, in both tables; returns the inspections."""
    store = _store(spark, tables_dir, "refresh_attributes")
    _ingest.refresh_product_attributes(store)
    return store.read(QC_TABLE)


def nightly_load_and_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load master, inspections and complaints, report what each load did, and return the scorecard of the new tables."""
    store = _store(spark, tables_dir, "nightly_load")
    for r in _ingest.nightly_load(store, *(read_form_table(spark, tables_dir, f) for f in (REF_FORM, QC_FORM, QA_FORM))):
        _report(r)
    return audits.scorecard_with_unlisted_codes(store.read(QC_TABLE), store.read(QA_TABLE), store.read(REF_TABLE))
