"""Every job with reference SQL returns the same multiset of rows as the SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import diff, duck, rows_of_duck, rows_of_spark, same_multiset, sql_names, sql_text
from tintlab import ingest, jobs
from tintlab.operators import enrich, forms
from tintlab.sources.store import SnapshotStore
from tintlab.streaming import jobs as stream_jobs
from tintlab.sources.tables import read_form_table, read_table

LOAD_TIME = dt.datetime(2026, 7, 1, 8, 30, 0)

# Jobs whose rows carry the run's load time: compared with a fixed load time instead.
TIMED = {
    "qc_normalize",
    "qa_normalize",
    "ref_normalize",
    "qc_enrich",
    "qa_enrich",
    "ingest_qc_upsert",
    "ingest_qc_insert_only",
    "ingest_qc_reset",
    "ingest_qa_upsert",
    "ingest_qa_insert_only",
    "ingest_qa_reset",
    "replace_product_master",
}


def _store(spark, d):
    import tempfile

    base = {t: f"{d}/{t}.parquet" for t in ("qc_inspections", "qa_complaints", "product_ref")}
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), base=base)


def _timed_frame(spark, d, name):
    from tintlab.ingest import stage

    if name.startswith("ingest_qc_"):
        mode = name.removeprefix("ingest_qc_")
        return ingest.ingest_qc(_store(spark, d), read_form_table(spark, d, "qc_form_batch"), mode, LOAD_TIME).snapshot
    if name.startswith("ingest_qa_"):
        mode = name.removeprefix("ingest_qa_")
        return ingest.ingest_qa(_store(spark, d), read_form_table(spark, d, "qa_form_batch"), mode, LOAD_TIME).snapshot
    if name == "replace_product_master":
        return ingest.replace_product_master(_store(spark, d), read_form_table(spark, d, "ref_form_batch"), LOAD_TIME).snapshot
    if name == "qc_normalize":
        return forms.normalize_qc(read_form_table(spark, d, "qc_form_batch"), LOAD_TIME)
    if name == "qa_normalize":
        return forms.normalize_qa(read_form_table(spark, d, "qa_form_batch"), LOAD_TIME)
    if name == "ref_normalize":
        return forms.normalize_ref(read_form_table(spark, d, "ref_form_batch"), LOAD_TIME)
    lookup = enrich.ref_lookup(read_table(spark, d, "product_ref"))
    if name == "qc_enrich":
        return enrich.enrich_qc(stage(forms.normalize_qc(read_form_table(spark, d, "qc_form_batch"), LOAD_TIME)), lookup)
    return enrich.enrich_qa(stage(forms.normalize_qa(read_form_table(spark, d, "qa_form_batch"), LOAD_TIME)), lookup)


# Jobs that keep "any one" of rows tied at a lot's top round; the odd tables hold such
# ties with differing content, so there they are checked by test_latest_round instead.
TIE_DEPENDENT = {"latest_round_per_lot", "qc_max_rounds", "qc_monthly_failure", "qc_overview"}


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, name, which, request):
    if which == "odd_dir" and name in TIE_DEPENDENT:
        pytest.skip("ties at the top round may resolve either way")
    d = request.getfixturevalue(which)
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    df = _timed_frame(spark, d, name) if name in TIMED else job(spark, d)
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_duck(duck(d, LOAD_TIME), sql_text(name))
    assert s_cols == d_cols
    assert same_multiset(s_rows, d_rows), diff(s_rows, d_rows)
