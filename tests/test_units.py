"""Hand-built rows: worked examples, cleaning rules, load modes and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tintlab.functions import cleaning as C
from tintlab.ingest import stage
from tintlab.operators import enrich, forms, loading, reshape
from tintlab.plans import reports
from tintlab.schemas import QA_SCHEMA, QC_EXTRACT, QC_SCHEMA, REF_SCHEMA, STATUS_FAIL, STATUS_PASS

LOAD = dt.datetime(2026, 1, 2, 3, 4, 5)
TS0 = dt.datetime(2025, 1, 1)


def qc_rows(spark, rows: list[dict]):
    """Inspection rows from partial dicts; unspecified columns are NULL."""
    full = [tuple(r.get(f.name) for f in QC_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, QC_SCHEMA)


def qa_rows(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in QA_SCHEMA.fields) for r in rows], QA_SCHEMA)


def ref_rows(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in REF_SCHEMA.fields) for r in rows], REF_SCHEMA)


def raw_qc(spark, rows: list[dict]):
    headers = [h for h, _ in QC_EXTRACT.columns] + ["unnamed_45"]
    return spark.createDataFrame([tuple(r.get(h) for h in headers) for r in rows], ", ".join(f"{h} string" for h in headers))


# ---- cleaning --------------------------------------------------------------


def test_reader_tokens_are_exact_and_trimming_follows(spark):
    vals = ["NA", " NA ", "nan", " nan ", "None", "-", "  ", "　ผ่าน\xa0", "x​", None, "#N/A", "n/a "]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = [r[0] for r in df.select(C.form_cell("c")).collect()]
    # ' NA ' is not a reader token (spaces) and stays "NA" after trimming; ' nan ' trims to 'nan' -> NULL.
    assert got == [None, "NA", None, None, None, "-", None, "ผ่าน", "x​", None, None, "n/a"]


def test_trim_matches_python_strip(spark):
    ws = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())
    samples = [ws + "a b" + ws, "\x1c\x1fz\x85", "ไม่ผ่าน ", "plain", ""]
    df = spark.createDataFrame([(s,) for s in samples], "c string")
    assert [r[0] for r in df.select(C.trim_unicode("c")).collect()] == [s.strip() for s in samples]


def test_clean_is_idempotent(spark):
    vals = [" a ", "nan", "\tNone\t", "b", None, "  x  y  "]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    once = df.select(C.clean_text("c").alias("c"))
    twice = once.select(C.clean_text("c").alias("c"))
    assert once.collect() == twice.collect()


def test_dates_numbers_and_pass_fail(spark):
    df = spark.createDataFrame(
        [
            ("2024-05-29", "3", "1.5", STATUS_PASS),
            ("2024-05-29 13:45:00", "3.0", "1,234", STATUS_FAIL),
            ("29/05/2024", "1.5", "inf", "รอผล"),
            ("45810", "x", "1e3", None),
            ("2024-02-30", "2e0", "-.5", "n/a"),
        ],
        "d string, i string, f string, s string",
    )
    rows = df.select(C.parse_date("d"), C.parse_integral("i"), C.parse_double("f"), C.pass_fail("s")).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2024, 5, 29), 3, 1.5, True),
        (dt.date(2024, 5, 29), 3, None, False),
        (None, None, None, None),
        (None, None, 1000.0, None),
        (None, 2, -0.5, None),
    ]


# ---- forms -----------------------------------------------------------------


def test_qc_keys_and_dropped_rows(spark):
    raw = raw_qc(
        spark,
        [
            {"caseid": " C1 ", "qc_date": "2024-01-05", "product_code": "P", "lot": "L", "qc_no": "2.0", "status": STATUS_PASS},
            {"caseid": "C2", "qc_date": "bad-date", "qc_no": "x"},  # no round: key ends in _NA
            {"caseid": "  ", "status": STATUS_PASS},  # blank case id: dropped
            {"unnamed_45": "note only"},  # only the unmapped column: kept by the empty-row rule, no case id
            {},  # fully empty
        ],
    )
    out = forms.normalize_qc(raw, LOAD).orderBy("case_id").collect()
    assert [r.qc_unique_id for r in out] == ["C1_2024-01-05_P_L_2", "C2____NA"]
    assert out[0].qc_number == 2 and out[0].upload_timestamp == LOAD
    assert forms.drop_empty_rows(forms.apply_reader_nulls(raw)).count() == 4


def test_qa_key_keeps_case_without_date_or_store(spark):
    raw = spark.createDataFrame(
        [("C", None, None), (None, None, None), (None, "2024-01-01", " Shop ")],
        "case_id string, case_date string, store_name string",
    )
    from tintlab.schemas import QA_EXTRACT

    out = forms.normalize_qa(raw, LOAD, QA_EXTRACT).orderBy("unique_id").collect()
    assert [r.unique_id for r in out] == ["C__", "_2024-01-01_Shop"]


def test_header_check_is_exact(spark):
    df = spark.createDataFrame([("a",)], "CaseID string")
    chk = forms.check_headers(df, QC_EXTRACT)
    assert not chk.ok and chk.missing == ["caseid", "qc_date", "base", "product_code", "lot", "qc_no", "status"]
    with pytest.raises(forms.FormValidationError):
        forms.require_headers(df, QC_EXTRACT)


# ---- enrichment ------------------------------------------------------------


def test_enrich_qa_overrides_with_master_nulls_and_keeps_form_values_otherwise(spark):
    ref = ref_rows(
        spark,
        [
            {"product_code": "K", "brand": None, "product_name": "master", "updated_at": TS0},
            {"product_code": "D", "brand": "old", "updated_at": TS0},
            {"product_code": "D", "brand": "new", "updated_at": TS0 + dt.timedelta(days=1)},
        ],
    )
    qa = qa_rows(spark, [{"unique_id": "1", "product_code": "K", "brand": "X"}, {"unique_id": "2", "product_code": "U", "brand": "X"},
                         {"unique_id": "3", "product_code": "D", "brand": "X"}, {"unique_id": "4", "brand": "X"}])
    lookup = enrich.ref_lookup(ref)
    got = {r.unique_id: (r.brand, r.product_name) for r in enrich.enrich_qa(qa, lookup).collect()}
    assert got == {"1": (None, "master"), "2": ("X", None), "3": ("new", None), "4": ("X", None)}
    qc = qc_rows(spark, [{"qc_unique_id": "a", "case_id": "c", "product_code": "U", "brand": "X"}])
    assert enrich.enrich_qc(qc, lookup).first().brand is None


# ---- reports: worked examples ---------------------------------------------


def test_chemical_sum_over_rounds(spark):
    qc = qc_rows(
        spark,
        [
            {"case_id": "c", "product_code": "P", "lot": "L", "base": "A", "qc_number": 1, "inspection_date": dt.date(2024, 3, 5),
             "chemical_1": "น้ำ", "quantity_1_pct": 2.0, "d2_1_color_upper": 0.575, "d2_2_color_lower": -0.575},
            {"case_id": "c", "product_code": "P", "lot": "L", "base": "A", "qc_number": 2, "inspection_date": dt.date(2024, 3, 9),
             "chemical_1": "น้ำ", "quantity_1_pct": 1.0},
        ],
    )
    row = reports.qc_chemical_summary(qc).first()
    assert row.total_quantity_pct == 3.0
    assert row.inspection_month == dt.date(2024, 3, 1)
    assert (row.color_upper_qc1, row.color_lower_qc1) == (0.58, -0.58)


def test_failure_counted_per_round_and_once_per_lot(spark):
    base = {"case_id": "c", "product_code": "P", "lot": "L", "base": "A", "inspection_date": dt.date(2024, 3, 5)}
    qc = qc_rows(spark, [{**base, "qc_number": 1, "t2_color": False}, {**base, "qc_number": 2, "t2_color": False}])
    every = reports.qc_failure_by_criteria(qc).filter(F.col("criteria_name").startswith("T2")).first()
    once = reports.qc_failure_by_criteria_unique(qc).filter(F.col("criteria_name").startswith("T2")).first()
    assert (every.fail_count, every.total_tested) == (2, 2)
    assert (once.fail_count, once.pass_count, once.total_lots) == (1, 0, 1)


def test_latest_round_null_rounds_lowest_and_flag_once(spark):
    t = TS0
    qc = qc_rows(
        spark,
        [
            {"case_id": "c", "product_code": "P", "lot": None, "qc_number": None, "status": "a", "upload_timestamp": t},
            {"case_id": "c", "product_code": "P", "lot": None, "qc_number": 2, "status": "b", "upload_timestamp": t},
            {"case_id": "c", "product_code": "P", "lot": None, "qc_number": 2, "status": "c", "upload_timestamp": t + dt.timedelta(1)},
            {"case_id": "c", "product_code": "Q", "lot": "L", "qc_number": 1, "status": "d", "upload_timestamp": t},
            {"case_id": "c", "product_code": "Q", "lot": "L", "qc_number": 1, "status": "d", "upload_timestamp": t},
        ],
    )
    latest = {(r.product_code, r.lot): r.status for r in reshape.latest_round_per_lot(qc).collect()}
    assert latest == {("P", None): "c", ("Q", "L"): "d"}
    flags = reshape.flag_latest_round(qc).groupBy("product_code").agg(F.sum("is_latest").alias("n")).collect()
    assert {r.product_code: r.n for r in flags} == {"P": 1, "Q": 1}
    pivot = reports.qc_lot_criteria_pivot(qc).filter(F.col("product_code") == "P").first()
    assert pivot.final_status == "c" and pivot.max_qc_rounds == 2


def test_risk_flags(spark):
    qa = qa_rows(spark, [{"unique_id": "u", "case_id": "k", "product_code": "P", "lot": lot} for lot in ("L1", "L2", "L3", "L4")]
                 + [{"unique_id": "v", "case_id": "k", "product_code": "P", "lot": None}])
    qc = qc_rows(spark, [{"case_id": "c", "product_code": "P", "lot": "L1", "status": STATUS_FAIL},
                         {"case_id": "c", "product_code": "P", "lot": "L2", "status": STATUS_PASS},
                         {"case_id": "c", "product_code": "P", "lot": "L3", "status": None}])
    got = sorted((r.lot, r.risk_flag) for r in reports.qa_qc_linked(qa, qc).collect())
    assert got == [("L1", "🔴 High Risk"), ("L2", "🟡 Investigate"), ("L3", "Unknown"), ("L4", "No QC Data")]


def test_problem_group_and_flags(spark):
    qa = qa_rows(spark, [{"unique_id": "1", "problem_type": "　", "problem": " peel ", "action_details": " \t"},
                         {"unique_id": "2", "problem_type": None, "problem": None, "person_in_charge": "p"}])
    got = {r.complaint_date or r.problem_group: (r.has_action, r.has_pic) for r in reports.qa_base(qa).collect()}
    assert got == {"peel": (0, 0), "ไม่ระบุ": (0, 1)}


# ---- load modes ------------------------------------------------------------


def test_qa_upsert_replaces_whole_cases_and_keeps_null_cases(spark):
    stored = qa_rows(spark, [{"unique_id": "A_1_s1", "case_id": "A"}, {"unique_id": "A_1_s2", "case_id": "A"},
                             {"unique_id": "_1_s3", "case_id": None}, {"unique_id": "B_1_s1", "case_id": "B"}])
    batch = qa_rows(spark, [{"unique_id": "A_2_s1", "case_id": "A"}, {"unique_id": "A_2_s1", "case_id": "A"},
                            {"unique_id": "_2_s9", "case_id": None}])
    new = loading.upsert_snapshot(stored, batch, "case_id")
    assert sorted(r.unique_id for r in new.collect()) == ["A_2_s1", "A_2_s1", "B_1_s1", "_1_s3", "_2_s9"]
    counts = loading.upsert_counts(batch, stored, "case_id").first()
    assert (counts.updated, counts.inserted) == (2, 1)


def test_insert_only_and_upsert_laws(spark):
    stored = qc_rows(spark, [{"qc_unique_id": k, "case_id": "c", "status": "old"} for k in ("a", "b")])
    batch = qc_rows(spark, [{"qc_unique_id": k, "case_id": "c", "status": "new"} for k in ("b", "c", "c")])
    ins = loading.insert_only_snapshot(stored, batch, "qc_unique_id")
    assert sorted((r.qc_unique_id, r.status) for r in ins.collect()) == [("a", "old"), ("b", "old"), ("c", "new"), ("c", "new")]
    once = loading.upsert_snapshot(stored, batch, "qc_unique_id")
    twice = loading.upsert_snapshot(once, batch, "qc_unique_id")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    c = loading.upsert_counts(batch, stored, "qc_unique_id").first()
    assert c.updated + c.inserted == batch.count()


# ---- plan shape ------------------------------------------------------------


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans_and_single_scan_unpivot(spark, sf0001):
    from tintlab import jobs

    for name in ("qc_chemical_summary", "qc_overview", "qa_qc_linked", "kpi_failures"):
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "Python" not in plan and "ArrowEval" not in plan
    chem = _plan(jobs.chemicals_long(spark, sf0001))
    assert chem.count("FileScan") == 1 and "Exchange" not in chem


def test_latest_round_limits_before_the_shuffle(spark, sf0001):
    from tintlab import jobs

    plan = _plan(jobs.latest_round_per_lot(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 1


def test_master_lookup_is_broadcast_when_small(spark, sf0001):
    from tintlab import jobs

    plan = _plan(jobs.qc_enrich(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_staged_batch_plans_quickly(spark):
    raw = raw_qc(spark, [{"caseid": "C", "product_code": "P", "lot": "L", "qc_no": "1"}])
    batch = stage(forms.normalize_qc(raw, LOAD))
    lookup = enrich.ref_lookup(ref_rows(spark, [{"product_code": "P", "brand": "b", "updated_at": TS0}]))
    assert enrich.enrich_qc(batch, lookup).first().brand == "b"


def test_csv_export_with_spreadsheet_headers(spark, tmp_path):
    from tintlab.schemas import QC_SPREADSHEET
    from tintlab.sources.tables import read_form

    headers = [h for h, _ in QC_SPREADSHEET.columns]
    row = {h: "" for h in headers}
    # Made-up inspection row for the test.
    row.update({"CaseID": " QC-1 ", "Date": "2024-02-03 00:00:00", "Product Code": "P1", "Lot": "L1", "QC #": "1",
                "Status": "ไม่ผ่าน", "T2 เฉดสี": " ไม่ผ่าน ", "D 4 ค่าความหนาแน่น": "1.25", "ปริมาณ 1 (%)": "NA"})
    path = tmp_path / "qc.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(f'"{h}"' for h in headers) + "\n")
        fh.write(",".join(f'"{row[h]}"' for h in headers) + "\n")
    raw = read_form(spark, str(path), "csv")
    assert raw.columns == headers
    out = forms.normalize_qc(raw, LOAD, QC_SPREADSHEET).first()
    assert out.qc_unique_id == "QC-1_2024-02-03_P1_L1_1"
    assert (out.t2_color, out.d4_density, out.quantity_1_pct, out.chemical_1) == (False, 1.25, None, None)
