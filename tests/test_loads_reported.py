"""Reports about loads, misspelt codes and changes of the master."""

from __future__ import annotations

import logging

import pandas as pd
import pytest

from tintlab import jobs
from tintlab.operators.codes import similar_codes
from tintlab.plans import patterns


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _suggestions(unknown, known):
    out = set()
    for u in set(unknown) - {None}:
        near = {k: _edits(u, k) for k in set(known) - {None}}
        least = min(near.values(), default=9)
        out |= {(u, k, d) for k, d in near.items() if d == least <= 2}
    return out


def test_similar_codes_equal_all_distances(spark):
    long = "L" * 40
    known = ["PC-001", "PC-002", "PC-010", "AB", "", "ñ漢😀-7", long, long[:-1] + "X", "12" + long, None, "PC-001"]
    unknown = ["PC-003", "PC001", "PC-0011", "BA", "B", "zzzzzz", "n漢-7", "M" + long + "N", long + "YY", "x" + long[:-2], None]
    frames = (spark.createDataFrame([(c,) for c in codes], "product_code string") for codes in (unknown, known))
    assert {tuple(r) for r in similar_codes(*frames).collect()} == _suggestions(unknown, known)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_suggestions_for_the_waiting_extracts(spark, which, request):
    d = request.getfixturevalue(which)
    got = jobs.suggest_product_codes(spark, d).toPandas()
    qc, qa = (f(spark, d).select("product_code").toPandas()["product_code"] for f in (jobs.qc_normalize, jobs.qa_normalize))
    known = pd.read_parquet(f"{d}/product_ref.parquet")["product_code"]
    unknown = (set(qc) | set(qa)) - set(known) - {None}
    assert set(got["product_code"]) == unknown
    found = got[got["suggested_code"].notna()]
    assert set(zip(found["product_code"], found["suggested_code"], found["distance"], strict=True)) == _suggestions(unknown, known)
    for column, batch in (("qc_rows", qc), ("qa_rows", qa)):
        assert dict(zip(got["product_code"], got[column], strict=True)) == {c: int((batch == c).sum()) for c in unknown}


def test_reported_loads_do_what_they_say(spark, odd_dir, caplog):
    report = {(r["table_name"], r["mode"]): r for r in jobs.upload_reports(spark, odd_dir).collect()}
    assert len(report) == 7
    loads = {
        ("qc_inspections", "upsert"): jobs.ingest_qc_upsert,
        ("qc_inspections", "insert_only"): jobs.ingest_qc_insert_only,
        ("qa_complaints", "upsert"): jobs.ingest_qa_upsert,
        ("qa_complaints", "reset_all"): jobs.ingest_qa_reset,
        ("product_ref", "overwrite"): jobs.replace_product_master,
    }
    before = {t: len(pd.read_parquet(f"{odd_dir}/{t}.parquet")) for t in ("qc_inspections", "qa_complaints", "product_ref")}
    for (table, mode), r in report.items():
        assert r["table_rows"] == before[table] - r["removed"] + r["updated"] + r["inserted"]
        assert r["batch_rows"] == r["updated"] + r["inserted"] + r["skipped"]
        if (table, mode) in loads:
            with caplog.at_level(logging.INFO, "tintlab"):
                assert loads[table, mode](spark, odd_dir).count() == r["table_rows"]
            assert f"inserted {r['inserted']}" in caplog.text
    for table, job in (("qc_inspections", jobs.qc_missing_codes), ("qa_complaints", jobs.qa_missing_codes)):
        codes = sorted(r[0] for r in job(spark, odd_dir).collect())
        assert all(report[table, m]["missing_codes"] == codes for m in ("upsert", "insert_only", "reset_all"))
        assert spark.table(f"{table}_skipped_rows").count() == report[table, "insert_only"]["skipped"] > 0


def test_master_change_impact(spark, odd_dir):
    got = {r["product_code"]: r for r in jobs.master_change_impact(spark, odd_dir).collect()}
    new = jobs.ref_normalize(spark, odd_dir).toPandas()
    tables = {t: pd.read_parquet(f"{odd_dir}/{t}.parquet") for t in ("product_ref", "qc_inspections", "qa_complaints")}
    old = tables["product_ref"]
    attributes = ["product_name", "product_type", "brand", "product_subtype", "product_series", "product_grade", "product_line"]
    expected = {}
    for code in set(new["product_code"]) | set(old["product_code"]):
        a, b = new[new["product_code"] == code], old[old["product_code"] == code]
        changed = [c for c in attributes if len(a) and len(b) and set(a[c].astype(object).where(a[c].notna(), None)) != set(b[c].astype(object).where(b[c].notna(), None))]
        if not len(a) or not len(b) or changed:
            word = "added" if not len(b) else "removed" if not len(a) else "changed"
            expected[code] = (word, changed, *(int((tables[t]["product_code"] == code).sum()) for t in ("qc_inspections", "qa_complaints")))
    assert {c: tuple(r)[1:] for c, r in got.items()} == expected
    ref = jobs._ref(spark, odd_dir)
    empty = jobs.audits.master_change_impact(ref.limit(0), ref, jobs._qc(spark, odd_dir), jobs._qa(spark, odd_dir))
    assert empty.count() == 0


def test_lots_of_any_month_range(spark, sf001):
    lots = pd.read_parquet(f"{sf001}/qc_inspections.parquet", columns=["product_code", "lot", "inspection_date"]).dropna()
    lots["month"] = pd.to_datetime(lots["inspection_date"]).dt.to_period("M")
    got = jobs.distinct_lots_by_range(spark, sf001).collect()
    assert len(got) == lots["month"].nunique() * (lots["month"].nunique() + 1) // 2
    for r in got[::40]:
        inside = lots[lots["month"].between(pd.Period(r["first_month"], "M"), pd.Period(r["last_month"], "M"))]
        exact = len(inside[["product_code", "lot"]].drop_duplicates())
        assert abs(r["lots_approx"] - exact) <= max(2, 0.04 * exact)


def test_round_paths_by_pattern(spark, sf001):
    qc = jobs._qc(spark, sf001)
    paths = {r["path"]: r["lots"] for r in patterns.round_paths(qc).collect()}
    repeated = {r["path"]: r["lots"] for r in patterns.round_paths(qc, "F(a?F)+a?P").collect()}
    assert repeated and repeated == {p: n for p, n in paths.items() if p.replace("a", "").lstrip("F") == "P" and p[0] == "F" and p.count("F") > 1}
