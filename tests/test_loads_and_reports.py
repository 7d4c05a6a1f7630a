"""Streams that share a store, header checks, upload reports, named views and long chains of linked cases."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tintlab import ingest as loads
from tintlab import jobs
from tintlab.operators import loading
from tintlab.operators.components import connected_components
from tintlab.operators.forms import FormValidationError, normalize_qc
from tintlab.operators.reshape import flag_latest_round
from tintlab.plans import audits, metrics, reports
from tintlab.schemas import DIM7, QC_EXTRACT, QC_SCHEMA, STATUS_FAIL
from tintlab.sources.store import CommitConflict, SnapshotStore
from tintlab.sources.tables import conform, read_form_table, read_table
from tintlab.streaming import ingest as streams
from tintlab.streaming import jobs as stream_jobs


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_long_shuffled_chain_is_one_component(spark):
    names = list(range(1000))
    random.Random(1).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:], strict=False)), "a long, b long")
    assert connected_components(edges).agg(F.count("*"), F.max("label")).first()[:] == (1000, 0)


def test_two_streams_on_one_store_load_all_rows(spark, sf0001):
    raw = read_form_table(spark, sf0001, "qc_form_batch")
    first, second = (raw.filter(F.pmod(F.xxhash64("lot", "product_code", "caseid"), F.lit(2)) == i) for i in (0, 1))
    store, keys = SnapshotStore(spark, folder()), 0
    for part in (first, second):
        land = folder()
        part.write.parquet(f"{land}/part")
        streams.start_qc_form_upsert(spark, f"{land}/*", store, f"{folder()}/checkpoint").awaitTermination()
        count = store.read("qc_inspections").count()
        assert count > keys
        keys = count
    assert len(store.versions("qc_inspections")) == 2


def test_stream_stops_on_a_missing_header_and_writes_nothing(spark, sf0001):
    land, store = folder(), SnapshotStore(spark, folder())
    read_form_table(spark, sf0001, "qc_form_batch").drop("lot", "status").write.parquet(f"{land}/part")
    with pytest.raises(Exception, match="lot"):
        streams.start_qc_form_upsert(spark, f"{land}/*", store, f"{folder()}/checkpoint").awaitTermination()
    assert store.versions("qc_inspections") == []


def test_upload_report_adds_up(spark, sf0001):
    r = jobs.ingest_qc_upsert_report(spark, sf0001).first()
    batch, stored = jobs.qc_enrich(spark, sf0001), read_table(spark, sf0001, "qc_inspections")
    assert r.updated + r.inserted == batch.count()
    kept = stored.join(batch.select("qc_unique_id").distinct(), "qc_unique_id", "left_anti").count()
    assert r.snapshot_rows == r.updated + r.inserted + kept
    assert r.missing_codes == sorted(x[0] for x in jobs.qc_missing_codes(spark, sf0001).select("product_code").collect())
    assert r.missing_code_count == len(r.missing_codes)


def test_bad_values_become_null(spark):
    row = conform(spark.createDataFrame([("x", "7", "2024-13-45")], "month string, qc_number string, inspection_date string"), QC_SCHEMA).first()
    assert (row.month, row.qc_number, row.inspection_date) == (None, 7, None)


def test_latest_flag_survives_a_shuffled_input(spark, sf0001):
    qc = read_table(spark, sf0001, "qc_inspections")
    flagged = flag_latest_round(qc.repartition(7)).groupBy("product_code", "lot").agg(F.sum("is_latest").alias("n"))
    assert flagged.filter("n <> 1").count() == 0
    monthly = reports.qc_monthly_failure(qc).groupBy("inspection_month").agg(F.sum(F.col("is_failed") * F.col("is_latest")).alias("n"))
    assert metrics.kpi_failures(qc).agg(F.sum("failures_latest")).first()[0] == monthly.agg(F.sum("n")).first()[0]


def test_reports_as_views_and_their_order(spark, sf0001):
    qc, qa, ref = (read_table(spark, sf0001, t) for t in ("qc_inspections", "qa_complaints", "product_ref"))
    names = reports.register_views(qc, qa, ref)
    assert len(names) == 17
    assert spark.sql("SELECT count(*) FROM v_qc_overview o JOIN product_ref USING (product_code)").first()[0] > 0
    fails = [r.fail_count for r in reports.qc_failure_by_criteria(qc, ordered=True).collect()]
    assert fails == sorted(fails, reverse=True)
    rows = [(r.inspection_month, r.product_code) for r in reports.qc_overview(qc, ordered=True).collect() if r.inspection_month and r.product_code]
    assert rows == sorted(rows)


def test_kpis_by_dimension_and_month_range(spark, sf0001):
    qc, qa = read_table(spark, sf0001, "qc_inspections"), read_table(spark, sf0001, "qa_complaints")
    months = (dt.date(2024, 2, 1), dt.date(2024, 5, 1))
    days = "BETWEEN DATE'2024-02-01' AND DATE'2024-05-31'"

    got = {r.brand: r[1:] for r in metrics.kpi_failures(qc, ("brand",), months).collect()}
    counted = flag_latest_round(qc).filter(f"inspection_date {days}").groupBy("brand")
    fails = counted.agg(F.count("*"), F.expr(f"count_if(status = '{STATUS_FAIL}')"), F.expr(f"count_if(status = '{STATUS_FAIL}' AND is_latest = 1)"))
    assert got == {r.brand: r[1:] for r in fails.collect()}

    got = {r.region: r.complaints for r in metrics.kpi_completion(qa, ("region",), months).collect()}
    assert got == {r.region: r["count"] for r in qa.filter(f"complaint_date {days}").groupBy("region").count().collect()}

    lots = reports.qc_lot_criteria_pivot(qc).filter(f"first_inspection_date {days}")
    got = {r.inspection_month: r.t1_fail for r in metrics.kpi_criteria_totals(qc, ("inspection_month",), months).collect()}
    assert got == {r[0]: r[1] for r in lots.groupBy("inspection_month").agg(F.sum("t1_fail")).collect()}


@pytest.mark.parametrize("job", [jobs.stale_product_attributes, jobs.complaint_risk_summary])
def test_same_result_without_broadcasts(spark, sf0001, job):
    expected = sorted(map(str, job(spark, sf0001).collect()))
    spark.conf.set("tintlab.broadcast.maxRows", "1")
    try:
        assert sorted(map(str, job(spark, sf0001).collect())) == expected
    finally:
        spark.conf.unset("tintlab.broadcast.maxRows")


def inspections(spark, *rows):
    return conform(spark.createDataFrame(list(rows), "qc_unique_id string, inspection_date date, status string"), QC_SCHEMA)


def stored(store):
    return sorted(r[:] for r in store.read("qc_inspections").select("qc_unique_id", "status").collect())


def test_of_two_writers_on_one_version_the_second_fails(spark):
    store = SnapshotStore(spark, folder())
    first = store.commit("qc_inspections", inspections(spark, ("a", None, "x")))
    store.append("qc_inspections", inspections(spark, ("b", None, "x")), based_on=first)
    with pytest.raises(CommitConflict):
        store.append("qc_inspections", inspections(spark, ("c", None, "x")), based_on=first)
    assert stored(store) == [("a", "x"), ("b", "x")]
    store.append("qc_inspections", inspections(spark, ("c", None, "x")))
    assert store.versions("qc_inspections") == [1, 2, 3]


def test_loads_write_only_the_months_they_touch(spark):
    store, jan, feb = SnapshotStore(spark, folder()), dt.date(2024, 1, 5), dt.date(2024, 2, 5)

    def folders():
        return {r[0].rpartition("/")[0] for r in store.read("qc_inspections").select("_metadata.file_path").distinct().collect()}

    store.commit("qc_inspections", inspections(spark, ("a", jan, "x"), ("b", jan, "x"), ("c", feb, "x"), ("d", None, "x")))
    before = folders()
    assert len(before) == 3
    store.append("qc_inspections", inspections(spark, ("e", jan, "x")))
    assert before < folders()
    batch = inspections(spark, ("a", jan, "y"), ("a", feb, "y"))
    store.rewrite(
        "qc_inspections",
        lambda rows: rows.filter("qc_unique_id = 'a'"),
        lambda rows: loading.upsert_snapshot(rows, batch, "qc_unique_id"),
    )
    assert stored(store) == [("a", "y"), ("a", "y"), ("b", "x"), ("c", "x"), ("d", "x"), ("e", "x")]
    assert len(before & folders()) == 2 and len(folders()) == 4
    assert len(store.unused_folders("qc_inspections", keep=1)) == 2
    # Nothing to change, nothing written.
    version = store.version("qc_inspections")
    assert store.append("qc_inspections", batch.limit(0)) == version
    assert store.rewrite("qc_inspections", lambda rows: rows.filter("false"), lambda rows: rows) == version


def extract(spark, **statuses):
    """A made-up QC extract with one row a case."""
    rows = [[{"case_id": case, "status": status}.get(c) for _, c in QC_EXTRACT.columns] for case, status in statuses.items()]
    return spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h, _ in QC_EXTRACT.columns))


@pytest.mark.parametrize("broadcast_rows", ["1", "1000"])
def test_upserts_write_only_their_own_rows(spark, broadcast_rows):
    root = folder()
    store = SnapshotStore(spark, root)
    spark.conf.set("tintlab.broadcast.maxRows", broadcast_rows)
    try:
        store.commit("product_ref", store.read("product_ref"))
        loads.ingest_qc(store, extract(spark, a="1", b="1", c="1", d="1"), "reset")
        for batch in ({"a": "2", "b": "2"}, {"a": "3", "e": "3"}):
            loads.ingest_qc(store, extract(spark, **batch), "upsert", tag=f"stream/{batch['a']}")
        assert stored(store) == [("a____NA", "3"), ("b____NA", "2"), ("c____NA", "1"), ("d____NA", "1"), ("e____NA", "3")]
        files = spark.read.schema(QC_SCHEMA).option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(f"{root}/qc_inspections")
        assert files.filter("case_id IS NOT NULL").count() == 8
        # Replaced rows stay hidden when other rows of their folder are deleted.
        loads.delete_rows(store, "qc_inspections", inspections(spark, ("a____NA", None, "x"), ("c____NA", None, "x")), "qc_unique_id")
        assert stored(store) == [("b____NA", "2"), ("d____NA", "1"), ("e____NA", "3")]
    finally:
        spark.conf.unset("tintlab.broadcast.maxRows")


def test_many_upserts_are_merged_and_null_keys_replace_nothing(spark):
    store = SnapshotStore(spark, folder())
    for i in range(11):
        store.upsert("qc_inspections", inspections(spark, ("a", None, str(i)), ("a", None, str(i)), (None, None, str(i))), "qc_unique_id")
    rows = store.read("qc_inspections").select("qc_unique_id", "status").collect()
    assert sorted(r.status for r in rows if r.qc_unique_id) == ["10", "10"]
    assert sorted(int(r.status) for r in rows if not r.qc_unique_id) == list(range(11))
    # The ninth replacement wrote the table anew, so only the loads around it are read.
    assert store.unused_folders("qc_inspections", keep=1)
    assert store.upsert("qc_inspections", inspections(spark, ("a", None, "x")).limit(0), "qc_unique_id") == 11


def test_load_on_existing_tables_appends_without_rewriting(spark, sf0001):
    store = SnapshotStore(spark, folder(), {"qc_inspections": f"{sf0001}/qc_inspections.parquet", "product_ref": f"{sf0001}/product_ref.parquet"})
    raw = read_form_table(spark, sf0001, "qc_form_batch")
    before = store.read("qc_inspections").count()
    r = loads.ingest_qc(store, raw, "insert_only")
    assert r.snapshot.count() == before + r.counts["inserted"]
    assert r.skipped.count() == r.counts["skipped"]
    assert any(p[0].endswith("qc_inspections.parquet") for p in r.snapshot.select(F.input_file_name()).distinct().collect())
    assert loads.ingest_qc(store, raw, "insert_only").counts["inserted"] == 0
    with pytest.raises(FormValidationError):
        loads.ingest_qc(store, raw.drop("lot"), "upsert")
    assert store.versions("qc_inspections") == [1]


def test_refreshed_attributes_follow_the_master(spark, sf0001):
    before = read_table(spark, sf0001, "qc_inspections")
    store = SnapshotStore(spark, folder(), {t: f"{sf0001}/{t}.parquet" for t in ("qc_inspections", "qa_complaints", "product_ref")})
    loads.refresh_product_attributes(store)
    qc, qa, ref = (store.read(t) for t in ("qc_inspections", "qa_complaints", "product_ref"))
    assert audits.stale_product_attributes(qc, qa, ref).filter("qc_stale + qa_stale > 0").count() == 0
    assert qc.drop(*DIM7).exceptAll(before.drop(*DIM7)).count() == 0 and qc.count() == before.count()
    unlisted = before.join(ref.select("product_code").distinct(), "product_code", "left_anti").select(before.columns)
    assert unlisted.exceptAll(qc).count() == 0
    versions = store.versions("qc_inspections")
    loads.refresh_product_attributes(store)
    assert store.versions("qc_inspections") == versions


def test_later_extracts_correct_earlier_ones(spark, sf0001):
    got = stream_jobs.stream_qc_form_upsert_batches(spark, sf0001).groupBy("qc_unique_id").count()
    landed = read_form_table(spark, sf0001, "qc_form_landings")
    last: dict[str, int] = {r.qc_unique_id: r["count"] for r in read_table(spark, sf0001, "qc_inspections").groupBy("qc_unique_id").count().collect()}
    for (day,) in landed.select("landed_on").distinct().sort("landed_on").collect():
        rows = normalize_qc(landed.filter(F.col("landed_on") == day).drop("landed_on"))
        last |= {r.qc_unique_id: r["count"] for r in rows.groupBy("qc_unique_id").count().collect()}
    assert {r.qc_unique_id: r["count"] for r in got.collect()} == last


def test_dashboard_equals_its_kpis_and_adds_up_over_ranges(spark, sf0001):
    qc, qa = read_table(spark, sf0001, "qc_inspections"), read_table(spark, sf0001, "qa_complaints")

    def rows(first, last):
        months = (dt.date(2024, first, 1), dt.date(2024, last, 1))
        return {r.brand: r.asDict() for r in metrics.dashboard_kpis(qc, qa, ("brand",), months).collect()}

    year, halves = rows(1, 12), (rows(1, 6), rows(7, 12))
    for brand, r in year.items():
        for c in ("first_rounds", "inspections", "failures_all", "failures_latest", "lots", "t2_fail", "complaints"):
            assert r[c] == sum(h[brand][c] for h in halves if brand in h)
    year_only = "BETWEEN DATE'2024-01-01' AND DATE'2024-12-31'"
    assert sum(r["inspections"] for r in year.values()) == qc.filter(f"inspection_date {year_only}").count()
    assert sum(r["complaints"] for r in year.values()) == qa.filter(f"complaint_date {year_only}").count()


def test_nightly_scorecard_counts_the_new_tables(spark, sf0001):
    card = jobs.nightly_load_and_scorecard(spark, sf0001)
    loaded = jobs.ingest_qc_upsert(spark, sf0001).filter("inspection_date IS NOT NULL").count()
    assert card.agg(F.sum("inspections")).first()[0] == loaded
    assert card.filter("unlisted_inspections > inspections OR unlisted_complaints > complaints").count() == 0
