"""Analyses without fixed SQL: brute-force and bound checks, store and stream behaviour."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from tests.oracle import duck
from tintlab import jobs
from tintlab.operators.components import linked_case_groups
from tintlab.plans import audits, metrics
from tintlab.schemas import QC_SCHEMA
from tintlab.sources.store import SnapshotStore
from tintlab.sources.tables import read_table


def _components(edges: list[tuple[str, tuple]]) -> dict[str, tuple[str, int]]:
    """Union-find over node-lot edges: node -> (smallest node of its component, component size)."""
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, lot in edges:
        a, b = find(("n", node)), find(("l", lot))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for node, _ in edges:
        groups[find(("n", node))].append(node)
    out = {}
    for members in groups.values():
        uniq = sorted(set(members))
        for m in uniq:
            out[m] = (uniq[0], len(uniq))
    return out


def test_linked_case_groups_matches_union_find(spark, sf001):
    con = duck(sf001)
    rows = con.execute(
        """
        WITH a AS (SELECT DISTINCT 'qa:' || case_id AS node, product_code, lot FROM qa_complaints
                   WHERE case_id IS NOT NULL AND product_code IS NOT NULL AND lot IS NOT NULL),
             b AS (SELECT DISTINCT 'qc:' || case_id AS node, product_code, lot FROM qc_inspections
                   WHERE case_id IS NOT NULL AND product_code IS NOT NULL AND lot IS NOT NULL),
             shared AS (SELECT product_code, lot FROM a INTERSECT SELECT product_code, lot FROM b)
        SELECT node, product_code, lot FROM (SELECT * FROM a UNION ALL SELECT * FROM b) AS e
        JOIN shared USING (product_code, lot)
        """
    ).fetchall()
    expected = _components([(n, (c, l)) for n, c, l in rows])
    got = linked_case_groups(read_table(spark, sf001, "qa_complaints"), read_table(spark, sf001, "qc_inspections")).collect()
    assert len(got) == len(expected)
    for r in got:
        assert expected[f"{r.kind}:{r.case_id}"] == (r.group_id, r.group_size)


def test_approx_distinct_lots_within_bounds(spark, sf001):
    exact = dict(
        duck(sf001).execute(
            """SELECT CAST(date_trunc('month', inspection_date) AS DATE),
                      count(DISTINCT CASE WHEN product_code IS NOT NULL AND lot IS NOT NULL THEN (product_code, lot) END)
               FROM qc_inspections GROUP BY 1"""
        ).fetchall()
    )
    for r in jobs.approx_distinct_lots_by_month(spark, sf001).collect():
        e = exact[r.inspection_month]
        assert abs(r.lots_approx - e) <= (1 if e < 100 else 0.05 * e)


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    qc = read_table(spark, sf001, "qc_inspections")
    got = {(r.product_code, r.measurement): r for r in audits.approx_measurement_quantiles(qc).collect()}
    con = duck(sf001)
    values = defaultdict(list)
    cols = [f.name for f in QC_SCHEMA.fields if f.name.startswith("d") and f.dataType.typeName() == "double"]
    for row in con.execute(f"SELECT product_code, {', '.join(cols)} FROM qc_inspections WHERE product_code IS NOT NULL").fetchall():
        for c, v in zip(cols, row[1:]):
            if v is not None:
                values[(row[0], c)].append(v)
    assert set(values) == set(got)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        r = got[key]
        assert r.n == n
        for q, val in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vs) if x == val]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_kpi_date_range_sums_over_single_months(spark, sf001):
    qc = read_table(spark, sf001, "qc_inspections")
    whole = {r.brand: (r.first_rounds, r.passed) for r in metrics.kpi_date_range(qc, dt.date(2024, 1, 1), dt.date(2024, 6, 1)).collect()}
    parts = defaultdict(lambda: [0, 0])
    for m in range(1, 7):
        for r in metrics.kpi_date_range(qc, dt.date(2024, m, 1), dt.date(2024, m, 1)).collect():
            parts[r.brand][0] += r.first_rounds
            parts[r.brand][1] += r.passed
    assert whole == {k: tuple(v) for k, v in parts.items()}


def test_latest_round_with_ties_picks_a_valid_row(spark, odd_dir):
    qc = read_table(spark, odd_dir, "qc_inspections")
    got = jobs.latest_round_per_lot(spark, odd_dir).collect()
    con = duck(odd_dir)
    tops = {
        (c, l): (q, t)
        for c, l, q, t in con.execute(
            """SELECT product_code, lot, qc_number, upload_timestamp FROM (
                   SELECT *, row_number() OVER (PARTITION BY product_code, lot
                        ORDER BY qc_number DESC NULLS LAST, upload_timestamp DESC NULLS LAST) AS rn
                   FROM qc_inspections) WHERE rn = 1"""
        ).fetchall()
    }
    assert len(got) == len(tops) == qc.select("product_code", "lot").distinct().count()
    for r in got:
        q, t = tops[(r.product_code, r.lot)]
        assert r.qc_number == q
        assert r.upload_timestamp == t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    flagged = jobs.qc_monthly_failure(spark, odd_dir).agg(F.sum("is_latest")).first()[0]
    assert flagged == len(tops)


def test_snapshot_store_versions_and_empty_tables(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = SnapshotStore(spark, root)
    assert store.read("qc_inspections").count() == 0
    df = spark.createDataFrame([("k", "c")], "qc_unique_id string, case_id string")
    from tintlab.sources.tables import conform

    store.commit("qc_inspections", conform(df, QC_SCHEMA), tag="t1")
    assert store.has_tag("qc_inspections", "t1")
    assert store.read("qc_inspections").count() == 1
    store.commit("qc_inspections", store.read("qc_inspections").limit(0))
    assert store.read("qc_inspections").count() == 0
    assert len(store.versions("qc_inspections")) == 2


def test_stream_restart_neither_loses_nor_repeats(spark, sf0001):
    """Stop the first-pass-yield stream after the first file, restart it on the same checkpoint."""
    from tintlab.streaming import kpis

    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = read_table(spark, sf0001, "qc_inspections")
    halves = src.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(f"{land}/part1")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = SnapshotStore(spark, f"{root}/tables")
    cp = f"{root}/checkpoint"
    kpis.start_first_pass_yield(spark, f"{land}/*", store, cp).awaitTermination()
    halves[1].write.parquet(f"{land}/part2")
    kpis.start_first_pass_yield(spark, f"{land}/*", store, cp).awaitTermination()
    got = {r.inspection_month: (r.first_rounds, r.passed) for r in kpis.first_pass_yield_table(store).collect()}
    want = {r.inspection_month: (r.first_rounds, r.passed) for r in metrics.kpi_first_pass_yield(src, dims=("inspection_month",)).collect()}
    assert got == want


def test_streams_equal_their_batch_jobs(spark, sf0001):
    from collections import Counter

    from tintlab.streaming import jobs as stream_jobs

    def rows(df, drop=()):
        return Counter(tuple(r) for r in df.drop(*drop).collect())

    assert rows(stream_jobs.stream_qc_form_upsert(spark, sf0001), ["upload_timestamp"]) == rows(
        jobs.ingest_qc_upsert(spark, sf0001), ["upload_timestamp"]
    )
    assert rows(stream_jobs.stream_qa_form_upsert(spark, sf0001), ["upload_timestamp"]) == rows(
        jobs.ingest_qa_upsert(spark, sf0001), ["upload_timestamp"]
    )
    assert rows(stream_jobs.stream_failures_by_criterion(spark, sf0001)) == rows(jobs.failures_by_criterion_month(spark, sf0001))
