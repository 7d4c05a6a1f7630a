"""Failures per criterion with each lot counted once."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tintlab.operators.reshape import flag_latest_round
from tintlab.plans.reports import qc_failure_by_criteria_unique
from tintlab.schemas import QC_SCHEMA
from tintlab.sources.tables import conform


def test_criteria_of_a_lot_count_in_their_own_first_months(spark):
    rows = [
        ("P", "1", dt.date(2024, 1, 5), True, None, "a"),
        ("P", "1", dt.date(2024, 2, 5), False, True, "b"),
        ("P", "2", dt.date(2024, 2, 6), True, None, None),
        (None, "2", None, True, None, None),
    ]
    made = spark.createDataFrame(rows, "product_code string, lot string, inspection_date date, t1_clarity boolean, t2_color boolean, note string")
    report = qc_failure_by_criteria_unique(conform(made, QC_SCHEMA))
    got = {(r["product_code"], str(r["inspection_month"]), r["criteria_name"][:2], r["fail_count"], r["pass_count"], r["total_lots"], r["note"]) for r in report.collect()}
    assert {(p, m, *rest) for p, m, _, *rest in got} == {
        ("P", "2024-01-01", 1, 0, 1, "b"), ("P", "2024-02-01", 0, 1, 1, "b"), ("P", "2024-02-01", 0, 1, 1, None), (None, "None", 0, 1, 1, None),
    }
    # Nine rows a lot would be sorted and shuffled if the criteria were unpivoted before the last count.
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate stack") < plan.index("Aggregate")


def test_counting_report_rows_shuffles_no_notes(spark):
    qc = conform(spark.createDataFrame([("P", "1", "a")], "product_code string, lot string, note string"), QC_SCHEMA)
    for report in (qc_failure_by_criteria_unique(qc), flag_latest_round(qc)):
        plan = report.agg(F.count(F.lit(1)))._jdf.queryExecution().optimizedPlan().toString()
        assert not re.search(r"Aggregate \[[^\]]*note|max\([^)]*note", plan)


def test_rows_that_differ_in_which_column_is_null_share_one_latest_flag(spark):
    made = spark.createDataFrame([("P", "1", "x", None), ("P", "1", None, "x")], "product_code string, lot string, note string, remarks string")
    flagged = flag_latest_round(conform(made, QC_SCHEMA)).select("note", "remarks", "is_latest").collect()
    assert {(r["note"], r["remarks"]) for r in flagged} == {("x", None), (None, "x")} and sum(r["is_latest"] for r in flagged) == 1
