"""Dashboard KPIs rolled up from the reports.

Each KPI is one more aggregation on top of a report, so Catalyst fuses the two
into one plan: report columns that a KPI does not use are pruned away at the scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tintlab.functions.cleaning import month_start
from tintlab.operators.reshape import latest_round_per_lot
from tintlab.plans import reports
from tintlab.schemas import STATUS_FAIL


def _yield(passed: str, rounds: str):
    return (F.col(passed).cast("double") / F.col(rounds).cast("double")).alias("first_pass_yield")


def _within(df: DataFrame, month: str, months: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Rows whose month lies in an inclusive range of month starts; all rows when there is none."""
    return df if months is None else df.filter(F.col(month).between(*map(F.lit, months)))


def kpi_first_pass_yield(
    qc: DataFrame, dims: tuple[str, ...] = ("inspection_month", "brand"), months: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Share of first-round inspections that passed, per month and brand (or any report dimensions)."""
    fpy = _within(reports.qc_first_pass_yield(qc), "inspection_month", months)
    return (
        fpy.groupBy(*dims)
        .agg(F.count(F.lit(1)).alias("first_rounds"), F.sum("is_passed").cast("bigint").alias("passed"))
        .select(*dims, "first_rounds", "passed", _yield("passed", "first_rounds"))
    )


def kpi_failures(qc: DataFrame, dims: tuple[str, ...] = ("inspection_month",), months: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Failed inspections per month (or other dimensions): every round, and only each lot's latest round.

    ``months`` limits the rows counted, not those among which the latest round is chosen.
    """
    failed, none = F.count_if(F.col("status") == STATUS_FAIL), F.lit(0).cast("bigint")

    def grouped(rows: DataFrame):
        return _within(rows.withColumn("inspection_month", month_start("inspection_date")), "inspection_month", months).groupBy(*dims)

    every = grouped(qc).agg(F.count(F.lit(1)).alias("inspections"), failed.alias("failures_all"), none.alias("failures_latest"))
    latest = grouped(latest_round_per_lot(qc)).agg(none.alias("inspections"), none.alias("failures_all"), failed.alias("failures_latest"))
    # Two short lists of groups; adding them up also pairs the rows without a month.
    return every.unionByName(latest).groupBy(*dims).agg(*(F.sum(c).alias(c) for c in ("inspections", "failures_all", "failures_latest")))


def kpi_completion(qa: DataFrame, dims: tuple[str, ...] = ("complaint_month",), months: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Share of complaints with action details, corrective action and a person in charge, per month or other dimensions."""
    base = _within(reports.qa_base(qa), "complaint_month", months)
    return base.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.avg(F.col("has_action").cast("double")).alias("action_pct"),
        F.avg(F.col("has_corrective").cast("double")).alias("corrective_pct"),
        F.avg(F.col("has_pic").cast("double")).alias("pic_pct"),
    )


def kpi_criteria_totals(qc: DataFrame, dims: tuple[str, ...] = ("brand",), months: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Failed results of each of the ten criteria summed over the lot rows, per brand or other dimensions.

    ``months`` selects lots by the month of their first inspection.
    """
    pivot = _within(reports.qc_lot_criteria_pivot(qc), "inspection_month", months)
    sums = [F.sum(f"t{i}_fail").cast("bigint").alias(f"t{i}_fail") for i in range(1, 11)]
    return pivot.groupBy(*dims).agg(F.count(F.lit(1)).alias("lots"), *sums)


def dashboard_kpis(qc: DataFrame, qa: DataFrame, dims: tuple[str, ...], months: tuple[dt.date, dt.date]) -> DataFrame:
    """All KPIs per combination of product attributes, over an inclusive range of month starts.

    Every KPI is reduced to one row per combination; the four short lists are then
    stacked and folded, which also pairs NULL attributes.
    """
    parts = [
        kpi_first_pass_yield(qc, dims, months).drop("passed"),
        kpi_failures(qc, dims, months),
        kpi_criteria_totals(qc, dims, months),
        kpi_completion(qa, dims, months),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    shares = {"first_pass_yield", "action_pct", "corrective_pct", "pic_pct"}
    return stacked.groupBy(*dims).agg(
        *(
            F.max(c).alias(c) if c in shares else F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in stacked.columns
            if c not in dims
        )
    )


def kpi_date_range(
    qc: DataFrame,
    start_month: dt.date = dt.date(2024, 1, 1),
    end_month: dt.date = dt.date(2024, 6, 1),
) -> DataFrame:
    """First-pass yield per brand over an inclusive range of inspection months (NULL months excluded).

    The range filter is on ``inspection_date``'s month; it becomes a date range
    on the scan, so Parquet row groups outside it are skipped.
    """
    lo = dt.date(start_month.year, start_month.month, 1)
    nxt = dt.date(end_month.year + (end_month.month == 12), end_month.month % 12 + 1, 1)
    in_range = qc.filter((F.col("inspection_date") >= F.lit(lo)) & (F.col("inspection_date") < F.lit(nxt)))
    return kpi_first_pass_yield(in_range, dims=("brand",))
