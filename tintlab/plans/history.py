"""Inspections, complaints and the product master put in order of time.

Everything that looks back or ahead works on one row per product (or lot) and day, made by
a partial aggregation. A product that holds a large share of all rows is then no longer than
the calendar, and neither window functions nor joins meet a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tintlab.functions.cleaning import is_filled
from tintlab.plans.reports import problem_group
from tintlab.schemas import CRITERIA_LABELS, DIM7, RISK_HIGH, RISK_INVESTIGATE, RISK_NO_QC, RISK_UNKNOWN, STATUS_FAIL, STATUS_PASS

CRITERIA = [column for column, _ in CRITERIA_LABELS]
LOT = ["product_code", "lot"]
_INSPECTION = ["qc_unique_id", "product_code", "lot", "qc_number", "inspection_date"]


def _present(*columns: str) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition &= F.col(c).isNotNull()
    return condition


def attributes_at_inspection(qc: DataFrame, product_ref: DataFrame) -> DataFrame:
    """Every inspection with the product attributes that the master held on the inspection date.

    Master rows of one code are its versions, each valid from the (UTC) day of ``updated_at``. The last
    version of a day counts; of versions updated at the same time, the one whose attributes sort last.
    Inspections before the first version, without a date or without a code get NULL.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("updated_at") / 86_400).cast("int"))
    versions = (
        product_ref.filter(_present("product_code", "updated_at")).groupBy("product_code", day.alias("inspection_date"))
        .agg(F.max(F.struct(F.col("updated_at").alias("valid_from"), *DIM7)).alias("version"))
    )
    asked = qc.filter(_present("product_code", "inspection_date")).select("product_code", "inspection_date").distinct().withColumn("asked", F.lit(True))
    until_day = Window.partitionBy("product_code").orderBy("inspection_date").rangeBetween(Window.unboundedPreceding, 0)
    held = (
        versions.unionByName(asked, allowMissingColumns=True)
        .withColumn("version", F.max("version").over(until_day))
        .filter("asked").drop("asked")
    )
    rows = qc.select(*_INSPECTION, "status").join(held, ["product_code", "inspection_date"], "left")
    return rows.select(*_INSPECTION, "status", *(f"version.{c}" for c in (*DIM7, "valid_from")))


def _complaints_near(complaints: DataFrame, failures: DataFrame, keys: list[str], days: int) -> DataFrame:
    """For the keys and days of the failures: complaints in the ``days`` before, and in as many from that day on."""
    asked = failures.filter(_present(*keys)).select(*keys, "day").distinct().withColumn("asked", F.lit(True))
    daily = complaints.filter(_present(*keys)).groupBy(*keys, "day").agg(F.sum("n").alias("n"))
    order = Window.partitionBy(*keys).orderBy("day")
    return (
        daily.unionByName(asked, allowMissingColumns=True)
        .withColumns({"before": F.sum("n").over(order.rangeBetween(-days, -1)), "after": F.sum("n").over(order.rangeBetween(0, days - 1))})
        .filter("asked").select(*keys, "day", "before", "after")
    )


def complaints_around_failures(qc: DataFrame, qa: DataFrame, days: int = 30) -> DataFrame:
    """Every failed inspection with the complaints about its product in the ``days`` before and after.

    The day of the inspection counts as after. Complaints of any lot count; ``same_lot_after`` has those of
    the inspection's own lot. Failures without a code or date are left out.
    """
    failures = (
        qc.filter((F.col("status") == STATUS_FAIL) & _present("product_code", "inspection_date"))
        .select(*_INSPECTION, F.unix_date("inspection_date").alias("day"))
    )
    complaints = qa.filter(_present("product_code", "complaint_date")).groupBy(*LOT, F.unix_date("complaint_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    of_product = _complaints_near(complaints, failures, ["product_code"], days)
    of_lot = _complaints_near(complaints, failures, LOT, days).select(*LOT, "day", F.col("after").alias("same_lot"))
    counts = {"complaints_before": "before", "complaints_after": "after", "same_lot_after": "same_lot"}
    return (
        failures.join(of_product, ["product_code", "day"], "left").join(of_lot, [*LOT, "day"], "left")
        .select(*_INSPECTION, *(F.coalesce(c, F.lit(0)).alias(name) for name, c in counts.items()))
    )


def time_to_first_complaint(qc: DataFrame, qa: DataFrame) -> DataFrame:
    """How long lots stay free of complaints (Kaplan-Meier), for lots that ever failed and lots that never did.

    A lot is watched from its first inspection to its first complaint, or to the last day with any complaint.
    One row per group and number of days at which a lot had its first complaint.
    """
    lots = (
        qc.filter(_present(*LOT)).groupBy(*LOT)
        .agg(F.min("inspection_date").alias("start"), F.coalesce(F.bool_or(F.col("status") == STATUS_FAIL), F.lit(False)).alias("ever_failed"))
        .filter("start IS NOT NULL")
    )
    complained = qa.filter(_present(*LOT, "complaint_date")).select(*LOT, "complaint_date").distinct()
    # Only complaints from the start on; the lots without one come back with the second join.
    first = lots.join(complained, LOT).filter("complaint_date >= start").groupBy(*LOT).agg(F.min("complaint_date").alias("first"))
    watched = lots.join(first, LOT, "left").withColumn("until", qa.agg(F.max("complaint_date")).scalar()).filter("start <= until")
    days = F.datediff(F.coalesce("first", "until"), "start").cast("bigint").alias("days")
    by_day = watched.groupBy("ever_failed", days).agg(F.count(F.lit(1)).alias("lots"), F.count("first").alias("complained"))
    group = Window.partitionBy("ever_failed").orderBy("days")
    at_risk = by_day.withColumn("at_risk", F.sum("lots").over(group.rowsBetween(0, Window.unboundedFollowing)))
    free = F.product(1 - F.col("complained") / F.col("at_risk")).over(group.rowsBetween(Window.unboundedPreceding, 0))
    return (
        at_risk.filter("complained > 0").withColumn("complaint_free", free)
        .select("ever_failed", "days", "at_risk", "complained", "complaint_free")
    )


def open_complaint_worklist(qa: DataFrame, qc: DataFrame) -> DataFrame:
    """Complaints that lack action details, a corrective action or a person in charge, with what the laboratory knows of the lot.

    The risk flag follows the lot's worst result. ``lot_cases`` counts the cases of all complaints about the lot.
    """
    follow_up = {"has_action": "action_details", "has_corrective": "corrective_action", "has_pic": "person_in_charge"}
    flags = [is_filled(c).cast("bigint").alias(name) for name, c in follow_up.items()]
    group = problem_group(F.col("problem_type"), F.col("problem")).alias("problem_group")
    columns = ["unique_id", "case_id", "complaint_date", *LOT, "problem_group", *follow_up]
    open_rows = qa.select("unique_id", "case_id", "complaint_date", *LOT, group, *flags).filter(F.least(*follow_up) == 0)
    results = (
        qc.filter(_present(*LOT)).groupBy(*LOT)
        .agg(
            F.count_distinct("qc_number").alias("rounds"),
            *(F.bool_or(~F.col(c)).alias(c) for c in CRITERIA),
            F.coalesce(F.bool_or(F.col("status") == STATUS_FAIL), F.lit(False)).alias("failed"),
            F.coalesce(F.bool_or(F.col("status") == STATUS_PASS), F.lit(False)).alias("passed"),
        )
        .select(
            *LOT, "rounds", F.array_compact(F.array(*(F.when(F.col(c), F.lit(c)) for c in CRITERIA))).alias("failed_criteria"),
            F.when(F.col("failed"), RISK_HIGH).when(F.col("passed"), RISK_INVESTIGATE).otherwise(RISK_UNKNOWN).alias("risk_flag"),
        )
    )
    cases = qa.filter(_present(*LOT)).groupBy(*LOT).agg(F.count_distinct("case_id").alias("lot_cases"))
    return open_rows.join(results, LOT, "left").join(cases, LOT, "left").select(
        *columns,
        F.coalesce("rounds", F.lit(0)).alias("rounds"),
        F.coalesce("failed_criteria", F.array().cast("array<string>")).alias("failed_criteria"),
        F.coalesce("risk_flag", F.lit(RISK_NO_QC)).alias("risk_flag"),
        F.coalesce("lot_cases", F.lit(0)).alias("lot_cases"),
    )
