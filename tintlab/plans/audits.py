"""Data-quality audits and further analyses over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tintlab.functions.cleaning import month_start
from tintlab.operators.enrich import ref_lookup
from tintlab.operators.forms import qa_key, qc_key
from tintlab.operators.joins import join_small
from tintlab.operators.reshape import chemicals_long, criteria_long, measurements_long
from tintlab.plans import reports
from tintlab.schemas import (
    CHEMICAL_SLOTS,
    CRITERIA_LABELS,
    D_COLUMNS,
    DIM7,
    QA_TABLE,
    QC_TABLE,
    RISK_NO_QC,
    STATUS_FAIL,
    STATUS_PASS,
)
from tintlab.session import stage


def complaint_risk_summary(qa: DataFrame, qc: DataFrame) -> DataFrame:
    """Monthly count of linked complaint rows and distinct complaint cases by risk flag.

    Inspections are first counted per lot and risk flag, so a complaint meets at
    most three rows of its lot, however many rounds that has.
    """
    lot = ["product_code", "lot"]
    named = F.col("product_code").isNotNull() & F.col("lot").isNotNull()
    flag = reports.risk_flag(F.col("status"), F.lit(True)).alias("_flag")
    rounds = qc.filter(named).groupBy(*lot, flag).agg(F.count(F.lit(1)).alias("_rounds"))
    complaints = qa.filter(named).select(*lot, "case_id", month_start("complaint_date").alias("complaint_month"))
    return (
        complaints.join(rounds, lot, "left")
        .groupBy("complaint_month", F.coalesce("_flag", F.lit(RISK_NO_QC)).alias("risk_flag"))
        .agg(F.sum(F.coalesce("_rounds", F.lit(1))).alias("linked_rows"), F.countDistinct("case_id").alias("complaints"))
    )


def lot_round_history(qc: DataFrame) -> DataFrame:
    """Per product lot: rows, distinct rounds, first/last inspection, first passing round, ever failed."""
    return (
        qc.filter(F.col("product_code").isNotNull() & F.col("lot").isNotNull())
        .groupBy("product_code", "lot")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("qc_number").alias("distinct_rounds"),
            F.min("inspection_date").alias("first_date"),
            F.max("inspection_date").alias("last_date"),
            F.min(F.when(F.col("status") == STATUS_PASS, F.col("qc_number"))).alias("first_pass_round"),
            F.max(F.col("status") == STATUS_FAIL).alias("_any_fail"),
        )
        .select(
            "product_code",
            "lot",
            "rows",
            "distinct_rounds",
            "first_date",
            "last_date",
            "first_pass_round",
            F.coalesce(F.col("_any_fail"), F.lit(False)).alias("ever_failed"),
        )
    )


def chemical_usage_by_month(qc: DataFrame) -> DataFrame:
    """Monthly use of each adjustment chemical: uses, total percentage, distinct lots touched."""
    long = chemicals_long(qc)
    lot = F.when(F.col("product_code").isNotNull() & F.col("lot").isNotNull(), F.struct("product_code", "lot"))
    return (
        long.withColumn("inspection_month", month_start("inspection_date"))
        .groupBy("inspection_month", "chemical_name")
        .agg(
            F.count(F.lit(1)).alias("uses"),
            F.sum("quantity_pct").alias("total_quantity_pct"),
            F.countDistinct(lot).alias("lots"),
        )
    )


def orphan_codes_in_tables(qc: DataFrame, qa: DataFrame, product_ref: DataFrame) -> DataFrame:
    """Codes used by stored inspections or complaints that the master lacks, with row counts per table.

    Each table is first reduced to one row per code (partial aggregation), then
    the two count lists are joined on the code.
    """
    qc_counts = qc.filter(F.col("product_code").isNotNull()).groupBy("product_code").agg(F.count(F.lit(1)).alias("qc_rows"))
    qa_counts = qa.filter(F.col("product_code").isNotNull()).groupBy("product_code").agg(F.count(F.lit(1)).alias("qa_rows"))
    both = qc_counts.join(qa_counts, "product_code", "full_outer")
    orphans = join_small(both, product_ref.select("product_code").distinct(), "product_code", "left_anti")
    return orphans.select(
        "product_code",
        F.coalesce("qc_rows", F.lit(0)).alias("qc_rows"),
        F.coalesce("qa_rows", F.lit(0)).alias("qa_rows"),
    )


def master_duplicate_codes(product_ref: DataFrame) -> DataFrame:
    """Product codes held by more than one master row, with their attribute versions and time span."""
    # A struct of the seven attributes counts NULL as a value, so NULL-bearing versions are distinct too.
    version = F.struct(*[F.col(c) for c in DIM7])
    return (
        product_ref.groupBy("product_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(version).alias("attribute_versions"),
            F.min("updated_at").alias("first_updated"),
            F.max("updated_at").alias("last_updated"),
        )
        .filter(F.col("rows") >= 2)
    )


def _stale_counts(rows: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    # A code has few versions of its attributes, so a busy code brings a few counted rows to the join.
    versions = rows.filter("product_code IS NOT NULL").groupBy("product_code", *DIM7).agg(F.count(F.lit(1)).alias("_rows"))
    lk = lookup.select(F.col("product_code").alias("_code"), *[F.col(c).alias(f"_cur_{c}") for c in DIM7])
    joined = join_small(versions, lk, F.col("product_code") == F.col("_code"), "inner")
    differs = None
    for c in DIM7:
        d = ~F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
        differs = d if differs is None else (differs | d)
    return joined.filter(differs).groupBy("product_code").agg(F.sum("_rows").alias(name))


def stale_product_attributes(qc: DataFrame, qa: DataFrame, product_ref: DataFrame) -> DataFrame:
    """Per code, stored rows whose copied attributes differ from the master's latest row."""
    lookup = ref_lookup(product_ref)
    both = _stale_counts(qc, lookup, "qc_stale").join(_stale_counts(qa, lookup, "qa_stale"), "product_code", "full_outer")
    return both.select(
        "product_code",
        F.coalesce("qc_stale", F.lit(0)).alias("qc_stale"),
        F.coalesce("qa_stale", F.lit(0)).alias("qa_stale"),
    )


def complaint_lots_without_inspection(qa: DataFrame, qc: DataFrame) -> DataFrame:
    """Complaint rows naming a product lot with no inspection record (anti-join on code and lot)."""
    lots = qc.select("product_code", "lot").filter(F.col("product_code").isNotNull() & F.col("lot").isNotNull()).distinct()
    named = qa.filter(F.col("product_code").isNotNull() & F.col("lot").isNotNull())
    return named.join(lots, ["product_code", "lot"], "left_anti").select(
        "unique_id", "case_id", "complaint_date", "product_code", "lot"
    )


def monthly_quality_scorecard(qc: DataFrame, qa: DataFrame) -> DataFrame:
    """One row per month: inspections, first rounds, first rounds passed, failures and complaints.

    Both tables are reduced to one row per month before they meet, so the join
    is between two month lists.
    """
    qcm = (
        qc.filter(F.col("inspection_date").isNotNull())
        .groupBy(month_start("inspection_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("inspections"),
            F.count_if(F.col("qc_number") == 1).alias("first_rounds"),
            F.count_if((F.col("qc_number") == 1) & (F.col("status") == STATUS_PASS)).alias("first_passed"),
            F.count_if(F.col("status") == STATUS_FAIL).alias("failed"),
        )
    )
    qam = (
        qa.filter(F.col("complaint_date").isNotNull())
        .groupBy(month_start("complaint_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("complaints"))
    )
    return qcm.join(qam, "month", "full_outer").select(
        "month",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inspections", "first_rounds", "first_passed", "failed", "complaints")],
    )


def measurement_profile_by_code(qc: DataFrame) -> DataFrame:
    """Per product code and measurement: readings, mean, minimum, maximum, sample standard deviation."""
    long = measurements_long(qc.filter(F.col("product_code").isNotNull()), ["product_code"])
    return long.groupBy("product_code", "measurement").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("stddev"),
    )


def approx_distinct_lots_by_month(qc: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate (HyperLogLog++) of distinct (product_code, lot) pairs per inspection month.

    The sketch is merged across tasks, so the state per month is a few KB no
    matter how many lots there are.
    """
    lot = F.when(F.col("product_code").isNotNull() & F.col("lot").isNotNull(), F.struct("product_code", "lot"))
    return (
        qc.withColumn("inspection_month", month_start("inspection_date"))
        .groupBy("inspection_month")
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(lot, rsd).alias("lots_approx"))
    )


def approx_measurement_quantiles(qc: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per product code and measurement (relative rank error 1/accuracy)."""
    long = measurements_long(qc.filter(F.col("product_code").isNotNull()), ["product_code"])
    return (
        long.groupBy("product_code", "measurement")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("product_code", "measurement", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def failures_by_criterion_month(qc: DataFrame) -> DataFrame:
    """Monthly fail/pass counts per criterion over every round (the streaming KPI's batch twin)."""
    return (
        criteria_long(qc)
        .withColumn("inspection_month", month_start("inspection_date"))
        .groupBy("inspection_month", "criteria_name")
        .agg(
            F.count_if(~F.col("test_result")).alias("fail_count"),
            F.count_if(F.col("test_result")).alias("pass_count"),
            F.count(F.lit(1)).alias("total_tested"),
        )
    )


def rounds_to_pass(qc: DataFrame) -> DataFrame:
    """Lots per month of first inspection by the round at which they first passed.

    ``first_pass_round`` is NULL for lots that never passed. Builds on
    :func:`lot_round_history`: one aggregate per lot, then one per month and round.
    """
    history = lot_round_history(qc)
    return (
        history.withColumn("first_month", month_start("first_date"))
        .groupBy("first_month", "first_pass_round")
        .agg(F.count(F.lit(1)).alias("lots"), F.count_if(F.col("ever_failed")).alias("lots_with_failures"))
    )


def adjustment_outcomes(qc: DataFrame) -> DataFrame:
    """Per failed criterion and adjustment chemical: how often the criterion was tested again in the lot's next round, and passed.

    The next round's results are first reduced to one row per round (a criterion
    passed when all its results did), so each failed row meets at most one row.
    Lots, chemicals and criteria are unfolded only after that join.
    """
    round_key = ["product_code", "lot", "qc_number"]
    named = qc.filter(" AND ".join(f"{c} IS NOT NULL" for c in round_key))
    following = named.groupBy("product_code", "lot", (F.col("qc_number") - 1).alias("qc_number")).agg(
        *(F.bool_and(c).alias(f"_next_{c}") for c, _ in CRITERIA_LABELS)
    )
    slots = F.filter(
        F.array(*(F.struct(F.col(c).alias("name"), F.col(q).alias("pct")) for c, q in CHEMICAL_SLOTS)),
        lambda s: s["name"].isNotNull() & (s["name"] != ""),
    )
    failed = named.filter(" OR ".join(f"NOT {c}" for c, _ in CRITERIA_LABELS)).select(
        *round_key, *(c for c, _ in CRITERIA_LABELS), slots.alias("_slots")
    )
    criteria = F.array(
        *(F.struct(F.lit(label).alias("criteria_name"), F.col(c).alias("ok"), F.col(f"_next_{c}").alias("next_ok")) for c, label in CRITERIA_LABELS)
    )
    # A chemical in several slots counts once, with the sum of its known quantities.
    total = "aggregate(filter(_slots, s -> s.name = n), CAST(NULL AS DOUBLE), (t, s) -> coalesce(t + s.pct, t, s.pct))"
    chemicals = F.expr(f"transform(array_distinct(_slots.name), n -> named_struct('chemical_name', n, 'pct', {total}))")
    cases = (
        failed.filter(F.size("_slots") > 0)
        .join(following, round_key, "left")
        .select(chemicals.alias("_chemicals"), F.inline(criteria))
        .filter("NOT ok")
        .select("criteria_name", "next_ok", F.inline("_chemicals"))
    )
    return (
        cases.groupBy("criteria_name", "chemical_name")
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.count("next_ok").alias("retested"),
            F.count_if("next_ok").alias("fixed"),
            F.avg(F.when(F.col("next_ok"), F.col("pct"))).alias("fixed_quantity_pct"),
        )
        .select("criteria_name", "chemical_name", "cases", "retested", "fixed", F.try_divide("fixed", "retested").alias("fix_rate"), "fixed_quantity_pct")
    )


def out_of_control_readings(qc: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Readings further than ``sigmas`` sample standard deviations from the mean of their product code and measurement.

    One aggregate gives all limits of a code in one row; the readings are joined
    with it as whole inspections and unfolded afterwards.
    """
    rows = qc.filter("product_code IS NOT NULL")

    def finite(c: str):
        return F.when(F.abs(F.col(c)) < float("inf"), F.col(c))  # NaN sorts above infinity

    limits = rows.groupBy("product_code").agg(
        *(
            # Equal readings have no spread, whatever rounding leaves of it.
            F.when(F.min(finite(c)) < F.max(finite(c)), F.struct(F.avg(finite(c)).alias("mean"), F.stddev_samp(finite(c)).alias("stddev"))).alias(f"_l_{c}")
            for c in D_COLUMNS
        )
    )
    readings = F.array(
        *(
            F.struct(F.lit(c).alias("measurement"), finite(c).alias("value"), F.col(f"_l_{c}.mean").alias("mean"), F.col(f"_l_{c}.stddev").alias("stddev"))
            for c in D_COLUMNS
        )
    )
    about = ["qc_unique_id", "product_code", "lot", "qc_number", "inspection_date"]
    return (
        join_small(rows.select(*about, *D_COLUMNS), limits, "product_code", "inner")
        .select(*about, F.inline(readings))
        .filter((F.abs(F.col("value") - F.col("mean")) > sigmas * F.col("stddev")) & (F.col("stddev") > 0))
        .withColumn("deviation", (F.col("value") - F.col("mean")) / F.col("stddev"))
    )


def rule_violations(rows: DataFrame, table: str) -> DataFrame:
    """The stored rows that break a rule of their table, once per broken rule: table, rule, key and the row as JSON."""
    if table == QC_TABLE:
        key = "qc_unique_id"
        rules = {
            "key_mismatch": ~F.col(key).eqNullSafe(qc_key()),
            "month_mismatch": F.col("month") != F.month("inspection_date"),
            "unknown_status": ~F.col("status").isin(STATUS_PASS, STATUS_FAIL),
            "status_conflict": (F.col("status") == STATUS_PASS) & F.expr(" OR ".join(f"coalesce(NOT {c}, false)" for c, _ in CRITERIA_LABELS)),
        }
    else:
        key = "unique_id"
        rules = {"key_mismatch": ~F.col(key).eqNullSafe(qa_key()), "lot_after_complaint": F.col("lot_date") > F.col("complaint_date")}
    broken = F.array_compact(F.array(*(F.when(cond, F.lit(name)) for name, cond in rules.items())))
    row = [F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.to_json(F.struct(*rows.columns)).alias("row")]
    repeated = rows.groupBy(key).count().filter("count > 1").select(key)
    found = rows.select(F.explode(broken).alias("check_name"), *row).unionByName(
        join_small(rows, repeated, key, "left_semi").select(F.lit("repeated_key").alias("check_name"), *row)
    )
    return found.select("table_name", "check_name", "row_key", "row")


STORED_ROW_CHECKS = [
    *((QC_TABLE, c) for c in ("repeated_key", "key_mismatch", "month_mismatch", "unknown_status", "status_conflict")),
    *((QA_TABLE, c) for c in ("repeated_key", "key_mismatch", "lot_after_complaint")),
]


def data_quality_report(qc: DataFrame, qa: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Violations per table and rule (0 where there are none), and the offending rows, which are written to a side table."""
    offending = stage(rule_violations(qc, QC_TABLE).unionByName(rule_violations(qa, QA_TABLE)), "rule-violations")
    names = ["table_name", "check_name"]
    checks = qc.sparkSession.createDataFrame(STORED_ROW_CHECKS, "table_name string, check_name string")
    totals = qc.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("table_name", F.lit(QC_TABLE))
    totals = totals.unionByName(qa.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("table_name", F.lit(QA_TABLE)))
    counts = offending.groupBy(*names).agg(F.count(F.lit(1)).alias("violations"))
    report = checks.join(totals, "table_name").join(counts, names, "left")
    return report.select(*names, "total_rows", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")), offending


def scorecard_with_unlisted_codes(qc: DataFrame, qa: DataFrame, product_ref: DataFrame) -> DataFrame:
    """The monthly scorecard, with the rows of each month whose product code the master lacks.

    Rows are counted per month and code before the codes are looked up.
    """
    codes = product_ref.select("product_code").distinct()

    def unlisted(rows: DataFrame, date: str, name: str) -> DataFrame:
        coded = rows.filter(F.col("product_code").isNotNull() & F.col(date).isNotNull())
        counts = coded.groupBy(month_start(date).alias("month"), "product_code").agg(F.count(F.lit(1)).alias("_n"))
        return join_small(counts, codes, "product_code", "left_anti").groupBy("month").agg(F.sum("_n").alias(name))

    names = ["unlisted_inspections", "unlisted_complaints"]
    card = monthly_quality_scorecard(qc, qa)
    out = card.join(unlisted(qc, "inspection_date", names[0]), "month", "left").join(unlisted(qa, "complaint_date", names[1]), "month", "left")
    return out.select(*card.columns, *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names))


def master_change_impact(new: DataFrame, product_ref: DataFrame, qc: DataFrame, qa: DataFrame) -> DataFrame:
    """Codes that a new master adds, removes or changes, with the stored rows that use them.

    An attribute has changed if the set of its values over all rows of the code differs, NULL included.
    A new master without rows would not be loaded, so it changes nothing.
    """
    rows = new.select("product_code", *DIM7, F.lit(True).alias("new")).unionByName(product_ref.select("product_code", *DIM7, F.lit(False).alias("new")))
    sets = [F.sort_array(F.collect_set(F.when(side, F.struct(c)))).alias(f"{name}_{c}") for name, side in (("new", F.col("new")), ("old", ~F.col("new"))) for c in DIM7]
    codes = rows.groupBy("product_code").agg(F.bool_or("new").alias("in_new"), F.bool_or(~F.col("new")).alias("in_old"), *sets)
    both = F.col("in_new") & F.col("in_old")
    changed = F.array_compact(F.array(*(F.when(both & (F.col(f"new_{c}") != F.col(f"old_{c}")), F.lit(c)) for c in DIM7)))
    word = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").when(F.size("changed_attributes") > 0, "changed")
    out = codes.withColumn("changed_attributes", changed).withColumn("change", word).filter("change IS NOT NULL")
    out = out.withColumn("new_rows", new.agg(F.count(F.lit(1))).scalar()).filter("new_rows > 0")
    for name, table in (("qc_rows", qc), ("qa_rows", qa)):
        out = out.join(table.groupBy("product_code").agg(F.count(F.lit(1)).alias(name)), "product_code", "left")
    return out.select("product_code", "change", "changed_attributes", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("qc_rows", "qa_rows")))
