"""The fourteen quality reports over the stored tables.

Each report is a function of DataFrames returning a DataFrame; none sorts its
output unless asked (``ordered=True``), so a report used as the input of another
costs no global sort. Groupings with NULL keys keep NULL as a group value, as
SQL ``GROUP BY`` does. Aggregations are declared so that Spark runs a partial
aggregate before every shuffle: a hot product code or lot is reduced inside
each task and never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tintlab.functions.cleaning import is_filled, month_start, trim_unicode
from tintlab.operators.reshape import chemicals_long, flag_latest_round, latest_round_per_lot
from tintlab.schemas import (
    CRITERIA_LABELS,
    DIM7,
    PROBLEM_NOT_SPECIFIED,
    RISK_HIGH,
    RISK_INVESTIGATE,
    RISK_NO_QC,
    RISK_UNKNOWN,
    STATUS_FAIL,
    STATUS_PASS,
    T_COLUMNS,
)


def _maybe_sorted(df: DataFrame, ordered: bool, *order: Column) -> DataFrame:
    return df.orderBy(*order) if ordered else df


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _latest_value(value: Column) -> Column:
    """Value at a group's latest round: highest ``qc_number`` (NULL lowest), then latest upload.

    ``max_by`` over a struct key keeps rows whose round is NULL in the race
    (a struct is never NULL), and NULL values of the chosen row stay NULL.
    """
    return F.max_by(value, F.struct(F.col("qc_number"), F.col("upload_timestamp")))


def _has_lot(df: DataFrame) -> DataFrame:
    # Rows without a code or lot never match a (code, lot) join; dropping them
    # before the shuffle keeps the NULL lot of a busy product out of the exchange.
    return df.filter(F.col("product_code").isNotNull() & F.col("lot").isNotNull())


def qc_colour_round_one(qc: DataFrame) -> DataFrame:
    """First-round colour readings per (product_code, lot), rounded to 2 decimals (halves away from zero)."""
    return _has_lot(qc).filter((F.col("qc_number") == 1) & F.col("d2_1_color_upper").isNotNull()).select(
        F.col("product_code").alias("_c_code"),
        F.col("lot").alias("_c_lot"),
        F.round("d2_1_color_upper", 2).alias("color_upper_qc1"),
        F.round("d2_2_color_lower", 2).alias("color_lower_qc1"),
    )


def _join_colours(df: DataFrame, colours: DataFrame) -> DataFrame:
    cond = (df["product_code"] == colours["_c_code"]) & (df["lot"] == colours["_c_lot"])
    return df.join(colours, cond, "left").drop("_c_code", "_c_lot")


CHEMICAL_SUMMARY_KEYS = [*DIM7, "product_code", "lot", "base", "chemical_name"]


def qc_chemical_summary(qc: DataFrame, ordered: bool = False) -> DataFrame:
    """Total adjustment per lot and chemical over all rounds, with first-round colour maxima.

    Several first-round colour rows of a lot multiply the chemical rows before the
    sum, as the report has always computed it.
    """
    used = chemicals_long(qc).groupBy(*CHEMICAL_SUMMARY_KEYS).agg(
        month_start(F.min("inspection_date")).alias("inspection_month"),
        F.sum("quantity_pct").alias("_quantity"),
        F.max("remarks").alias("remarks"),
        F.max("note").alias("note"),
    )
    colours = qc_colour_round_one(qc).groupBy("_c_code", "_c_lot").agg(
        F.count(F.lit(1)).alias("_readings"),
        F.max("color_upper_qc1").alias("color_upper_qc1"),
        F.max("color_lower_qc1").alias("color_lower_qc1"),
    )
    # Both sides are summed up before they meet, so the NULL lot of a busy product reaches the join as few rows.
    out = _join_colours(used, colours).withColumn("total_quantity_pct", F.col("_quantity") * F.coalesce("_readings", F.lit(1)))
    out = out.select(
        "inspection_month",
        *DIM7,
        "product_code",
        "lot",
        "base",
        "color_upper_qc1",
        "color_lower_qc1",
        "chemical_name",
        "total_quantity_pct",
        "remarks",
        "note",
    )
    return _maybe_sorted(out, ordered, F.col("product_code"), F.col("lot"), F.col("chemical_name"))


def qc_overview(qc: DataFrame, ordered: bool = False) -> DataFrame:
    """Pass/fail counts of T1..T9 at each lot's latest round, per month and product."""
    latest = latest_round_per_lot(qc).withColumn("inspection_month", month_start("inspection_date"))
    counts = []
    for i, c in enumerate(T_COLUMNS[:9], start=1):
        counts.append(F.count_if(F.col(c)).alias(f"t{i}_pass"))
        counts.append(F.count_if(~F.col(c)).alias(f"t{i}_fail"))
    out = latest.groupBy("inspection_month", *DIM7, "product_code").agg(*counts, F.count(F.lit(1)).alias("total_products"))
    return _maybe_sorted(out, ordered, F.col("inspection_month"), F.col("product_code"))


def risk_flag(status: Column, matched: Column) -> Column:
    return (
        F.when(~matched, F.lit(RISK_NO_QC))
        .when(status == STATUS_FAIL, F.lit(RISK_HIGH))
        .when(status == STATUS_PASS, F.lit(RISK_INVESTIGATE))
        .otherwise(F.lit(RISK_UNKNOWN))
    )


def qa_qc_linked(qa: DataFrame, qc: DataFrame, ordered: bool = False) -> DataFrame:
    """Each complaint with product code and lot, joined to every inspection round of that lot.

    A lot with many rounds and many complaints yields their product by definition;
    the sort-merge join lets adaptive execution split a skewed lot across tasks.
    """
    a = qa.filter(F.col("product_code").isNotNull() & F.col("lot").isNotNull()).select(
        F.col("case_id").alias("qa_case_id"),
        "complaint_date",
        "region",
        "province",
        "store_name",
        "shop_type",
        "product_code",
        "lot",
        "product_name",
        F.col("product_type").alias("qa_product_type"),
        *DIM7[2:],
        "problem",
        "problem_type",
        "action_details",
        "corrective_action",
        "person_in_charge",
    )
    b = _has_lot(qc).select(
        F.col("product_code").alias("_q_code"),
        F.col("lot").alias("_q_lot"),
        F.lit(True).alias("_q_match"),
        F.col("case_id").alias("qc_case_id"),
        "qc_number",
        F.col("status").alias("qc_status"),
        "inspection_date",
        *T_COLUMNS[:9],
        "d2_1_color_upper",
        "d2_2_color_lower",
        "d2_3_color_upper_approved",
        "d2_4_color_lower_approved",
        F.col("remarks").alias("qc_remarks"),
        F.col("note").alias("qc_note"),
    )
    joined = a.join(b, (a["product_code"] == b["_q_code"]) & (a["lot"] == b["_q_lot"]), "left")
    out = joined.withColumn("risk_flag", risk_flag(F.col("qc_status"), F.col("_q_match").isNotNull())).drop(
        "_q_code", "_q_lot", "_q_match"
    )
    return _maybe_sorted(out, ordered, F.col("complaint_date").desc(), F.col("qa_case_id"), F.col("qc_number"))


def problem_group(problem_type: Column, problem: Column) -> Column:
    """First of problem type, problem that is non-empty after trimming, else "not specified"."""
    pt, pr = trim_unicode(problem_type), trim_unicode(problem)
    return F.coalesce(F.nullif(pt, F.lit("")), F.nullif(pr, F.lit("")), F.lit(PROBLEM_NOT_SPECIFIED))


def qa_base(qa: DataFrame, ordered: bool = False) -> DataFrame:
    """Row-level complaints with month, problem group and follow-up completion flags."""
    out = qa.select(
        "complaint_date",
        month_start("complaint_date").alias("complaint_month"),
        "case_id",
        "country",
        "region",
        "province",
        "shop_type",
        "store_name",
        "product_code",
        *DIM7,
        "lot",
        "lot_date",
        "color_no",
        "primer",
        "problem_type",
        "problem",
        problem_group(F.col("problem_type"), F.col("problem")).alias("problem_group"),
        "inspector",
        "action_details",
        "corrective_action",
        "person_in_charge",
        is_filled("action_details").alias("has_action"),
        is_filled("corrective_action").alias("has_corrective"),
        is_filled("person_in_charge").alias("has_pic"),
        "upload_timestamp",
    )
    return _maybe_sorted(out, ordered, F.col("complaint_date").desc())


def qc_first_pass_yield(qc: DataFrame, ordered: bool = False) -> DataFrame:
    """First-round inspections with pass and fail flags (both 0 for other or NULL status)."""
    out = qc.filter(F.col("qc_number") == 1).select(
        month_start("inspection_date").alias("inspection_month"),
        "inspection_date",
        "case_id",
        *DIM7,
        "product_code",
        "lot",
        "status",
        _flag(F.col("status") == STATUS_PASS).alias("is_passed"),
        _flag(F.col("status") == STATUS_FAIL).alias("is_failed"),
        "note",
    )
    return _maybe_sorted(out, ordered, F.col("inspection_date").desc())


def _criteria_stack(columns: list[tuple[str, str]], fields: tuple[str, ...]) -> Column:
    """``stack`` of the nine criteria: one row per criterion with its label and per-criterion columns.

    ``columns`` pairs each criterion with the prefix of its aggregated columns,
    named ``<prefix><field>``.
    """
    args: list[Column] = []
    for prefix, label in columns:
        args.append(F.lit(label))
        args.extend(F.col(f"{prefix}{f}") for f in fields)
    return F.stack(F.lit(len(columns)), *args).alias("criteria_name", *fields)


def qc_failure_by_criteria(qc: DataFrame, ordered: bool = False) -> DataFrame:
    """Fail/pass counts per criterion over every round, by month, product, base and note.

    Counts are aggregated per group for all nine criteria at once and unpivoted
    afterwards, so the table is read and shuffled once instead of nine times over.
    """
    keys = ["inspection_month", *DIM7, "product_code", "base", "note"]
    aggs = []
    for i, (col, _) in enumerate(CRITERIA_LABELS):
        aggs += [F.count_if(~F.col(col)).alias(f"_c{i}fail_count"), F.count_if(F.col(col)).alias(f"_c{i}pass_count")]
    per_group = qc.withColumn("inspection_month", month_start("inspection_date")).groupBy(*keys).agg(*aggs)
    labels = [(f"_c{i}", label) for i, (_, label) in enumerate(CRITERIA_LABELS)]
    long = per_group.select(*keys, _criteria_stack(labels, ("fail_count", "pass_count")))
    out = (
        long.withColumn("total_tested", F.col("fail_count") + F.col("pass_count"))
        .filter(F.col("total_tested") > 0)
        .select("inspection_month", *DIM7, "product_code", "base", "criteria_name", "fail_count", "pass_count", "total_tested", "note")
    )
    return _maybe_sorted(out, ordered, F.col("fail_count").desc())


def qc_failure_by_criteria_unique(qc: DataFrame, ordered: bool = False) -> DataFrame:
    """Per criterion, each lot counted once (failed if any round failed), by the lot's first month.

    Each lot group is reduced once for all nine criteria (first date, whether any round
    failed, and latest-sorting note among the rows that tested the criterion). A lot then
    gives one row for every first month among its criteria, mostly a single one, and the
    criteria are unpivoted only after the counts per month and product are known.
    Until then two hashes stand for the nine long texts that describe a product.
    """
    columns, product, n = [*DIM7, "product_code", "base"], ["_hash1", "_hash2"], range(len(CRITERIA_LABELS))
    # Hashing skips NULLs, so their places are hashed too.
    parts = [F.concat(*[F.col(c).isNull().cast("string") for c in columns]), *columns]
    qc = qc.withColumns({"_hash1": F.xxhash64(*parts), "_hash2": F.xxhash64(F.lit(1), *parts)})
    products = qc.select(*product, *columns).distinct()
    aggs = []
    for i, (col, _) in enumerate(CRITERIA_LABELS):
        tested = F.col(col).isNotNull()
        aggs += [
            F.min(F.when(tested, F.col("inspection_date"))).alias(f"_first{i}"),
            F.max(~F.col(col)).alias(f"_failed{i}"),  # NULL if never tested
            F.max(F.when(tested, F.col("note"))).alias(f"_note{i}"),
        ]
    per_lot = qc.groupBy(*product, "lot").agg(*aggs)
    months = [month_start(f"_first{i}").alias(f"_month{i}") for i in n]
    lots = per_lot.select(*product, *months, *[f"_{c}{i}" for i in n for c in ("failed", "note")])
    tested = F.filter(F.array(*[F.struct(F.col(f"_month{i}").alias("month"), F.col(f"_failed{i}").isNotNull().alias("tested")) for i in n]), lambda c: c["tested"])
    lots = lots.withColumn("_in", F.explode(F.array_distinct(tested))).withColumn("inspection_month", F.col("_in.month"))
    counts = []
    for i in n:
        here = F.col(f"_failed{i}").isNotNull() & F.col(f"_month{i}").eqNullSafe(F.col("inspection_month"))
        counts += [
            F.count_if(here & F.col(f"_failed{i}")).alias(f"_c{i}fail_count"),
            F.count_if(here & ~F.col(f"_failed{i}")).alias(f"_c{i}pass_count"),
            F.max(F.when(here, F.col(f"_note{i}"))).alias(f"_c{i}note"),
        ]
    labels = [(f"_c{i}", label) for i, (_, label) in enumerate(CRITERIA_LABELS)]
    per_month = lots.groupBy("inspection_month", *product).agg(*counts).join(products, product)
    long = per_month.select("*", _criteria_stack(labels, ("fail_count", "pass_count")))
    # Notes stay outside the unpivot, so a query that doesn't read them doesn't shuffle them either.
    note = F.coalesce(*[F.when(F.col("criteria_name") == label, F.col(f"{prefix}note")) for prefix, label in labels])
    total = F.col("fail_count") + F.col("pass_count")
    out = long.filter(total > 0).select("inspection_month", *columns, "criteria_name", "fail_count", "pass_count", total.alias("total_lots"), note.alias("note"))
    return _maybe_sorted(out, ordered, F.col("fail_count").desc())


def qc_max_rounds(qc: DataFrame, ordered: bool = False) -> DataFrame:
    """Lots that needed more than one round: rounds, final status and note, first and last dates."""
    keys = ["case_id", *DIM7, "product_code", "lot", "base"]
    agg = qc.groupBy(*keys).agg(
        F.min("inspection_date").alias("first_inspection_date"),
        F.max("inspection_date").alias("last_inspection_date"),
        F.max("qc_number").alias("max_qc_rounds"),
        _latest_value(F.struct(F.col("status"), F.col("note"))).alias("_last"),
    )
    out = agg.filter(F.col("max_qc_rounds") > 1).select(
        month_start("first_inspection_date").alias("inspection_month"),
        *keys,
        "max_qc_rounds",
        F.col("_last.status").alias("final_status"),
        F.col("_last.note").alias("latest_note"),
        "first_inspection_date",
        "last_inspection_date",
    )
    return _maybe_sorted(out, ordered, F.col("max_qc_rounds").desc(), F.col("inspection_month").desc())


def qc_monthly_failure(qc: DataFrame, ordered: bool = False) -> DataFrame:
    """Row-level inspections with a fail flag and a flag on each lot's latest round."""
    used = qc.select("inspection_date", "case_id", *DIM7, "product_code", "lot", "qc_number", "status", "note", "upload_timestamp")
    out = flag_latest_round(used).select(
        month_start("inspection_date").alias("inspection_month"),
        "inspection_date",
        "case_id",
        *DIM7,
        "product_code",
        "lot",
        "qc_number",
        "status",
        _flag(F.col("status") == STATUS_FAIL).alias("is_failed"),
        "is_latest",
        "note",
    )
    return _maybe_sorted(out, ordered, F.col("inspection_date").desc())


def qc_failure_with_country(qc: DataFrame, qa: DataFrame, ordered: bool = False) -> DataFrame:
    """Failed inspections joined to the complaints of the same product lot."""
    failed = _has_lot(qc).filter(F.col("status") == STATUS_FAIL)
    a = _has_lot(qa).select(
        F.col("product_code").alias("_a_code"),
        F.col("lot").alias("_a_lot"),
        "country",
        "region",
        F.col("problem").alias("qa_problem"),
        F.col("problem_type").alias("qa_problem_type"),
    )
    joined = failed.join(a, (failed["product_code"] == a["_a_code"]) & (failed["lot"] == a["_a_lot"]), "inner")
    out = joined.select(
        month_start("inspection_date").alias("inspection_month"),
        "country",
        "region",
        *DIM7,
        "product_code",
        "lot",
        F.col("status").alias("qc_status"),
        "qc_number",
        "note",
        "qa_problem",
        "qa_problem_type",
    )
    return _maybe_sorted(out, ordered, F.col("inspection_month").desc(), F.col("country"))


def qc_repeat_offenders(qc: DataFrame, ordered: bool = False) -> DataFrame:
    """Products with failed inspections: lots, failures, failing lots, most rounds and fail rate."""
    is_fail = F.col("status") == STATUS_FAIL
    agg = qc.groupBy("product_code", *DIM7).agg(
        F.countDistinct("lot").alias("total_lots"),
        F.count_if(is_fail).alias("total_fail_inspections"),
        F.countDistinct(F.when(is_fail, F.col("lot"))).alias("lots_with_failures"),
        F.max("qc_number").alias("max_qc_rounds_ever"),
        F.count(F.lit(1)).alias("_rows"),
    )
    out = agg.filter(F.col("total_fail_inspections") > 0).select(
        "product_code",
        *DIM7,
        "total_lots",
        "total_fail_inspections",
        "lots_with_failures",
        "max_qc_rounds_ever",
        F.round(F.col("total_fail_inspections").cast("double") / F.col("_rows").cast("double"), 3).alias("overall_fail_rate"),
    )
    return _maybe_sorted(out, ordered, F.col("total_fail_inspections").desc())


QA_PROBLEM_KEYS = [
    "complaint_month",
    "country",
    "region",
    "province",
    "shop_type",
    "product_type",
    "brand",
    "product_line",
    "product_series",
    "product_subtype",
    "product_grade",
    "problem_type",
    "problem",
]


def qa_problem_summary(qa: DataFrame, ordered: bool = False) -> DataFrame:
    """Complaint counts per month, place, shop type, product attributes and problem."""
    base = qa.withColumn("complaint_month", month_start("complaint_date"))
    out = (
        base.groupBy(*QA_PROBLEM_KEYS)
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .withColumn("problem_group", problem_group(F.col("problem_type"), F.col("problem")))
        .select(*QA_PROBLEM_KEYS, "problem_group", "complaint_count")
    )
    return _maybe_sorted(out, ordered, F.col("complaint_month").desc(), F.col("complaint_count").desc())


def qc_color_with_chemicals(qc: DataFrame, ordered: bool = False) -> DataFrame:
    """Chemical summary rows repeated for each first-round colour reading of the lot (base not shown)."""
    summary = qc_chemical_summary(qc).drop("color_upper_qc1", "color_lower_qc1", "base")
    joined = _join_colours(summary, qc_colour_round_one(qc))
    out = joined.select(
        "inspection_month",
        *DIM7,
        "product_code",
        "lot",
        "color_upper_qc1",
        "color_lower_qc1",
        "chemical_name",
        "total_quantity_pct",
        "remarks",
        "note",
    )
    return _maybe_sorted(out, ordered, F.col("inspection_month").desc(), F.col("product_code"), F.col("lot"), F.col("chemical_name"))


def qc_lot_criteria_pivot(qc: DataFrame, ordered: bool = False) -> DataFrame:
    """One row per lot: first inspection, fail counts of T1..T10, rounds and final status."""
    keys = [*DIM7, "product_code", "lot", "base"]
    fails = [F.count_if(~F.col(c)).alias(f"t{i}_fail") for i, c in enumerate(T_COLUMNS, start=1)]
    agg = qc.groupBy(*keys).agg(
        F.min("inspection_date").alias("first_inspection_date"),
        *fails,
        F.max("qc_number").alias("max_qc_rounds"),
        _latest_value(F.col("status")).alias("final_status"),
    )
    out = agg.select(
        month_start("first_inspection_date").alias("inspection_month"),
        "first_inspection_date",
        *keys,
        *[f"t{i}_fail" for i in range(1, 11)],
        "max_qc_rounds",
        "final_status",
    )
    return _maybe_sorted(out, ordered, F.col("inspection_month").desc(), F.col("product_code"), F.col("lot"))


QC_REPORTS = (
    qc_chemical_summary,
    qc_overview,
    qc_first_pass_yield,
    qc_failure_by_criteria,
    qc_failure_by_criteria_unique,
    qc_max_rounds,
    qc_monthly_failure,
    qc_repeat_offenders,
    qc_color_with_chemicals,
    qc_lot_criteria_pivot,
)


def register_views(qc: DataFrame, qa: DataFrame, product_ref: DataFrame) -> list[str]:
    """Register the three tables and all reports (``v_`` and the report's name) as temporary views, for ``spark.sql``.

    Returns the view names. Monthly failures are named ``v_qc_monthly_failure_summary``.
    """
    frames = {report.__name__: report(qc) for report in QC_REPORTS}
    frames |= {report.__name__: report(qa) for report in (qa_base, qa_problem_summary)}
    frames |= {"qa_qc_linked": qa_qc_linked(qa, qc), "qc_failure_with_country": qc_failure_with_country(qc, qa)}
    frames["qc_monthly_failure_summary"] = frames.pop("qc_monthly_failure")
    views = {"qc_inspections": qc, "qa_complaints": qa, "product_ref": product_ref} | {f"v_{n}": f for n, f in frames.items()}
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return sorted(views)


def describe_views(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view: its name, its number of columns and its number of rows."""
    views = [(n, spark.table(n)) for n in names]
    return reduce(
        DataFrame.unionByName,
        (
            v.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("view_name"), F.lit(len(v.columns)).cast("bigint").alias("column_count"), "row_count"
            )
            for n, v in views
        ),
    )
