"""Shifts, combinations and subtotals that no single report shows.

Each analysis first reduces the inspections to one row per product and day, or per lot.
What follows works on these rows, or on the few combinations that occur among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tintlab.functions.cleaning import month_start
from tintlab.operators.reshape import measurements_long
from tintlab.schemas import CHEMICAL_SLOTS, CRITERIA_LABELS, D_COLUMNS, STATUS_FAIL, STATUS_PASS

CUBE_DIMENSIONS = ("inspection_month", "product_type", "brand", "product_series", "product_grade")
_LOT = ["product_code", "lot"]


def measurement_drift(qc: DataFrame, slack: float = 0.5, limit: float = 4.0) -> DataFrame:
    """Days on which the two-sided cumulative sum (CUSUM) of a product's readings exceeds ``limit``.

    A series has the mean reading of each day, in standard deviations from its own mean. A sum that may not
    fall below zero equals the plain running sum less its own lowest value so far, so window functions carry
    it along. Series of one day, or of equal values, show no drift.
    """
    finite = [F.avg(F.when(F.abs(c) < float("inf"), F.col(c))).alias(c) for c in D_COLUMNS]
    daily = qc.filter("product_code IS NOT NULL AND inspection_date IS NOT NULL").groupBy("product_code", "inspection_date").agg(*finite)
    series = Window.partitionBy("product_code", "measurement")
    so_far = series.orderBy("inspection_date").rowsBetween(Window.unboundedPreceding, 0)
    low, high = F.min("value").over(series), F.max("value").over(series)
    z = (F.col("value") - F.avg("value").over(series)) / F.stddev_samp("value").over(series)
    scored = (
        measurements_long(daily, ["product_code", "inspection_date"])
        .withColumn("varies", high - low > 1e-9 * F.greatest(F.abs(high), F.abs(low)))
        .withColumn("z", F.when(F.col("varies"), z))
        .filter("varies")
    )
    for name, sign in (("high", 1), ("low", -1)):
        scored = scored.withColumn(name, F.sum(sign * F.col("z") - slack).over(so_far))
    sums = [F.struct(F.lit(c).alias("direction"), (F.col(c) - F.least(F.lit(0.0), F.min(c).over(so_far))).alias("cusum")) for c in ("high", "low")]
    both = scored.withColumn("sums", F.array(*sums)).select("product_code", "measurement", "inspection_date", F.col("value").alias("day_mean"), F.inline("sums"))
    return both.filter(F.col("cusum") > limit).select("product_code", "measurement", "inspection_date", "direction", "day_mean", "cusum")


def criteria_failing_together(qc: DataFrame) -> DataFrame:
    """Sets of test criteria that all failed in the same lot, with the number of lots and the lift.

    A lot's failed criteria are the bits of one number, so at most 512 different numbers remain, and all
    subsets are taken from those. ``lift`` compares with what independent criteria would give.
    """
    criteria = [c for c, _ in CRITERIA_LABELS]
    failed = sum((F.when(F.bool_or(~F.col(c)), 1 << i).otherwise(0) for i, c in enumerate(criteria)), F.lit(0))
    masks = qc.filter("product_code IS NOT NULL AND lot IS NOT NULL").groupBy(*_LOT).agg(failed.alias("mask")).groupBy("mask").agg(F.count(F.lit(1)).alias("lots"))
    every = F.sequence(F.lit(0), F.lit((1 << len(criteria)) - 1))
    sets = (
        masks.withColumn("of", F.explode(F.filter(every, lambda s: s.bitwiseAND(F.col("mask")) == s)))
        .groupBy(F.col("of").alias("mask")).agg(F.sum("lots").alias("lots"))
    )
    # One row: all lots (the empty set), and for each criterion the share of lots in which it failed.
    counts = [F.max(F.when(F.col("mask") == m, F.col("lots"))).cast("double") for m in (0, *(1 << i for i in range(len(criteria))))]
    known = sets.filter(F.bit_count("mask") < 2).agg(F.array(*counts)).scalar()
    used = F.filter(F.sequence(F.lit(0), F.lit(len(criteria) - 1)), lambda i: F.getbit("mask", i) == 1)
    expected = F.aggregate("used", F.lit(1.0), lambda p, i: p * F.get("n", i + 1) / F.get("n", F.lit(0)))
    names = F.concat_ws(",", F.transform("used", lambda i: F.get(F.array(*map(F.lit, criteria)), i)))
    return (
        sets.filter(F.bit_count("mask") >= 2).withColumns({"n": known, "used": used})
        .select(names.alias("criteria"), "lots", (F.col("lots") / F.get("n", F.lit(0)) / expected).alias("lift"))
    )


def _subset(i: Column, dimensions: tuple[str, ...], row: Column) -> list[Column]:
    """The dimensions of subset number ``i``, NULL for those outside it."""
    return [F.when(i.bitwiseAND(F.lit(1 << k)) != 0, row[d]).alias(d) for k, d in enumerate(dimensions)]


def quality_cube(qc: DataFrame, dimensions: tuple[str, ...] = CUBE_DIMENSIONS) -> DataFrame:
    """Inspection figures for every combination of the dimensions' values and every subset of the dimensions.

    Rows are first counted at the finest level and lots are reduced to the combinations they occur in, so only
    these short lists are multiplied by the number of subsets, and a lot is never counted twice in a total.
    """
    rows = qc.withColumn("inspection_month", month_start("inspection_date"))
    failed, first = F.col("status") == STATUS_FAIL, F.col("qc_number") == 1
    row, subsets = F.struct(*dimensions), F.explode(F.sequence(F.lit(0), F.lit((1 << len(dimensions)) - 1))).alias("subset")
    finest = rows.groupBy(*dimensions).agg(
        F.count(F.lit(1)).alias("inspections"), F.count_if(failed).alias("failed"),
        F.count_if(first).alias("first_rounds"), F.count_if(first & (F.col("status") == STATUS_PASS)).alias("passed"),
    )
    sums = ["inspections", "failed", "first_rounds", "passed"]
    counted = finest.select(row.alias("row"), *sums, subsets).select("subset", *_subset(F.col("subset"), dimensions, F.col("row")), *sums)
    lots = (
        rows.filter("product_code IS NOT NULL AND lot IS NOT NULL").groupBy(*_LOT)
        .agg(F.collect_set(row).alias("all"), F.collect_set(F.when(failed, row)).alias("bad"))
        .select("all", "bad", subsets)
    )

    def within(column: str) -> Column:
        return F.array_distinct(F.transform(column, lambda r: F.struct(*_subset(F.col("subset"), dimensions, r))))

    lots = lots.select("subset", within("bad").alias("bad"), F.explode(within("all")).alias("row"))
    lots = lots.select("subset", "row.*", F.lit(1).alias("lots"), F.array_contains("bad", F.col("row")).cast("int").alias("failed_lots"))
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in (*sums, "lots", "failed_lots")]
    # Summed once before the union, so that only the groups of each list meet.
    lots = lots.groupBy("subset", *dimensions).agg(F.sum("lots").alias("lots"), F.sum("failed_lots").alias("failed_lots"))
    cube = counted.unionByName(lots, allowMissingColumns=True).groupBy("subset", *dimensions).agg(*totals)
    names = F.concat_ws(",", *(F.when(F.col("subset").bitwiseAND(F.lit(1 << k)) != 0, F.lit(d)) for k, d in enumerate(dimensions)))
    rate = F.when(F.col("first_rounds") > 0, F.col("passed") / F.col("first_rounds"))
    return cube.select(
        names.alias("grouped_by"), *dimensions, "inspections", "failed", "first_rounds", rate.alias("first_pass_yield"), "lots", "failed_lots"
    )


def round_paths(qc: DataFrame, pattern: str = ".*") -> DataFrame:
    """How lots went through their inspection rounds: one row per path, with the number of lots.

    A path has one letter per round, in order: F failed, P passed, ? neither; ``a`` before a letter says that
    chemicals were added in that round. ``pattern`` is a regular expression for the whole path, for example
    ``F(a?F)+a?P``: failed at least twice, then passed.
    """
    adjusted = F.lit(False)
    for chemical, _ in CHEMICAL_SLOTS:
        adjusted |= F.coalesce(F.col(chemical) != "", F.lit(False))
    rounds = qc.filter("product_code IS NOT NULL AND lot IS NOT NULL AND qc_number IS NOT NULL").groupBy(*_LOT, "qc_number").agg(
        F.bool_or(F.col("status") == STATUS_FAIL).alias("failed"), F.bool_or(F.col("status") == STATUS_PASS).alias("passed"), F.bool_or(adjusted).alias("adjusted")
    )
    letter = F.concat(F.when(F.col("adjusted"), "a").otherwise(""), F.when(F.col("failed"), "F").when(F.col("passed"), "P").otherwise("?"))
    path = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("qc_number", letter.alias("letter")))), lambda r: r["letter"]), "")
    lots = rounds.groupBy(*_LOT).agg(path.alias("path"), F.count(F.lit(1)).alias("rounds"))
    return lots.filter(F.col("path").rlike(f"^(?:{pattern})$")).groupBy("path", "rounds").agg(F.count(F.lit(1)).alias("lots")).select("path", "rounds", "lots")


def monthly_lot_sketches(qc: DataFrame, precision: int = 14) -> DataFrame:
    """A mergeable sketch of the distinct lots of each inspection month, a few KB each, to be stored."""
    lots = qc.filter("product_code IS NOT NULL AND lot IS NOT NULL AND inspection_date IS NOT NULL")
    lot = F.concat(F.length("product_code").cast("string"), F.lit(":"), "product_code", "lot")
    return lots.groupBy(month_start("inspection_date").alias("inspection_month")).agg(F.hll_sketch_agg(lot, precision).alias("lots"))


def distinct_lots_by_range(sketches: DataFrame) -> DataFrame:
    """Estimated distinct lots for every range of months, from the stored monthly sketches alone (error about 1 %)."""
    months = sketches.withColumn("months", sketches.agg(F.collect_set("inspection_month")).scalar())
    begun = months.select("*", F.explode(F.filter("months", lambda m: m <= F.col("inspection_month"))).alias("first_month"))
    inside = begun.select("first_month", F.explode(F.filter("months", lambda m: m >= F.col("inspection_month"))).alias("last_month"), "lots")
    return inside.groupBy("first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("lots")).alias("lots_approx"))
