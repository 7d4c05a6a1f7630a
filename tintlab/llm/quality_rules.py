"""Rule-based quality filtering with thresholds that adapt to each language and source.

For every (language, source) the distribution of each measure is kept as a
*quantile sketch*: counts of values in buckets whose bounds grow by a fixed ratio,
so a quantile read from it is off by at most ``precision`` of its value. Sketches
merge by adding counts: those of a language are the sum of its sources', and
sketches of new data can be added to stored ones.

A limit lies where the upper tail of its group runs out: as far above the 99 %
quantile as twice the distance from the 95 % to the 99 % quantile. In a tail that
falls exponentially one text in 2,500 lies higher. The limit of a source is mixed
with that of its language, and this with that of the corpus, the more so the fewer
texts the group has, so no number of texts makes a limit jump.

Junk stretches the tail it sits in. So each limit stays within two distances from
the median of the whole language, which junk moves only when it outnumbers the
other texts: the nearer keeps groups without variation from rejecting ordinary
texts, the farther keeps groups full of junk from accepting it.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from tintlab.llm.text_stats import text_counts
from tintlab.llm.words import hash_words, text_slices
from tintlab.session import stage

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Measures that rise with junk, and how far above the language's median their limits lie at least and at most.
# The least distances let pass one line repeated among three, and one run of three words repeated in a text of 50.
MEASURES: dict[str, tuple[str, float, float]] = {
    "symbols_per_word": ("n_symbols / n_words", 0.1, 0.2),
    "repeated_lines": ("n_dup_lines / n_lines", 0.35, 0.6),
    "repeated_words": ("n_repeat_words / n_words", 0.15, 0.6),
    "word_length": ("word_chars / n_words", 1.0, 2.5),
}
BASE_FAILED = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"


def _count(batches):
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch["text"]):
            counts = text_counts(data, offsets, hash_words(data, offsets))
            yield pa.record_batch(
                [*(batch[c].slice(lo, hi - lo) for c in ("doc_id", "lang", "source")), *(pa.array(counts[c]) for c in COUNTS)],
                names=["doc_id", "lang", "source", *COUNTS],
            )


def base_counts(docs: DataFrame) -> DataFrame:
    """Counts of every whole text: words, characters in words, symbols, lines with a word, repeated lines and repeated words.

    A null text has no words. Only doc_id, text, lang and source are read.
    """
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string"), F.col("source").cast("string"))
    return columns.mapInArrow(_count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def quantile_sketches(counts: DataFrame, precision: float = 0.01) -> DataFrame:
    """Sketch of each measure per language and source, over the texts that pass the base rules: (lang, source, measure, bucket, n)."""
    ratio = math.log((1 + precision) / (1 - precision))
    values = ", ".join(f"'{name}', double({value})" for name, (value, *_) in MEASURES.items())
    bucket = F.when(F.col("value") > 1e-6, F.ceil(F.log("value") / ratio)).otherwise(F.lit(-(2**31)).cast("long"))
    return (
        counts.filter(f"NOT {BASE_FAILED}")
        .select("lang", "source", F.expr(f"stack({len(MEASURES)}, {values}) AS (measure, value)"))
        .groupBy("lang", "source", "measure", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Sketches of coarser groups, or of several batches, by adding up bucket counts."""
    return sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))


def sketch_quantiles(sketches: DataFrame, keys: list[str], precision: float = 0.01) -> DataFrame:
    """Median, 95 % and 99 % quantile and number of values of each group and measure: middle, high, top, n."""
    group = W.Window.partitionBy(*keys, "measure")
    up_to = group.orderBy("bucket").rowsBetween(W.Window.unboundedPreceding, 0)
    ratio = (1 + precision) / (1 - precision)
    value = F.when(F.col("bucket") == -(2**31), 0.0).otherwise(F.pow(F.lit(ratio), F.col("bucket")) * (2 / (ratio + 1)))

    def quantile(p: float) -> Column:
        return F.min(F.when(F.col("_below") >= p * F.col("_all"), value))

    ranked = sketches.withColumn("_below", F.sum("n").over(up_to)).withColumn("_all", F.sum("n").over(group))
    quantiles = (quantile(p).alias(name) for p, name in ((0.5, "middle"), (0.95, "high"), (0.99, "top")))
    return ranked.groupBy(*keys, "measure").agg(*quantiles, F.first("_all").alias("n"))


def adaptive_limits(sketches: DataFrame, spread: float = 2.0, prior_docs: int = 200, precision: float = 0.01) -> DataFrame:
    """Upper limit of every measure per (lang, source), one column each.

    A group's own tail and that of the next coarser group weigh the same when it has ``prior_docs`` texts.
    Tails are read at the upper bound of their bucket, so a group's commonest high value is never cut off by rounding.
    """
    levels = [
        sketch_quantiles(merge_sketches(sketches, *keys), keys, precision).selectExpr(
            *(f"{k} AS {k}_{i}" for k in keys), f"measure AS measure_{i}", f"middle AS middle_{i}", f"(top + {spread} * (top - high)) / (1 - {precision}) AS tail_{i}", f"n AS n_{i}"
        )
        for i, keys in enumerate((["lang", "source"], ["lang"], []))
    ]
    fine = levels[0].withColumnsRenamed({"lang_0": "lang", "source_0": "source", "measure_0": "measure"})
    both = fine.join(levels[1], F.col("lang").eqNullSafe(F.col("lang_1")) & (F.col("measure") == F.col("measure_1")))
    both = both.join(levels[2], F.col("measure") == F.col("measure_2"))

    def mixed(name: str, level: int) -> Column:
        if level == 2:
            return F.col(f"{name}_2")
        own = F.col(f"n_{level}") / (F.col(f"n_{level}") + prior_docs)
        return own * F.col(f"{name}_{level}") + (1 - own) * mixed(name, level + 1)

    def distance(which: int) -> Column:
        return F.create_map(*(F.lit(x) for name, m in MEASURES.items() for x in (name, m[which])))[F.col("measure")]

    middle = mixed("middle", 1)
    limit = F.least(F.greatest(mixed("tail", 0), middle + distance(1)), middle + distance(2))
    return both.withColumn("_limit", limit).groupBy("lang", "source").pivot("measure", list(MEASURES)).agg(F.first("_limit"))


def apply_quality_rules(docs: DataFrame, spread: float = 2.0, prior_docs: int = 200) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed``: under 50 words, or more than half of them in repeated runs of
    three. ``kept``: not failed, and every measure within the limits of the
    document's language and source. Null languages and sources form groups of their
    own; repeated ids are judged row by row; an empty table gives no rows.
    """
    counts = stage(base_counts(docs), "quality-rules")
    limits = adaptive_limits(quantile_sketches(counts), spread, prior_docs).withColumnsRenamed(
        {"lang": "_lang", "source": "_source", **{m: f"limit_{m}" for m in MEASURES}}
    )
    joined = counts.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    failed = F.expr(BASE_FAILED)
    within = F.expr(" AND ".join(f"coalesce({value} <= limit_{m}, true)" for m, (value, *_) in MEASURES.items()))
    return joined.select("doc_id", *COUNTS[:-1], failed.alias("base_failed"), F.when(failed, False).otherwise(within).alias("kept"), *(f"limit_{m}" for m in MEASURES))
