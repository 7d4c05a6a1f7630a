"""Resolving web-archive revisit records of the kind *server not modified*.

A crawler that asks for a known page may get "304 Not Modified" and store only a
revisit record without a body. The record stands for the latest full response
captured earlier under the same canonical URL, provided that the validators agree:
the entity tag if the revisit names one, otherwise the modification date. Headers
sent with the 304 replace those of the stored response, except the ones that
describe the body or the connection.

The as-of join spreads over slices. Records are range-partitioned by URL and time,
so the captures of a busy URL fill as many slices as they need. Each revisit looks
for an earlier response in its own slice; one row per URL and slice carries the
last response on to the slices after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from tintlab.session import stage

# Header fields that a 304 response must not change in a stored response.
FIXED_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, fragment, "www." or default port, host in lower case, at least "/" as path."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    rest = F.substr(bare, F.char_length(host) + 1)
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\.", "")
    return F.concat(host, F.when(F.startswith(rest, F.lit("/")), rest).otherwise(F.concat(F.lit("/"), rest)))


def lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the first counts."""
    entries = F.map_entries(headers)
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    first = F.transform(names, lambda n: F.struct(n.alias("key"), F.filter(entries, lambda e: F.lower(e["key"]) == n)[0]["value"].alias("value")))
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def _agree(revisit: Column, response: Column) -> Column:
    """Whether the validators name the same version; null when the revisit has none."""

    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    return F.when(revisit["etag"].isNotNull(), F.coalesce(tag(revisit) == tag(response), F.lit(False))).when(
        revisit["last-modified"].isNotNull(), F.coalesce(revisit["last-modified"] == response["last-modified"], F.lit(False))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match every revisit with the response it stands for.

    ``records``: record_id, url, captured_at, record_type ("response" or "revisit")
    and headers (map of text to text); other columns are ignored.

    Returns one row per revisit: record_id, url, captured_at, response_id, outcome
    and headers. Outcomes: ``resolved``; ``changed`` (validators differ);
    ``unchecked`` (the revisit has no validator); ``missing`` (no earlier response,
    or no URL or time). Only resolved revisits have a response_id and the merged
    headers; the others keep their own. A response captured at the very time of a
    revisit is not earlier. Of several responses with one time the largest
    record_id counts. Null headers count as none.
    """
    rows = records.filter("record_type IN ('response', 'revisit')").select(
        "record_id", "url", "captured_at", (F.col("record_type") == "response").alias("full"), lower_names(F.col("headers")).alias("headers"), canonical_url(F.col("url")).alias("page")
    )
    order = ["captured_at", "full", "record_id"]
    usable = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    sliced = stage(rows.filter(usable).repartitionByRange("page", *order).withColumn("slice", F.spark_partition_id()), "revisits")
    response = F.when(F.col("full"), F.struct("record_id", "headers"))
    before = W.Window.partitionBy("page", "slice").orderBy(*order).rowsBetween(W.Window.unboundedPreceding, -1)
    local = sliced.withColumn("near", F.last(response, ignorenulls=True).over(before)).filter(~F.col("full"))

    lasts = sliced.groupBy("page", "slice").agg(F.max_by(response, F.when(F.col("full"), F.struct("captured_at", "record_id"))).alias("last"))
    earlier = W.Window.partitionBy("page").orderBy("slice").rowsBetween(W.Window.unboundedPreceding, -1)
    carried = lasts.select("page", "slice", F.last("last", ignorenulls=True).over(earlier).alias("far")).filter("far IS NOT NULL")
    matched = local.join(carried, ["page", "slice"], "left").withColumn("response", F.coalesce("near", "far"))

    own, stored = F.col("headers"), F.col("response.headers")
    allowed = F.map_filter(own, lambda name, _: ~name.isin(FIXED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(allowed, name)), allowed)
    agree = _agree(own, stored)
    outcome = F.when(F.col("response").isNull(), "missing").when(agree.isNull(), "unchecked").when(agree, "resolved").otherwise("changed")
    judged = matched.withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    out = judged.select(
        "record_id", "url", "captured_at", F.when(resolved, F.col("response.record_id")).alias("response_id"), "outcome", F.when(resolved, merged).otherwise(own).alias("headers")
    )
    lost = rows.filter(~F.coalesce(usable, F.lit(False)) & ~F.col("full"))
    return out.unionByName(
        lost.select("record_id", "url", "captured_at", F.lit(None).cast(out.schema["response_id"].dataType).alias("response_id"), F.lit("missing").alias("outcome"), "headers")
    )
