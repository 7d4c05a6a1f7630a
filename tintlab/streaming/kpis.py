"""KPIs maintained continuously over inspection rows as they are uploaded.

The aggregations run in update mode without a watermark: rows uploaded
hundreds of days after their inspection still count, and nothing is dropped
for lateness. The state holds one row per month (or month and criterion), so
it stays small no matter how long the stream runs. After every micro-batch the
changed groups are merged into a result table snapshot (tagged with the
micro-batch id, so a replay after a restart is not applied twice).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tintlab.functions.cleaning import month_start
from tintlab.operators.reshape import criteria_long
from tintlab.schemas import QC_SCHEMA, STATUS_PASS
from tintlab.sources.store import SnapshotStore
from tintlab.streaming.ingest import query_id

FPY_TABLE = "stream_first_pass_yield"
FPY_SCHEMA = T.StructType(
    [
        T.StructField("inspection_month", T.DateType()),
        T.StructField("first_rounds", T.LongType()),
        T.StructField("passed", T.LongType()),
    ]
)

CRITERIA_TABLE = "stream_failures_by_criterion"
CRITERIA_SCHEMA = T.StructType(
    [
        T.StructField("inspection_month", T.DateType()),
        T.StructField("criteria_name", T.StringType()),
        T.StructField("fail_count", T.LongType()),
        T.StructField("pass_count", T.LongType()),
        T.StructField("total_tested", T.LongType()),
    ]
)


def inspection_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Inspection rows arriving under ``source`` (a folder or a glob of Parquet files)."""
    reader = spark.readStream.schema(QC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def first_pass_counts(rows: DataFrame) -> DataFrame:
    """First rounds and passed first rounds per inspection month (NULL month a group of its own)."""
    return (
        rows.filter(F.col("qc_number") == 1)
        .groupBy(month_start("inspection_date").alias("inspection_month"))
        .agg(
            F.count(F.lit(1)).alias("first_rounds"),
            F.count_if(F.col("status") == STATUS_PASS).alias("passed"),
        )
    )


def criterion_counts(rows: DataFrame) -> DataFrame:
    """Fail, pass and tested counts per inspection month and criterion."""
    return (
        criteria_long(rows)
        .groupBy(month_start("inspection_date").alias("inspection_month"), "criteria_name")
        .agg(
            F.count_if(~F.col("test_result")).alias("fail_count"),
            F.count_if(F.col("test_result")).alias("pass_count"),
            F.count(F.lit(1)).alias("total_tested"),
        )
    )


def _merge_sink(store: SnapshotStore, table: str, schema: T.StructType, keys: list[str], checkpoint_location: str):
    def write(updated: DataFrame, batch_id: int) -> None:
        tag = f"{query_id(store.spark, checkpoint_location)}/{batch_id}"
        if store.has_tag(table, tag):
            return
        based_on = store.version(table)
        old = store.read(table, schema, based_on)
        cond: Column | None = None
        for k in keys:
            c = old[k].eqNullSafe(updated[k])
            cond = c if cond is None else (cond & c)
        # Update mode emits the new totals of every changed group; they replace the old rows.
        kept = old.join(updated, cond, "left_anti")
        store.commit(table, kept.unionByName(updated.select(schema.fieldNames())), tag, based_on)

    return write


def _start(agg: DataFrame, store, table, schema, keys, checkpoint_location, name, available_now) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_merge_sink(store, table, schema, keys, checkpoint_location))
        .option("checkpointLocation", checkpoint_location)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_first_pass_yield(
    spark: SparkSession, source: str, store: SnapshotStore, checkpoint_location: str,
    name: str = "first_pass_yield", available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    agg = first_pass_counts(inspection_stream(spark, source, max_files_per_trigger))
    return _start(agg, store, FPY_TABLE, FPY_SCHEMA, ["inspection_month"], checkpoint_location, name, available_now)


def start_failures_by_criterion(
    spark: SparkSession, source: str, store: SnapshotStore, checkpoint_location: str,
    name: str = "failures_by_criterion", available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    agg = criterion_counts(inspection_stream(spark, source, max_files_per_trigger))
    return _start(
        agg, store, CRITERIA_TABLE, CRITERIA_SCHEMA, ["inspection_month", "criteria_name"], checkpoint_location, name, available_now
    )


def first_pass_yield_table(store: SnapshotStore) -> DataFrame:
    """The maintained first-pass yield per month, with the yield computed from the counts."""
    t = store.read(FPY_TABLE, FPY_SCHEMA)
    return t.select(
        "inspection_month",
        "first_rounds",
        "passed",
        (F.col("passed").cast("double") / F.col("first_rounds").cast("double")).alias("first_pass_yield"),
    )


def failures_by_criterion_table(store: SnapshotStore) -> DataFrame:
    return store.read(CRITERIA_TABLE, CRITERIA_SCHEMA)
