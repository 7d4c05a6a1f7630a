"""Alerts about lots that fail two inspection rounds in a row, raised while inspections stream in.

The stream remembers the failed rounds of every lot. When a round is first known to have failed, it
is joined with the rounds next to it, so inspections may come in any order, however late, and a
repeated row changes nothing. No Python runs per lot. The alerts are appended to a folder of
Parquet files that commits each micro-batch once, so a restart neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tintlab.schemas import STATUS_FAIL

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ALERT_SCHEMA = "product_code string, lot string, qc_number bigint"


def repeat_failures(inspections: DataFrame) -> DataFrame:
    """A stream of alerts (product_code, lot, and the later of two failed rounds) from a stream of inspections."""
    lot = ["product_code", "lot"]
    failed = inspections.filter((F.col("status") == STATUS_FAIL) & F.col("product_code").isNotNull() & F.col("lot").isNotNull() & F.col("qc_number").isNotNull())
    rounds = failed.select(*lot, "qc_number").dropDuplicates()
    following = rounds.select(*lot, F.try_add("qc_number", F.lit(1)).alias("qc_number"))
    return rounds.join(following, [*lot, "qc_number"])


def start_repeat_failure_alerts(inspections: DataFrame, alerts: str, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Append the alerts of an inspection stream to the folder ``alerts``. Its state is kept in RocksDB, on disk."""
    writer = repeat_failures(inspections).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf = inspections.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ROCKSDB)  # a stream keeps the setting it was started with
    try:
        return writer.start(alerts)
    finally:
        conf.set(_STATE_STORE, before)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts)
