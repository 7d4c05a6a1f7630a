"""Spark session settings and the shared work folder.

Jobs that write intermediate tables or checkpoints use the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system), never a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only on measured sizes: no static broadcast from size estimates,
    # adaptive execution converts a join once a shuffle side is known to be small.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Wide projections (dozens of text columns) otherwise compile into methods too
    # large for the JIT and run interpreted; past this size Spark splits them up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tintlab", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, adaptive execution on)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**SESSION_DEFAULTS, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables, from the session's settings."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder before running this job")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/tintlab/{purpose}/{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str = "staged") -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder under the checkpoint folder and read it back.

    This cuts the lineage: later jobs, and recovery after a lost executor, start
    from the written files instead of recomputing (or re-planning) everything
    that produced them. The shuffle files behind ``df`` are dropped once it is written, so a
    job of many steps holds those of one step at a time, not of all.
    """
    path, conf = run_folder(df.sparkSession, purpose), df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES)
    conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_DROP_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)
