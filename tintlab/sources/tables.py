"""Reading the warehouse tables and the raw form extracts.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Form extracts are read as all-text frames:
from Parquet as stored, or from CSV with every column read as a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tintlab.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in schema order and types; absent columns and values that do not fit the type become NULL."""
    have = set(df.columns)
    return df.select(
        [
            (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A warehouse table from a tables folder, typed and ordered by its schema.

    Only the columns a query uses are read: the projection is pruned down to the
    Parquet scan by Catalyst.
    """
    return conform(spark.read.parquet(table_path(tables_dir, name)), TABLE_SCHEMAS[name])


def read_form(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """A raw form extract with every column as text and every header kept exactly as written.

    CSV cells may hold line breaks, so one task reads a whole file. With ``multi_line=False``, for exports
    without such cells, large files are split over many tasks.
    """
    if fmt == "csv":
        # inferSchema off: every cell stays text; typing is an explicit later step.
        # Empty fields are read as empty strings so that the reader null tokens decide.
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("multiLine", multi_line)
            .option("emptyValue", "")
            .option("nullValue", "\u0000")
            .csv(path)
        )
    df = spark.read.format(fmt).load(path)
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def read_form_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A form extract stored as ``<name>.parquet`` in a tables folder."""
    return read_form(spark, table_path(tables_dir, name))
