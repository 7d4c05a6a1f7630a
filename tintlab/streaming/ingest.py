"""Continuous loading of form extracts that land in a folder.

Each micro-batch of raw rows is normalised, enriched and upserted exactly as a
batch upload (:mod:`tintlab.ingest`). The write is a ``foreachBatch`` sink whose
commit is a new table snapshot tagged with the streaming query's own id (kept in its
checkpoint) and the micro-batch id. Spark records the batch's source offsets in the checkpoint before running
it; after a crash the same micro-batch is replayed with the same rows, and a
snapshot already committed under its tag is not written twice. So a restart
neither loses nor repeats rows, and readers only ever see whole micro-batches.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tintlab import ingest
from tintlab.operators.forms import require_headers
from tintlab.schemas import QA_EXTRACT, QA_TABLE, QC_EXTRACT, QC_TABLE, FormLayout
from tintlab.sources.store import SnapshotStore

_FILE = "_landed_file"


def form_stream(spark: SparkSession, source: str, layout: FormLayout, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw extract rows arriving under ``source`` (a folder or a glob of Parquet files), all text, with their file's path."""
    schema = T.StructType([T.StructField(h, T.StringType()) for h, _ in layout.columns])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).selectExpr("*", f"_metadata.file_path AS {_FILE}")


def query_id(spark: SparkSession, checkpoint_location: str) -> str:
    """The id that Spark gave the streaming query when its checkpoint was first used; a restart keeps it."""
    return json.loads(spark.read.text(f"{checkpoint_location.rstrip('/')}/metadata").first()[0])["id"]


def _upsert_sink(store: SnapshotStore, table: str, checkpoint_location: str, layout: FormLayout):
    def write(batch: DataFrame, batch_id: int) -> None:
        tag = f"{query_id(store.spark, checkpoint_location)}/{batch_id}"
        if store.has_tag(table, tag):
            return  # replay of a micro-batch that already committed
        # The stream reads every file with the full schema, so the files' own headers are checked here.
        for row in batch.select(_FILE).distinct().collect():
            require_headers(store.spark.read.parquet(row[0]), layout)
        batch = batch.drop(_FILE)
        if table == QC_TABLE:
            ingest.ingest_qc(store, batch, "upsert", layout=layout, tag=tag)
        else:
            ingest.ingest_qa(store, batch, "upsert", layout=layout, tag=tag)

    return write


def start_form_upsert(
    spark: SparkSession,
    source: str,
    store: SnapshotStore,
    table: str,
    checkpoint_location: str,
    name: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start upserting extracts from ``source`` into ``table`` of ``store``.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query keeps running and picks up new files as they arrive.
    """
    layout = QC_EXTRACT if table == QC_TABLE else QA_EXTRACT
    stream = form_stream(spark, source, layout, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(_upsert_sink(store, table, checkpoint_location, layout))
        .option("checkpointLocation", checkpoint_location)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_qc_form_upsert(spark, source, store, checkpoint_location, name="qc_form_upsert", **kw) -> StreamingQuery:
    return start_form_upsert(spark, source, store, QC_TABLE, checkpoint_location, name, **kw)


def start_qa_form_upsert(spark, source, store, checkpoint_location, name="qa_form_upsert", **kw) -> StreamingQuery:
    return start_form_upsert(spark, source, store, QA_TABLE, checkpoint_location, name, **kw)
