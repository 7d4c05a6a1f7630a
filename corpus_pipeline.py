"""From raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

``STAGES`` lists the steps in order. Each takes the documents that its predecessor
kept and returns the same columns, except the last, which returns token ids.
``run`` writes every step's result under spark.checkpoint.dir and reads it again,
so a lost executor never costs more than the step at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tintlab.llm.bpe import encode_documents
from tintlab.llm.decontamination import contains_benchmark_item, distinctive_items
from tintlab.llm.jaccard_join import near_duplicate_classes
from tintlab.llm.jobs import read, tokenizer_file
from tintlab.llm.line_dedup import remove_repeated_lines
from tintlab.llm.quality_model import quality_score, train_quality_model
from tintlab.operators.joins import join_small
from tintlab.session import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model scores below one half."""
    model = train_quality_model(docs, read(spark, sf_dir, "labels"))
    return docs.filter(quality_score(docs, model) >= 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that three or more documents share, except in the latest; n_chars follows the text."""
    kept = remove_repeated_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates keep the row with the smallest id, or any one if none has an id.

    Where ids repeat or are missing, rows are told apart by numbers of their own, so
    different texts under one id all stay.
    """
    if not docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").limit(1).count():
        classes = near_duplicate_classes(docs, size=5, percent=80)
        others = stage(classes.filter("doc_id <> component_id").select("doc_id"), "duplicates")
        return join_small(docs, others, "doc_id", "left_anti")
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    classes = near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text"), size=5, percent=80)
    members = stage(classes.selectExpr("doc_id AS _row", "component_id").join(rows.select("_row", "doc_id"), "_row"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first._row")
    others = stage(members.select("_row").join(kept, "_row", "left_anti"), "duplicates")
    return join_small(rows, others, "_row", "left_anti").drop("_row")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item, edits allowed for.

    Short phrases that turn up by accident, such as "yes", cost no document. Null and empty texts stay.
    """
    return docs.filter(~contains_benchmark_item(docs, distinctive_items(docs, read(spark, sf_dir, "benchmark"))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the text decoded from them."""
    encoded = encode_documents(docs, tokenizer_file())
    return encoded.select("doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_copies),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), "corpus")
    return docs
