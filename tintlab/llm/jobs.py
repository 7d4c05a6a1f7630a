"""The text jobs over a tables folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tintlab.llm.bpe import encode_documents
from tintlab.llm.decontamination import find_benchmark_items
from tintlab.llm.jaccard_join import near_duplicate_classes
from tintlab.llm.line_dedup import remove_repeated_lines
from tintlab.llm.nearest import nearest_neighbours
from tintlab.llm.quality_model import quality_score, train_quality_model
from tintlab.llm.quality_rules import apply_quality_rules
from tintlab.llm.sharding import assign_shards
from tintlab.llm.substring_dedup import remove_repeated_passages
from tintlab.llm.token_alignment import TokenAlignment
from tintlab.llm.vectors import usable_vectors
from tintlab.llm.whitening import fit_whitening, whiten, whole_vectors
from tintlab.session import stage
from tintlab.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the third of all ids whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by the factorisation machine: doc_id, held_out, score, predicted."""
    docs = read(spark, tables_dir, "documents")
    model = train_quality_model(docs, read(spark, tables_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more that occur earlier: word counts and a digest of what is left."""
    kept = remove_repeated_passages(read(spark, tables_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the decoded text."""
    encoded = encode_documents(read(spark, tables_dir, "documents"), tokenizer_file())
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the rules of its language and source."""
    judged = apply_quality_rules(read(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    placed = assign_shards(read(spark, tables_dir, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their distance and place."""
    return find_benchmark_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the long lines that three or more of them share: line counts and a digest of what is left."""
    kept = remove_repeated_lines(read(spark, tables_dir, "documents"), min_chars=20, min_docs=3)
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents linked by 85 % common shingles of four words."""
    return near_duplicate_classes(read(spark, tables_dir, "documents"), size=4, percent=85)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer cut every document: counts, a digest of the groups, and how common its links are."""
    alignment = TokenAlignment(read(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    counted = alignment.with_counts(stage(alignment.aligned().withColumn("groups", digest), "aligned"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the 16 leading principal components, one row for each component.

    ``deviation`` is null where it doesn't fit a long.
    """
    vectors = whole_vectors(read(spark, tables_dir, "embeddings"))
    model = fit_whitening(vectors, k=16)
    if model is None or not len(model.variance):
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    rows = whiten(vectors, model).select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.centre.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(model.explained.tolist()), F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    vectors = usable_vectors(read(spark, tables_dir, "embeddings")).filter(F.exists("v", lambda c: c != 0))
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)
