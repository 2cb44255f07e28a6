"""Corpus jobs of ``(spark, root)``: read the tables under ``root`` and return a result per row."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm import attention, bpe, infill, jaccard, lines, mixing, nearest, pages, quality, sharding, token_files
from tagtrail.session import fresh_path, table_root


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_root(root, table))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    definition = bpe.read_definition(_tokenizer_file("byte_bpe_50k.json"))
    both = bpe.round_trip(spark, "text", definition).alias("both")
    return _read(spark, root, "documents").select("doc_id", both).select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids to token files and describe what reading them gives back."""
    definition = bpe.read_definition(_tokenizer_file("word_bpe_49k.json"))
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(_read(spark, root, "documents"), path, definition, end_id=1)

    def crc_of(rows: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(r.values.to_numpy().astype("<u4").tobytes()) for r in rows], pa.int64())

    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(crc_of, "long")("ids").alias("ids_crc32"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _read(spark, root, "embeddings").select("vec_id", nearest.quantized("embedding").alias("vector"))
    return nearest.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes. Adding a shard would move documents freely."""
    placed = sharding.shard_documents(_read(spark, root, "documents"), shards=8)
    return placed.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.judge(_read(spark, root, "documents")).drop("n_lines")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines counted and dropped in every document, and a digest of what is left."""
    return lines.drop_repeated_lines(_read(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    n_words = F.size(quality.words(F.coalesce(F.col("text"), F.lit(""))))
    mixed = mixing.mix(_read(spark, root, "documents"), n_words)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "source", "size", "source_size", "target", taken, "copies")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return jaccard.near_duplicates(_read(spark, root, "documents"), words=3, percent=90)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page and its length."""
    return pages.extract_text(_read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; the others can test it."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = attention.fit(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), attention.score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def infill_examples(spark: SparkSession, root: str) -> DataFrame:
    """How every document was rearranged for infilling, with digests of the result and of the text restored from it."""
    made = infill.fill_in_middle(_read(spark, root, "documents"))
    return made.select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored("output", "form"), 256).alias("restored_sha256"),
    )
