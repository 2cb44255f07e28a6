"""From raw documents to token ids: the corpus operators as stages, each over all that the one before it kept.

Every stage takes ``(spark, docs, root)`` and returns a table with the columns
of ``documents``; only the last one returns token ids instead of text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm import bpe, jaccard, lines, mixing, quality
from tagtrail.session import fresh_path, table_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that a later document repeats when three or more hold them."""
    cut = lines.drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group that shares 80% of its five-word shingles."""
    return jaccard.keep_one_of_each(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's weight asks for, at most twice."""
    return mixing.mixed_documents(docs, F.size(quality.words(F.coalesce(F.col("text"), F.lit("")))))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, by the tokenizer in the folder ``TOKENIZER_DIR`` names."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = docs.select("doc_id", "lang", "source", bpe.encode(spark, "text", definition).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over ``documents``, writing each one's result to the shared folder before the next begins."""
    docs = spark.read.parquet(table_root(root, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
