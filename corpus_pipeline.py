"""Corpus preparation: from raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` applies them to the
documents of ``data_dir`` in order, writing each result as Parquet to the shared checkpoint folder and
reading it back for the next, so a stage is never computed twice. The stages before the last return the
columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweb.llm import bpe, decontaminate, quality, secrets, simhash
from tickweb.session import scratch_path
from tickweb.sources.tables import table_path

QUALITY_AT_LEAST = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality.train_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(quality.quality_score(docs, model) >= QUALITY_AT_LEAST)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, shingle=4, distance=4)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark items."""
    return decontaminate.without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    return secrets.without_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left, as packed little-endian unsigned 32-bit integers."""
    return bpe.encode_documents(docs, bpe.read_vocabulary()).select("doc_id", "n_tokens", "token_ids")


STAGES = [("quality classifier", keep_good), ("near duplicates", keep_distinct), ("decontamination", keep_unseen),
          ("secret scan", redact_secrets), ("tokens", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
