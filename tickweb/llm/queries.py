"""Corpus reports: each applies one operator of this package to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweb.llm import (
    bpe, decontaminate, languages, licenses, pages, quality, rules, secrets, simhash, toxicity)
from tickweb.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and SHA-256 of every document's token ids, and SHA-256 of the text decoded from them."""
    coded = bpe.encode_documents(table(spark, data_dir, "documents"), bpe.read_vocabulary())
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the plain patterns, their digest, and all spans."""
    found = secrets.report_secrets(table(spark, data_dir, "documents"))
    plain = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    base = F.filter("spans", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select("doc_id", *[plain(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(secrets.span_list(base).cast("binary"), 256).alias("base_sha256"),
                        secrets.span_list(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = quality.in_fold("doc_id", 5, 0)
    model = quality.train_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the group of documents within four bits of each other."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item, and a digest of those items."""
    found = decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    found = pages.main_text(table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, a plain check of length and repetition, and the learnt rules' verdict."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    learnt = rules.train_rules(docs, labels.where(~quality.in_fold("doc_id", 5, 0)))
    judged = rules.apply_rules(docs, learnt)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: places of the base phrases, labels and score."""
    found = licenses.scan_licenses(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"),
                        F.array_max("places").alias("last_word"), F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = quality.in_fold("doc_id", 4, 2)
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs, held_out = table(spark, data_dir, "documents"), quality.in_fold("doc_id", 4, 2)
    model = languages.train_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), languages.language(docs, model).alias("found")).select(
        "doc_id", "held_out", "found.*")
