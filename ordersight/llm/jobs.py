"""One runnable job per corpus operation: ``job(spark, tables_dir) -> DataFrame``.

Each reads its whole table from ``tables_dir``.  Jobs that learn keep a fixed part of the
documents out of training, chosen by a checksum of the id, and say which in ``held_out``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import (
    decontamination, fingerprints, language_id, language_model, licences, mixing, nearest, repeated_text, surrogates, toxicity, url_rules,
)

#: Which pages of a crawl to keep: host, start of the path, verdict.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Session setting with the secret that surrogates depend on.  Without it each run draws its own.
SURROGATE_KEY = "spark.ordersight.surrogateKey"


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _fold(folds: int, doc_id: str = "doc_id") -> Column:
    """Which of ``folds`` parts an id falls in, the same on every run; null ids fall in part 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds)), F.lit(0))


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten or more consecutive words of a benchmark item."""
    found = decontamination.contamination(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    documents = _read(spark, tables_dir, "documents")
    model = toxicity.train(documents, _read(spark, tables_dir, "labels").filter(_fold(5) != 0))
    scored = documents.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once passages of 400 bytes that occur elsewhere are gone."""
    cut = repeated_text.remove_repeated(_read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text with surrogates in place of personal data and secrets."""
    replaced = surrogates.pseudonymise("text", surrogate_key(spark))
    return _read(spark, tables_dir, "documents").select("doc_id", replaced.alias("r")).select("doc_id", "r.*")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    found = nearest.nearest(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select(F.col("query_id").cast("bigint"), F.col("rank").cast("int"), F.col("vec_id").cast("bigint"), "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    groups = fingerprints.near_duplicates(_read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences each document names, and how much they restrict its reuse."""
    return _read(spark, tables_dir, "documents").select("doc_id", licences.scan("text").alias("r")).select("doc_id", "r.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and in what order a training run uses each document, as even between sources as four repeats allow."""
    return mixing.mix(_read(spark, tables_dir, "documents"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each text is under an n-gram model of six sevenths of the documents."""
    documents = _read(spark, tables_dir, "documents")
    model = language_model.train(documents.filter(_fold(7) != 2))
    scored = language_model.score(documents.select("doc_id", "text", (_fold(7) == 2).alias("held_out")), model, ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of those that state one."""
    documents = _read(spark, tables_dir, "documents")
    model = language_id.train(documents.filter(_fold(3) != 1))
    return documents.select("doc_id", (_fold(3) == 1).alias("held_out"), language_id.predict("text", model).alias("r")).select("doc_id", "held_out", "r.*")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages the rules for hosts and paths allow."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge(_read(spark, tables_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
