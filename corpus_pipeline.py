"""Prepare a corpus of documents for training a language model, stage by stage.

``STAGES`` lists the stages in order.  Each takes the session, the documents left by the stage
before, and the folder of the other tables; its result is written as Parquet and read again as
the next one's input, so a failure repeats one stage and no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import decontamination, fingerprints, language_id, mixing, surrogates
from ordersight.llm.jobs import surrogate_key
from ordersight.operators.stage import new_output_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in no language: null, empty or without a letter.  Missing labels are filled in,
    unless no document has one to learn from."""
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(language_id.has_letters("text"))
    found = docs.withColumn("__language", language_id.predict("text", model)).filter("__language.score > 0")
    return found.withColumn("lang", F.coalesce("lang", F.nullif("__language.lang_pred", F.lit(language_id.UNKNOWN)))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in four bits or fewer."""
    return fingerprints.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets."""
    found = docs.withColumn("__replaced", surrogates.pseudonymise("text", surrogate_key(spark)))
    return found.withColumn("text", F.col("__replaced.text")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to four times, until the sources are as even as that allows."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    out = new_output_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number} {name}".replace(" ", "_")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
