"""The corpus pipeline, stage by stage, over a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from ordersight.llm import decontamination, fingerprints


def test_stages_over_stored_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir).cache()
        seen[name] = docs.count()
        assert docs.columns[: len(columns)] == columns
    benchmark = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    assert docs.filter("text is null").count() == 0
    assert decontamination.contamination(docs, benchmark).filter("n_hit > 0").count() == 0
    groups = fingerprints.near_duplicates(spark.read.parquet(f"{odd_dir}/documents.parquet"))
    assert seen["language"] > seen["near duplicates"] > seen["benchmark leaks"] == seen["personal data"] == docs.select("doc_id").distinct().count()
    assert seen["near duplicates"] >= groups.select("component_id").distinct().count() - 20


def test_documents_without_any_language_label_are_kept(spark):
    texts = ["the cat and the dog", "кошка", None, "", "12 — !"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in kept) == [(0, texts[0], None), (1, texts[1], None)]


def test_texts_pass_through_python_once_for_their_language(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    plan = corpus_pipeline.keep_known_languages(spark, docs, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_missing_language_labels_are_filled_in(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "the dog", None), (4, "die Katze", None), (5, "12 !", "en"), (6, None, "de")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, "en"), (2, "de"), (3, "en"), (4, "de")]


def test_stages_over_an_empty_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir).cache()
        assert docs.count() == 0


def test_run_writes_every_stage(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    assert found.count() >= found.select("doc_id").distinct().count() > 0
