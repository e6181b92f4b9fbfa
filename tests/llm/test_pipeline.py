"""Every stage of the corpus pipeline on documents made up for these tests, with nulls and with
columns named like those of the stages' own results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus import invented

EXTRA = ("score", "windows", "removed", "n_words", "n_removed", "component_id", "ids")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, root = random.Random(9), tmp_path_factory.mktemp("pipeline")
    item = invented(rng, 40)
    texts = [invented(rng, 80) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", None, "", item, texts[2][:300] + " " + invented(rng, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    docs.withColumns({c: F.lit(f"own {c}") for c in EXTRA}).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_clashing_columns(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.schema.names == docs.schema.names
    rows = kept.collect()
    assert all(r[c] == f"own {c}" for r in rows for c in EXTRA)
    gone = set(range(46)) - {r["doc_id"] for r in rows}
    assert gone == {"near duplicates": {40, 41}, "benchmark decontamination": {44}}.get(name, set())
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_last_stage_gives_texts_back(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.token_ids(spark, docs, folder).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert {r["doc_id"]: r["text"] for r in rows} == texts
