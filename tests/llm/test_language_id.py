"""Language identification on texts of languages made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartmart.llm import language_id

SYLLABLES = {"aa": ["ka", "lo", "mi", "ne"], "bb": ["ka", "sch", "ter", "ü"], "cc": ["ion", "é", "mi", "que"]}


def texts(seed, n):
    rng = random.Random(seed)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))
    for i in range(n):
        lang = rng.choice(["aa", "aa", "aa", "bb", "cc"])
        yield i, " ".join(word(lang) for _ in range(rng.randint(3, 60))), lang


@pytest.fixture(scope="module")
def model(spark):
    rows = list(texts(1, 400)) + [(900, None, "aa"), (901, "12 34", "bb"), (902, "ka ka", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    return language_id.fit_languages(docs, sample=240)


def test_unseen_texts_are_recognised(spark, model):
    rows = list(texts(2, 300))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = {r["doc_id"]: r for r in language_id.predict_languages(docs, model).collect()}
    right = [got[i]["lang_pred"] == lang for i, _, lang in rows]
    assert np.mean(right) > 0.97
    # Scores say how often the answer is right (a little less after so few texts); most weights are zero.
    assert abs(np.mean([r["score"] for r in got.values()]) - np.mean(right)) < 0.1
    assert (model.weights != 0).mean() < 0.05


def test_texts_without_letters_have_no_language(spark, model):
    rows = [(1, None), (2, ""), (3, "12 ² -- \n"), (4, "ka lo mi " * 200_000), (4, "KA LO MI NE")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang_pred", F.lit("x"))
    got = [tuple(r)[:2] for r in language_id.predict_languages(docs, model).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa")]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    assert [tuple(r) for r in language_id.predict_languages(docs, model).collect()] == [(1, "und", 0.0)]
    assert language_id.predict_languages(docs.limit(0), model).count() == 0


def test_a_single_language_is_always_the_answer(spark):
    docs = spark.createDataFrame([(1, "ka lo", "aa"), (2, "mi ne", "aa")], "doc_id long, text string, lang string")
    rows = language_id.predict_languages(docs, language_id.fit_languages(docs)).collect()
    assert [tuple(r) for r in rows] == [(1, "aa", 1.0), (2, "aa", 1.0)]
