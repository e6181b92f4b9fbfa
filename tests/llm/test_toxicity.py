"""The language models behind toxicity scores, on texts made up for these tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartmart.llm import logistic, toxicity


def plain_model(texts):
    """The ratio of a word after another, from counts in dictionaries."""
    d = toxicity.DISCOUNT
    pairs, words = ([Counter(), Counter()] for _ in range(2))
    for text, toxic in texts:
        split = text.lower().split()
        words[toxic].update(set(split))
        pairs[toxic].update(set(zip(["<s>"] + split, split)))
    both, either = words[0] + words[1], pairs[0] + pairs[1]

    def interpolated(counts, before, word, backoff):
        after = [n for (b, _), n in counts.items() if b == before]
        return (max(counts[before, word] - d, 0) + d * (len(after) + 1) * backoff) / (sum(after) + d)

    def likelihood(toxic, before, word):
        own = words[toxic]
        shared = (both[word] + 0.5) / (both.total() + 0.5 * (len(both) + 1))
        single = (max(own[word] - d, 0) + d * len(own) * shared) / own.total()
        return single, interpolated(pairs[toxic], before, word, interpolated(either, before, word, single))

    return likelihood


def test_likelihoods_equal_a_plain_model(spark):
    rng = random.Random(3)
    write = lambda n: " ".join(rng.choice(["ab", "ba", "Cé", "d", "e", "f"]) for _ in range(n))
    texts = [(write(rng.randint(1, 12)), i % 2) for i in range(40)]
    table = spark.createDataFrame(texts, "text string, label long").repartition(3)
    model = toxicity.kneser_ney(*toxicity.count_texts(table, toxicity.COUNTERS))
    likelihood = plain_model(texts)
    for text in [write(9) for _ in range(20)] + ["new ab new words", "ab"]:
        words = text.lower().split()
        both = [[likelihood(toxic, b, w) for b, w in zip(["<s>"] + words, words)] for toxic in (1, 0)]
        single, pair = ([math.log(t[i] / o[i]) for t, o in zip(*both)] for i in (0, 1))
        assert model.features(text.encode()) == pytest.approx((np.mean(pair), max(single), sum(sorted(single)[-3:])), abs=1e-5)


def test_toxicity_can_lie_in_the_order_of_words(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = [rng.choice(["one", "two", "three", "four", "five"]) for _ in range(30)]
        for at in (5, 15, 25):
            words[at : at + 2] = ["you", "there"] if i % 2 else ["there", "you"]
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label long")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 400").select("doc_id", "label"))
    apart = toxicity.score_toxicity(docs.where("doc_id >= 400"), model, ("label",)).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["label"]) for r in apart]) > 0.97


def test_every_labelled_text_is_counted(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('shared made', translate(id, '0123456789', 'abcdefghij')) as text", "id % 2 as label")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "label"))
    counted = docs.where("pmod(xxhash64(doc_id), 5) != 0").groupBy("label").count().collect()
    shared = toxicity._cells(toxicity._words(b"shared"), model.words.shape[1])
    assert model.words[:, shared].ravel().tolist() == [n for _, n in sorted(counted, reverse=True)]


def test_a_curve_from_rows_equals_one_from_arrays(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 2))
    y = (x[:, 0] + rng.normal(size=500) > 0.3).astype(int)
    rows = spark.createDataFrame([(*map(float, a), int(b)) for a, b in zip(x, y)], "a double, b double, label long")
    assert logistic.fit_logistic_rows(rows.repartition(3), ("a", "b")) == pytest.approx(logistic.fit_logistic(x, y), abs=1e-6)


def test_nulls_repeated_rows_and_one_class(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "some text"), (2, None), (3, "12 !")], "doc_id long, text string")
    docs = docs.withColumn("ratio", F.lit("x")).withColumn("label", F.lit("x"))
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 0), (None, 1), (5, None)], "doc_id long, label int")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert [r["doc_id"] for r in scores] == [1, 1, 2, 3]
    assert all(r["score"] == pytest.approx(0.75) for r in scores)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(docs.limit(0), labels.limit(0))).count() == 0
