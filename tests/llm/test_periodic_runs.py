"""Periodic runs against brute force on small texts made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from chartmart.llm import jobs, periodic_runs


def brute_force(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def invented(rng, n):
    """Words of a small or large vocabulary, half of the time periodic from some word on."""
    words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(n)]
    if n and rng.random() < 0.5:
        first = rng.randrange(n)
        period = 1 + rng.randrange((n - first) // 3 + 1)
        words = [words[i] if i < first else words[first + (i - first) % period] for i in range(n)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for shortest in (2, 5, 12):
        texts = [invented(rng, rng.randint(0, 70)) for _ in range(400)]
        assert periodic_runs.find_runs(texts, shortest) == [brute_force(t, shortest) for t in texts]


def test_a_very_long_repetition_is_one_run():
    assert periodic_runs.find_runs([[b"la", b"li"] * 60_000]) == [[(0, 120_000, 2)]]


def test_texts_lose_only_their_repetitions(spark):
    song = "one two three four " * 5 + "end"
    rows = [(1, song, "x"), (1, song, "x"), (2, None, "x"), (3, "", "x"), (4, " la" + " la" * 20, "x"), (5, " a\tb ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").withColumn("n_words", F.lit("x"))
    got = [(r[0], r[1], [tuple(run) for run in r[2]], r[3]) for r in periodic_runs.collapse_runs(docs).collect()]
    assert got == [
        (1, 21, [(0, 20, 4)], "one two three four end"),
        (1, 21, [(0, 20, 4)], "one two three four end"),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (4, 1, [], rows[4][1]),
        (5, 2, [], "a b"),
    ]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_the_report_names_the_longest_run(spark):
    text = "a " * 12 + "x " + "b c " * 7 + "y " + "d e " * 7 + "z"
    docs = spark.createDataFrame([(1, text), (2, "none here")], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:6] for r in jobs.repetition_report(docs).collect()}
    assert got == {1: (3, 13, 14, 2, 7000), 2: (0, None, None, None, None)}
