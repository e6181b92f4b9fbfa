"""Corpus operators against brute force on small texts made up for these tests:
copies, near copies, shared passages, nulls, empty and very long texts."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartmart.llm import (
    compression_quality,
    contamination,
    license_scan,
    phrase_dedup,
    planes,
    repeated_windows,
    shingle_join,
    token_store,
    toxicity,
    tree_bpe,
    vector_search,
)

SCHEMA = "doc_id long, text string, n_words string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "Re", "tü", "s"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(7)
    texts: list[str | None] = [invented(rng, rng.randint(1, 120)) for _ in range(60)]
    shared = invented(rng, 60)
    texts += [invented(rng, 20) + " " + shared + "\n" + invented(rng, 9) for _ in range(8)]
    texts += [texts[3], texts[3], texts[5], None, None, "", " \n\t ", "one", "ONE", "a b", invented(rng, 20_000), "la " * 400]
    for _ in range(30):
        words = texts[62].split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    """The corpus with two more columns whose names clash with result columns."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in corpus()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_windows_match_brute_force(docs, no_docs):
    got, seen = rows(repeated_windows.remove_repeated_windows(docs, 13, joined=True)), {}
    for doc, text in corpus():
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {j for i, w in enumerate(windows) if seen.get(w, doc) < doc for j in range(i, i + 13)}
        for w in windows:
            seen.setdefault(w, doc)
        assert (got[doc]["n_words"], got[doc]["n_removed"]) == (len(words), len(gone))
        assert got[doc]["text"] == (None if text is None else " ".join(w for i, w in enumerate(words) if i not in gone))
    assert repeated_windows.remove_repeated_windows(no_docs).count() == 0


def test_kept_text_has_its_own_spacing(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, passage), (2, f"new\n{passage}  end\n")], "doc_id long, text string")
    assert rows(repeated_windows.remove_repeated_windows(docs))[2]["text"] == "new\nend\n"


def test_repeated_strings_match_brute_force(docs, no_docs):
    got, counts = rows(phrase_dedup.remove_repeated_strings(docs, 200)), {}
    texts = {doc: (text or "").encode() for doc, text in corpus()}
    for text in texts.values():
        for i in range(len(text) - 199):
            counts[text[i : i + 200]] = counts.get(text[i : i + 200], 0) + 1
    for doc, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if counts[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert got[doc]["n_removed"] == gone.sum()
        assert bytes(got[doc]["kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes()
    assert phrase_dedup.remove_repeated_strings(no_docs).count() == 0


def shingles(text: str | None) -> frozenset:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_brute_force(docs, no_docs):
    got, sets = rows(shingle_join.near_duplicates(docs)), {doc: shingles(text) for doc, text in corpus()}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in got.items()} == {d: (len(s), group[d]) for d, s in sets.items()}
    assert shingle_join.near_duplicates(no_docs).count() == 0


def test_sets_of_unlike_sizes_are_never_paired():
    chosen = shingle_join.PrefixFilter(np.zeros(1 << 10, np.uint16), 75)
    names = {n: np.array([chosen.prefix(np.arange(n, dtype=np.uint64))[0]]) for n in (1, 3, 4, 75, 99, 100, 133, 300, 400, 1000)}
    for a in names:
        for b in names:
            if min(a, b) >= 0.75 * max(a, b):
                assert shingle_join._similar_sizes(names[a], names[b]).all()
            if 2 * min(a, b) <= max(a, b):
                assert not shingle_join._similar_sizes(names[a], names[b]).any()


def test_only_texts_that_are_compared_are_shuffled(spark):
    texts = spark.range(-500, 20_000).selectExpr("id as doc_id", "'text' as text")
    wanted = spark.range(-500, 20_000, 100).toDF("doc_id")
    kept = {r["doc_id"] for r in shingle_join._needed(texts, wanted).collect()}
    assert kept >= set(range(-500, 20_000, 100)) and len(kept) < 250


def test_texts_that_stay_are_not_shuffled(spark):
    docs = spark.range(0, 20_000).selectExpr("nullif(id div 2, 7) as doc_id", "'text' as text", "id")
    gone = spark.range(0, 10_000, 100).toDF("doc_id")
    kept = shingle_join.without_ids(docs, gone)
    assert kept.columns == docs.columns
    assert sorted(r["id"] for r in kept.collect()) == [i for i in range(20_000) if i // 2 % 100]
    # Of the rows that stay, only the few that share a mark with one that goes are joined by id.
    assert shingle_join._marked(docs, gone).where("_marked").count() < 300


def test_blocks_of_a_crowd_link_up_like_all_pairs():
    rng = random.Random(3)
    sets = [np.unique(np.array([rng.randrange(12) for _ in range(rng.randint(3, 9))], np.uint64)) for _ in range(40)]
    side = [
        {"nodes": list(r), "sizes": [len(sets[i]) for i in r], "shingles": np.concatenate([sets[i] for i in r]).tobytes()}
        for r in (range(25), range(25, 40))
    ]
    group = list(range(40))
    for a, b in zip(*(x.tolist() for x in shingle_join._block_links(*side, 75)), strict=True):
        group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    want = list(range(40))
    for a in range(40):
        for b in range(a):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                want = [min(want[a], want[b]) if g in (want[a], want[b]) else g for g in want]
    assert group == want


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    values = np.array([0, 1, 50_256, 2**32 - 1] * 7 + [5], np.uint32)
    assert (planes.from_planes(planes.to_planes(values, bits), len(values), np.uint32, bits) == values).all()


def test_token_store_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_tokens(docs, path, str(tmp_path / "store"))
    got, start, tokenizer = rows(token_store.read_tokens(spark, str(tmp_path / "store"))), 0, Tokenizer.from_file(path)
    for doc, text in corpus():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[doc]["start"], got[doc]["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(got[doc]["ids"]) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_encoding_many_texts_takes_little_memory():
    encoder = token_store.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(9)
    texts = [b"", *(invented(rng, 300).encode() for _ in range(20)), b""] * 200
    one_by_one = [encoder.encode([text]) for text in texts]
    tracemalloc.start()
    ids, lengths = encoder.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (ids == np.concatenate([i for i, _ in one_by_one])).all()
    assert lengths.tolist() == [len(i) for i, _ in one_by_one]
    assert peak < 25 * sum(map(len, texts))


def test_tree_encoding_equals_plain_encoding():
    tree = tree_bpe.TreeEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), leaf_bytes=8)
    rng = random.Random(5)
    for letters in ("ab's tre'll  \n12é", "aaaaab", "   \n\n x'", "ü ß語 . ,!!''s", "\x1c a'd  "):
        for _ in range(1500):
            text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 70)))
            ids = tree.encode(text.encode())
            assert ids == tree.bpe.encode_ordinary(text)
            assert tree.decode(np.array(ids, "<u4")) == text.encode()


def test_leaks_are_found_whole_and_alone(spark, docs):
    rng = random.Random(11)
    items = [(i, invented(rng, 20) + ".", invented(rng, 6)) for i in range(30)] + [(30, None, None), (31, "", "x")]
    planted = [(1000, "Before. " + items[4][1].upper() + "\n" + items[4][2] + " after"), (1001, "only " + items[5][1])]
    more = spark.createDataFrame([(i, t, None, None) for i, t in planted], SCHEMA)
    found = contamination.find_leaks(docs.unionByName(more), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(1000, 4)]


def test_leaks_do_not_depend_on_slices(spark, monkeypatch):
    rng = np.random.default_rng(5)
    words = [f"w{int(i)}" for i in range(60)]
    items = [(i, " ".join(rng.choice(words, rng.integers(5, 30))), None) for i in range(40)]
    texts = [(i, " ".join([*rng.choice(words, 20), *items[i % 40][1].split()[: rng.integers(3, 30)], *rng.choice(words, 20)])) for i in range(80)]
    benchmark = spark.createDataFrame(items, "item_id long, question string, answer string")
    find = lambda: sorted(map(tuple, contamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()))
    whole = find()
    monkeypatch.setattr(contamination, "INDEX_ITEMS", 9)
    sliced = find()
    assert whole and [r[:2] for r in whole] == [r[:2] for r in sliced]
    assert np.allclose([r[2:] for r in whole], [r[2:] for r in sliced])


def test_an_item_without_its_last_sentence_leaks(spark):
    rng = random.Random(12)
    items = [(i, invented(rng, 30) + ". " + invented(rng, 3) + ".") for i in range(20)]
    texts = spark.createDataFrame([(1, "Before. " + items[4][1].rsplit(". ", 1)[0] + ". Another end.")], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_leaks(texts, contamination.question_and_answer(table))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(1, 4)]
    own = contamination.question_and_answer(table.withColumn("answer", F.lit("an answer of its own")))
    assert contamination.find_leaks(texts, own).count() == 0


def test_licenses(spark, docs):
    texts = [(1, "text\nReleased under the MIT License.\nmore"), (2, "Licensed under CC BY-NC 4.0"), (3, None), (4, "the License")]
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["passage"], r["license"]) for r in found.collect()) == [(1, 1, "MIT"), (2, 0, "CC-BY-NC-4.0")]
    assert license_scan.scan_licenses(docs).count() == 0


def test_licenses_inside_longer_text(spark):
    texts = [
        (1, "Copyright 2024 Jane Doe. Released under the MIT License. Licensed under CC BY 4.0, as said."),
        (2, "  one line\nand a longer one, released under\n# the MIT License, and more"),
        (3, "/" * 9000 + " Released under the MIT License. " + "*" * 9000),
    ]  # made up for the test
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["passage"], r["license"]) for r in found) == [(1, 0, "CC-BY-4.0"), (1, 0, "MIT"), (2, 1, "MIT"), (3, 0, "MIT")]
    assert {r["notice"] for r in found if r["doc_id"] == 2} == {"released under\n# the MIT License,"}


def test_headers_and_full_texts_of_common_licenses(spark):
    texts = [
        (1, "x = 1\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General "
            "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# any later version."),
        (2, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"),
        (3, "Our text is licensed under a Creative Commons Attribution 4.0 International License."),
        (4, "Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor hereby grants to You a "
            "perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative "
            "Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form."),
    ]  # made up for the test
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(1, "GPL-3.0"), (2, "BSD"), (3, "CC-BY-4.0"), (4, "Apache-2.0")]


def test_versions_of_licenses_are_told_apart(spark):
    grant = next(words for name, words in license_scan.TEMPLATES if name == "MIT-0")
    texts = [
        (1, "This work is licensed under the GNU Lesser General Public License, version 2.1."),
        (2, "This work is licensed under the GNU General Public License, version 1."),
        (3, "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1."),
        (4, f"Copyright Made Up Person. {grant} The Software is provided as is."),
        (5, "// SPDX-License-Identifier: Apache-2.0\nint main() {}"),
        (6, "# SPDX-License-Identifier: GPL-2.0-or-later"),
        (7, "SPDX-License-Identifier: MIT-0"),
        (8, f"{grant[:-1]}, subject to the following conditions: none."),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [
        (1, "LGPL-2.1"), (2, "GPL-1.0"), (4, "MIT-0"), (5, "Apache-2.0"), (6, "GPL-2.0"), (7, "MIT-0"), (8, "MIT")
    ]


def test_rows_that_repeat_an_id_are_vectors_of_their_own(spark):
    rows = [(0, [1.0, 0.0]), (7, [1.0, 0.0]), (7, [3.0, 0.0]), (7, [3.0, 0.0]), (9, [2.0, 0.0]), (0, [0.0, 1.0])]
    whole = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1.0)
    got = vector_search.top_products(whole, whole.where("vec_id = 0"), 4).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got) == sorted(
        [(1, 7, 3), (2, 7, 3), (3, 9, 2), (4, 7, 1), (1, 0, 0), (2, 7, 0), (3, 7, 0), (4, 7, 0)]
    )
    assert vector_search.top_products(whole.limit(0), whole.limit(0)).collect() == []


def test_queries_do_not_pass_through_the_driver(spark):
    rows = spark.range(500).selectExpr("id as vec_id", "array(double(id % 7), double(id % 11)) as embedding")
    whole = vector_search.whole_vectors(rows)
    found = vector_search.top_products(whole, whole.where("vec_id % 50 = 0"))
    assert len(found.collect()) == 50
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, (rng.normal(size=6) * rng.choice([0.1, 1, 5])).tolist()) for i in range(300)]
    vectors += [(300, vectors[7][1]), (301, None), (302, [float("nan")] * 6), (303, [0.0] * 6), (304, [1.0, None] * 3)]
    whole = vector_search.whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    got = {tuple(r) for r in vector_search.top_products(whole, whole.where("vec_id % 10 = 0"), 5).collect()}
    known = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors if i not in (301, 302, 304)}
    want = set()
    for q in (i for i in known if i % 10 == 0):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == want


def test_classifiers_tell_held_out_texts_apart(spark, no_docs):
    rng = random.Random(13)
    made = []
    for i in range(600):
        text, bad = invented(rng, 60), i % 2
        made.append((i, text.replace(" ", "%%% ") if bad else text, 1 - bad, text + " nasty " + invented(rng, 9) if bad else text, bad))
    table = spark.createDataFrame([*made, (600, None, None, None, None)], "doc_id long, noisy string, good int, rude string, toxic int")
    train, apart = table.where("doc_id < 400"), table.where("doc_id >= 400")
    for text, label, fit, score in (
        ("noisy", "good", compression_quality.fit_quality, compression_quality.score_quality),
        ("rude", "toxic", toxicity.fit_toxicity, toxicity.score_toxicity),
    ):
        model = fit(train.withColumnRenamed(text, "text"), train.withColumnRenamed(label, "label"))
        got = rows(score(apart.withColumnRenamed(text, "text"), model))
        truth = {r["doc_id"]: r[label] for r in apart.collect() if r[label] is not None}
        assert len(got) == len(truth) + 1
        assert np.mean([(got[d]["score"] >= 0.5) == bool(y) for d, y in truth.items()]) > 0.95
        unlabelled = fit(no_docs, spark.createDataFrame([], "doc_id long, label int"))
        assert all(r["score"] == 0.5 for r in score(apart.withColumnRenamed(text, "text"), unlabelled).collect())
