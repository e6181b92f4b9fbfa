"""Conversation repairs against a plain search over all repairs.

All conversations here are made up for the tests, with faults put in on purpose."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from chartmart.llm import conversation_repair as repair
from chartmart.llm import jobs

SCHEMA = "conv_id long, turn long, role string, text string"
WELL_FORMED = re.compile(r"(s?(ua)+)?")


def all_repairs(rows, faults):
    """Cost, audit and lines of every repair with at most two inserted turns."""
    found = [(0, "", ())]
    inserted = lambda r: [(r[0] + 5, r[1] + "I", r[2] + (f"{role}:",)) for role in ("user", "assistant") if r[1].count("I") < 2]
    for step in range(len(rows) + 1):
        for _ in range(2):
            found += [more for r in found for more in inserted(r)]
        found = list(set(found))
        if step < len(rows):
            (role, text), fault = rows[step], faults[step]
            then = [(c + 2, a + "D", t) for c, a, t in found]
            if fault not in "bd":
                extra = 5 * (fault == "t")
                then += [(c + extra, a + "K", t + (f"{role}:{text}",)) for c, a, t in found]
                then += [(c + extra + 1, a + "R", t + (f"{new}:{text}",)) for new in ("user", "assistant") for c, a, t in found]
            found = then
    return [r for r in found if WELL_FORMED.fullmatch("".join(line[0] for line in r[2]))]


def faults_of(rows):
    letters, seen = "", set()
    for role, text in rows:
        last = text.strip(" \t\n\r\v\f")[-1:]
        letters += "b" if not last else "d" if (role, text) in seen else "-" if last in ".!?" else "t"
        seen.add((role, text))
    return letters


@pytest.fixture(scope="module")
def broken():
    rng = random.Random(5)
    texts = ["Yes.", "Why?", "cut off", "", " \n", "Go on! ", "So "]
    return {
        conv: [(rng.choice(["user", "assistant", "assistant", "system", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 4))]
        for conv in range(60)
    }


@pytest.mark.parametrize("block", [1, 64])
def test_repairs_equal_a_search_over_all(spark, broken, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rows = [(conv, turn, *row) for conv, turns in broken.items() for turn, row in enumerate(turns)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r["conv_id"]: r for r in jobs.conversation_repairs(df, df).collect()}
    assert got.keys() == broken.keys()
    for conv, turns in broken.items():
        faults = faults_of(turns)
        cost, audit, lines = min(all_repairs(turns, faults))
        row = got[conv]
        assert (row["cost"], row["audit"]) == (cost, audit), turns
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [row[c] for c in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in "bdt"]


def test_a_long_conversation_is_repaired_in_blocks(spark):
    turns = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1000)]
    lost = [t for t in turns if t[1] not in (300, 301, 555)]
    df = spark.createDataFrame(lost + [lost[400]], SCHEMA)
    repairs = repair.find_repairs(df)
    row = repairs.first()
    assert (row["gaps"], row["duplicate"], row["illegal"]) == (3, 1, 2)
    assert len(row["parts"]) == 16
    repaired = repair.repaired_rows(df, repairs).orderBy("turn").collect()
    assert [r["turn"] for r in repaired] == list(range(len(repaired)))
    assert [r["role"] for r in repaired] == ["user", "assistant"] * (len(repaired) // 2)


def test_nulls_lost_rows_and_clashing_columns(spark):
    rows = [(1, None, "user", "Hello."), (1, None, "assistant", None), (1, 5, None, "Hi."), (None, 1, "user", "Who?")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("block", F.lit("x")).withColumn("rows", F.lit("x"))
    known = spark.createDataFrame([(1,), (2,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:8] for r in jobs.conversation_repairs(df, known).collect()}
    assert got == {1: (0, 1, 0, 0, 1, 3, "DKR"), 2: (0, 0, 0, 0, 0, 0, "")}
    assert jobs.conversation_repairs(df.limit(0), known.limit(0)).count() == 0
