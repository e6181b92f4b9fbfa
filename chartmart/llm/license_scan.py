"""Licence notices in texts, by likeness to known wordings.

A notice can stand anywhere: in a longer line, over several lines, between other
sentences.  So stretches of words are compared, not lines, by the Dice coefficient of
their word bigrams with a template's.  The stretch most like a template begins and ends
with one of its bigrams; for each beginning the best end is taken.  A coefficient of t
needs sizes within a factor of (2 - t) / t, which limits both the stretches and the
texts that a template has to meet: those that hold one of its few longest words, and
enough of its bigrams.  Versions of a licence differ in little but a number, so the
numbers that name a version must be there.  Everything is built from Spark's own functions."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmart.llm.license_templates import TEMPLATES

_GAP = r"[^\p{L}\p{N}]+"
#: Wordings up to this length only name a licence.
NOTICE_WORDS = 40
_WORD_STARTS = r"(?<=[^\p{L}\p{N}])(?=[\p{L}\p{N}])"


def _bigrams(words: Column) -> Column:
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def _numbered(words: list[str]) -> list[list[str]]:
    """Words with the number after them that a text must have: all of a notice, and those that
    name a version in longer texts, which also number their sections."""
    pairs = zip(words, words[1:], strict=False)
    return [[w, n] for w, n in pairs if n.isdigit() and (len(words) <= NOTICE_WORDS or w in ("version", "v"))]


def _template(name: str, wording: str, threshold: float) -> tuple[str, list[str], list[list[str]], list[str], int, int]:
    """Identifier, words, words with numbers to find, telling words, the fewest different
    bigrams to share, and the greatest fitting size."""
    words = re.findall(r"[^\W_]+", wording.lower())
    size = len(words) - 1
    least = math.ceil(size * threshold / (2 - threshold) - 1e-9)
    missing = size - math.ceil(threshold * (size + least) / 2 - 1e-9)
    # Each word that a text lacks costs a bigram of its own: one of any ``missing`` + 1 is there.
    telling = sorted(set(words), key=lambda w: (-len(w), w))[: missing + 1]
    repeated = size - len(set(zip(words, words[1:], strict=False)))
    return name, words, _numbered(words), telling, least - repeated, math.floor(size * (2 - threshold) / threshold + 1e-9)


def _kept(column: Column, name: str) -> tuple[str, Column]:
    """The explode keeps Spark from making the column again for each later use."""
    return "*", F.explode(F.array(column)).alias(name)


def _stretches() -> Column:
    """For each of a template's bigrams in the text, the most similar stretch from there on."""
    def similarity(begin: Column, end: Column, shared: Column) -> Column:
        return 2 * F.least(shared, F.size("known")) / (end - begin + 1 + F.size("known"))

    def best_from(begin: Column, nth: Column) -> Column:
        ends = F.filter(F.slice("hits", nth + 1, F.col("most")), lambda end: end - begin < F.col("most"))
        rated = F.transform(ends, lambda end, more: F.struct(similarity(begin, end, more + 1).alias("similarity"), end.alias("end")))
        best = F.array_max(rated)
        return F.struct(begin.alias("begin"), best.end.alias("end"), best.similarity.alias("similarity"), F.col("license"))

    return F.transform("hits", best_from)


def _apart(found: Column) -> Column:
    """Of stretches that overlap, the most similar one; of equals the longest, then the first by name."""
    def better(new: Column, old: Column) -> Column:
        longer = (new.end - new.begin) - (old.end - old.begin)
        tie = (longer > 0) | ((longer == 0) & (new.license < old.license))
        return (new.similarity > old.similarity) | ((new.similarity == old.similarity) & tie)

    def add(kept: Column, new: Column) -> Column:
        old = F.get(kept, F.size(kept) - 1)
        instead = F.concat(F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))), F.array(new))
        return (
            F.when((F.size(kept) == 0) | (new.begin > old.end + 1), F.concat(kept, F.array(new)))
            .when(better(new, old), instead)
            .otherwise(kept)
        )

    return F.aggregate(F.array_sort(found), F.slice(found, 1, 0), add)


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.85
) -> DataFrame:
    """Each passage of ``docs`` (``doc_id``, ``text``) that reads like a licence.

    Returns ``doc_id``, ``passage`` (number of the line in which it begins), ``license``,
    ``similarity`` and ``notice`` (the passage itself).  Passages of a text don't overlap;
    each gets the most similar template, ties going to the longer passage, then to the first
    identifier by name.  A wording with a version number only matches that version.  Rows with
    the same id and text give one result.  Words are runs of letters and digits in lower case.  Texts that are null or hold no notice have no row;
    other columns are ignored."""
    known = [_template(*t, threshold) for t in templates]
    wordings = docs.sparkSession.createDataFrame(
        known, "license string, words array<string>, numbered array<array<string>>, telling array<string>, fewest int, most int"
    ).select(
        "license",
        _bigrams(F.col("words")).alias("known"),
        F.transform("numbered", lambda pair: F.xxhash64(pair[0], pair[1])).alias("numbered"),
        "telling",
        "fewest",
        "most",
    )
    telling = F.lit(sorted({word for t in known for word in t[3]}))

    plain = F.split(F.trim(F.lower(F.regexp_replace("text", _GAP, " "))), " ")
    texts = docs.where("text is not null").select("doc_id", "text").select(*_kept(plain, "words"))
    texts = texts.select(*_kept(F.array_intersect("words", telling), "told")).where(F.size("told") > 0)
    texts = texts.select("doc_id", "text", "told", F.explode(F.array(_bigrams(F.col("words")))).alias("bigrams"))
    # One condition, so that bigrams are compared only where a telling word is shared.
    enough = F.size(F.array_intersect("bigrams", "known")) >= F.col("fewest")
    near = texts.join(F.broadcast(wordings), F.when(F.arrays_overlap("told", "telling"), enough)).drop("told", "telling")

    hits = F.filter(F.transform("bigrams", lambda b, i: F.when(F.array_contains("known", b), i)), lambda i: i.isNotNull())
    near = near.select(*_kept(hits, "hits")).select(*_kept(_stretches(), "stretches"))

    def alike(s: Column) -> Column:
        shared = F.array_intersect(F.slice("bigrams", s.begin + 1, s.end - s.begin + 1), F.col("known"))
        same_version = F.size(F.array_except("numbered", shared)) == 0
        return (s.similarity >= threshold) & (F.size(shared) >= F.col("fewest")) & same_version

    near = near.select("doc_id", "text", F.filter("stretches", alike).alias("found")).where(F.size("found") > 0)
    found = near.groupBy("doc_id", "text").agg(F.flatten(F.collect_list("found")).alias("found"))

    # Each piece is a word with the gap after it; a gap before the first word belongs to that word.
    pieces = F.split("text", _WORD_STARTS)
    first = F.array(F.concat(F.get(pieces, F.lit(0)), F.get(pieces, F.lit(1))))
    gap_first = F.col("text").rlike(r"^[^\p{L}\p{N}]")
    pieces = F.when(gap_first, F.concat(first, F.slice(pieces, 3, F.size(pieces)))).otherwise(pieces)
    found = found.select("doc_id", F.explode(F.array(pieces)).alias("pieces"), _apart(F.col("found")).alias("found"))
    found = found.select("doc_id", "pieces", F.explode("found").alias("f"))
    before = F.array_join(F.slice("pieces", 1, F.col("f.begin")), "")
    notice = F.array_join(F.slice("pieces", F.col("f.begin") + 1, F.col("f.end") - F.col("f.begin") + 2), "")
    line = F.length(before) - F.length(F.replace(before, F.lit("\n"), F.lit("")))
    return found.select("doc_id", line.alias("passage"), "f.license", "f.similarity", F.trim(notice).alias("notice"))
