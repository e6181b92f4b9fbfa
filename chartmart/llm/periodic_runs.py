"""Stretches of text that repeat themselves, such as a sentence said ten times in a row.

A run is a stretch of words with a smallest period q, at least two periods long, that no
neighbouring word continues.  Runs come from maximal pairs: two places whose following
words agree for exactly l words and whose words before differ.  If the places are q words
apart and q is at most l, the pair spans the run of q + l words and nothing is left to
extend.

The pairs of a text are found bottom-up in the tree of its LCP intervals, which groups its
suffixes by how many first words they share.  An interval holds the places of its suffixes
in order, each in the class of its left word.  Where two child intervals meet, only a place
and its neighbour in the other child can be a smallest period apart (a place between them
would make the period shorter), so each place is compared with two others and the work
grows by n log n, however repetitive the text is."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartmart.llm.batches import column_bytes, made, schemas, small

#: Texts are examined together until they have so many words; a longer text goes alone.
TOGETHER = 1 << 18


def _ranks(words: list[list[bytes]]) -> np.ndarray:
    """A number for every word and every text's end, equal only for the same word of the
    same text, so that nothing is shared between texts."""
    lengths = np.array([len(w) for w in words])
    flat = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode()
    kinds = len(flat.dictionary) + 1
    keys = np.repeat(np.arange(len(words)) * kinds, lengths + 1)
    inner = np.ones(len(keys), bool)
    inner[np.cumsum(lengths + 1) - 1] = False
    keys[inner] += flat.indices.to_numpy(zero_copy_only=False) + 1
    return _first_places(keys)


def _first_places(keys: np.ndarray) -> np.ndarray:
    """For every key the number of smaller ones."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.repeat(new, np.diff(np.r_[new, len(keys)]))
    return ranks


def shared_suffixes(ranks: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share their first words with another, in suffix-array order, and
    how many each shares with the one before.  Some that share fewer than ``least`` may be
    left out.  Ranks of twice as many words are made of two known ones until all differ."""
    levels, width, found = [(1, ranks)], 1, None
    size = np.bincount(ranks, minlength=len(ranks))
    open_ = np.flatnonzero(size[ranks] > 1)
    while len(open_):
        if width <= least:
            found = open_
        keys = ranks[open_] * len(ranks) + ranks[open_ + width]
        order = np.argsort(keys, kind="stable")
        open_, keys = open_[order], keys[order]
        old = ranks[open_]
        at = np.arange(len(open_))
        group = np.maximum.accumulate(np.where(np.r_[True, np.diff(old) != 0], at, 0))
        part = np.maximum.accumulate(np.where(np.r_[True, np.diff(keys) != 0], at, 0))
        ranks = ranks.copy()
        ranks[open_] = old + part - group
        width *= 2
        levels.append((width, ranks))
        open_ = open_[np.bincount(part, minlength=len(part))[part] > 1]
    if found is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    suffixes = found[np.argsort(ranks[found])]
    shared = np.zeros(len(suffixes), np.int64)
    before, after = suffixes[:-1], suffixes[1:]
    for width, level in reversed(levels):
        shared[1:] += width * (level[before + shared[1:]] == level[after + shared[1:]])
    return suffixes, shared


def _join(one: list[int], other: list[int], depth: int, left: list[int], shortest: int, runs: dict) -> list[int]:
    """The places of two child intervals together, after their maximal pairs that are
    close enough for a run have gone into ``runs``."""
    few, many = sorted((one, other), key=len)
    for place in few:
        at = bisect_left(many, place)
        for near in many[max(0, at - 1) : at + 1]:
            period = abs(near - place)
            if period <= depth and period + depth >= shortest and left[near] != left[place]:
                span = (min(near, place), period + depth)
                runs[span] = min(period, runs.get(span, period))
    if len(few) < 8:
        for place in few:
            insort(many, place)
    else:
        many += few
        many.sort()
    return many


def find_runs(words: list[list[bytes]], shortest: int = 12) -> list[list[tuple[int, int, int]]]:
    """The runs of at least ``shortest`` words of each text as (start, length, period),
    by start and then period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in words]
    if not words:
        return found
    ranks = _ranks(words)
    # Half of a run's words at least are shared by two of its suffixes.
    least = max(1, -(-shortest // 2))
    suffixes, shared = shared_suffixes(ranks, least)
    left = np.r_[ranks[-1], ranks[:-1]].tolist()
    runs: dict[tuple[int, int], int] = {}
    open_: list[tuple[int, list[int]]] = []
    here: list[int] = []
    for place, depth in zip(suffixes.tolist() + [-1], shared.tolist() + [0]):
        while open_ and open_[-1][0] >= depth:
            above, before = open_.pop()
            here = _join(before, here, above, left, shortest, runs)
        if depth >= least:
            open_.append((depth, here))
        here = [place]
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    spans = sorted((start, period, length) for (start, length), period in runs.items())
    texts = np.searchsorted(starts, [s[0] for s in spans], "right") - 1
    for text, (start, period, length) in zip(texts.tolist(), spans):
        found[text].append((start - int(starts[text]), length, period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that a run repeats after its first period."""
    if runs:
        keep = bytearray(b"\1") * len(words)
        for start, length, period in runs:
            keep[start + period : start + length] = bytes(length - period)
        words = list(compress(words, keep))
    return b" ".join(words)


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` of at least ``shortest`` words and the ``text``
    without their repetitions, for every row.

    Words are stretches without ASCII white space, numbered from 0.  Null and empty texts
    have no words and give an empty text; repeated rows are treated alike; other columns
    are ignored.  Every row stands for itself, so nothing is shuffled."""
    out = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    schema, arrow = schemas(out)

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            words = [(text or b"").split() for text in column_bytes(batch, "text")]
            first = total = 0
            for last, text in enumerate(words, 1):
                total += len(text)
                if total < TOGETHER and last < len(words):
                    continue
                some = words[first:last]
                runs = find_runs(some, shortest)
                yield made(
                    arrow,
                    batch["doc_id"].slice(first, last - first),
                    [len(w) for w in some],
                    runs,
                    [collapse(w, r) for w, r in zip(some, runs)],
                )
                first, total = last, 0

    return docs.select("doc_id", "text").mapInArrow(collapsed, schema)
