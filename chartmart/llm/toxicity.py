"""Toxicity from two language models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models of word pairs.  A fixed discount is taken off every count, and
the mass so freed goes to a backoff: from the pairs of a class to those of both classes
together, from these to the words of the class, and at last to the words of both.  Since
the classes share the last word on what is rare, a rare expression speaks for a class only
as far as its counts do.  Counts are the number of texts that have an expression, so a text
that repeats itself counts once.

Every labelled text takes part.  Words and pairs are hashed to counters.  In a large corpus
some share a counter, where their counts add up; none is left out.  So a model fits in memory however many texts it has learned from.

A text is scored by the difference of its two log-likelihoods, divided by its length.  A few
insults among hundreds of ordinary words hardly move that, so the most telling word and the
three most telling ones are further features.  A logistic curve makes them a probability."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm import planes
from chartmart.llm.batches import column_bytes, made, schemas, small
from chartmart.llm.logistic import fit_logistic_rows, probability
from chartmart.llm.rolling import byte_sums, mix, run_hashes, word_spans

DISCOUNT = 0.75
FEATURES = ("ratio", "worst", "worst_three")
#: Stands before a text's first word.
START = np.uint64(1)

#: Everything but ASCII letters and letters outside ASCII parts words.
_GAP = np.ones(256, bool)
_GAP[65:91] = _GAP[97:123] = _GAP[128:] = False
#: Fewest and most counters of words.  For pairs there are MORE_PAIRS times as many, and for
#: first words of pairs one of FEWER_FIRST.
COUNTERS, MOST_COUNTERS, MORE_PAIRS, FEWER_FIRST = 1 << 16, 1 << 22, 2, 4
#: Parts that the counters are added up in, and expressions that a task gathers before it sends them.
SLICES, GATHER = 64, 2_000_000
_FOUND = "slice int, cells binary, toxic binary, ordinary binary, before binary"


def _words(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words, A-Z read as a-z."""
    data = np.frombuffer(text or b"", np.uint8)
    return run_hashes(byte_sums(data, fold_case=True), *word_spans(data, _GAP))


def _before(words: np.ndarray) -> np.ndarray:
    return np.concatenate([[START], words[:-1]])


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) ^ words)


def _cells(hashes: np.ndarray, counters: int) -> np.ndarray:
    return (hashes & np.uint64(counters - 1)).astype(np.int64)


def _gathered(cells: np.ndarray, toxic: np.ndarray, before: np.ndarray, counters: int) -> Iterator[tuple]:
    """Texts of each class by counter, and the word before; a row for each slice."""
    order = np.argsort(cells)
    cells, toxic = cells[order], toxic[order].astype(np.int64)
    first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    texts = np.diff(np.r_[first, len(cells)])
    toxic, before, cells = np.add.reduceat(toxic, first), np.maximum.reduceat(before[order], first), cells[first]
    size = (1 + MORE_PAIRS) * counters // SLICES
    edges = np.searchsorted(cells, np.arange(SLICES + 1) * size)
    for part, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if a < b:
            columns = np.diff(cells[a:b], prepend=part * size), toxic[a:b], texts[a:b] - toxic[a:b], before[a:b]
            yield part, *(planes.squeeze(c.astype(np.uint32)) for c in columns)


def count_texts(texts: DataFrame, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """In how many toxic and ordinary texts (``text``, ``label`` 1 or 0) each word and pair
    occurs, by counter, words first; and by counter of a pair, that of its first word."""
    _, arrow = schemas(_FOUND)
    size = (1 + MORE_PAIRS) * counters // SLICES

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, toxic, before, n = [], [], [], 0

        def sent() -> pa.RecordBatch:
            rows = _gathered(*map(np.concatenate, (cells, toxic, before)), counters)
            return made(arrow, *zip(*rows, strict=True))

        for batch in small(batches, 100):
            for text, label in zip(column_bytes(batch, "text"), batch["label"].to_pylist(), strict=True):
                words = _words(text)
                if len(words):
                    first = _cells(_before(words), counters // FEWER_FIRST)
                    pairs, at = np.unique(_pairs(_before(words), words), return_index=True)
                    single = _cells(np.unique(words), counters)
                    cells += [single, counters + _cells(pairs, MORE_PAIRS * counters)]
                    before += [np.zeros_like(single), first[at]]
                    toxic.append(np.full(len(single) + len(pairs), label, np.int8))
                    n += len(toxic[-1])
            if n >= GATHER:
                yield sent()
                cells, toxic, before, n = [], [], [], 0
        if n:
            yield sent()

    def added(table: pa.Table) -> pa.Table:
        part, total, before = table["slice"][0].as_py(), np.zeros((2, size), np.int64), np.zeros(size, np.uint32)
        for row in zip(*(table[c] for c in ("cells", "toxic", "ordinary", "before")), strict=True):
            cells, *counts, first = (planes.expand(c.as_py(), np.uint32) for c in row)
            cells = np.cumsum(cells, dtype=np.int64)
            total[:, cells] += counts
            before[cells] = np.maximum(before[cells], first)
        columns = np.arange(0), *total, before
        return pa.Table.from_batches([made(arrow, [part], *([planes.squeeze(c.astype(np.uint32))] for c in columns))])

    rows = texts.select("text", "label").mapInArrow(counted, _FOUND).groupBy("slice").applyInArrow(added, _FOUND)
    counts, before = np.zeros((2, SLICES, size), np.uint32), np.zeros((SLICES, size), np.uint32)
    for row in rows.collect():
        for to, column in ((counts[0], "toxic"), (counts[1], "ordinary"), (before, "before")):
            to[row["slice"]] = planes.expand(row[column], np.uint32)
    return counts.reshape(2, -1), before.reshape(-1)[counters:]


@dataclass(frozen=True)
class ToxicityModel:
    """Counts of toxic and ordinary texts by word and by pair; of each first word of pairs, how
    many texts have them and how many kinds there are, for toxic, ordinary and all texts; and
    the weights of the curve."""

    words: np.ndarray
    pairs: np.ndarray
    seen: np.ndarray
    kinds: np.ndarray
    totals: np.ndarray
    freed: np.ndarray
    weights: np.ndarray

    def __reduce__(self) -> tuple:
        """Most counts are small, so the model travels to tasks compressed."""
        arrays = (getattr(self, field.name) for field in fields(self))
        return _expanded, tuple((planes.squeeze(a.ravel()), a.dtype.str, a.shape) for a in arrays)

    def features(self, text: bytes | None) -> tuple[float, float, float]:
        """The log-likelihood ratio per word, and of single words the highest ratio and the sum
        of the three highest."""
        words = _words(text)
        if not len(words) or not self.totals.all():
            return 0.0, 0.0, 0.0
        d, before = DISCOUNT, _before(words)
        c = self.words[:, _cells(words, self.words.shape[1])].astype(float)
        of_word = np.maximum(c - d, 0) / self.totals + self.freed * (c.sum(0) + 0.5)
        c = self.pairs[:, _cells(_pairs(before, words), self.pairs.shape[1])].astype(float)
        c = np.vstack([c, c.sum(0)])
        first = _cells(before, self.seen.shape[1])
        seen = self.seen[:, first] + d
        left = d * (self.kinds[:, first] + 1) / seen  # what a word leaves to the backoff of its pairs
        kept = np.maximum(c - d, 0) / seen
        of_pair = kept[:2] + left[:2] * (kept[2] + left[2] * of_word)
        single = np.log(of_word[0] / of_word[1])
        return float(np.log(of_pair[0] / of_pair[1]).mean()), float(single.max()), float(np.sort(single)[-3:].sum())


def _expanded(*arrays: tuple[bytes, str, tuple[int, ...]]) -> ToxicityModel:
    return ToxicityModel(*(planes.expand(blob, kind).reshape(shape) for blob, kind, shape in arrays))


def kneser_ney(counts: np.ndarray, before: np.ndarray) -> ToxicityModel:
    """Models from what ``count_texts`` returns."""
    counters = counts.shape[1] - len(before)
    words, pairs = counts[:, :counters], counts[:, counters:]
    contexts = counters // FEWER_FIRST
    seen, kinds = np.zeros((3, contexts), np.uint32), np.zeros((3, contexts), np.uint32)
    for first in range(0, len(before), counters):
        at, c = before[first : first + counters], pairs[:, first : first + counters]
        for i, row in enumerate((c[0], c[1], c[0] + c[1])):
            seen[i] += np.bincount(at, row, contexts).astype(np.uint32)
            kinds[i] += np.bincount(at, row > 0, contexts).astype(np.uint32)
    both, totals = words.sum(0), words.sum(1, keepdims=True).astype(float)
    shared = both.sum() + 0.5 * (np.count_nonzero(both) + 1)
    freed = DISCOUNT * np.count_nonzero(words, axis=1)[:, None] / np.maximum(totals, 1) / shared
    least = np.min_scalar_type(int(counts.max()))
    return ToxicityModel(words.astype(least), pairs.astype(least), seen, kinds, totals, freed, np.zeros(1 + len(FEATURES)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 1 for toxic or 0 for ordinary).

    A hash of their id parts the labelled texts: the words of four fifths are counted, and
    all others fit the curve.  Null labels, ids and texts aren't used.  Without texts of both
    classes every text scores the share of toxic labels (0.5 without any)."""
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("long").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = sizes.get(1, 0) / sum(sizes.values()) if sizes else 0.5
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    texts = docs.select("doc_id", "text").where("text is not null")
    counters = _counters_for(texts)

    # Every task gets all ids and labels, which are far smaller than texts, so that no text is shuffled.
    labelled = lambda some: texts.join(F.broadcast(some), "doc_id")
    model = kneser_ney(*count_texts(labelled(known.where(~apart)), counters))
    if not model.totals.all():
        odds = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
        return replace(model, weights=np.array([odds] + [0.0] * len(FEATURES)))
    rated = score_toxicity(labelled(known.where(apart)), model, ("label",)).select(*FEATURES, "label")
    return replace(model, weights=fit_logistic_rows(rated, FEATURES))


def _counters_for(texts: DataFrame) -> int:
    """A power of two of counters for words, as a corpus has more of them the larger it is."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MOST_COUNTERS, max(COUNTERS, 1 << (size // 8).bit_length()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the features ``ratio``, ``worst`` and ``worst_three``, ``score`` (0 to 1,
    higher for toxic texts) and the ``carry`` columns of every row; null texts count as
    empty, other columns are ignored."""
    numbers = ", ".join(f"{name} double" for name in (*FEATURES, "score"))
    schema, arrow = schemas(f"doc_id long, {numbers}", docs, carry)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            features = np.array([model.features(text) for text in column_bytes(batch, "text")], float).reshape(-1, len(FEATURES))
            scores = probability(features, model.weights)
            yield made(arrow, batch["doc_id"], *features.T, scores, *(batch[c] for c in carry))

    return docs.select(*dict.fromkeys(("doc_id", "text", *carry))).mapInArrow(scored, schema)
