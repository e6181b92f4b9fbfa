"""Benchmark items that occur in training texts.

The benchmark's items form an inverted index with BM25 weights.  Every passage of
every text is a query against it: block-max WAND finds all items of which the passage
holds at least a given share of the BM25 weight, without scoring the others.  A
found item counts as a leak if the passage also has the word sequences of its
question and of its answer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm.batches import column_bytes, made, schemas, small
from chartmart.llm.rolling import byte_sums, prefix_sums, run_hashes, window_hashes, word_spans

K1, B = 1.2, 0.75
#: Items of one index; a larger benchmark is searched in several passes.
INDEX_ITEMS = 5_000
#: Blocks of neighbouring items for which each term's highest weight is kept.
BLOCKS = 64
SEQUENCE = 4

#: ASCII letters and digits, and everything outside ASCII, make words.
_GAP = np.ones(256, bool)
_GAP[48:58] = _GAP[65:91] = _GAP[97:123] = _GAP[128:] = False
_LEAKS = "doc_id long, item_id long, weight double, question_share double, answer_share double, first_word int, after_word int"


def _word_hashes(text: str | bytes | None) -> np.ndarray:
    data = np.frombuffer(text.encode() if isinstance(text, str) else text or b"", np.uint8)
    return run_hashes(byte_sums(data, fold_case=True), *word_spans(data, _GAP))


def _sequences(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of SEQUENCE words; of all words if there are fewer."""
    return window_hashes(prefix_sums(words), min(SEQUENCE, len(words))) if len(words) else np.zeros(0, np.uint64)


class TermStatistics:
    """What BM25 needs to know of a whole benchmark: number, mean and greatest length of its
    items with words, and in how many of them each term occurs."""

    def __init__(self, items: list[tuple[int, str | None, str | None]]) -> None:
        lengths, terms = [], [np.zeros(0, np.uint64)]
        for _, *texts in items:
            words = np.concatenate([_word_hashes(text) for text in texts])
            if len(words):
                lengths.append(len(words))
                terms.append(np.unique(words))
        self.items = len(lengths)
        self.mean = max(1.0, float(np.mean(lengths))) if lengths else 1.0
        self.longest = max(lengths, default=1)
        self.terms, self.spread = np.unique(np.concatenate(terms), return_counts=True)

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        spread = self.spread[np.searchsorted(self.terms, terms)]
        return np.log(1 + (self.items - spread + 0.5) / (spread + 0.5))


class BenchmarkIndex:
    """Postings of (item, weight) by term.

    Weights are BM25 term weights as a share of the item's sum, so that an item
    which a passage holds in full scores 1."""

    def __init__(self, items: list[tuple[int, str | None, str | None]], whole: TermStatistics) -> None:
        self.ids, self.questions, self.answers = [], [], []
        texts = []
        for item, question, answer in items:
            q, a = _word_hashes(question), _word_hashes(answer)
            if len(q) + len(a):
                self.ids.append(item)
                self.questions.append((len(q), _sequences(q)))
                self.answers.append((len(a), _sequences(a)))
                texts.append(np.concatenate([q, a]))
        self.longest = whole.longest
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        pairs, counts = np.unique(np.stack([np.concatenate(texts or [np.zeros(0, np.uint64)]), owner.astype(np.uint64)]), axis=1, return_counts=True)
        self.terms, first, spread = np.unique(pairs[0], return_index=True, return_counts=True)
        self.edges = np.r_[first, pairs.shape[1]].astype(np.int64)
        self.items = pairs[1].astype(np.int64)
        length = np.array([len(t) for t in texts], float)
        rarity = np.repeat(whole.rarity(self.terms), spread)
        norm = K1 * (1 - B + B * length / whole.mean)
        weight = rarity * counts * (K1 + 1) / (counts + norm[self.items])
        self.weight = weight / np.bincount(self.items, weight, len(texts))[self.items]
        self.highest = np.maximum.reduceat(self.weight, first) if len(first) else np.zeros(0)
        self.block = max(1, -(-len(texts) // BLOCKS))
        self.highest_in = np.zeros((len(self.terms), BLOCKS), np.float32)
        np.maximum.at(self.highest_in, (np.repeat(np.arange(len(self.terms)), spread), self.items // self.block), self.weight)
        self.slots = np.zeros(1 << 18, bool)
        self.slots[(self.terms >> np.uint64(46)).astype(np.int64)] = True

    def postings(self, term: int) -> list[tuple[int, float]]:
        a, b = self.edges[term], self.edges[term + 1]
        return list(zip(self.items[a:b].tolist(), self.weight[a:b].tolist(), strict=True))

    def known(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that the index has, and their terms."""
        at = np.flatnonzero(self.slots[(words >> np.uint64(46)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.terms, words[at]), len(self.terms) - 1)
        same = self.terms[term] == words[at]
        return at[same], term[same]

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """Every item of which the distinct ``terms`` hold at least ``least`` of the weight."""
        lists = [[self.postings(t), 0, float(self.highest[t]), self.highest_in[t].tolist()] for t in terms]
        found = []
        while lists:
            lists.sort(key=lambda x: x[0][x[1]][0])
            bound, pivot = 0.0, None
            for n, x in enumerate(lists):
                bound += x[2]
                if bound >= least:
                    pivot = n
                    break
            if pivot is None:
                break
            item = lists[pivot][0][lists[pivot][1]][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0][lists[pivot + 1][1]][0] == item:
                pivot += 1
            block = item // self.block
            if sum(x[3][block] for x in lists[: pivot + 1]) < least:
                # No item up to the block's end, or to the next list's item, can reach it.
                after = (block + 1) * self.block
                if pivot + 1 < len(lists):
                    after = min(after, lists[pivot + 1][0][lists[pivot + 1][1]][0])
                after = max(after, item + 1)
            elif lists[0][0][lists[0][1]][0] == item:
                score = sum(x[0][x[1]][1] for x in lists[: pivot + 1])
                if score >= least:
                    found.append((item, score))
                after = item + 1
            else:
                after = item
            for x in lists[: pivot + 1]:
                while x[1] < len(x[0]) and x[0][x[1]][0] < after:
                    x[1] += 1
            lists = [x for x in lists if x[1] < len(x[0])]
        return found

    def leaks(self, text: bytes, least: float, overlap: float) -> list[tuple]:
        """(item, weight, question share, answer share, first word, word after) of each leak."""
        words = _word_hashes(text)
        at, terms = self.known(words)
        if not len(at):
            return []
        # Passages overlap by an item's greatest length: one of them has all of any leak.
        step = self.longest
        begins = np.arange(0, max(1, len(words) - step), step)
        a, b = np.searchsorted(at, begins), np.searchsorted(at, begins + 2 * step)
        passage = np.repeat(np.arange(len(begins)), b - a)
        if not len(passage):
            return []
        within = np.arange(len(passage)) - np.repeat(np.cumsum(b - a) - b, b - a)
        pairs = np.sort(passage * len(self.terms) + terms[within])
        pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]]]
        passage, distinct = np.divmod(pairs, len(self.terms))
        first = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        # The most that any item of each block can score in each passage.
        bound = np.add.reduceat(self.highest_in[distinct], first, axis=0).max(1)
        best: dict[int, tuple] = {}
        sequences = None
        last = np.r_[first[1:], len(pairs)]
        for n in np.flatnonzero(bound >= least - 1e-4).tolist():
            begin = int(begins[passage[first[n]]])
            for item, weight in self.search(distinct[first[n] : last[n]].tolist(), least - 1e-9):
                if sequences is None:
                    sequences = _sequences(words)
                here = sequences[begin : begin + 2 * step]
                shares = [
                    1.0 if not n else float(np.isin(s, here if n >= SEQUENCE else window_hashes(prefix_sums(words[begin : begin + 2 * step]), n)).mean())
                    for n, s in (self.questions[item], self.answers[item])
                ]
                if min(shares) >= overlap and (item not in best or weight > best[item][1]):
                    end = min(begin + 2 * step, len(words))
                    best[item] = (self.ids[item], weight, *shares, begin, end)
        return list(best.values())


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least_weight: float = 0.6, least_overlap: float = 0.6
) -> DataFrame:
    """Benchmark items that occur in ``docs`` (``doc_id``, ``text``).

    ``benchmark`` has ``item_id``, ``question`` and ``answer``; either text may be null,
    and then isn't asked for.  Words are runs of letters and digits in lower case.  Some
    passage must hold ``least_weight`` of the item's BM25 weight, and ``least_overlap`` of
    the four-word sequences of its question and of its answer each.

    Returns a row for each leak: ``doc_id``, ``item_id``, ``weight``, ``question_share``,
    ``answer_share`` and the word range of the passage.  Items without words are never
    found, texts without words (or null) have no leaks; other columns are ignored.  Repeated items count
    once; repeated rows of ``docs`` each have their leaks."""
    _, arrow = schemas(_LEAKS)
    items = [tuple(r) for r in benchmark.select("item_id", "question", "answer").distinct().orderBy("item_id").toLocalIterator()]

    def search(index: BenchmarkIndex) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small(batches):
                rows = [
                    (doc, *leak)
                    for doc, text in zip(batch["doc_id"].to_pylist(), column_bytes(batch, "text"), strict=True)
                    for leak in index.leaks(text or b"", least_weight, least_overlap)
                ]
                yield made(arrow, *(map(list, zip(*rows, strict=True)) if rows else [[]] * len(arrow)))

        return docs.select("doc_id", "text").mapInArrow(found, _LEAKS)

    # Weights and passages are those of the whole benchmark, whatever an index holds of it.
    whole = TermStatistics(items)
    out = search(BenchmarkIndex(items[:INDEX_ITEMS], whole))
    for i in range(INDEX_ITEMS, len(items), INDEX_ITEMS):
        out = out.unionByName(search(BenchmarkIndex(items[i : i + INDEX_ITEMS], whole)))
    return out


def question_and_answer(items: DataFrame, text: str = "text") -> DataFrame:
    """``items`` with ``question`` and ``answer``: the whole of an item's text is its
    question, and only a table that has answers of its own asks for them."""
    answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
    return items.withColumns({"question": F.col(text), "answer": answer})
