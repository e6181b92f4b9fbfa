"""Language of a text by sparse multinomial logistic regression on character n-grams.

Every letter gives three n-grams: itself, itself with the character before, and with both
neighbours; anything that isn't a letter counts as one break between words.  Their shares
of the text, weighted by how few documents have them (TF-IDF), are the features.  Weights
are learned with follow-the-regularised-leader steps whose elastic-net penalty leaves
most of them at zero, and a temperature fitted on texts kept apart turns the model's
values into probabilities that can be trusted."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm.batches import made, schemas, small

#: N-grams are told apart by so many bits of a hash; those that meet share a weight.
BITS = 16
SLOTS = 1 << BITS
#: Characters looked at together, which bounds a task's memory for very long texts.
TOGETHER = 1 << 20
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: For every n-gram slot the weight of its share of a text, by language.
    weights: np.ndarray
    offsets: np.ndarray


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def letter_grams(text: str) -> np.ndarray:
    """The slots of the text's n-grams, three for every letter, as an array of three rows."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = _letters().take(codes)
    wanted = letter.copy()
    wanted[0] = True
    wanted[1:] |= letter[:-1]
    kept = (codes * letter)[wanted]
    at = np.flatnonzero(kept)
    here, before, after = kept[at], kept[at - 1], kept[at + 1]
    one = here * np.uint32(0x9E3779B1)
    two = (one ^ before) * np.uint32(0x85EBCA77) + np.uint32(1)
    three = (two ^ after) * np.uint32(0xC2B2AE3D) + np.uint32(2)
    grams = np.stack([one, two, three])
    grams ^= grams >> np.uint32(15)
    return (grams * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS)


def _parts(text: str | None) -> Iterator[str]:
    for first in range(0, len(text or ""), TOGETHER):
        yield text[first : first + TOGETHER]


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The slots that occur in a text and how often."""
    counts = np.zeros(SLOTS, np.int64)
    for part in _parts(text):
        counts += np.bincount(letter_grams(part).ravel(), minlength=SLOTS)
    slots = np.flatnonzero(counts)
    return slots, counts[slots]


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many of all texts each slot occurs.  Tasks count for themselves first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(SLOTS, np.int64)
        found = np.zeros(SLOTS, bool)
        for batch in small(batches):
            for text in batch["text"].to_pylist():
                found[:] = False
                for part in _parts(text):
                    found[letter_grams(part).ravel()] = True
                texts += found
        slots = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(texts[slots])], ["slot", "texts"])

    totals = docs.select("text").mapInArrow(counted, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts"))
    frequencies = np.zeros(SLOTS)
    for slot, texts in totals.collect():
        frequencies[slot] = texts
    return frequencies


def _follow_leader(
    examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rounds: int, rate: float, l1: float, l2: float
) -> np.ndarray:
    """Weights of every slot and class (the last slot is the offset) after ``rounds`` passes."""
    z = np.zeros((SLOTS + 1, classes))
    squares = np.zeros((SLOTS + 1, classes))

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares)) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(examples)):
            slots, values, label = examples[i]
            now, before = weights(z[slots], squares[slots]), squares[slots]
            error = _softmax(values @ now)
            error[label] -= 1
            slope = values[:, None] * error
            squares[slots] += slope**2
            z[slots] += slope - (np.sqrt(squares[slots]) - np.sqrt(before)) / rate * now
    return weights(z, squares)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _temperature(values: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> float:
    """The divisor of the values under which the labels are likeliest.  As if one more text of
    each language had some other label, so that a model without errors isn't taken to be sure."""
    others = values.shape[1] - 1
    doubt = 1 / (np.bincount(labels, minlength=others + 1)[labels] + 2)
    aims = np.repeat((doubt / max(1, others))[:, None], others + 1, 1)
    aims[np.arange(len(labels)), labels] = 1 - doubt
    choices = np.geomspace(0.05, 50, 141)
    losses = [-(weight[:, None] * aims * np.log(_softmax(values / t) + 1e-12)).sum() for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_languages(
    docs: DataFrame,
    sample: int = 3000,
    rounds: int = 3,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.01,
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs`` (with a ``doc_id``).

    How rare an n-gram is comes from all texts.  The weights come from about ``sample`` of
    them, as many of each language as of any other, chosen by a hash of their id; a fifth
    of these fits the temperature.  Languages then count as often as among all texts.  Rows
    without text or language teach nothing; without any other the model knows no language."""
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    texts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = tuple(sorted(texts))
    if not languages:
        return LanguageModel((), np.zeros((SLOTS, 0), np.float32), np.zeros(0))
    share = np.array([texts[x] for x in languages]) / sum(texts.values())
    rare = np.log((1 + sum(texts.values())) / (1 + document_frequencies(known)))

    # Each text is in or out by itself, so that no task gathers the texts of one language.
    chance = {lang: sample / len(languages) / texts[lang] for lang in languages}
    chances = F.create_map(*[F.lit(x) for pair in chance.items() for x in pair])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < chances[F.col("lang")] * (1 << 30)
    _, arrow = schemas("doc_id long, lang string, slots binary, counts binary")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 100):
            found = [gram_counts(text) for text in batch["text"].to_pylist()]
            slots, counts = ([f[i].astype("<i4").tobytes() for f in found] for i in (0, 1))
            yield made(arrow, batch["doc_id"], batch["lang"], slots, counts)

    rows = known.where(drawn).mapInArrow(featured, "doc_id long, lang string, slots binary, counts binary")
    examples = []
    for row in sorted(rows.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"], r["lang"], r["slots"])):
        slots, counts = np.frombuffer(row["slots"], "<i4"), np.frombuffer(row["counts"], "<i4")
        if len(slots):
            values = 100 * counts / counts.sum() * rare[slots]
            examples.append((np.r_[slots, SLOTS], np.r_[values, 1.0], languages.index(row["lang"])))
    if not examples:
        return LanguageModel(languages, np.zeros((SLOTS, len(languages)), np.float32), np.log(share))

    learned = _follow_leader([e for i, e in enumerate(examples) if i % 5] or examples, len(languages), rounds, rate, l1, l2)
    apart = examples[::5]
    labels = np.array([e[2] for e in apart])
    values = np.array([e[1] @ learned[e[0]] for e in apart])
    weight = share[labels] / np.bincount(labels, minlength=len(languages))[labels]
    heat = _temperature(values, labels, weight)
    weights = (100 * rare[:, None] * learned[:-1] / heat).astype(np.float32)
    return LanguageModel(languages, weights, learned[-1] / heat + np.log(share * len(languages)))


def language_values(model: LanguageModel, text: str) -> np.ndarray:
    """The model's value of each language for a whole text with letters."""
    total, grams = np.zeros(len(model.languages)), 0
    for part in _parts(text):
        slots = letter_grams(part).ravel()
        grams += len(slots)
        total += np.ones(len(slots), np.float32) @ model.weights.take(slots, 0)
    return total / max(1, grams) + model.offsets


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its ``score`` (0 to 1) for every row's whole text.

    Texts that are null or have no letter are 'und' with a score of 0, as is every text
    when the model knows no language.  Repeated rows are treated alike and columns other
    than ``doc_id`` and ``text`` ignored."""
    out = "doc_id long, lang_pred string, score double"
    _, arrow = schemas(out)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            names, scores = [], []
            for text, lettered in zip(batch["text"].to_pylist(), batch["lettered"].to_pylist()):
                name, score = UNKNOWN, 0.0
                if lettered and model.languages:
                    likely = _softmax(language_values(model, text))
                    name, score = model.languages[int(likely.argmax())], float(likely.max())
                names.append(name.encode())
                scores.append(score)
            yield made(arrow, batch["doc_id"], names, scores)

    return docs.select("doc_id", "text", F.col("text").rlike(r"\p{L}").alias("lettered")).mapInArrow(predicted, out)
