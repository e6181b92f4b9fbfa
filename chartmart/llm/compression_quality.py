"""Text quality from how well a text compresses with two dictionaries.

One zstandard dictionary is built from good texts and one from bad texts.  A text
that compresses better with the first resembles good texts.  The difference of the
two sizes, as a share of the text's length, and the better size itself (endless
repetition compresses to almost nothing) go through a logistic curve fitted on
labelled texts, which turns them into a probability."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm.batches import column_bytes, made, schemas, small
from chartmart.llm.logistic import fit_logistic, probability

#: Bytes added to a text's length, so that a very short text says little.
SHORT = 50


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    level: int = 3


def _features(good: bytes, bad: bytes, level: int):
    """A function from texts to an array of (size difference, log of better size)."""
    squeeze = []
    for content in (good, bad):
        words = zstandard.ZstdCompressionDict(content)
        words.precompute_compress(level=level)
        squeeze.append(
            zstandard.ZstdCompressor(level, dict_data=words, write_content_size=False, write_dict_id=False).compress
        )

    def features(texts: list[bytes | None]) -> np.ndarray:
        sizes = np.array([(len(squeeze[0](t or b"")), len(squeeze[1](t or b""))) for t in texts], float).reshape(-1, 2)
        length = np.array([len(t or b"") for t in texts], float) + SHORT
        return np.stack([20 * (sizes[:, 1] - sizes[:, 0]) / length, np.log(sizes.min(1) / length)], 1)

    return features


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 2000,
    dictionary_bytes: int = 30_000,
    sample_bytes: int = 1000,
    level: int = 3,
) -> CompressionModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 1 for good or 0 for bad).

    At most ``per_class`` labelled texts of each class, chosen by a hash of their
    id, make the dictionaries, cut into samples of ``sample_bytes``; as many others
    fit the curve.  Rows with null labels, ids or texts aren't used.  Without texts of
    both classes there is nothing to compare, and every text scores the share of
    good labels (0.5 without any)."""
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = []
    for label in (0, 1):
        chosen += known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * per_class).collect()
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    total = sum(shares.values())
    prior = shares.get(1, 0) / total if total else 0.5
    sample = spark.createDataFrame(chosen or [(None, None)], "doc_id long, label int")
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    texts = {label: [r["text"].encode() for r in rows if r["label"] == label] for label in (0, 1)}
    if min(map(len, texts.values())) < 2:
        return CompressionModel(b"", b"", (float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))), 0.0, 0.0), level)
    words = []
    for label in (1, 0):
        parts = [t[i : i + sample_bytes] for t in texts[label][::2] for i in range(0, len(t), sample_bytes)]
        try:
            words.append(zstandard.train_dictionary(dictionary_bytes, parts, level=level).as_bytes())
        except zstandard.ZstdError:  # too few texts to train on: they are the dictionary themselves
            words.append(b"".join(parts)[-dictionary_bytes:].ljust(8, b" "))
    rest = {label: t[1::2] for label, t in texts.items()}
    x = _features(words[0], words[1], level)(rest[0] + rest[1])
    y = np.r_[np.zeros(len(rest[0])), np.ones(len(rest[1]))]
    # Each class counts as often as among all labels.
    weight = np.where(y == 1, prior / max(1, len(rest[1])), (1 - prior) / max(1, len(rest[0]))) * len(y)
    return CompressionModel(words[0], words[1], tuple(fit_logistic(x, y, weight)), level)


def score_quality(docs: DataFrame, model: CompressionModel, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better texts) and the ``carry``
    columns of every row; null texts count as empty."""
    schema, arrow = schemas("doc_id long, score double", docs, carry)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _features(model.good, model.bad, model.level)
        for batch in small(batches):
            scores = probability(features(column_bytes(batch, "text")), np.array(model.weights))
            yield made(arrow, batch["doc_id"], scores, *(batch[c] for c in carry))

    return docs.select(*dict.fromkeys(("doc_id", "text", *carry))).mapInArrow(scored, schema)
