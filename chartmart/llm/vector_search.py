"""Exact search for the largest inner products.

Vectors are sorted by length and cut into buckets of similar lengths.  An inner
product of s with a query needs a cosine of at least s / (length of the query * length
of the vector).  Each query first meets the longest vectors; the k-th best product
found there is a floor for all other buckets.  In a bucket where the floor asks for
a high cosine, vectors are sifted by the query's largest coordinate, elsewhere by
length alone; what remains is multiplied out."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmart.llm.batches import made, schemas

BUCKET = 4096
QUERIES = 1024
#: From this cosine on, the largest coordinate tells more than the length.
STEEP = 0.6
_BLOCK = "longest double, size int, ids binary, vectors binary"
_BEST = "query_id long, query_copy long, vec_id long, score long"


def whole_vectors(rows: DataFrame, scale: float = 256.0) -> DataFrame:
    """``vec_id`` and ``vector`` with each component x as floor(scale * x), and ``copy``, which
    numbers the rows of a repeated id.  Rows without an id, and null or empty vectors or
    those with null or non-finite components, are left out."""
    real = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where("vec_id is not null").where(F.size("embedding") > 0).where(sound)
    whole = whole.select("vec_id", F.transform(real, lambda x: F.floor(x * scale)).alias("vector"))
    copy = F.row_number().over(Window.partitionBy("vec_id").orderBy("vector"))
    return whole.select("vec_id", copy.cast("long").alias("copy"), "vector")


def _blocks(vectors: DataFrame, most: int) -> DataFrame:
    """Vectors by falling length, ``most`` at a time, as matrices."""
    _, arrow = schemas(_BLOCK)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.stack([batch["vec_id"].to_numpy(), batch["copy"].to_numpy()], 1)
            lengths = batch["length"].to_numpy()
            size = batch["size"].to_numpy()
            flat, ends = batch["vector"].flatten().to_numpy(), np.r_[0, np.cumsum(size)]
            edges = np.flatnonzero(np.r_[True, size[1:] != size[:-1], True]) if len(size) else np.zeros(1, int)
            for first, last in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                for a in range(first, last, most):
                    b = min(a + most, last)
                    yield made(
                        arrow, [lengths[a:b].max()], [int(size[a])], [ids[a:b].tobytes()], [flat[ends[a] : ends[b]].tobytes()]
                    )

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    rows = vectors.select("vec_id", "copy", "vector", length.alias("length"), F.size("vector").alias("size"))
    rows = rows.repartitionByRange(F.desc("length")).sortWithinPartitions("size", F.desc("length"), "vec_id", "copy")
    return rows.mapInArrow(packed, _BLOCK)


def _matrix(ids: bytes, vectors: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids with copy numbers, and rows; floats where every product is exact in them, as they multiply faster."""
    rows = np.frombuffer(vectors, np.int64).reshape(-1, size)
    safe = float(np.abs(rows.astype(float)).max()) ** 2 * size < 2**52
    return np.frombuffer(ids, np.int64).reshape(-1, 2), rows.astype(float) if safe else rows


def _best(query: np.ndarray, own: list[int], floor: float, ids: np.ndarray, rows: np.ndarray, lengths: np.ndarray, k: int):
    """The query's k best rows of a bucket (sorted by falling length) of at least ``floor``."""
    reach = float(np.sqrt(query.astype(float) @ query.astype(float)))
    pick = slice(None)
    if floor > 0:
        n = int(np.searchsorted(-lengths, -floor / max(reach, 1e-9) * (1 - 1e-9), "right"))
        if not n:
            return [], []
        pick = slice(0, n)
        cosine = min(1.0, floor / (reach * lengths[0]))
        if cosine >= STEEP:
            at = int(np.abs(query).argmax())
            q = query[at] / reach
            spread = np.sqrt((1 - cosine**2) * (1 - min(1.0, q * q))) + 1e-9
            x = rows[:n, at] / np.maximum(lengths[:n], 1e-9)
            # Beyond the cosine's reach on the near side only: further along is closer still.
            pick = np.flatnonzero(x * np.sign(q) >= abs(q) * cosine - spread)
    ids, rows = ids[pick], rows[pick]
    if rows.dtype != query.dtype:
        rows, query = rows.astype(np.int64), query.astype(np.int64)
    scores = (rows @ query).astype(np.int64)
    keep = np.flatnonzero((ids != own).any(1) & (scores >= floor))
    if len(keep) > k:
        kth = np.partition(scores[keep], len(keep) - k)[len(keep) - k]
        keep = keep[scores[keep] >= kth]
    keep = keep[np.lexsort((ids[keep, 0], -scores[keep]))][:k]
    return ids[keep, 0].tolist(), scores[keep].tolist()


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each row of ``queries``, the ``k`` largest inner products with ``vectors``.

    Both as ``whole_vectors`` returns them.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, a query doesn't meet
    its own row, and vectors of another size aren't compared.  Rows that repeat an id are
    vectors and queries of their own.  Products must fit in 64 bits."""
    none = np.iinfo(np.int64).min

    def lengths_of(rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.einsum("ij,ij->i", rows.astype(float), rows.astype(float)))

    _, arrow = schemas(_BEST)
    buckets = _blocks(vectors, BUCKET)
    # One bucket for each vector size: bounded, whatever the number of vectors.
    longest = buckets.groupBy("size").agg(
        F.max_by(F.struct("ids", "vectors"), "longest").alias("top"), F.count(F.lit(1)).alias("buckets")
    ).select("size", "top.*", "buckets").collect()
    tops = {r["size"]: (bytes(r["ids"]), bytes(r["vectors"])) for r in longest}

    def floors(ids: np.ndarray, rows: np.ndarray, size: int) -> list[float]:
        if size not in tops:
            return [none] * len(ids)
        top, near = _matrix(*tops[size], size)
        found = (_best(q, i, none, top, near, lengths_of(near), k)[1] for q, i in zip(rows, ids.tolist(), strict=True))
        return [f[-1] if len(f) == k else none for f in found]

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor_of: dict[bytes, list[float]] = {}
        for batch in batches:
            for pair in batch.to_pylist():
                asked, wanted = _matrix(pair["q_ids"], pair["q_vectors"], pair["size"])
                if pair["q_ids"] not in floor_of:
                    floor_of = {pair["q_ids"]: floors(asked, wanted, pair["size"])}
                ids, rows = _matrix(pair["ids"], pair["vectors"], pair["size"])
                lengths = lengths_of(rows)
                out: tuple[list, ...] = ([], [], [], [])
                for query, own, floor in zip(wanted, asked.tolist(), floor_of[pair["q_ids"]], strict=True):
                    near, scores = _best(query, own, floor, ids, rows, lengths, k)
                    out[0].extend([own[0]] * len(near))
                    out[1].extend([own[1]] * len(near))
                    out[2].extend(near)
                    out[3].extend(scores)
                yield made(arrow, *out)

    # Every lane gets all queries, so lanes grow slower than the work.
    lanes = max(64, 2 * isqrt(sum(r["buckets"] for r in longest)))
    asked = _blocks(queries, QUERIES).select("size", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    asked = asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    # Queries times lanes are far more than they look before they multiply: too much to broadcast.
    laned = buckets.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    pairs = laned.join(asked.hint("merge"), ["lane", "size"])
    best = Window.partitionBy("query_id", "query_copy").orderBy(F.desc("score"), "vec_id")
    found = pairs.select("size", "ids", "vectors", "q_ids", "q_vectors").mapInArrow(multiplied, _BEST)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
