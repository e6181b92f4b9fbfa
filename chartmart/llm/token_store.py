"""Token ids of a corpus in a compact binary store.

Documents are encoded in order of their ids, each followed by an end id.  Their
ids are cut into blocks of fixed size; of each block, the first bytes of all ids
form one plane, the second bytes the next, and so on, and every plane is
compressed with zstandard.  A store is a folder on any storage that Spark can
write:

``blocks``  rows of (shard, chunk, within, n_ids, doc_ids, lengths, blocks): whole
            documents of some million ids, ``within`` being the ids before them in
            the shard and ``blocks`` a list of lists of planes
``index``   rows of (shard, chunk, start, n_ids): where each chunk's first id stands
            in the whole corpus

A reader that needs a range of ids finds the chunks in the index, and decodes each
without any other."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmart.llm import planes
from chartmart.llm.batches import column_bytes, made, schemas, small
from chartmart.llm.rolling import SPACE, byte_sums, run_hashes

BLOCK_IDS = 16_384
#: Bytes of text that are encoded at once, as this takes some sixty times their memory.
AT_ONCE = 1_000_000
_BLOCKS = "shard int, chunk int, within long, n_ids long, doc_ids binary, lengths binary, blocks array<array<binary>>"
_NO_ID = np.iinfo(np.int64).min
_TOKENS = "doc_id long, start long, n_tokens long, ids binary"


class ChunkEncoder:
    """Encodes texts with a byte-level BPE of the tokenizers library.

    Such a tokenizer never merges a word with white space that follows it, so the
    pieces " word" of a text can be encoded one by one.  Most pieces of a text are
    known from earlier texts: each distinct piece is encoded once and kept, up to
    ``keep`` pieces, after which the memory starts anew."""

    def __init__(self, path: str, keep: int = 4_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keep = keep
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.pool = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum()))
        if self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(len(self.pool), len(flat)), np.uint32)])
        self.pool[self.used : self.used + len(flat)] = flat
        where = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, where, keys)
        self.at = np.insert(self.at, where, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, where, size)
        self.used += len(flat)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        stretch = np.cumsum([0, *map(len, texts)])[:-1] // AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(texts)]
        ids, lengths = zip(*(self._encode(texts[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)), strict=True)
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = b"".join(texts)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        begins = np.r_[0, ends[:-1]].astype(np.int64)
        data = np.frombuffer(text, np.uint8)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        gap = SPACE[data]
        cut = np.flatnonzero(gap[1:] & ~gap[:-1]) + 1
        # White space outside ASCII joins with a space after it: no cut there.
        odd = (data[cut - 1] >= 0x80) & (
            ((data[cut - 2] == 0xC2) & np.isin(data[cut - 1], (0x85, 0xA0))) | np.isin(data[cut - 3], (0xE1, 0xE2, 0xE3))
        )
        starts = np.sort(np.concatenate([cut[~odd], begins[begins < ends]]))
        starts = starts[np.r_[True, starts[1:] != starts[:-1]]]
        stops = np.r_[starts[1:], len(data)]
        hashes = run_hashes(byte_sums(data), starts, stops)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.keep:
            self._forget()
        where = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = self.keys[where] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            self._learn(keys[new], [text[starts[i] : stops[i]].decode() for i in first[new]])
            where = np.searchsorted(self.keys, keys)
        where = where[which]
        size = self.size[where]
        after = np.cumsum(size)
        ids = self.pool[np.repeat(self.at[where] - after + size, size) + np.arange(after[-1])]
        total = np.r_[0, after]
        return ids, total[np.searchsorted(starts, ends)] - total[np.searchsorted(starts, begins)]


_encoders: dict[str, ChunkEncoder] = {}


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, bits: bool = False) -> None:
    """Encode ``docs`` (``doc_id`` long, ``text``) with the tokenizer file and write
    a store to the new ``folder``.

    Documents stand in ascending order of ``doc_id`` (rows without an id first; the
    order of rows that share one isn't defined); a null text counts as empty and so
    has the end id alone.  Other columns are ignored.  ``bits`` stores planes of bits
    instead of bytes."""
    _, arrow = schemas(_BLOCKS)

    def slices(batches: Iterator[pa.RecordBatch], most: int = 4_000_000) -> Iterator[tuple[list, list]]:
        ids, texts, n = [], [], 0
        for batch in small(batches):
            for doc, text in zip(batch["doc_id"].to_pylist(), column_bytes(batch, "text"), strict=True):
                ids.append(_NO_ID if doc is None else doc)
                texts.append(text or b"")
                n += len(texts[-1])
                if n >= most:
                    yield ids, texts
                    ids, texts, n = [], [], 0
        if ids:
            yield ids, texts

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(tokenizer, None) or ChunkEncoder(tokenizer)
        _encoders[tokenizer] = encoder
        within = 0
        for chunk, (docs_here, texts) in enumerate(slices(batches)):
            ids, lengths = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            blocks = [planes.to_planes(ids[i : i + BLOCK_IDS], bits) for i in range(0, len(ids), BLOCK_IDS)]
            yield made(
                arrow,
                [TaskContext.get().partitionId()],
                [chunk],
                [within],
                [len(ids)],
                [planes.squeeze(np.array(docs_here, np.int64))],
                [planes.squeeze(lengths + 1)],
                [blocks],
            )
            within += len(ids)

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(encoded, _BLOCKS).write.parquet(f"{folder}/blocks")
    spark = docs.sparkSession
    chunks = spark.read.parquet(f"{folder}/blocks").select("shard", "chunk", "within", "n_ids")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("all_ids"))
    shards = shards.select("shard", F.coalesce(F.sum("all_ids").over(earlier), F.lit(0)).alias("base"))
    chunks.join(F.broadcast(shards), "shard").select(
        "shard", "chunk", (F.col("base") + F.col("within")).alias("start"), "n_ids"
    ).write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str, bits: bool = False) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` (with the end id) and ``ids`` (little-endian unsigned 32-bit)."""
    _, arrow = schemas(_TOKENS)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            for row in batch.to_pylist():
                sizes = [min(BLOCK_IDS, row["n_ids"] - i) for i in range(0, row["n_ids"], BLOCK_IDS)]
                ids = np.concatenate(
                    [planes.from_planes(p, n, np.uint32, bits) for p, n in zip(row["blocks"], sizes, strict=True)]
                ).tobytes()
                docs = planes.expand(row["doc_ids"], np.int64).tolist()
                lengths = planes.expand(row["lengths"], np.int64)
                edges = np.r_[0, np.cumsum(lengths)]
                yield made(
                    arrow,
                    [None if d == _NO_ID else d for d in docs],
                    row["start"] + edges[:-1],
                    lengths,
                    [ids[4 * a : 4 * b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)],
                )

    # One row for each task that wrote the store, however many ids it has.
    shards = spark.read.parquet(f"{folder}/index").where("chunk = 0").select("shard", F.col("start").alias("base"))
    blocks = spark.read.parquet(f"{folder}/blocks").join(F.broadcast(shards), "shard")
    return blocks.withColumn("start", F.col("base") + F.col("within")).mapInArrow(decoded, _TOKENS)
