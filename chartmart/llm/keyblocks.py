"""Hashes of a corpus, dealt by range in sorted, compressed blocks.

A corpus has about as many word windows as words.  One Spark row for each would
take some thirty bytes and a microsecond; here a row holds all keys of one range
that a task has met, sorted and stored as differences, in about seven bytes a
key.  Spark shuffles the rows by range, and a task then sees every occurrence of
its keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm import planes
from chartmart.llm.batches import made

SCHEMA = "part int, sender long, keys binary, owners binary, names binary"
_ARROW = pa.schema([("part", pa.int32()), ("sender", pa.int64()), *((c, pa.binary()) for c in ("keys", "owners", "names"))])
ANSWERS = "sender long, docs binary, found binary"
_ANSWERS = pa.schema([("sender", pa.int64()), ("docs", pa.binary()), ("found", pa.binary())])
_BY_DOCUMENT = pa.schema([("doc_id", pa.int64()), ("found", pa.binary())])
#: Keys that a task gathers before it sorts and sends them; sorting takes about 100 bytes a key.
GATHER = 200_000


def parts_for(texts: DataFrame, column: str, bytes_each: int = 4_000_000) -> int:
    """A power of two of key ranges, so that one holds the keys of about
    ``bytes_each`` bytes of text however large the corpus is."""
    total = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return 1 << max(0, int(total // bytes_each)).bit_length()


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The number of each key's range."""
    return (keys >> np.uint64(65 - parts.bit_length())).astype(np.int64) if parts > 1 else np.zeros(len(keys), np.int64)


def sender(turn: int) -> int:
    """A number for what a task sends in its ``turn``-th go."""
    return TaskContext.get().partitionId() << 32 | turn


def blocks(keys: np.ndarray, owners: np.ndarray, parts: int, turn: int) -> pa.RecordBatch:
    """One row for each of ``parts`` equal key ranges that has a key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    names, owner = np.unique(owners[order], return_inverse=True)
    owner = owner.astype(np.uint32)
    part = part_of(keys, parts)
    edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(keys) else [0]
    rows: tuple[list, ...] = ([], [], [], [], [])
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        used, local = np.unique(owner[a:b], return_inverse=True)
        rows[0].append(int(part[a]))
        rows[1].append(sender(turn))
        rows[2].append(planes.squeeze(np.diff(keys[a:b], prepend=np.uint64(0))))
        rows[3].append(planes.squeeze(local.astype(np.uint32)))
        rows[4].append(planes.squeeze(names[used]))
    return pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, _ARROW.types, strict=True)], schema=_ARROW)


def gathered(pairs: Iterator[tuple[np.ndarray, object]], parts: int, kind=np.int64) -> Iterator[pa.RecordBatch]:
    """Blocks of (keys, owner of all these keys) as they come."""
    keys, owners, n, turn = [], [], 0, 0
    for found, owner in pairs:
        keys.append(found)
        owners.append(np.full(len(found), owner, kind))
        n += len(found)
        if n >= GATHER:
            yield blocks(np.concatenate(keys), np.concatenate(owners), parts, turn)
            keys, owners, n, turn = [], [], 0, turn + 1
    if n:
        yield blocks(np.concatenate(keys), np.concatenate(owners), parts, turn)


def occurrences(table: pa.Table, kind=np.int64) -> tuple[np.ndarray, ...]:
    """Keys that occur more than once in a range, sorted, with their owners, their
    senders, and the position at which each key's occurrences begin."""
    keys, owners = [], []
    for k, o, names in zip(*(table[c].to_pylist() for c in ("keys", "owners", "names")), strict=True):
        named = planes.expand(names, kind)
        keys.append(np.cumsum(planes.expand(k, np.uint64), dtype=np.uint64))
        owners.append(named[planes.expand(o, np.uint32)])
    key, owner = np.concatenate(keys), np.concatenate(owners)
    source = np.repeat(table["sender"].to_numpy(), list(map(len, keys)))
    del keys, owners
    order = np.argsort(key)
    key = key[order]
    same = key[1:] == key[:-1]
    keep = np.r_[False, same] | np.r_[same, False]
    order = order[keep]
    key, owner, source = key[keep], owner[order], source[order]
    return key, owner, source, np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)


def answers(source: np.ndarray, docs: np.ndarray, found: np.ndarray) -> pa.Table:
    """What one range has found for documents, a row for each sender."""
    order = np.argsort(source, kind="stable")
    source, docs, found = source[order], docs[order], found[order]
    edges = np.flatnonzero(np.r_[True, source[1:] != source[:-1], True]) if len(source) else [0]
    spans = list(zip(edges[:-1], edges[1:], strict=True))
    rows = [source[a] for a, _ in spans], *([planes.squeeze(c[a:b]) for a, b in spans] for c in (docs, found))
    return pa.Table.from_batches([made(_ANSWERS, *rows)])


def _by_document(table: pa.Table) -> pa.Table:
    docs = np.concatenate([planes.expand(d, np.int64) for d in table["docs"].to_pylist()])
    found = np.concatenate([planes.expand(f, np.uint64) for f in table["found"].to_pylist()])
    order = np.argsort(docs, kind="stable")
    docs, found = docs[order], found[order]
    edges = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1], True])
    spans = list(zip(edges[:-1], edges[1:], strict=True))
    return pa.Table.from_batches([made(_BY_DOCUMENT, [docs[a] for a, _ in spans], [found[a:b].tobytes() for a, b in spans])])


def by_document(found: DataFrame, name: str) -> DataFrame:
    """Answers of all ranges as one row for each document: ``doc_id`` and an array of
    byte strings that hold the 64-bit values found.

    Answers first return to their sender's documents, of which there are never more
    than one task had gathered."""
    rows = found.groupBy("sender").applyInArrow(_by_document, "doc_id long, found binary")
    return rows.groupBy("doc_id").agg(F.collect_list("found").alias(name))
