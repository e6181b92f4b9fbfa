"""Removal of word passages that an earlier document already has.

Every window of ``width`` words is hashed with a rolling hash.  The hashes are
dealt out over the cluster by range; a window that also starts in a document with
a smaller id is reported back to its document, where overlapping windows merge
into maximal runs that are cut out."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartmart.llm import keyblocks
from chartmart.llm.batches import column_bytes, made, schemas, small
from chartmart.llm.rolling import word_spans, word_windows


def _later_occurrences(table: pa.Table) -> pa.Table:
    """Of one key range: the windows that a document with a smaller id has too."""
    keys, owners, source, begins = keyblocks.occurrences(table)
    if len(keys):
        first = np.repeat(np.minimum.reduceat(owners, begins), np.diff(np.r_[begins, len(keys)]))
        later = owners > first
        keys, owners, source = keys[later], owners[later], source[later]
    return keyblocks.answers(source, owners, keys)


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and the hashes of its windows that start in an earlier document."""
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    parts = keyblocks.parts_for(texts, "text")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return keyblocks.gathered(
            (
                (word_windows(text, width)[1], doc)
                for batch in small(batches, 100)
                for doc, text in zip(batch["doc_id"].to_pylist(), column_bytes(batch, "text"), strict=True)
            ),
            parts,
        )

    found = texts.mapInArrow(windows, keyblocks.SCHEMA).groupBy("part").applyInArrow(_later_occurrences, keyblocks.ANSWERS)
    return keyblocks.by_document(found, "windows")


def _cut(text: bytes, width: int, repeated: list[bytes], joined: bool) -> tuple[bytes, int, int, list]:
    """The text without its repeated windows, its number of words, how many of
    them went, and the word ranges that went."""
    words = text.split()
    if not repeated:
        return b" ".join(words) if joined else text, len(words), 0, []
    windows = word_windows(text, width)[1]
    at = np.flatnonzero(np.isin(windows, np.frombuffer(b"".join(repeated), np.uint64)))
    depth = np.zeros(len(words) + 1, np.int32)
    depth[at] += 1
    depth[at + width] -= 1
    gone = np.cumsum(depth) > 0
    edges = np.flatnonzero(np.diff(np.r_[False, gone]))
    runs = list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))
    if joined:
        kept = b" ".join(compress(words, (~gone).tolist()))
    else:
        starts, _ = word_spans(np.frombuffer(text, np.uint8))
        cuts = [0, *(int(starts[i]) if i < len(starts) else len(text) for run in runs for i in run), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
    return kept, len(words), int(gone.sum()), [{"first": a, "after": b} for a, b in runs]


def remove_repeated_windows(
    docs: DataFrame, width: int = 13, joined: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Documents without the words that an earlier document already has.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Words are parted by ASCII white
    space and compared unchanged.  A word goes if any window of ``width`` words that
    covers it also starts in a document with a smaller ``doc_id``; windows are judged
    on the input, so the result doesn't depend on an order of removal.

    Returns for each input row ``doc_id``, the kept ``text`` (with its own spacing,
    or with single spaces if ``joined``), ``n_words``, ``n_removed``, ``removed``
    (ranges of word numbers) and the columns named in ``carry``; other columns are
    ignored.  Null texts stay null with 0 words.  Rows that share an id count as one
    document; rows without an id are neither cut nor compared."""
    schema, arrow = schemas(
        "doc_id long, text string, n_words long, n_removed long, removed array<struct<first:int,after:int>>", docs, carry
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 100):
            texts, found = column_bytes(batch, "text"), batch["windows"].to_pylist()
            rows = [
                (None, 0, 0, []) if text is None else _cut(text, width, windows, joined)
                for text, windows in zip(texts, found, strict=True)
            ]
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield made(arrow, batch["doc_id"], *map(list, columns), *(batch[c] for c in carry))

    rows = docs.select("doc_id", "text", *carry)
    return rows.join(repeated_windows(docs, width), "doc_id", "left").mapInArrow(cut, schema)
