"""Removal of long byte strings that occur more than once in a corpus.

Texts are parsed into phrases at triggers: places whose rolling hash is the lowest
of all places in some window of ``length`` bytes.  Equal strings have equal triggers, so
copied text falls into the same phrases wherever it stands.  Every window belongs to
one trigger, and neighbouring windows of one trigger make up a phrase.

The dictionary of phrases settles most of the corpus at once: a trigger string that
occurs once has no repeated window, and all windows of a phrase that occurs again are
repeated.  Only different phrases around the same trigger string, as at the ends of a
copied passage, are compared window by window: once for each such phrase, however
often it occurs.  Windows are ordered by their hash, which brings equal strings
together as a suffix array of the corpus would, for strings of this one length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartmart.llm import keyblocks, planes
from chartmart.llm.batches import column_bytes, made, schemas, small
from chartmart.llm.rolling import byte_sums, mix, run_hashes, window_hashes
from chartmart.sources.store import ensure_checkpoint_dir

TRIGGER_BYTES = 96
_FIELDS = (("triggers", np.uint64), ("phrases", np.uint64), ("docs", np.int64), ("firsts", np.uint32), ("lasts", np.uint32))
_PARSED = pa.schema([("part", pa.int32()), ("sender", pa.int64()), *((name, pa.binary()) for name, _ in _FIELDS)])
#: Phrases whose windows all occur again, and phrases to compare window by window.
WHOLE, OPEN = 2, 1
GATHER = 500_000


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def parse(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Hashes of each trigger and of its phrase, and the phrase's first and last window."""
    if len(text) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    sums = byte_sums(np.frombuffer(text, np.uint8))
    width = min(TRIGGER_BYTES, length)
    hashes = window_hashes(sums, width)
    # Of equal hashes in a window the last counts, so the place is stored from the end.
    low = np.uint64(0xFFFFFFFF)
    places = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
    at = (low - (_lowest(places, length - width + 1) & low)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[first[1:], len(at)] - 1
    # The lowest hashes are all small; mixed, they spread evenly over the key ranges.
    return mix(hashes[at[first]]), run_hashes(sums, first, last + length), first, last


def _compare(table: pa.Table) -> pa.Table:
    """Of one range of triggers: the phrases whose windows all occur again, and one of
    each kind of phrase that must be compared window by window."""
    trigger, phrase, doc, first, last = (
        np.concatenate([planes.expand(blob, kind) for blob in table[name].to_pylist()]) for name, kind in _FIELDS
    )
    source = np.repeat(table["sender"].to_numpy(), [len(planes.expand(b, np.uint32)) for b in table["firsts"].to_pylist()])
    order = np.lexsort((phrase, trigger))
    trigger, phrase = trigger[order], phrase[order]
    new_trigger = np.r_[True, trigger[1:] != trigger[:-1]]
    new_phrase = new_trigger | np.r_[True, phrase[1:] != phrase[:-1]]
    begins = np.flatnonzero(new_phrase)
    whole = np.repeat(np.diff(np.r_[begins, len(phrase)]) > 1, np.diff(np.r_[begins, len(phrase)]))
    groups = np.flatnonzero(new_trigger)
    kinds = np.add.reduceat(new_phrase.astype(np.int64), groups)
    is_open = new_phrase & np.repeat(kinds > 1, np.diff(np.r_[groups, len(trigger)]))
    used = np.flatnonzero(whole | is_open)
    at = order[used]
    spans = first[at].astype(np.uint64) << np.uint64(32) | (last[at] - first[at]).astype(np.uint64) << np.uint64(2)
    kind = whole[used].astype(np.uint64) << np.uint64(1) | is_open[used].astype(np.uint64)
    return keyblocks.answers(source[at], doc[at], spans | kind)


def _starts(blobs: list[bytes] | None, kind: int) -> np.ndarray:
    """All window starts in those phrases that are ``WHOLE`` or ``OPEN``."""
    spans = np.frombuffer(b"".join(blobs or ()), np.uint64)
    spans = spans[(spans & np.uint64(kind)) > 0]
    firsts = (spans >> np.uint64(32)).astype(np.int64)
    sizes = ((spans & np.uint64(0xFFFFFFFF)) >> np.uint64(2)).astype(np.int64) + 1
    return np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _hashes(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    return run_hashes(byte_sums(np.frombuffer(text, np.uint8)), starts, starts + length)


def _again(table: pa.Table) -> pa.Table:
    """Of one range of window hashes: those that occur again."""
    keys, owners, source, _ = keyblocks.occurrences(table)
    return keyblocks.answers(source, owners, keys)


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Texts without any byte that a string of ``length`` bytes covers which also starts
    elsewhere in the corpus, the same text included.

    ``docs`` needs ``doc_id`` (long, one row each) and ``text``; texts are UTF-8 bytes,
    null ones empty, and a string never spans two of them.  All occurrences go, judged on
    the input.  Returns ``doc_id``, ``kept`` (binary: a cut may part a character),
    ``n_bytes``, ``n_removed`` and ``removed`` (byte ranges).  Rows without an id are kept
    whole and compared with none; other columns are ignored."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    known = texts.where("doc_id is not null and text is not null")
    parts = keyblocks.parts_for(known, "text", 10_000_000)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt(found: list, turn: int) -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            order = np.argsort(columns[0])
            columns = [c[order].astype(kind) for c, (_, kind) in zip(columns, _FIELDS, strict=True)]
            part = keyblocks.part_of(columns[0], parts)
            edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            spans = list(zip(edges[:-1], edges[1:], strict=True))
            return made(_PARSED, part[edges[:-1]], [keyblocks.sender(turn)] * len(spans), *([planes.squeeze(c[a:b]) for a, b in spans] for c in columns))

        found, n, turn = [], 0, 0
        for batch in small(batches):
            for doc, text in zip(batch["doc_id"].to_pylist(), column_bytes(batch, "text"), strict=True):
                triggers, phrases, first, last = parse(text, length)
                if len(triggers):
                    found.append((triggers, phrases, np.full(len(first), doc), first, last))
                    n += len(first)
                if n >= GATHER:
                    yield dealt(found, turn)
                    found, n, turn = [], 0, turn + 1
        if found:
            yield dealt(found, turn)

    dealt_out = "part int, sender long, triggers binary, phrases binary, docs binary, firsts binary, lasts binary"
    phrases = known.mapInArrow(parsed, dealt_out).groupBy("part").applyInArrow(_compare, keyblocks.ANSWERS)
    phrases = keyblocks.by_document(phrases, "phrases").checkpoint()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return keyblocks.gathered(
            (
                (_hashes(text, _starts(spans, OPEN), length), doc)
                for batch in small(batches)
                for doc, text, spans in zip(
                    batch["doc_id"].to_pylist(), column_bytes(batch, "text"), batch["phrases"].to_pylist(), strict=True
                )
                if spans
            ),
            parts,
        )

    # Joined like the final result below, so that texts are shuffled once for both.
    again = texts.join(phrases, "doc_id", "left").mapInArrow(windows, keyblocks.SCHEMA)
    again = keyblocks.by_document(again.groupBy("part").applyInArrow(_again, keyblocks.ANSWERS), "windows")

    schema, arrow = schemas(
        "doc_id long, kept binary, n_bytes long, n_removed long, removed array<struct<first:long,after:long>>"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows: tuple[list, ...] = ([], [], [], [])
            for text, spans, found in zip(
                column_bytes(batch, "text"), *(batch[c].to_pylist() for c in ("phrases", "windows")), strict=True
            ):
                text = text or b""
                runs: list = []
                if spans:
                    starts = _starts(spans, WHOLE)
                    if found:
                        tried = _starts(spans, OPEN)
                        same = np.isin(_hashes(text, tried, length), np.frombuffer(b"".join(found), np.uint64))
                        starts = np.concatenate([starts, tried[same]])
                    depth = np.zeros(len(text) + 1, np.int32)
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, starts + length, -1)
                    edges = np.flatnonzero(np.diff(np.r_[False, np.cumsum(depth) > 0])).tolist()
                    runs = list(zip(edges[::2], edges[1::2], strict=True))
                cuts = [0, *(i for run in runs for i in run), len(text)]
                rows[0].append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
                rows[1].append(len(text))
                rows[2].append(sum(b - a for a, b in runs))
                rows[3].append([{"first": a, "after": b} for a, b in runs])
            yield made(arrow, batch["doc_id"], *rows)

    return texts.join(phrases, "doc_id", "left").join(again, "doc_id", "left").mapInArrow(cut, schema)
