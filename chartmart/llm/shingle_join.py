"""Texts of which most word shingles are the same, and the groups they link up to.

An exact set-similarity join with adaptive prefixes.  All shingles stand in one order,
rare ones first.  Two sets of Jaccard similarity t or more share at least t of the larger
set's shingles, so with n shingles each and o = ceil(t * n), their first n - o + m shingles
have at least m in common.  A longer prefix thus asks for more shared shingles and
lets fewer strangers through, but costs more to compare; each text takes the m that
promises the least work by the estimated frequency of its shingles.  Sets of too different
sizes can't be similar, so they never become a pair.

Texts with equal sets count as one from the start.  Where a shingle is common to many
texts, these are first compared with one of them only.  If that leaves them in several
groups, texts of different groups are compared in blocks, as matrices of sets and shingles."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.llm import keyblocks, planes
from chartmart.llm.batches import column_bytes, made, schemas, small
from chartmart.llm.rolling import byte_sums, mix, prefix_sums, run_hashes, window_hashes, word_spans
from chartmart.operators.components import connected_components
from chartmart.sources.store import ensure_checkpoint_dir

#: Least and most counters that estimate how frequent shingles are, and the parts they are added up in.
COUNTERS, MOST_COUNTERS, SLICES = 1 << 20, 1 << 23, 16
#: Bits that mark which texts are needed.
MARKS = 1 << 25
#: Most shingles that a pair's prefixes may have to share.
MOST_SHARED = 4
#: Sizes of similar sets are at most this many bands apart.
BANDS = 4
#: A shingle of more texts than this is first compared with one of them.
CROWD = 16
#: Sets in a block of a crowd, and shingles that a matrix of them has at once.
BLOCK_SETS, COLUMNS = 200, 8192
_SETS = "doc_id long, n_shingles long, kind long"
_FOUND = "slot int, pairs binary, crowd array<long>"
_FOUND_ARROW = pa.schema([("slot", pa.int32()), ("pairs", pa.binary()), ("crowd", pa.list_(pa.int64()))])
_BLOCK = "block long, nodes array<long>, sizes array<long>, shingles binary"
_BLOCK_ARROW = pa.schema(
    [("block", pa.int64()), ("nodes", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("shingles", pa.binary())]
)
_TRIED_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of ``width`` words, A-Z read as
    a-z; with fewer words, of all words as one."""
    data = np.frombuffer(text or b"", np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = run_hashes(byte_sums(data, fold_case=True), starts, ends)
    found = np.sort(window_hashes(prefix_sums(words), min(width, len(words))))
    return found[np.r_[True, found[1:] != found[:-1]]]


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Texts by shingle, counted in a power of two of counters: more for a larger corpus, or
    rare shingles would no longer stand out, but never more than MOST_COUNTERS."""
    _, arrow = schemas("slice int, counts binary")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(MOST_COUNTERS, max(COUNTERS, 1 << (size // 64).bit_length()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.uint32)
        for batch in small(batches, 100):
            sets = [shingle_set(text, width) for text in column_bytes(batch, "text")]
            if sets:
                np.add.at(counts, _counter(np.concatenate(sets), counters), 1)
        yield made(arrow, list(range(SLICES)), [planes.squeeze(c) for c in counts.reshape(SLICES, -1)])

    def added(table: pa.Table) -> pa.Table:
        total = np.zeros(counters // SLICES, np.int64)
        for counts in table["counts"]:
            total += planes.expand(counts.as_py(), np.uint32)
        # Beyond this, which of two shingles is rarer no longer matters.
        return pa.Table.from_batches([made(arrow, table["slice"][:1], [np.minimum(total, 65535).astype(np.uint16).tobytes()])])

    slices = docs.select("text").mapInArrow(counted, "slice int, counts binary").groupBy("slice")
    rows = sorted(slices.applyInArrow(added, "slice int, counts binary").collect())
    return np.frombuffer(b"".join(r["counts"] for r in rows), np.uint16) if rows else np.zeros(counters, np.uint16)


def _counter(shingles: np.ndarray, counters: int) -> np.ndarray:
    return (shingles & np.uint64(counters - 1)).astype(np.int64)


class PrefixFilter:
    """Chooses prefixes, and names sets so that equal sets have equal names.

    A name's two lowest bits hold the number of shingles to share, less one, and the eight
    above them the band of the set's size."""

    def __init__(self, frequencies: np.ndarray, percent: int) -> None:
        self.frequencies, self.percent = frequencies, percent
        self.usual = int(np.median(frequencies))
        self.band = max(log(100 / percent), 0.01) / BANDS * (1 + 1e-9)

    def prefix(self, shingles: np.ndarray) -> tuple[int, np.ndarray]:
        """The set's name and its prefix."""
        n = len(shingles)
        often = self.frequencies[_counter(shingles, len(self.frequencies))].astype(np.int64)
        order = np.lexsort((shingles, often))
        least = -(-self.percent * n // 100)
        choices = np.arange(1, min(MOST_SHARED, least) + 1)
        # Partners by chance fill every counter alike; those above that are likely real.
        partners = np.cumsum(np.maximum(often[order] - self.usual, 0) + 0.01)[n - least + choices - 1]
        shared = int(choices[np.argmin(partners * (1 + 8 / choices**2))])
        band = min(255, int(log(n) / self.band))
        name = int(mix(shingles.sum(keepdims=True) + np.uint64(n))[0]) & ~1023 | band << 2 | shared - 1
        return name - (1 << 64) if name >> 63 else name, shingles[order[: n - least + shared]]


def _similar_sizes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether sets of these names may be similar, going by their sizes."""
    return np.abs((left >> 2 & 255) - (right >> 2 & 255)) <= BANDS


def _summed(left: np.ndarray, right: np.ndarray, shared: np.ndarray, enough: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each pair once, with all that its sets share."""
    if not len(left):
        return left, right, shared, enough
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])])
    return left[first], right[first], np.add.reduceat(shared[order], first), np.logical_or.reduceat(enough[order], first)


def _candidates(table: pa.Table, slots: int) -> pa.Table:
    """Of one range of shingles: pairs of sets that share some, with how many; for
    crowds, pairs with one member, and the crowd itself."""
    _, owners, _, begins = keyblocks.occurrences(table)
    left, right, enough, crowds = [], [], [], []
    group = np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(owners)]))
    order = np.lexsort((owners, group))
    owners = owners[order]
    new = np.r_[True, (group[1:] != group[:-1]) | (owners[1:] != owners[:-1])] if len(owners) else np.zeros(0, bool)
    owners, group = owners[new], group[new]
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True]) if len(owners) else np.zeros(1, int)
    sizes = np.diff(edges)
    for size in range(2, CROWD + 1):
        rows = owners[edges[:-1][sizes == size][:, None] + np.arange(size)]
        a, b = np.triu_indices(size, 1)
        left.append(rows[:, a].ravel())
        right.append(rows[:, b].ravel())
        enough.append(np.zeros(rows.shape[0] * len(a), bool))
    for a, b in zip(edges[:-1][sizes > CROWD], edges[1:][sizes > CROWD], strict=True):
        left.append(np.full(b - a - 1, owners[a]))
        right.append(owners[a + 1 : b])
        enough.append(np.ones(b - a - 1, bool))
        crowds.append(tuple(owners[a:b].tolist()))
    left, right, enough = np.concatenate(left), np.concatenate(right), np.concatenate(enough)
    near = _similar_sizes(left, right)
    left, right, enough = left[near], right[near], enough[near]
    left, right, shared, enough = _summed(left, right, np.ones(len(left), np.int64), enough)
    slot = keyblocks.part_of(mix(left.view(np.uint64) ^ mix(right.view(np.uint64))), slots)
    order = np.argsort(slot, kind="stable")
    columns = [c[order] for c in (left, right, 2 * shared + enough)]
    slot = slot[order]
    edges = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1], True]) if len(slot) else [0]
    pairs = [planes.squeeze(np.concatenate([c[a:b] for c in columns])) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    crowds = list(dict.fromkeys(crowds))
    none = [None] * len(crowds)
    return pa.Table.from_batches(
        [
            made(_FOUND_ARROW, slot[edges[:-1]] if len(slot) else [], pairs, [None] * len(pairs)),
            made(_FOUND_ARROW, none, none, crowds),
        ]
    )


def _to_try(table: pa.Table) -> pa.Table:
    """Pairs that share as many shingles as their prefixes ask for."""
    found = [planes.expand(p, np.int64).reshape(3, -1) for p in table["pairs"].to_pylist()]
    left, right, shared = np.concatenate(found, axis=1)
    left, right, shared, enough = _summed(left, right, shared >> 1, (shared & 1) > 0)
    keep = enough | (shared > np.minimum(left & 3, right & 3))
    return pa.Table.from_batches([made(_TRIED_ARROW, left[keep], right[keep])])


def _marked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` with a column ``_marked``, true for rows whose ``doc_id`` is in ``ids`` and a few others.

    Ids set bits in a table of bounded size that every task can have, so that texts nobody
    asks for aren't shuffled."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)) + 1
    marks = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks")
    )
    placed = texts.withColumn("_bucket", F.bitmap_bucket_number(place)).withColumn("_bit", F.bitmap_bit_position(place))
    marked = F.expr("getbit(cast(conv(hex(substring(_marks, cast(_bit div 8 + 1 as int), 1)), 16, 10) as int), cast(_bit % 8 as int)) = 1")
    return placed.join(F.broadcast(marks), "_bucket", "left").select(*texts.columns, F.coalesce(marked, F.lit(False)).alias("_marked"))


def _needed(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose ``doc_id`` is in ``ids``, and a few others."""
    return _marked(texts, ids).where("_marked").drop("_marked")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` isn't in ``ids``; only those that may be are shuffled."""
    ensure_checkpoint_dir(docs.sparkSession)
    ids = ids.select("doc_id").checkpoint()
    marked = _marked(docs, ids)
    others = marked.where("_marked").join(ids, "doc_id", "left_anti")
    return marked.where("not _marked").unionByName(others).select(docs.columns)


def _linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are truly similar, by their texts."""
    one = sets.groupBy("kind").agg(F.min("doc_id").alias("doc_id"))
    pairs = pairs.join(one.select(F.col("kind").alias("a"), F.col("doc_id").alias("doc_a")), "a")
    pairs = pairs.join(one.select(F.col("kind").alias("b"), F.col("doc_id").alias("doc_b")), "b")
    pairs = pairs.checkpoint()
    docs = _needed(docs, pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")))
    pairs = pairs.join(docs.select(F.col("doc_id").alias("doc_a"), F.col("text").alias("text_a")), "doc_a")
    pairs = pairs.join(docs.select(F.col("doc_id").alias("doc_b"), F.col("text").alias("text_b")), "doc_b")
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, np.zeros(0, np.uint64)
        for batch in small(batches, 100):
            keep = []
            for a, b in zip(column_bytes(batch, "text_a"), column_bytes(batch, "text_b"), strict=True):
                if b != last:
                    last, known = b, shingle_set(b, width)
                other = shingle_set(a, width)
                both = np.sort(np.concatenate([known, other]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            keep = pa.array(keep, pa.bool_())
            yield made(_TRIED_ARROW, batch["a"].filter(keep), batch["b"].filter(keep))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long")


def _packed(table: pa.Table, width: int) -> pa.Table:
    """The shingle sets of one block of texts in a row."""
    sets = [shingle_set(text, width) for text in column_bytes(table, "text")]
    row = [table["block"][0].as_py()], [table["node"].to_pylist()], [list(map(len, sets))], [np.concatenate(sets).tobytes()]
    return pa.Table.from_batches([made(_BLOCK_ARROW, *row)])


def _block_links(block: dict, other: dict, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join up all similar sets of two blocks, at most one for each set."""
    nodes = np.r_[block["nodes"], other["nodes"]].astype(np.int64)
    sizes = np.r_[block["sizes"], other["sizes"]].astype(np.int64)
    shingles = np.frombuffer(block["shingles"] + other["shingles"], np.uint64)
    order = np.argsort(shingles, kind="stable")
    row, sorted_ = np.repeat(np.arange(len(nodes)), sizes)[order], shingles[order]
    new = np.r_[True, sorted_[1:] != sorted_[:-1]]
    column = np.cumsum(new) - 1
    often = np.bincount(column)[column] > 1
    row, column = row[often], np.cumsum(new[often]) - 1
    shared = np.zeros((len(nodes), len(nodes)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        has = np.zeros((len(nodes), COLUMNS), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        shared += has @ has.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(linked, True)
    label = np.arange(len(nodes))
    while True:
        lower = np.where(linked, label, len(nodes)).min(1)
        if (lower == label).all():
            break
        label = lower
    apart = np.flatnonzero(nodes != nodes[label])
    return nodes[apart], nodes[label[apart]]


def _links_in_crowds(crowds: DataFrame, texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between similar members of each crowd (``crowd``, ``node``) that are still in
    different groups (``component``).

    Members are dealt to blocks of about BLOCK_SETS sets, those of a crowd's largest group
    apart from all others.  Two blocks that have a crowd in common are compared as matrices,
    so that no row is made for a pair of texts, unless all their members are in one group."""
    home = crowds.groupBy("node").agg(F.min("crowd").alias("home"), F.min("component").alias("component"))
    sizes = home.groupBy("home", "component").count()
    largest = sizes.groupBy("home").agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    home = home.join(largest, "home").withColumn("joined", F.when(F.col("component") == F.col("largest"), F.col("component")))
    home = home.select("node", "home", "joined").checkpoint()
    blocks = home.groupBy("home", F.col("joined").isNull().alias("apart")).agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    home = home.withColumn("apart", F.col("joined").isNull()).join(blocks, ["home", "apart"])
    home = home.select("node", "joined", F.xxhash64("home", "apart", F.pmod(F.xxhash64("node"), "blocks")).alias("block"))
    ids = sets.groupBy(F.col("kind").alias("node")).agg(F.min("doc_id").alias("doc_id")).join(home, "node").checkpoint()
    packed = _needed(texts, ids).join(ids, "doc_id").select("block", "node", "text").groupBy("block")
    packed = packed.applyInArrow(lambda table: _packed(table, width), _BLOCK).checkpoint()
    meeting = crowds.join(home, "node").select("crowd", "block", "joined").distinct()
    others = meeting.select("crowd", F.col("block").alias("other"), F.col("joined").alias("other_joined"))
    pairs = meeting.join(others, "crowd").where("block <= other and (joined = other_joined) is not true")
    sides = [packed.select(F.col("block").alias(key), F.struct("nodes", "sizes", "shingles").alias(f"{key}_sets")) for key in ("block", "other")]
    pairs = pairs.select("block", "other").distinct().join(sides[0], "block").join(sides[1], "other")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 1):
            row = batch.to_pylist()[0]
            none = {"nodes": [], "sizes": [], "shingles": b""}
            other = none if row["block"] == row["other"] else row["other_sets"]
            yield made(_TRIED_ARROW, *_block_links(row["block_sets"], other, percent))

    return pairs.mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of texts linked by similar shingle sets.

    ``docs`` needs ``doc_id`` (long, one row each) and ``text``.  Words are parted by
    ASCII white space, A-Z read as a-z; a text's set holds its distinct runs of ``width``
    words (all words as one run, if fewer).  Two texts link if the intersection of their
    sets has at least ``percent`` per cent of the union's size.  Returns for each row
    ``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that links lead to.
    Texts that are null or hold no word have empty sets and link with nothing, as do
    rows without an id; other columns are ignored."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    texts = docs.where("doc_id is not null and text is not null")
    chosen = PrefixFilter(shingle_frequencies(texts, width), percent)
    parts = keyblocks.parts_for(texts, "text", 12_000_000)
    _, arrow = schemas(_SETS)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 100):
            sets = [shingle_set(text, width) for text in column_bytes(batch, "text")]
            yield made(arrow, batch["doc_id"], list(map(len, sets)), [chosen.prefix(s)[0] if len(s) else None for s in sets])

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple[np.ndarray, int]]:
            for batch in small(batches, 100):
                for text in column_bytes(batch, "text"):
                    shingles = shingle_set(text, width)
                    if len(shingles):
                        yield chosen.prefix(shingles)[::-1]

        return keyblocks.gathered(each(), parts)

    sets = docs.mapInArrow(named, _SETS).checkpoint()
    found = texts.mapInArrow(prefixes, keyblocks.SCHEMA).groupBy("part")
    found = found.applyInArrow(lambda table: _candidates(table, parts), _FOUND).checkpoint()
    tried = found.where("crowd is null").groupBy("slot").applyInArrow(_to_try, "a long, b long").checkpoint()
    links = _linked(tried, texts, sets, width, percent).checkpoint()
    groups = connected_components(links)
    crowds = found.where("crowd is not null").select("crowd").distinct()
    crowds = crowds.select(F.xxhash64("crowd").alias("crowd"), F.explode("crowd").alias("node")).checkpoint()
    placed = crowds.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("crowd").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    mixed = placed.join(mixed.select("crowd"), "crowd", "left_semi").select("crowd", "node", "component").checkpoint()
    if not mixed.isEmpty():
        groups = connected_components(links.unionByName(_links_in_crowds(mixed, texts, sets, width, percent)))

    placed = sets.join(groups.withColumnRenamed("node", "kind"), "kind", "left")
    placed = placed.withColumn("component", F.coalesce("component", "kind"))
    first = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return placed.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")
    )
