"""Repairs conversations whose turns were lost, repeated, emptied, cut off or misattributed.

A well-formed conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant.  Each row is kept, given another role or deleted, and
empty turns may be inserted.  Each edit has a cost, and the cheapest repair wins; of equally
cheap ones, that whose edits (D, I, K, R in order, the audit) come first in the alphabet.

The repair is a lightest derivation.  An item says how many rows are decided and which role
spoke last; an item and an edit of the next row derive another item, whose weight is the
sum of the costs and the edits written one after the other.  Weights never fall on the way,
so an agenda that always takes the lightest item is right about it at once.

Conversations may be long, so they are cut into blocks of turns.  Each block is repaired for
every role that may have spoken before it, by any task, and the blocks' weights are then
added up.  Texts take no part in this: they meet the chosen edits at the end."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartmart.llm.batches import column_bytes, made, schemas

#: Turn numbers that make a block.
BLOCK = 64
RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: States: nothing said yet, or the initial of the role that spoke last.
SPEAKS_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
MAY_FOLLOW = ("su", "ua", "au")
FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}
REPAIRS = "repairs array<struct<before: string, after: string, cost: int, audit: string>>"
TURNS = "turns array<struct<turn: long, row: int, role: string>>"
PARTS = "parts array<struct<block: long, first: long, last: long, audit: string>>"
Weight = tuple[int, str]


def _edits(initial: str, fault: str, state: str) -> Iterator[tuple[int, str, str]]:
    """Cost, letter and following state of every edit that a row allows after ``state``."""
    yield DELETE, "D", state
    if fault in "bd":
        return
    extra = CUT_OFF if fault == "t" else 0
    for speaker in SPEAKS_NEXT[state]:
        if speaker == initial:
            yield extra, "K", speaker
        elif speaker in ROLES:
            yield RETYPE + extra, "R", speaker


def lightest_repairs(initials: str, faults: str, state: str = "") -> dict[str, Weight]:
    """The least weight (cost, audit) with which rows can be repaired after ``state``, for
    each state in which they can end.  ``faults`` has a letter for each row: b for blank,
    d for duplicate, t for truncated or any other for none."""
    agenda = [(0, "", 0, state)]
    final: dict[tuple[int, str], Weight] = {}
    while agenda:
        cost, audit, row, state = heappop(agenda)
        if (row, state) in final:
            continue
        final[row, state] = cost, audit
        if row < len(initials):
            for more, letter, then in _edits(initials[row], faults[row], state):
                if (row + 1, then) not in final:
                    heappush(agenda, (cost + more, audit + letter, row + 1, then))
        for speaker in SPEAKS_NEXT[state]:
            if speaker in ROLES and (row, speaker) not in final:
                heappush(agenda, (cost + INSERT, audit + "I", row, speaker))
    return {state: weight for (row, state), weight in final.items() if row == len(initials)}


def chain_blocks(blocks: list[dict[str, dict[str, Weight]]]) -> tuple[int, list[str]]:
    """The least cost of a whole conversation, and each block's part of the audit.  A block is
    given as its repairs for each state before it."""
    reached: dict[str, Weight] = {"": (0, "")}
    came: list[dict[str, tuple[str, str]]] = []
    for block in blocks:
        ways = sorted(
            (cost + more, audit + part, then, state, part)
            for state, (cost, audit) in reached.items()
            for then, (more, part) in block.get(state, {}).items()
        )
        reached, best = {}, {}
        for cost, audit, then, state, part in ways:
            if then not in reached:
                reached[then], best[then] = (cost, audit), (state, part)
        came.append(best)
    state = min((s for s in COMPLETE if s in reached), key=lambda s: reached[s])
    cost, parts = reached[state][0], []
    for best in reversed(came):
        state, part = best[state]
        parts.append(part)
    return cost, parts[::-1]


def repaired_turns(audit: str, first: int, last: int) -> list[tuple[int, int | None, str | None]]:
    """The turns that a block's edits leave, numbered from ``first``: number, the row that it
    comes from (None: inserted) and its new role (None: the row's own).  The assistant has
    the ``last`` turn of the conversation, which settles all new roles before it."""
    turns, row = [], 0
    for edit in audit:
        if edit != "D":
            role = None if edit == "K" else ROLES["ua"[(last - first) % 2 == 0]]
            turns.append((first, None if edit == "I" else row, role))
            first += 1
        row += edit != "I"
    return turns


def _texts(rows: DataFrame) -> DataFrame:
    """The rows with their block and a mark that is equal for equal texts."""
    block = F.greatest(F.lit(0), F.floor(F.col("turn") / BLOCK)).cast("long")  # 0 without a turn
    return rows.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        block.alias("block"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("mark"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _in_order(*columns: str) -> Column:
    """All rows of a group by turn (nulls first), role and mark."""
    return F.sort_array(F.collect_list(F.struct("turn", "role", "mark", *columns)))


def find_repairs(rows: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``rows`` (``conv_id``, ``turn``, ``role``,
    ``text``).

    A row has at most one fault: ``blank`` (nothing but ASCII white space), ``duplicate``
    (role and text stood in an earlier row) or ``truncated`` (doesn't end with . ! or ?).
    Returns ``conv_id``, the number of rows with each fault, ``gaps`` (turn numbers that are
    missing between the first and the last), ``illegal`` (neighbours that may not follow
    each other), ``cost`` and ``parts``: each block's part of the audit, and the numbers of
    its first and of the conversation's last turn after the repair.

    Null texts and roles count as empty, rows without turn come first, rows of one turn are
    ordered by role and text, rows without ``conv_id`` are left out, and other columns are
    ignored.  Turns are expected to count up from about zero."""
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t")
        .otherwise("-")
    )
    copies = Window.partitionBy("conv_id", "role", "mark").orderBy("turn")
    # Only what is known about a text is shuffled here, not the text.
    facts = _texts(rows).withColumn("fault", fault).drop("text").withColumn("copy", F.row_number().over(copies))
    facts = facts.withColumn("fault", F.when((F.col("copy") > 1) & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))
    blocks = facts.groupBy("conv_id", "block").agg(
        _in_order("copy", "fault").alias("rows"),
        *[F.count_if(F.col("fault") == letter).alias(name) for letter, name in FAULTS.items()],
        F.size(F.collect_set("turn")).alias("turns"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
    )
    initial = F.transform("rows", lambda r: F.rpad(F.left(r["role"], F.lit(1)), 1, " "))
    blocks = blocks.withColumns(
        {
            "initials": F.array_join(initial, ""),
            "faults": F.array_join(F.transform("rows", lambda r: r["fault"]), ""),
        }
    ).drop("rows")
    repaired = _add_columns(blocks, _block_repairs, REPAIRS)
    whole = repaired.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "initials", "repairs"))).alias("blocks"),
        *[F.sum(name).alias(name) for name in FAULTS.values()],
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
    )
    return _add_columns(whole, _whole_repairs, f"illegal long, cost long, {PARTS}").select("conv_id", "gaps", *FAULTS.values(), "illegal", "cost", "parts")


def _add_columns(source: DataFrame, compute: Callable[[pa.RecordBatch], Iterable[tuple]], columns: str) -> DataFrame:
    """``source`` with more ``columns``, of which ``compute`` gives a tuple for each row."""
    more, arrow = schemas(columns)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = made(arrow, *([*column] for column in zip(*compute(batch)))) if batch.num_rows else []
            for name, column in zip(arrow.names, values):
                batch = batch.append_column(name, column)
            if batch.num_rows:
                yield batch

    return source.mapInArrow(added, StructType(source.schema.fields + more.fields))


def _block_repairs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The lightest repairs of each block for every state before it."""
    for block, initials, faults in zip(*(batch[c].to_pylist() for c in ("block", "initials", "faults"))):
        before = SPEAKS_NEXT if block else [""]  # nothing comes before the first block
        found = {state: lightest_repairs(initials, faults, state) for state in before}
        yield ([(state, then, *weight) for state, ends in found.items() for then, weight in ends.items()],)


def _whole_repairs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Illegal neighbours, cost and parts of the repair of each whole conversation."""
    for blocks in batch["blocks"].to_pylist():
        initials = "".join(b["initials"] for b in blocks)
        ways: list[dict[str, dict[str, Weight]]] = []
        for block in blocks:
            ways.append({})
            for r in block["repairs"]:
                ways[-1].setdefault(r["before"], {})[r["after"]] = r["cost"], r["audit"]
        cost, audits = chain_blocks(ways)
        ends = list(accumulate((len(a) - a.count("D") for a in audits), initial=0))
        parts = [(b["block"], first, ends[-1] - 1, audit) for b, first, audit in zip(blocks, ends, audits)]
        yield sum(a + b not in MAY_FOLLOW for a, b in pairwise(initials)), cost, parts


def repaired_rows(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations of ``rows`` after their ``repairs``: ``conv_id``, ``block``, ``turn``
    (numbered anew from 0), ``role`` and ``text``.  Conversations that lost all rows are gone."""
    parts = _add_columns(repairs.select("conv_id", F.inline("parts")), _numbered_turns, TURNS)
    texts = _texts(rows).groupBy("conv_id", "block").agg(_in_order("text").alias("rows"))
    own = lambda t: F.get("rows", t["row"])
    turn = lambda t: F.struct(
        t["turn"].alias("turn"),
        F.coalesce(t["role"], own(t)["role"]).alias("role"),
        F.coalesce(own(t)["text"], F.lit("")).alias("text"),
    )
    return texts.join(parts, ["conv_id", "block"]).select("conv_id", "block", F.inline(F.transform("turns", turn)))


def _numbered_turns(batch: pa.RecordBatch) -> Iterator[tuple]:
    for part in zip(*(batch[c].to_pylist() for c in ("audit", "first", "last"))):
        yield (repaired_turns(*part),)


def text_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of each conversation's ``role:text`` lines.  The texts stream
    through in order, so that no conversation has to fit into memory."""
    _, arrow = schemas("conv_id long, sha256 string")

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch["conv_id"].to_pylist(), column_bytes(batch, "line")):
                if conversation != now:
                    if digest:
                        done.append((now, digest.hexdigest().encode()))
                    now, digest = conversation, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            if done:
                yield made(arrow, *zip(*done))
        if digest:
            yield made(arrow, [now], [digest.hexdigest().encode()])

    lines = turns.select("conv_id", "turn", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn").mapInArrow(digested, "conv_id long, sha256 string")
