r"""Repair the turn order of conversations with the fewest and lightest edits.

A well-formed conversation is empty, or an optional system turn followed by exchanges of a user and an
assistant turn. Turns are kept, given another role or deleted, and missing ones are inserted empty.

The repair is a weighted deduction. An item says that the first ``i`` turns are dealt with and which turn
came last; each edit deduces a further item. Weights are pairs ``(cost, audit)``, where the audit spells the
edits by their initials; an edit never makes a pair smaller and never swaps two. So the agenda of
Knuth's algorithm pops every item once, with its lightest derivation, and stops when the goal is popped.

Conversations are cut into blocks of turns. For each block the agenda runs once from every turn that may
come before it, and an item for the whole conversation so far combines with one for the next block.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from empcast.llm.frames import checkpointed

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
TRUNCATED = 5
#: Turns that may follow: from the start, a system, a user and an assistant turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
#: Turns per block; an agenda holds audits of this length.
BLOCK = 512

BLANKS = " \t\n\x0b\f\r"
EDITS = "conv_id long, cost long, audit string, roles string"

#: ``cost``, ``audit``, the role initial after each edit ('-' if deleted), and the last role.
Derivation = tuple[int, str, str, str]


@functools.lru_cache(maxsize=200_000)
def lightest(turns: str, before: str = "", goals: tuple[str, ...] = COMPLETE) -> Derivation | None:
    """The lightest repair of a block after a turn of role ``before`` that ends in one of ``goals``.

    ``turns`` has one letter a turn: the role's initial, upper case if the text is truncated, or '-' for
    a turn that must go. Ties go to the audit that sorts first.
    """
    agenda: list[tuple[int, str, int, str, str]] = [(0, "", 0, before, "")]
    final = set()
    while agenda:
        cost, audit, at, last, roles = heapq.heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        if at == len(turns) and last in goals:
            return cost, audit, roles, last

        def deduce(weight: int, edit: str, step: int, role: str = "") -> None:
            item = at + step, role or last
            if item not in final:
                heapq.heappush(agenda, (cost + weight, audit + edit, *item, roles + (role or "-")))

        if at < len(turns):
            turn = turns[at]
            deduce(DELETE, "D", 1)
            if turn != "-":
                extra = TRUNCATED if turn.isupper() else 0
                for role in FOLLOWS[last]:
                    if role == turn.lower():
                        deduce(KEEP + extra, "K", 1, role)
                    elif role != "s":
                        deduce(REROLE + extra, "R", 1, role)
        for role in FOLLOWS[last]:
            if role != "s":
                deduce(INSERT, "I", 0, role)
    return None


def lightest_of_blocks(blocks: Iterable[str]) -> tuple[int, str, str]:
    """Cost, audit and roles of the lightest repair of a conversation given in blocks of turns."""
    items: dict[str, Derivation] = {"": (0, "", "", "")}
    held = ""
    for block in blocks:
        if held:
            items = _combine(items, held, [(last,) for last in FOLLOWS])
        held = block
    return min(_combine(items, held, [COMPLETE]).values())[:3]


def _combine(items: dict[str, Derivation], block: str, goals: list[tuple[str, ...]]) -> dict[str, Derivation]:
    """Extend the lightest items by one block."""
    found: dict[str, Derivation] = {}
    for cost, audit, roles, last in items.values():
        for goal in goals:
            more = lightest(block, last, goal)
            if more:
                item = cost + more[0], audit + more[1], roles + more[2], more[3]
                found[more[3]] = min(item, found.get(more[3], item))
    return found


def _conversations(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[tuple[int | None, Iterator]]:
    """Sorted rows as one stream for each conversation, whatever the batches they come in."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *columns))))
    return groupby(rows, key=lambda row: row[0])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def blocks(rows: Iterator[tuple]) -> Iterator[str]:
        block: list[str] = []
        for row in rows:
            block.append(row[1])
            if len(block) == BLOCK:
                yield "".join(block)
                block = []
        if block:
            yield "".join(block)

    found: list[tuple] = []
    size = 0
    for conversation, rows in _conversations(batches, ("letter",)):
        found.append((conversation, *lightest_of_blocks(blocks(rows))))
        size += len(found[-1][2])
        if size > 1_000_000 or len(found) == 10_000:
            yield _batch(found, EDITS)
            found, size = [], 0
    if found:
        yield _batch(found, EDITS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    arrow = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, arrow[k]) for c, k in zip(zip(*rows), kinds)], names)


def inspect_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of ``(conv_id, turn, role, text)`` from 0 and find the first fault of each.

    Turns are ordered by number, null first, equal numbers by role and text. ``fault`` is 'blank' for a text
    of white space, 'duplicate' if an earlier turn has the same role and text, 'truncated' if the text does not
    end in ``.``, ``!`` or ``?``, else null. ``illegal`` marks a turn whose role cannot follow the one before,
    ``new_turn`` the first row of each turn number. Null roles and texts count as one space.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("at")
    initial = F.substring("role", 1, 1)
    written = F.rtrim("text", F.lit(BLANKS))
    pair = F.concat(F.lag(initial).over(order), initial)
    return (rows.repartition("conv_id")
            .select("*", (F.row_number().over(order) - 1).alias("at"),
                    F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
                    (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"))
            .withColumn("fault", F.when(written == "", "blank")
                        .when(F.row_number().over(same) > 1, "duplicate")
                        .when(~F.substring(written, -1, 1).isin(".", "!", "?"), "truncated")))


def _letter() -> Column:
    """A turn as ``lightest`` reads it; roles that no conversation has become 'x'."""
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter))
            .otherwise(letter))


def find_edits(inspected: DataFrame) -> DataFrame:
    """The lightest repair of each conversation: ``conv_id, cost, audit, roles``.

    ``audit`` has one letter an edit, in order: Keep, Rerole, Delete or Insert. ``roles`` has the initial of the
    role after each edit, '-' for a deleted turn.
    """
    letters = inspected.select("conv_id", "at", _letter().alias("letter"))
    return (letters.repartition("conv_id").sortWithinPartitions("conv_id", "at")
            .select("conv_id", "letter").mapInArrow(_repair, EDITS))


def apply_edits(inspected: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``turn`` from 0, ``role``, ``text`` and the ``edit`` that made them."""
    steps = edits.select("conv_id", "audit", F.posexplode(F.split("roles", "")).alias("step", "initial"))
    steps = steps.select(F.col("conv_id").alias("conv"), "step", "initial", F.substr("audit", F.col("step") + 1, F.lit(1)).alias("edit"))
    order = Window.partitionBy("conv").orderBy("step")
    steps = steps.select("*", (F.sum((F.col("edit") != "I").cast("long")).over(order) - 1).alias("row")).where("initial != '-'")
    rows = inspected.select("conv_id", "at", F.col("role").alias("old_role"), "text")
    kept = F.col("edit") != "I"
    joined = steps.join(rows, F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("row") == F.col("at")) & kept, "left")
    role = F.when(F.col("edit") == "K", F.col("old_role")).when(F.col("initial") == "u", "user").otherwise("assistant")
    return joined.select(F.col("conv").alias("conv_id"), (F.row_number().over(order) - 1).cast("long").alias("turn"),
                         role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")


def repair_turns(turns: DataFrame) -> DataFrame:
    """Repair the conversations in ``(conv_id, turn, role, text)``; see ``apply_edits`` for the columns.

    Blank and duplicate turns go. Keeping a turn is free, another role costs 1, deleting 2, inserting an empty
    turn 5, and a truncated text that stays 5 more. A conversation that loses all turns gives no row; null ids
    form one conversation, repeated rows are duplicates, and other columns are not read.
    """
    inspected = checkpointed(inspect_turns(turns))
    return apply_edits(inspected, find_edits(inspected))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = []
    for conversation, rows in _conversations(batches, ("role", "text")):
        digest, between = hashlib.sha256(), b""
        for _, role, text in rows:
            digest.update(b"%s%s:%s" % (between, role.encode(), text.encode()))
            between = b"\n"
        found.append((conversation, digest.hexdigest()))
        if len(found) == 10_000:
            yield _batch(found, "conv_id long, repaired_sha256 string")
            found = []
    if found:
        yield _batch(found, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs, and a digest of the repaired turns.

    Columns: ``conv_id``; ``gaps``, turn numbers missing between the first and the last; ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` turns; ``cost``; ``audit``; and ``repaired_sha256`` over
    ``role:text`` of the repaired turns, joined by line breaks, as lowercase hex.
    """
    inspected = checkpointed(inspect_turns(turns))
    edits = checkpointed(find_edits(inspected))
    repaired = apply_edits(inspected, edits).repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    digests = repaired.select("conv_id", "role", "text").mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    faults = inspected.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"))

    def of(df: DataFrame, name: str) -> DataFrame:
        return df.withColumnRenamed("conv_id", name)

    return (faults.join(of(edits, "edited"), F.col("conv_id").eqNullSafe(F.col("edited")))
            .join(of(digests, "digested"), F.col("conv_id").eqNullSafe(F.col("digested")), "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
