"""Pack documents into as few sequences as possible, by patterns of lengths instead of single documents.

How documents fit together depends on their lengths alone, so the work is done on their histogram, which
has as many entries as a sequence has tokens, whatever the size of the corpus:

1. enumerate the patterns of one to three lengths that fill a sequence exactly;
2. find how often to repeat each pattern, by non-negative least squares against the histogram;
3. round the repeats, and pack what they leave over by best fit, still as counts of equal lengths.

Every piece then finds its place from its length and its number among pieces of that length. Texts are
read once and never shuffled; only the small rows that describe pieces are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empcast.llm.frames import checkpointed, slices, texts
from empcast.llm.tokens import encoder, vocabulary_path
from empcast.session import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
PLACED = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "sequence_id long, offset long")
#: Pieces of one length that a plan can tell apart, as a power of two.
NUMBER_BITS = 44

#: A pattern: how many sequences follow it, and ``(length, count)`` for the pieces of each.
Pattern = tuple[int, tuple[tuple[int, int], ...]]


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All ascending triples of ``lengths`` that add up to ``capacity``; 0 stands for no document."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = there[0] = True
    found = [np.zeros((0, 3), np.int32)]
    for a in np.flatnonzero(there[:capacity // 3 + 1]):
        b = np.arange(a, (capacity - a) // 2 + 1, dtype=np.int32)
        b = b[there[b] & there[capacity - a - b]]
        found.append(np.stack([np.full(len(b), a, np.int32), b, capacity - a - b], axis=1))
    return np.concatenate(found)


def fit_repeats(histogram: np.ndarray, rounds: int = 12, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and their repeats ``x >= 0`` whose lengths come closest to ``histogram`` in least squares.

    Patterns join the fit in rounds, those first that still miss most documents, and none that share
    a length within a round. Each round solves for all repeats by accelerated projected gradient.
    """
    size = len(histogram)
    patterns = exact_patterns(np.flatnonzero(histogram), size - 1)
    wanted = histogram.astype(float)
    chosen, x = np.zeros(0, np.int64), np.zeros(0)

    def missing(chosen: np.ndarray, x: np.ndarray) -> np.ndarray:
        rest = wanted - np.bincount(patterns[chosen].ravel(), np.repeat(x, 3), size)
        rest[0] = 0
        return rest

    for _ in range(rounds):
        gain = missing(chosen, x)[patterns].sum(axis=1)
        order = np.flatnonzero(gain > 0.5)
        order = order[np.argsort(-gain[order], kind="stable")]
        taken, new = [False] * size, []
        for pattern, (a, b, c) in zip(order.tolist(), patterns[order].tolist()):
            if not (taken[a] or taken[b] or taken[c]):
                new.append(pattern)
                taken[a] = taken[b] = taken[c] = True
                taken[0] = False
        joined = np.union1d(chosen, new).astype(np.int64)
        if len(joined) == len(chosen):
            break
        before, x = x, np.zeros(len(joined))
        x[np.searchsorted(joined, chosen)] = before
        chosen = joined
        steepest = 3 * np.bincount(patterns[chosen].ravel(), minlength=size)[1:].max()
        ahead, pace = x, 1.0
        for _ in range(steps):
            moved = np.maximum(0, ahead + missing(chosen, ahead)[patterns[chosen]].sum(axis=1) / steepest)
            next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
            ahead = moved + (pace - 1) / next_pace * (moved - x)
            x, pace = moved, next_pace
        chosen, x = chosen[x > 0], x[x > 0]
    return patterns[chosen], x


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Pack ``counts[length]`` pieces, longest first, each into the fullest sequence with room for it.

    Sequences with equal contents are kept as one pattern, so the time depends on the lengths only.
    """
    capacity = len(counts) - 1
    open_: list[list[Pattern]] = [[] for _ in counts]
    is_open = np.zeros(len(counts), bool)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = length + int(is_open[length:].argmax())
            if is_open[room]:
                repeats, pieces = open_[room].pop()
            else:
                room, repeats, pieces = capacity, left, ()
            each = min(room // length, left)
            filled = min(repeats, left // each)
            if repeats > filled and pieces:
                open_[room].append((repeats - filled, pieces))
            is_open[room] = bool(open_[room])
            rest = room - each * length
            open_[rest].append((filled, (*pieces, (length, each))))
            is_open[rest] = True
            left -= filled * each
    return [pattern for patterns in open_ for pattern in patterns]


def plan(histogram: np.ndarray) -> list[Pattern]:
    """Patterns that hold every piece of ``histogram``, which counts pieces by length up to the capacity."""
    left = histogram.astype(np.int64).copy()
    found: list[Pattern] = []
    if left.any():
        patterns, repeats = fit_repeats(left)
        for at in np.argsort(-repeats, kind="stable"):
            lengths, each = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
            times = int(min(round(repeats[at]), (left[lengths] // each).min()))
            if times:
                left[lengths] -= times * each
                found.append((times, tuple(zip(lengths.tolist(), each.tolist()))))
    return found + best_fit(left)


def places(patterns: list[Pattern]) -> np.ndarray:
    """Where pieces go, as rows ``(key, each, sequence, offset)`` in order of ``key``.

    ``key`` is the length, shifted by ``NUMBER_BITS``, plus the number of the first such piece placed there;
    ``each`` sequence from ``sequence`` on takes that many, the first at ``offset``.
    """
    rows, used, sequence = [], {}, 0
    for times, pieces in patterns:
        offset = 0
        for length, each in pieces:
            first = used.get(length, 0)
            rows.append(((length << NUMBER_BITS) + first, each, sequence, offset))
            used[length] = first + times * each
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _cut(vocabulary: str, capacity: int, end_id: int):
    """Tokenize documents, cut them into pieces, and number the pieces of equal length within a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = encoder(vocabulary), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in slices(batches, "text"):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), words.encode(texts(batch, "text"))):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part), task, seen[len(part)]))
                    seen[len(part)] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             [c.split()[0] for c in PIECES.split(", ")])
        words.clear()
    return run


def _place(table):
    """Look up sequence and offset of numbered pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, each, sequence, offset = table.value.T
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(keys, (length << NUMBER_BITS) + number, side="right") - 1
            turn, within = np.divmod(number - (keys[at] & ((1 << NUMBER_BITS) - 1)), each[at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + turn), pa.array(offset[at] + within * length)],
                [c.split()[0] for c in PLACED.split(", ")])
    return run


def pack_by_patterns(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack ``doc_id`` and ``text`` of ``docs`` into few sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; only longer ones are cut, into pieces of ``capacity`` tokens
    and a last one. One row per piece: ``doc_id``, ``piece`` from 0, ``start`` in the document, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` there. About ``capacity ** 2 / 12`` patterns are tried, which
    the driver holds in memory up to some ten thousand tokens.

    A null or empty text is one token; repeated rows are packed as often as they occur; a null ``doc_id`` stays
    null; no documents give no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = checkpointed(rows.mapInArrow(_cut(vocabulary, capacity, end_id), PIECES))
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row.length] = row.n
    table = spark.sparkContext.broadcast(places(plan(histogram)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    numbered = pieces.join(firsts, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("number")).alias("number"))
    return numbered.mapInArrow(_place(table), PLACED)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document of the corpus into sequences of at most 2048 tokens."""
    return pack_by_patterns(read_table(spark, tables_dir, "documents"), vocabulary_path())
