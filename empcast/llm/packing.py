"""Pack documents into fixed-length training sequences of balanced attention cost.

A sequence costs ``linear * tokens + quadratic * sum(piece_length ** 2)``: attention runs within
each piece. Documents are placed longest first, each into the cheapest sequence that still has
room for it; what fits nowhere whole is cut to fill the room that is left.

Packing runs where the documents are read: every task packs its own share in windows, so no text
or id crosses the network, memory is bounded by the window, and a lost task is simply run again.
Only the last sequence of a task can be partly empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empcast.llm.frames import slices, texts
from empcast.llm.tokens import encoder, vocabulary_path
from empcast.session import read_table

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_cost double")


def place(lengths: list[int], capacity: int, linear: float = 1.0, quadratic: float = 1 / 2048
          ) -> tuple[list[tuple[int, int, int, int, int]], list[float]]:
    """Pieces ``(document, start, length, sequence, offset)`` and the cost of each sequence.

    There are ``ceil(total / capacity)`` sequences, the fewest possible. Documents longer than one
    sequence are cut into full ones first. Equal lengths keep their order.
    """
    total = sum(lengths)
    count = -(-total // capacity)
    used = [0] * count
    cost, room = np.zeros(count), np.full(count, capacity)
    if count:
        room[-1] = total - capacity * (count - 1)
    pieces: list[tuple[int, int, int, int, int]] = []

    def put(doc: int, start: int, length: int, seq: int) -> None:
        pieces.append((doc, start, length, seq, used[seq]))
        used[seq] += length
        room[seq] -= length
        cost[seq] += linear * length + quadratic * length * length

    rest, full = [], 0
    for doc, length in enumerate(lengths):
        start = 0
        while length - start >= capacity:
            put(doc, start, capacity, full)
            full, start = full + 1, start + capacity
        if start < length:
            rest.append((length - start, doc, start))
    late = []
    for length, doc, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        seq = int(np.argmin(np.where(room >= length, cost, np.inf)))
        if room[seq] >= length:
            put(doc, start, length, seq)
        else:
            late.append((length, doc, start))
    open_seqs = [s for s in np.argsort(cost, kind="stable").tolist() if room[s]]
    for length, doc, start in late:
        while length:
            seq = open_seqs[-1]
            part = min(length, int(room[seq]))
            put(doc, start, part, seq)
            start, length = start + part, length - part
            if not room[seq]:
                open_seqs.pop()
    return pieces, cost.tolist()


def _pack(ids: list[np.ndarray], doc_ids: list[int | None], capacity: int, first: int) -> pa.RecordBatch:
    pieces, cost = place([len(x) for x in ids], capacity)
    rows = [(doc_ids[d], start, n, zlib.crc32(ids[d][start:start + n].astype("<u4").tobytes()), len(ids[d]),
             first + seq, offset, cost[seq]) for d, start, n, seq, offset in pieces]
    kinds = [pa.int64()] * 7 + [pa.float64()]
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2,
                   window: int = 1024) -> DataFrame:
    """Pack ``doc_id`` and ``text`` of ``docs`` into sequences of at most ``capacity`` tokens.

    One row per piece: where it starts in its document, its length and checksum, its sequence and
    its offset there. ``window`` sequences are balanced together. A null or empty text is one
    token, ``end_id``; repeated rows are packed as often as they occur; a null ``doc_id`` stays
    null; no documents give no rows. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, first = encoder(vocabulary), TaskContext.get().partitionId() << 36
        ids: list[np.ndarray] = []
        names: list[int | None] = []
        held = 0
        for batch in slices(batches, "text"):
            for name, x in zip(batch.column("doc_id").to_pylist(), words.encode(texts(batch, "text"))):
                ids.append(np.append(x, np.uint32(end_id)))
                names.append(name)
                held += len(ids[-1])
                if held >= window * capacity:
                    yield _pack(ids, names, capacity, first)
                    first += -(-held // capacity)
                    ids, names, held = [], [], 0
        words.clear()
        if ids:
            yield _pack(ids, names, capacity, first)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document of the corpus into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path())
