"""Near-duplicate vectors by lattice hashing.

Each table projects vectors at random to eight dimensions and takes the nearest point of the E8 lattice
as a vector's cell. Near-duplicates fall into the same cell or one beside it, so every vector also
looks into the cells whose points come next. Vectors that meet are linked if their cosine is high
enough, and links join them into components.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empcast.llm.components import connected_components, local_roots
from empcast.llm.frames import checkpointed
from empcast.llm.vectors import cosines, in_blocks, unit_rows, usable
from empcast.session import read_table


@functools.cache
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: from a lattice point to those beside it."""
    whole = [x for x in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, x)) == 2]
    half = [x for x in itertools.product((-0.5, 0.5), repeat=8) if sum(x) % 2 == 0]
    return np.array(whole + half)


def _nearest_d8(y: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    c = np.rint(y)
    odd = np.flatnonzero(c.sum(axis=1) % 2)
    off = y[odd] - c[odd]
    worst = np.abs(off).argmax(axis=1)
    c[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return c


def nearest_point(y: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row."""
    a, b = _nearest_d8(y), _nearest_d8(y - 0.5) + 0.5
    closer = ((y - a) ** 2).sum(axis=1) <= ((y - b) ** 2).sum(axis=1)
    return np.where(closer[:, None], a, b)


@functools.cache
def _projection(size: int, table: int, seed: int, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([seed, table, size])
    turn = rng.standard_normal((size, 8))
    if size >= 8:
        turn = np.linalg.qr(turn)[0]
    return turn * np.sqrt(size) * scale, rng.random(8), rng.integers(1, 2 ** 62, 8) * 2 + 1


def cells(x: np.ndarray, table: int, seed: int, scale: float, probes: int) -> np.ndarray:
    """Numbers of each unit row's own cell and of the ``probes`` cells beside it that come next."""
    turn, shift, mix = _projection(x.shape[1], table, seed, scale)
    y = x @ turn + shift
    own = nearest_point(y)
    beside = neighbours()
    next_ones = np.argpartition(-(y - own) @ beside.T, probes, axis=1)[:, :probes]
    points = np.concatenate([own[:, None], own[:, None] + beside[next_ones]], axis=1)
    return (np.rint(points * 2).astype(np.int64) * mix).sum(axis=2)


def link_vectors(vectors: DataFrame, least: float = 0.9, tables: int = 5, probes: int = 8, scale: float = 0.5,
                 seed: int = 0, vector: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: near-duplicates among ``vectors``.

    Vectors are linked if they meet in a table and their cosine in double precision is ``least`` or more.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the vector with that id. Vectors without a direction, and vectors of
    different lengths, are linked with nothing. Rows that repeat an id count once, with the smallest
    of their vectors. An empty table gives no rows.

    Equal vectors are compared as one. A pair counts in the first table in which it meets, so counts can be
    summed per vector, and each task passes on a spanning forest of its links: pairs are never listed.
    """
    kind = vectors.schema[vector].dataType.simpleString()
    rows = checkpointed(vectors.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(vector).alias("vector")))
    valid = rows.where(usable(F.col("vector")))
    same = valid.groupBy("vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    same = checkpointed(same)
    distinct = same.select(F.col("first").alias("id"), "vector", F.size("vector").alias("size"), "copies")

    def place(count: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = np.asarray(batch.column("size"))
                for size in np.unique(sizes):
                    part = batch.filter(pa.array(sizes == size))
                    x = unit_rows(part.column("vector"))
                    for table in range(tables):
                        found = cells(x, table, seed, scale, probes)[:, :count]
                        at = pa.array(np.repeat(np.arange(len(x)), found.shape[1]))
                        yield pa.RecordBatch.from_arrays(
                            [*(c.take(at) for c in part.columns), pa.array(np.full(len(at), table, np.int32)),
                             pa.array(found.ravel())], [*part.schema.names, "table", "cell"])
        return run

    schema = f"id long, vector {kind}, size int, copies long, table int, cell long"
    asked, stored = (distinct.mapInArrow(place(n), schema) for n in (probes + 1, 1))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = _links(left, right, lambda x, t: cells(x, t, seed, scale, probes), least)
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(("id", "root", "n_links"), columns)})

    left, right, keys = in_blocks(asked, stored, ["size", "table", "cell"])
    found = checkpointed(left.groupBy(*keys).cogroup(right.groupBy(*keys))
                         .applyInArrow(compare, "id long, root long, n_links long"))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("others"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (same.join(counts, same["first"] == counts["id"], "left").drop("id")
               .join(components, F.col("first") == components["id"], "left")
               .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first").alias("component_id")))
    joined = rows.join(classes, "vector", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def _links(left: pa.Table, right: pa.Table, cells_of, least: float) -> list[list[np.ndarray]]:
    """``id``, ``root`` and new links of every vector that is linked within a pair of blocks."""
    x, y = (unit_rows(t.column("vector").combine_chunks()) for t in (left, right))
    ids, other = np.asarray(left.column("id")), np.asarray(right.column("id"))
    copies, other_copies = np.asarray(left.column("copies")), np.asarray(right.column("copies"))
    table, found = left.column("table")[0].as_py(), []
    for at in range(0, len(x), 512):
        i, j = np.nonzero((x[at:at + 512] @ y.T >= least - 1e-9) & (ids[at:at + 512, None] < other[None, :]))
        i += at
        linked = cosines(x, y, i, j) >= least
        i, j = i[linked], j[linked]
        if not len(i):
            continue
        fresh = np.ones(len(i), bool)
        (rows, i_row), (columns, j_row) = (np.unique(k, return_inverse=True) for k in (i, j))
        for earlier in range(table):
            looked, own = cells_of(x[rows], earlier), cells_of(y[columns], earlier)[:, 0]
            for probe in looked.T:
                fresh &= probe[i_row] != own[j_row]
        names, where = np.unique(np.concatenate([ids[i], other[j]]), return_inverse=True)
        a, b = where[:len(i)], where[len(i):]
        links = (np.bincount(a, other_copies[j] * fresh, len(names)) + np.bincount(b, copies[i] * fresh, len(names)))
        found.append([names, names[local_roots(len(names), a, b)], links])
    return found


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings, at a cosine of 0.9 or more."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
