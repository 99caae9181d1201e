"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by pseudo-random rotations, each three rounds of sign flips and a fast Hadamard
transform, and hashed to the signed axis it then lies nearest to. Close vectors often share an axis.
Each table uses its own rotation; every vector is stored under one axis per table, and a query looks
under the several axes nearest to it. What it meets there is ranked by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empcast.llm.frames import checkpointed
from empcast.llm.vectors import cosines, in_blocks, unit_rows, usable
from empcast.session import read_table


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the row length is a power of two."""
    rows, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(rows, size // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        step *= 2
    return x


def rotated(x: np.ndarray, table: int, seed: int) -> np.ndarray:
    """Rows turned by the pseudo-rotation of a table, filled up to a power of two with zeros."""
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    rng = np.random.default_rng([seed, table, size])
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], size)) / np.sqrt(size)
    return x


def axes(x: np.ndarray, table: int, seed: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each row in a table, nearest first."""
    turned = rotated(x, table, seed)
    both = np.concatenate([-turned, turned], axis=1)
    probes = min(probes, both.shape[1])
    near = np.argpartition(both, probes - 1, axis=1)[:, :probes]
    return np.take_along_axis(near, np.argsort(np.take_along_axis(both, near, 1), axis=1), 1)


def _hashed(vectors: DataFrame, tables: int, probes: int, seed: int) -> DataFrame:
    """One row per vector, table and probed axis, with the number of components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("size"))
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = unit_rows(part.column("vector"))
                for table in range(tables):
                    found = axes(x, table, seed, probes)
                    at = pa.array(np.repeat(np.arange(len(x)), found.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(at), part.column("vector").take(at), part.column("size").take(at),
                         pa.array(np.full(len(at), table, np.int32)), pa.array(found.ravel().astype(np.int32))],
                        ["id", "vector", "size", "table", "axis"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id long, vector {kind}, size int, table int, axis int")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = 12, probes: int = 6, seed: int = 0,
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each query row that its probes find: ``(query_id, rank, vec_id, score)``.

    ``score`` is the cosine in double precision; equal scores rank the smaller ``vec_id`` first. Rows whose
    vector has no direction take no part, and vectors of different lengths never meet. Repeated ids are
    one candidate, and a query never finds its own id. An empty table gives no rows. A query whose probes
    meet fewer than ``k`` others is compared with every vector of its length, so it gets all there are.

    An axis that holds many vectors is split into blocks, each compared with the axis' queries in its own
    task; every block passes on only its ``k`` best per query.
    """
    rows = vectors.where(usable(F.col(vector))).select(
        F.col("vec_id").cast("long").alias("id"), F.col(vector).alias("vector"),
        F.size(vector).alias("size"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    stored = _hashed(rows.drop("is_query"), tables, 1, seed)
    asked = _hashed(rows.where("is_query").drop("is_query"), tables, probes, seed)

    def rank(queries: pa.Table, near: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and near.num_rows:
            q, x = (unit_rows(t.column("vector").combine_chunks()) for t in (queries, near))
            query_ids, ids = np.asarray(queries.column("id")), np.asarray(near.column("id"))
            order = np.argsort(ids, kind="stable")
            x, ids = x[order], ids[order]
            for at in range(0, len(q), 256):
                found.append(_best(q[at:at + 256], query_ids[at:at + 256], x, ids, k))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 3
        return pa.table({n: pa.array(c, t) for n, c, t in zip(
            ("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    def search(queries: DataFrame, near: DataFrame, cell: list[str]) -> DataFrame:
        left, right, keys = in_blocks(queries, near, cell)
        met = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
               .applyInArrow(rank, "query_id long, vec_id long, score double"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    found = checkpointed(search(asked, stored, ["size", "table", "axis"]))
    served = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = checkpointed(rows.where("is_query").drop("is_query").join(served, "id", "left_anti"))
    if short.isEmpty():
        return found
    same_size = rows.drop("is_query").join(F.broadcast(short.select("size").distinct()), "size", "left_semi")
    return found.join(served.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select(found.columns).unionByName(
        search(short, same_size, ["size"]))


def _best(q: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """Query, id and exact cosine of each query's ``k`` best ids; all ties are weighed exactly.

    Rows are in the order of their ids. Rows that repeat an id take one place, that of the nearest.
    """
    near = q @ x.T
    near[query_ids[:, None] == ids[None, :]] = -np.inf
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    if len(first) > k:
        best = near if len(first) == len(ids) else np.maximum.reduceat(near, first, axis=1)
        least = -np.partition(-best, k - 1, axis=1)[:, k - 1:k]
    else:
        least = np.full((len(q), 1), -2.0)
    i, j = np.nonzero(near >= np.maximum(least - 1e-12, -2.0))
    score = cosines(q, x, i, j)
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    fresh = np.concatenate([[True], (i[1:] != i[:-1]) | (ids[j][1:] != ids[j][:-1])])[:len(i)]
    i, j, score = i[fresh], j[fresh], score[fresh]
    place = np.arange(len(i)) - np.searchsorted(i, i)
    return [query_ids[i[place < k]], ids[j[place < k]], score[place < k]]


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector of the embeddings."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
