"""Connected components of links, by alternating large and small stars.

Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node around.
The links turn into one star per component after a number of rounds that grows with the logarithm
of the component's size. Rounds are joins and minima, so no component has to fit into one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from empcast.llm.frames import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links(a, b)``; the component is its smallest node."""
    a, b = F.greatest("a", "b"), F.least("a", "b")
    edges = checkpointed(links.select(a.alias("a"), b.alias("b")).where("a > b").distinct())
    state = None
    while state != (state := _state(edges)) and state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
                                              .alias("a"), F.col("least").alias("b")).distinct()
        edges = checkpointed(small)
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple[int, int]:
    """Count and checksum; equal after a round that changed nothing."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def local_roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that links between ``a`` and ``b`` reach from each of ``nodes`` numbered nodes."""
    roots = np.arange(nodes)
    while True:
        least = np.minimum(roots[a], roots[b])
        new = roots.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, roots):
            return roots
        roots = new
