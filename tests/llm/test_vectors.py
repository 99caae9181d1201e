"""Operators on vectors against brute force on small rows."""

from __future__ import annotations

import math

import numpy as np

from empcast.llm import lattice, neighbours
from empcast.llm.components import connected_components
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, score int"


def rows():
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 32))
    near = np.concatenate([base[:20] + rng.standard_normal((20, 32)) * s for s in (0.1, 0.3, 0.45)])
    vectors = [*base, *near, base[0], base[0] * 3, base[1]]
    odd = [None, [0.0] * 32, [math.nan] * 32, [math.inf] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    return [[float(np.float32(x)) for x in v] for v in vectors], odd


def cosine(vectors):
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_lattice_has_240_neighbours_and_decodes():
    assert len(lattice.neighbours()) == 240 and np.allclose((lattice.neighbours() ** 2).sum(axis=1), 2)
    y = np.random.default_rng(0).standard_normal((200, 8)) * 2
    own = lattice.nearest_point(y)
    far = ((y[:, None] - own[:, None] - lattice.neighbours()) ** 2).sum(axis=2).min(axis=1)
    assert (((y - own) ** 2).sum(axis=1) <= far + 1e-9).all()


def test_links_equal_brute_force(spark):
    vectors, odd = rows()
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate([*vectors, *odd])], SCHEMA)
    found = {r.vec_id: r for r in lattice.link_vectors(table).collect()}
    linked = cosine(vectors) >= 0.9
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    classes = np.arange(len(vectors))
    for _ in vectors:
        classes = np.array([classes[row].min() for row in linked])
    assert [found[i].component_id for i in range(len(vectors))] == classes.tolist()
    for i in range(len(vectors), len(vectors) + len(odd)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert lattice.link_vectors(table.limit(0)).count() == 0


def test_neighbours_reach_the_recall(spark):
    vectors, odd = rows()
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate([*vectors, *odd])], SCHEMA)
    found = neighbours.nearest(table, F.col("vec_id") % 5 == 0).collect()
    near = cosine(vectors)
    np.fill_diagonal(near, -2)
    hits = 0
    for r in found:
        assert abs(r.score - near[r.query_id, r.vec_id]) < 1e-12
        hits += r.vec_id in np.argsort(-near[r.query_id], kind="stable")[:5]
    assert hits >= 0.9 * 5 * len([i for i in range(len(vectors)) if i % 5 == 0])
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_take_one_place(spark):
    table = [(0, [1.0, 0.0])] + [(i, [1.0, i / 100]) for i in range(1, 8) for _ in range(6)]
    docs = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    found = neighbours.nearest(docs, F.col("vec_id") == 0, k=5, tables=1, probes=4).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_small_tables_return_every_candidate(spark):
    rng = np.random.default_rng(5)
    table = [(i, rng.standard_normal(16).tolist()) for i in range(4)] + [(10 + i, [1.0, float(i)]) for i in range(2)]
    found = neighbours.nearest(spark.createDataFrame(table, "vec_id long, embedding array<double>"), F.lit(True), k=5).collect()
    pairs = {(a, b) for ids in (range(4), (10, 11)) for a in ids for b in ids if a != b}
    assert {(r.query_id, r.vec_id) for r in found} == pairs and len(found) == len(pairs)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
