"""Clusters and neighbours of vectors against plain readings."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tagloom.llm import centroids, neighbours

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def table(spark, vectors: np.ndarray, extra=()):
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors.astype(np.float32))]
    return spark.createDataFrame(rows + list(extra), SCHEMA).repartition(3)


ODD = [(900, None, None), (901, [1.0], "y"), (902, [1.0, None, 2.0, 3.0], "y"), (903, [float("nan")] * 4, "y"), (904, [float("inf"), 0.0, 0.0, 0.0], "y")]


def plain_clusters(vectors: dict[int, list[int]], count: int, rounds: int) -> dict[int, tuple]:
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    middle = [vectors[i] for i in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle))

    for _ in range(rounds):
        members: dict[int, list] = {}
        for v in vectors.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for n, group in members.items():
            middle[n] = [sum(column) // len(group) for column in zip(*group)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}


def test_clusters_are_exact(spark):
    rng = np.random.default_rng(1)
    # Few distinct values make many ties.
    vectors = rng.integers(-3, 4, (300, 4)) / 2
    found = centroids.clustered(table(spark, vectors, ODD), n_clusters=12, rounds=3, length=4).collect()
    want = plain_clusters({i: [int(x) for x in np.floor(256 * v)] for i, v in enumerate(vectors)}, 12, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == want
    assert {r.inertia for r in found} == {sum(d for _, d in want.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)


def test_pivots_rule_centroids_out():
    rng = np.random.default_rng(2)
    middle = rng.integers(-5000, 5000, (30, 8))
    vectors = np.repeat(middle, 50, axis=0) + rng.integers(-20, 20, (1500, 8))
    pivots = centroids.chosen_pivots(middle, 6)
    cluster, distance, computed = centroids.nearest(
        vectors, centroids.pivot_distances(vectors, pivots), middle, centroids.pivot_distances(middle, pivots)
    )
    every = np.stack([centroids.squared_distances(vectors, c) for c in middle], axis=1)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert computed < every.size / 5


def test_fewer_vectors_than_clusters(spark):
    found = centroids.clustered(table(spark, np.eye(4)[:2]), n_clusters=5, length=4).collect()
    assert sorted(r.distance for r in found) == [0, 0] and len({r.cluster for r in found}) == 2
    assert centroids.clustered(table(spark, np.empty((0, 4)), ODD), length=4).count() == 0


def plain_neighbours(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[float, int]]:
    rest = [(float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query]
    return sorted(rest)[:k]


def lists(df) -> dict[int, list[tuple[float, int]]]:
    found: dict[int, list] = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    return found


def test_neighbours_of_small_tables_are_exact(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-1, 2, (200, 4)).astype(float)
    copies = [(i, [float(x) for x in vectors[i]], "again") for i in range(0, 200, 3)]
    found = lists(neighbours.neighbours(table(spark, vectors, ODD + copies), F.col("vec_id") % 10 == 0, k=7))
    whole = {i: v for i, v in enumerate(vectors) if v.any()}
    assert found == {i: plain_neighbours(whole, i, 7) for i in whole if i % 10 == 0}
    assert lists(neighbours.neighbours(table(spark, np.eye(4)[:3]), F.col("vec_id") == 1)) == {1: [(2**0.5, 0), (2**0.5, 2)]}
    assert neighbours.neighbours(table(spark, np.empty((0, 4)), ODD[:1]), F.lit(True)).count() == 0


def test_learned_parts_find_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 700)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 20)
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(12, 16))[rng.integers(0, 12, 6000)] + rng.normal(size=(6000, 16)) / 3).astype(np.float32)
    vectors[2000:4000] = vectors[2000]
    router = neighbours.trained(vectors[::2].astype(float))
    assert router.n_searched < router.weights.shape[1] > 3
    found = lists(neighbours.neighbours(table(spark, vectors), F.col("vec_id") % 50 == 0, sample_rows=3000))
    whole = {i: v.astype(float) for i, v in enumerate(vectors)}
    met = [len({i for _, i in found[q]} & {i for _, i in plain_neighbours(whole, q, 10)}) for q in range(0, 6000, 50)]
    assert sum(met) >= 0.9 * 10 * len(met)


def test_parts_are_balanced_and_follow_the_graph():
    rng = np.random.default_rng(5)
    group = rng.permutation(np.repeat(np.arange(4), 100))
    graph = np.stack([rng.choice(np.flatnonzero(group == g), 8) for g in group])
    part = neighbours.balanced_parts(graph, 4)
    assert np.bincount(part).max() <= 106
    assert (part[graph] == part[:, None]).mean() > 0.9
