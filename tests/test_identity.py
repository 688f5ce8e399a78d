"""Identity components against a recursive SQL statement and a union-find on built edges."""

from __future__ import annotations

import random

from tagloom.operators.graph import connected_components, with_component_sizes
from tagloom.plans import identity, load_sql
from conftest import assert_same_rows, duck_for, duck_rows, spark_rows


def test_components_match_sql(spark, sf_dir, duck):
    got = identity.device_identity_components(spark, sf_dir)
    assert_same_rows(spark_rows(got), duck_rows(duck, load_sql("device_identity_components")))


def test_components_on_odd_rows(spark, odd_dir):
    got = identity.device_identity_components(spark, odd_dir)
    assert_same_rows(spark_rows(got), duck_rows(duck_for(odd_dir), load_sql("device_identity_components")))


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    labels = {n: find(n) for n in list(parent)}
    sizes = {}
    for c in labels.values():
        sizes[c] = sizes.get(c, 0) + 1
    return [(n, c, sizes[c]) for n, c in labels.items()]


def test_long_path_and_random_graph(spark):
    rng = random.Random(7)
    path = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    rand = [(f"r{rng.randrange(400):03d}", f"r{rng.randrange(400):03d}") for _ in range(300)]
    loops = [("x", "x"), ("y", "z"), ("z", "y")]
    edges = path + rand + loops
    df = spark.createDataFrame(edges, "src string, dst string")
    got = spark_rows(with_component_sizes(connected_components(df)))
    assert_same_rows(got, union_find(edges))
