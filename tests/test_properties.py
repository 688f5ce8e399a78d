"""Property tests: tag merges match a plain Python fold under any partitioning, puts are idempotent,
and the Bloom filter never misses a member."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagloom.functions import tags as tagfn
from tagloom.operators import bloom, profile as prof
from tagloom.operators import cells as ops
from conftest import assert_same_rows, spark_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

macs = st.sampled_from(["a", "b", "B", " a", "", "02:00:00:00:00:00"])
tag_names = st.sampled_from(["news", "News", " news", "a:b", "é", "体育"])
weights = st.one_of(st.none(), st.integers(min_value=-5, max_value=2**31 - 1))
tag_maps = st.one_of(st.none(), st.dictionaries(tag_names, weights, max_size=4))


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), macs), tag_maps), max_size=40), parts=st.integers(1, 5))
def test_tag_totals_match_python(spark, rows, parts):
    df = spark.createDataFrame(rows, "mac string, tags map<string,int>").repartition(parts)
    got = prof.tag_totals(df.where("mac IS NOT NULL AND mac <> ''"), ["mac"], tagfn.map_entries("tags"))
    totals = defaultdict(int)
    seen = set()
    for mac, tags in rows:
        if not mac:
            continue
        for t, w in (tags or {}).items():
            if w is not None:
                totals[(mac, t)] += w
                seen.add((mac, t))
    assert_same_rows(spark_rows(got), [(m, t, totals[(m, t)]) for m, t in seen])


cell_keys = st.tuples(st.sampled_from(["r1", "r2", "r3"]), st.sampled_from(["cf", "ext"]), st.sampled_from(["q1", "q2"]))


@SETTINGS
@given(
    stored=st.dictionaries(cell_keys, st.text(max_size=3), max_size=8),
    incoming=st.dictionaries(cell_keys, st.text(max_size=3), max_size=5),
)
def test_puts_replace_and_repeat_safely(spark, stored, incoming):
    s = spark.createDataFrame([(*k, v) for k, v in stored.items()], ops.CELL_SCHEMA)
    i = spark.createDataFrame([(*k, v) for k, v in incoming.items()], ops.CELL_SCHEMA)
    once = ops.apply_puts(s, i)
    twice = ops.apply_puts(once, i)
    want = {**stored, **incoming}
    assert_same_rows(spark_rows(once), [(*k, v) for k, v in want.items()])
    assert_same_rows(spark_rows(twice), spark_rows(once))


@SETTINGS
@given(keys=st.lists(st.text(min_size=1, max_size=6), min_size=1, max_size=60, unique=True), k=st.integers(1, 9))
def test_bloom_never_misses(spark, keys, k):
    df = spark.createDataFrame([(x,) for x in keys], "k string")
    flt = bloom.build(df, "k", bloom.optimal_num_bits(len(keys), 0.05), k)
    assert bloom.probe(df, "k", flt).where(~F.col("might_contain")).count() == 0
