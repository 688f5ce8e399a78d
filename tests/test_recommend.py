"""Bloom filters and unseen-candidate jobs: exact parts against SQL, the filter by its guarantees."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tagloom.operators import bloom
from tagloom.plans import load_sql
from tagloom.plans import recommend as jobs
from conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("seen_item_exclusion", jobs.seen_item_exclusion),
    ("top_unseen_candidates", jobs.top_unseen_candidates),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, name, job):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(duck, load_sql(name)))


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job):
    from conftest import duck_for

    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(duck_for(odd_dir), load_sql(name)))


def test_sizing_formulas():
    bits = bloom.optimal_num_bits(100_000, 0.01)
    assert bits == 958_528
    assert bloom.optimal_num_hashes(100_000, bits) == 7


@pytest.mark.parametrize("broadcast_limit", ["64m", "-1"])
def test_no_false_negatives_and_low_error(spark, broadcast_limit):
    members = spark.range(0, 100_000).select(F.col("id").cast("string").alias("k"))
    others = spark.range(100_000, 200_000).select(F.col("id").cast("string").alias("k"))
    flt = bloom.build(members, "k", 958_528, 7)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        assert bloom.probe(members, "k", flt).where(~F.col("might_contain")).count() == 0
        assert bloom.probe(others, "k", flt).where("might_contain").count() < 1_500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_null_is_never_a_member(spark):
    rows = spark.createDataFrame([("a",), (None,)], "k string")
    flt = bloom.build(rows, "k", 640, 3)
    got = {r["k"]: r["might_contain"] for r in bloom.probe(rows, "k", flt).collect()}
    assert got == {"a": True, None: False}


def test_exclusion_reads_each_table_once(spark, sf_dir):
    plan = jobs.seen_item_exclusion(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2


def test_seen_bloom_build_report(spark, sf_dir, duck):
    d = duck.execute("SELECT count(DISTINCT mac || '|' || item_id) FROM rec_history").fetchone()[0]
    row = jobs.seen_bloom_build(spark, sf_dir).first()
    n = row["distinct_estimate"]
    assert abs(n - d) <= 0.05 * d
    assert row["num_bits"] == bloom.optimal_num_bits(n, 0.01)
    assert row["num_hashes"] == bloom.optimal_num_hashes(n, row["num_bits"])
    assert row["bits_set"] <= row["num_hashes"] * d
    assert abs(row["fill"] - (1 - math.exp(-row["num_hashes"] * d / row["num_bits"]))) <= 0.02
    assert row["expected_fpp"] == pytest.approx(row["fill"] ** row["num_hashes"])


def test_candidate_probe_guarantees(spark, sf_dir, duck):
    got = jobs.candidate_bloom_probe(spark, sf_dir)
    total = duck.execute("SELECT count(*) FROM rec_candidates").fetchone()[0]
    assert got.count() == total
    seen = set(duck.execute("SELECT DISTINCT mac, item_id FROM rec_history").fetchall())
    rows = got.collect()
    false_pos = negatives = 0
    for r in rows:
        if r["mac"] is None or r["item_id"] is None:
            assert r["might_be_seen"] is False
        elif (r["mac"], r["item_id"]) in seen:
            assert r["might_be_seen"] is True
        else:
            negatives += 1
            false_pos += r["might_be_seen"]
    assert false_pos <= 0.015 * max(negatives, 1)
