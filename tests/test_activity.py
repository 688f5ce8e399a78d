"""Activity and finance reports against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagloom.plans import activity as jobs
from tagloom.plans import load_sql
from conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("daily_active_devices", jobs.daily_active_devices),
    ("hot_key_report", jobs.hot_key_report),
    ("late_arrival_report", jobs.late_arrival_report),
    ("weekly_active_devices", jobs.weekly_active_devices),
    ("duration_sum_count_mean", jobs.duration_sum_count_mean),
    ("mac_did_conflicts", jobs.mac_did_conflicts),
    ("monthly_pay_summary", jobs.monthly_pay_summary),
    ("preview_rows", jobs.preview_rows),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, name, job):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(duck, load_sql(name)))


def test_approx_devices_within_five_percent(spark, sf_dir):
    approx = {r["day"]: r for r in jobs.approx_daily_active_devices(spark, sf_dir).collect()}
    exact = {r["day"]: r for r in jobs.daily_active_devices(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    for day, row in exact.items():
        assert approx[day]["rows"] == row["rows"]
        assert abs(approx[day]["devices_estimate"] - row["devices"]) <= 0.05 * row["devices"]


def test_sum_count_mean_truncates_and_handles_empty(spark):
    df = spark.createDataFrame([("a", -3), ("a", -4), ("b", None), ("c", 1), ("c", 2)], "k string, v int")
    got = {r["k"]: tuple(r)[1:] for r in jobs.sum_count_mean(df, "v", ["k"]).collect()}
    assert got["a"] == (-7, 2, -3, -3.5)
    assert got["b"] == (None, 0, None, None)
    assert got["c"] == (3, 2, 1, 1.5)


def test_numbers_one_to_nine(spark):
    df = spark.range(1, 10).select(F.lit("all").alias("k"), F.col("id").cast("int").alias("n"))
    row = jobs.sum_count_mean(df, "n", ["k"]).first()
    assert (row["total"], row["n"], row["mean_int"]) == (45, 9, 5)


def test_hot_keys_on_odd_rows(spark, odd_dir):
    from conftest import duck_for

    assert_same_rows(spark_rows(jobs.hot_key_report(spark, odd_dir)), duck_rows(duck_for(odd_dir), load_sql("hot_key_report")))


def test_event_dedup_keeps_an_earliest_copy(spark, sf_dir, duck):
    got = jobs.event_dedup(spark, sf_dir)
    keys = spark_rows(got.select("event_id", "received_at", "day"))
    want = duck_rows(
        duck,
        "SELECT event_id, min(received_at), arg_min(day, received_at) FROM device_events GROUP BY event_id",
    )
    assert_same_rows(keys, want)
    source = spark.read.parquet(f"{sf_dir}/device_events.parquet")
    cols = [c for c in source.columns if c != "tags"]
    a, b = got.select(*cols).alias("a"), source.select(*cols).alias("b")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in cols]
    assert a.join(b, cond, "left_anti").count() == 0
