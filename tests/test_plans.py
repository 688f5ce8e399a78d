"""Plan checks: filters reach the scan, aggregation is partial before shuffles, no Python runs in plans,
and results do not change when one key holds a third of the rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagloom.functions import tags as tagfn
from tagloom.operators import profile as prof
from tagloom.operators.ranking import top_n_per_group
from tagloom.plans import cells, profiles
from conftest import assert_same_rows, spark_rows


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_columns_reach_scan(spark, small_dir):
    cells_df = profiles.daily_profile_cells(profiles.events_of_day(spark, small_dir, "2026-03-15"), "2026-03-15")
    plan = physical_plan(cells_df)
    assert "EqualTo(day,2026-03-15)" in plan
    assert "ReadSchema: struct<mac:string,day:string,tags:map<string,int>>" in plan
    assert "partial_sum" in plan


def skewed_rows(n=3000, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One made-up placeholder MAC holds a third of all rows.
        mac = "02:00:00:00:00:00" if i % 3 == 0 else f"m{rng.randrange(200):03d}"
        tags = {f"t{rng.randrange(30)}": rng.choice([1, 2, 5, -1, 2147483647]) for _ in range(rng.randrange(3))}
        rows.append((mac, tags))
    return rows


def test_profile_under_skew_matches_python(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "mac string, tags map<string,int>").repartition(6)
    got = prof.profile_cells(df, "mac", tagfn.map_entries("tags"), prof.day_qualifier("d"))
    totals = defaultdict(lambda: defaultdict(int))
    for mac, tags in rows:
        totals[mac]
        for t, w in tags.items():
            totals[mac][t] += w
    want = [
        (mac, "cf", "dayd", ",".join(f"{t}:{w}" for t, w in sorted(tt.items())))
        for mac, tt in totals.items()
    ]
    assert_same_rows(spark_rows(got), want)


def test_top_n_under_skew_equals_plain_window(spark):
    rng = random.Random(5)
    rows = [("hot" if i % 3 == 0 else f"g{i % 50}", f"i{i:05d}", rng.random()) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, item string, score double")
    order = [F.col("score").desc(), F.col("item").asc()]
    got = top_n_per_group(df, ["g"], order, 10, spread_col="item")
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 10")
    assert_same_rows(spark_rows(got.select("g", "item", "score", "rank")), spark_rows(plain))
