"""Key ranges, audiences from daily sketches, files that name their columns, and documents without a schema."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tagloom.functions.text import fold_name
from tagloom.operators import delimited
from tagloom.operators.cells import in_ranges
from tagloom.plans import audience
from tagloom.plans.stores import job_database

CELLS = "row_key string, family string, qualifier string, value string"


@pytest.mark.parametrize("alphabet,count", [("ab", 60), ("0123456789abcdef", 10_000), ("é中a:", 300)])
def test_many_ranges_give_the_cells_of_single_scans(spark, alphabet, count):
    rng = random.Random(7)

    def key(most: int = 7) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, most)))

    keys = [key() for _ in range(400)]
    ranges = [(key(), key()) for _ in range(count)] + [("a", "a"), ("b", "a"), (None, "b"), ("a", None)]
    cells = spark.createDataFrame([(k, "cf", str(i), "v") for i, k in enumerate(keys)], CELLS)
    found = in_ranges(cells, spark.createDataFrame(ranges, "start string, stop string"))
    plan = found._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    usable = [(a.encode(), b.encode()) for a, b in ranges if a is not None and b is not None]
    want = {str(i): n for i, k in enumerate(keys) if (n := sum(a <= k.encode() < b for a, b in usable))}
    rows = found.collect()
    assert {r.qualifier: r.ranges for r in rows} == want and len(rows) == len(want)


def test_keys_of_one_wide_range_are_spread_over_tasks(spark):
    cells = spark.createDataFrame([(f"2a:00:00:00:{i:04x}", "cf", "q", "v") for i in range(800)], CELLS)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = in_ranges(cells, spark.createDataFrame([("2a", "2b")], "start string, stop string"))
        per_task = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(per_task) == 800 and max(per_task) < 400


def test_no_ranges_give_no_cells(spark):
    cells = spark.createDataFrame([("a", "cf", "q", "v")], CELLS)
    assert in_ranges(cells, spark.createDataFrame([], "start string, stop string")).collect() == []


def test_reach_comes_from_stored_days(spark):
    seen = {"2026-03-01": "abcd", "2026-03-02": "ab", "2026-03-05": "ae"}
    rows = [(m, day) for day, macs in seen.items() for m in macs] + [(None, "2026-03-01"), ("", "2026-03-03")]
    events = spark.createDataFrame(rows, "mac string, day string")
    db, root = job_database(spark, "audience-test")
    summaries = audience.DailyAudience(spark, db, root)
    summaries.add(events.where("day < '2026-03-05'"))
    # Rows of days that have a summary are not read again.
    summaries.add(events.where("day >= '2026-03-05'").union(spark.createDataFrame([("new", "2026-03-01")])))
    found = {(r.first_day[-1], r.last_day[-1]): (r.devices_estimate, r.lost_estimate) for r in summaries.reach().collect()}
    assert found == {
        ("1", "1"): (4, None), ("1", "2"): (4, None), ("1", "5"): (5, None), ("2", "2"): (2, 2), ("2", "5"): (3, None), ("5", "5"): (2, 0),
    }


def test_large_audiences_are_estimated_closely(spark):
    ids = spark.range(120_000).select(fold_name(F.col("id").cast("string")).alias("mac"), F.lit("2026-03-01").alias("day"), "id")
    events = ids.where("id < 90000").drop("id").union(ids.where("id >= 40000").select("mac", F.lit("2026-03-02")))
    db, root = job_database(spark, "audience-test")
    summaries = audience.DailyAudience(spark, db, root)
    summaries.add(events)
    found = {(r.first_day, r.last_day): r for r in summaries.reach().collect()}
    assert abs(found["2026-03-01", "2026-03-02"].devices_estimate - 120_000) < 6000
    assert abs(found["2026-03-02", "2026-03-02"].lost_estimate - 40_000) < 6000


def test_columns_are_taken_by_their_names(spark):
    files = {
        "a": ["x,y", '1,"two, ""2""\r', 'lines"', '"",'],
        "b": ["﻿y,z,x", ' 2 ,3,""', "only y"],
        "c": ['"z"', "9", ""],
    }
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    found, report = delimited.by_header(spark.createDataFrame(rows, "file_path string, line_no long, line string"), ["x", "y"])
    want = [("1", 'two, "2"\r\nlines'), ("", None), ("", " 2 "), (None, "only y"), (None, None)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert {r.file_path: (r.missing, r.added) for r in report.collect()} == {"a": ([], []), "b": ([], ["z"]), "c": (["x", "y"], ["z"])}


DOCS = [
    '{"a": {"b": 1, "c": [1, "x", {"d": null}]}, "n": null}', '{"n": 2.5, "a": {"b": "1"}}', '{"n": 2.5, "a": {"b": "1"}}', '{"A": true, "a.b": 7}', "{}",
    # No JSON objects, or with a name given twice.
    '{"a": 1, "a": 2}', '{"\\u0061": 1, "a": 2}', '{"a": 1', '{"a": 1} {', "[1]", "", None,
]
