"""Profile jobs against their SQL statements, plus edge cases on built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagloom.functions import tags as tagfn
from tagloom.operators import profile as prof
from tagloom.plans import profiles as jobs
from conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("daily_tag_profile", jobs.daily_tag_profile),
    ("daily_event_type_profile", jobs.daily_event_type_profile),
    ("rule_tag_profile", jobs.rule_tag_profile),
    ("trailing_tag_profile", jobs.trailing_tag_profile),
    ("device_tag_totals", jobs.device_tag_totals),
    ("tag_daily_popularity", jobs.tag_daily_popularity),
    ("profile_day_diff", jobs.profile_day_diff),
    ("latest_profile_per_device", jobs.latest_profile_per_device),
    ("profile_history_tags", jobs.profile_history_tags),
    ("profile_to_topic", jobs.profile_to_topic),
    ("profile_cells_bulk_load", jobs.profile_cells_bulk_load),
    ("profile_backfill", jobs.profile_backfill),
]


TAG_ROWS = [
    ("m1", {"news": 1, "film": 2}),
    ("m1", {"film": 3}),
    ("m2", {}),
    ("m3", {"x": 2147483647}),
    ("m3", {"x": 1}),
    ("", {"x": 1}),
    (None, {"x": 1}),
    ("m4", None),
    ("m5", {"a:b": 4, "Z": -4, "é": 0}),
]


def test_profile_edge_cases(spark):
    rows = spark.createDataFrame(TAG_ROWS, "mac string, tags map<string,int>")
    cells = prof.profile_cells(rows, "mac", tagfn.map_entries("tags"), prof.day_qualifier("2024-03-01"))
    got = {r["row_key"]: r["value"] for r in cells.collect()}
    assert got == {"m1": "film:5,news:1", "m2": "", "m3": "x:2147483648", "m4": "", "m5": "Z:-4,a:b:4,é:0"}
    assert {r["qualifier"] for r in cells.collect()} == {"day2024-03-01"}


def test_profile_rejects_comma_tag(spark):
    rows = spark.createDataFrame([("m1", {"a,b": 1})], "mac string, tags map<string,int>")
    cells = prof.profile_cells(rows, "mac", tagfn.map_entries("tags"), prof.day_qualifier("2024-03-01"))
    with pytest.raises(Exception):
        cells.collect()


def test_profile_independent_of_partitioning(spark):
    rows = spark.createDataFrame(TAG_ROWS[:5] * 7, "mac string, tags map<string,int>")
    a = prof.profile_cells(rows, "mac", tagfn.map_entries("tags"), prof.day_qualifier("d"))
    b = prof.profile_cells(rows.repartition(5), "mac", tagfn.map_entries("tags"), prof.day_qualifier("d"))
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))


def test_parse_tag_string(spark):
    df = spark.createDataFrame([("a:1,b:c:2,bad,:x,n:-3",), ("",)], "v string")
    got = [r["e"] for r in df.select(tagfn.parse_tag_string("v").alias("e")).collect()]
    assert [[(x["tag"], x["weight"]) for x in g] for g in got] == [[("a", 1), ("b:c", 2), ("n", -3)], []]


def test_rule_entries_null_is_false(spark):
    df = spark.createDataFrame([("play", 2000), ("play", None), (None, 5)], "t string, d int")
    rules = [((F.col("t") == "play") & (F.col("d") >= 1800), "long", 2), (F.col("t") == "pay", "payer", 5)]
    got = [len(r["e"]) for r in df.select(tagfn.rule_entries(rules).alias("e")).collect()]
    assert got == [1, 0, 0]


def test_backfill_is_rerunnable(spark, sf_dir):
    from tagloom.plans.stores import profile_store
    from tagloom.sources.tables import read_table

    store = profile_store(spark, sf_dir, "backfill-rerun")
    events = read_table(spark, sf_dir, "device_events").where("day >= '2026-03-10' AND day < '2026-03-12'")
    cells = prof.profile_cells(
        events, "mac", tagfn.map_entries("tags"), prof.day_qualifier(F.col("day")), extra_keys=["day"]
    )
    quals = ["day2026-03-10", "day2026-03-11"]
    store.replace_qualifiers("cf", quals, cells)
    once = sorted(spark_rows(store.read()))
    store.replace_qualifiers("cf", quals, cells)
    assert sorted(spark_rows(store.read())) == once
