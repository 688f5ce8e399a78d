"""Values that exports, JSON reading, key patterns and delimited loads must keep exactly. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagloom.operators import delimited
from tagloom.plans import activation, activity, payments, trends
from tagloom.session import new_work_dir
from tagloom.sources.kv import glob_to_regex
from tagloom.plans.stores import job_database
from tagloom.sources.tables import read_table
from conftest import assert_same_rows, spark_rows


def test_exported_text_comes_back_unchanged(spark):
    rows = [(i, m, i, dt.datetime(2026, 3, 1)) for i, m in enumerate([" aa ", "a\nb", 'q"u', "t\tb", None, "é  "])]
    path = new_work_dir(spark, "export-test")
    payments.export_delimited(spark.createDataFrame(rows, payments.EXPORT_SCHEMA), path)
    back = payments.read_delimited_export(spark, path, payments.EXPORT_SCHEMA)
    assert {r.order_id: r.mac for r in back.collect()} == {r[0]: r[1] for r in rows}


def test_key_patterns_span_line_breaks(spark):
    keys = spark.createDataFrame([("person:a\nb",), ("person:a\n",), ("x\nperson:a",)], "key string")
    found = [r.key for r in keys.where(F.col("key").rlike(glob_to_regex("person:*"))).collect()]
    assert found == ["person:a\nb", "person:a\n"]
    assert keys.where(F.col("key").rlike(glob_to_regex("person:?"))).count() == 0


@pytest.mark.parametrize(
    "record,fields",
    [
        (",d1,x", ["", "d1", "x"]),
        ("", [""]),
        ("a,,", ["a", "", ""]),
        ('"x ""y"", z",b', ['"x ""y"", z"', "b"]),
        ('"' + "long, " * 20_000 + '",b', ['"' + "long, " * 20_000 + '"', "b"]),
    ],
)
def test_records_split_into_all_their_fields(spark, record, fields):
    df = spark.createDataFrame([(record,)], "record string")
    assert df.select(delimited.split_fields("record")).first()[0] == fields


HEADER = "mac,did,model,province,city,activated_at,price_cents"


def landed(spark, files: dict[str, list[str]]):
    rows = [
        (f"landing/activation/day={day}/a.csv", i, line)
        for day, lines in files.items()
        for i, line in enumerate([HEADER, *lines], 1)
    ]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_reloading_a_day_replaces_what_it_left(spark):
    db, root = job_database(spark, "reload-test")
    store = activation.ActivationWarehouse(spark, db, root)
    good, bad = ",d1,x,p,c,2024-01-01 10:00:00,5", "m,d,x,p,c,2024-01-01 10:00:00,99999999999999999999"
    store.load(landed(spark, {"2024-01-01": [good, bad], "2024-01-02": [good]}))
    assert (store.rows().count(), spark.table(store.quarantine).first().reason) == (2, "bad_price")
    store.load(landed(spark, {"2024-01-01": [good]}))
    assert (store.rows().count(), spark.table(store.quarantine).count()) == (2, 0)
    store.load(landed(spark, {"2024-01-01": [bad]}))
    store.load(landed(spark, {"2024-01-01": [bad]}))
    assert [r.day for r in store.rows().collect()] == ["2024-01-02"]
    store.load(landed(spark, {"2024-01-01": [good]}))
    assert store.rows("2024-01-01").count() == 1


def test_vanished_tags_are_reported(spark, tmp_path):
    events = [("a", "2026-03-02", {"t": 3}), ("b", "2026-03-02", {"t": 1}), ("a", "2026-03-09", {"u": 1})]
    df = spark.createDataFrame(events, "mac string, day string, tags map<string,int>")
    df.write.parquet(f"{tmp_path}/device_events.parquet")
    rows = {(str(r.week_start), r.tag): (r.devices, r.devices_change) for r in trends.tag_weekly_trend(spark, str(tmp_path)).collect()}
    assert rows["2026-03-01", "t"] == (2, None)
    assert rows["2026-03-08", "t"] == (0, -2) and rows["2026-03-08", "u"] == (1, 1)


def test_day_partitions_and_catalog_tables_read_like_single_files(spark, small_dir, tmp_path):
    db, _ = job_database(spark, "catalog-test")
    for name in ("device_events", "device_ids"):
        table = read_table(spark, small_dir, name)
        table.write.partitionBy("day").parquet(f"{tmp_path}/{name}.parquet")
        table.write.partitionBy("day").saveAsTable(f"`{db}`.`{name}`")
    for job in (activity.daily_active_devices, activity.mac_did_conflicts, trends.dormant_devices):
        want = job(spark, small_dir)
        for folder in (str(tmp_path), f"catalog:{db}"):
            got = job(spark, folder)
            assert got.dtypes == want.dtypes
            assert_same_rows(spark_rows(got), spark_rows(want))
    assert read_table(spark, str(tmp_path), "device_events").schema == read_table(spark, small_dir, "device_events").schema
