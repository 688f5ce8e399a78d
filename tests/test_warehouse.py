"""Warehouse partition maintenance and payment transfers against SQL, plus guard rules."""

from __future__ import annotations

import pytest

from tagloom.functions.text import strip_delimiters
from tagloom.plans import load_sql
from tagloom.plans import payments, warehouse as jobs
from tagloom.plans.stores import job_database
from tagloom.sinks import warehouse
from conftest import assert_same_rows, duck_for, duck_rows, spark_rows

CASES = [
    ("event_partition_drop", jobs.event_partition_drop),
    ("event_partition_retention", jobs.event_partition_retention),
    ("event_partition_audit", jobs.event_partition_audit),
    ("pay_orders_snapshot_import", payments.pay_orders_snapshot_import),
    ("pay_orders_query_export", payments.pay_orders_query_export),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, name, job):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(duck, load_sql(name)))


@pytest.mark.parametrize("name,job", CASES[3:], ids=[c[0] for c in CASES[3:]])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(duck_for(odd_dir), load_sql(name)))


def test_strip_delimiters(spark):
    df = spark.createDataFrame([("a\nb\rc\x01d\te",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_delimiters("s")).collect()] == ["abcd\te", None]


def _days_table(spark, days):
    db, root = job_database(spark, "retention-test")
    name = f"{db}.t"
    warehouse.create_partitioned_table(spark, name, "x int, day string", "day", f"{root}/t")
    if days:
        warehouse.overwrite_partitions(spark.createDataFrame([(1, d) for d in days], "x int, day string"), name)
    return name


def test_retention_drops_one_day_only_after_rows(spark):
    name = _days_table(spark, ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05"])
    assert warehouse.apply_retention(spark, name, "2024-01-05", 3) == "2024-01-02"
    left = sorted(r[0] for r in warehouse.partition_row_counts(spark, name).collect())
    assert left == ["2024-01-01", "2024-01-03", "2024-01-04", "2024-01-05"]
    name = _days_table(spark, ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"])
    assert warehouse.apply_retention(spark, name, "2024-01-05", 3) is None
    assert warehouse.partition_row_counts(spark, name).count() == 4


def test_audit_full_empty_and_missing(spark):
    name = _days_table(spark, ["2024-01-01"])
    spark.sql(f"ALTER TABLE {name} ADD PARTITION (day = '2024-01-02')")
    days = spark.createDataFrame([("2024-01-01",), ("2024-01-02",), ("2024-01-03",)], "day string")
    got = sorted(spark_rows(warehouse.partition_audit(spark, name, days)))
    assert got == [("2024-01-01", True, True, 1), ("2024-01-02", True, False, 0), ("2024-01-03", False, False, 0)]


def test_overwrite_touches_only_present_days(spark):
    name = _days_table(spark, ["2024-01-01", "2024-01-02"])
    warehouse.overwrite_partitions(spark.createDataFrame([(7, "2024-01-02"), (8, "2024-01-02")], "x int, day string"), name)
    got = sorted(spark_rows(spark.table(name)))
    assert got == [(1, "2024-01-01"), (7, "2024-01-02"), (8, "2024-01-02")]
