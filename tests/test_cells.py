"""Cell table jobs against their SQL statements, and put/get/delete rules on built rows."""

from __future__ import annotations

import pytest

from tagloom.operators import cells as ops
from tagloom.plans import cells as jobs
from tagloom.plans.stores import job_database
from tagloom.sinks.cells import CellTable
from conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("cell_put", jobs.cell_put),
    ("cell_row_scan", jobs.cell_row_scan),
    ("cell_range_scan", jobs.cell_range_scan),
    ("cell_get", jobs.cell_get),
    ("cell_delete_rows", jobs.cell_delete_rows),
    ("cell_render", jobs.cell_render),
    ("device_tags_to_cells", jobs.device_tags_to_cells),
]


def test_table_create_and_drop(spark, sf_dir, duck):
    n = duck.execute("SELECT count(*) FROM profile_cells").fetchone()[0]
    created = {r["table_name"]: r["cells"] for r in jobs.cell_table_create(spark, sf_dir).collect()}
    assert created == {"profile_cells": n, "profile_new": 0}
    dropped = {r["table_name"]: r["exists"] for r in jobs.cell_table_drop(spark, sf_dir).collect()}
    assert dropped == {"profile_cells": True, "profile_copy": False, "profile_missing": False}


START = [("a", "cf", "q1", "v1"), ("a", "cf", "q2", "w"), ("b", "cf", "q1", "x")]


@pytest.fixture()
def table(spark):
    db, root = job_database(spark, "cells-test")
    cells = spark.createDataFrame(START, ops.CELL_SCHEMA)
    return CellTable.from_cells(spark, f"{db}.cells", f"{root}/cells", cells)


def test_put_once_or_twice(spark, table):
    batch = spark.createDataFrame([("a", "cf", "q1", "v2")], ops.CELL_SCHEMA)
    table.put(batch)
    once = sorted(spark_rows(table.read()))
    table.put(batch)
    assert sorted(spark_rows(table.read())) == once == [("a", "cf", "q1", "v2"), ("a", "cf", "q2", "w"), ("b", "cf", "q1", "x")]


def test_get_and_delete(spark, table):
    keys = spark.createDataFrame([("a",), ("a",), ("zz",), (None,)], "row_key string")
    got = sorted(spark_rows(ops.get_rows(table.read(), keys)))
    assert got == [("a", "cf", "q1", "v1"), ("a", "cf", "q2", "w")]
    table.delete_rows(keys)
    table.delete_rows(keys)
    assert spark_rows(table.read()) == [("b", "cf", "q1", "x")]


def test_keys_order_as_bytes(spark):
    keys = ["é", "z", "2", "10"]
    cells = spark.createDataFrame([(k, "cf", "q", "v") for k in keys], ops.CELL_SCHEMA)
    assert [r[0] for r in cells.orderBy("row_key").collect()] == ["10", "2", "z", "é"]
    assert sorted(r[0] for r in ops.key_range(cells, "2", "é").collect()) == ["2", "z"]
    assert sorted(r[0] for r in ops.key_range(cells, "z", "").collect()) == ["z", "é"]
    assert sorted(r[0] for r in ops.key_range(cells, "", "2").collect()) == ["10"]


def test_range_reaches_scan(spark, sf_dir):
    plan = jobs.cell_range_scan(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(row_key), GreaterThanOrEqual(row_key,3e:), LessThan(row_key,ae:00:00:00:01)]" in plan


def test_render_round_trip(spark):
    cells = spark.createDataFrame([("abc", "ext", "type", "login"), ("k", "cf", "q", "çé,:")], ops.CELL_SCHEMA)
    rows = ops.render_cells(cells).select("rendered", ops.decode_value("value_bytes").alias("v")).collect()
    assert sorted((r[0], r[1]) for r in rows) == [("cf:k,q:çé,:", "çé,:"), ("ext:abc,type:login", "login")]


def test_staged_files_hold_disjoint_sorted_ranges(spark, sf_dir):
    from pyspark.sql import functions as F

    db, root = job_database(spark, "stage-test")
    table = CellTable.create(spark, f"{db}.cells", f"{root}/cells")
    cells = spark.read.parquet(f"{sf_dir}/profile_cells.parquet")
    staged = table.stage_content(cells.repartition(7))
    files = (
        table.read_staged(staged)
        .withColumn("f", F.input_file_name())
        .groupBy("family", "qualifier", "f")
        .agg(F.min("row_key").alias("lo"), F.max("row_key").alias("hi"))
        .collect()
    )
    by_part = {}
    for r in files:
        by_part.setdefault((r["family"], r["qualifier"]), []).append((r["lo"], r["hi"]))
    for ranges in by_part.values():
        ranges.sort()
        for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
            assert hi1 < lo2
    table.bulk_load(staged)
    assert_same_rows(spark_rows(table.read()), spark_rows(cells))


def test_delete_drops_emptied_partitions(spark, table):
    keys = spark.createDataFrame([("b",)], "row_key string")
    table.put(spark.createDataFrame([("b", "ext", "model", "m")], ops.CELL_SCHEMA))
    table.delete_rows(keys)
    assert ("ext", "model") not in table.partitions()
    assert sorted(spark_rows(table.read())) == [("a", "cf", "q1", "v1"), ("a", "cf", "q2", "w")]
