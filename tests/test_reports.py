"""Nested flattening: jobs against SQL and the documented edge cases on built rows."""

from __future__ import annotations

import json

import pytest

from tagloom.functions.nested import NameClashError, flatten_nested, flatten_structs
from tagloom.plans import load_sql
from tagloom.plans import reports as jobs
from conftest import assert_same_rows, duck_for, duck_rows, spark_rows

CASES = [
    ("report_flatten", jobs.report_flatten),
    ("report_app_explode", jobs.report_app_explode),
    ("report_device_flatten", jobs.report_device_flatten),
    ("event_props_flatten", jobs.event_props_flatten),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, name, job):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(duck, load_sql(name)))


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(duck_for(odd_dir), load_sql(name)))


def test_report_flatten_columns(spark, small_dir):
    cols = jobs.report_flatten(spark, small_dir).columns
    assert cols == [
        "report_id", "received_at", "device_mac", "device_did", "device_model", "device_geo_province",
        "device_geo_city", "apps_pkg", "apps_version", "apps_minutes", "tags", "screens",
    ]


NESTED = [
    {"id": 1, "user": {"name": "a", "geo": {"city": "x"}}, "items": [{"sku": "p", "qty": 1}, {"sku": "q", "qty": 2}],
     "tags": ["t", "u"]},
    {"id": 2, "user": {"name": "b"}, "items": [], "tags": None},
    {"id": 3, "user": None, "items": [None], "tags": ["v"]},
]
NESTED_SCHEMA = "id long, user struct<name:string, geo:struct<city:string>>, items array<struct<sku:string, qty:int>>, tags array<string>"


def test_flatten_fixture(spark):
    df = spark.read.schema(NESTED_SCHEMA).json(spark.sparkContext.parallelize([json.dumps(r) for r in NESTED]))
    got = flatten_nested(df)
    assert got.columns == ["id", "user_name", "user_geo_city", "items_sku", "items_qty", "tags"]
    assert sorted(spark_rows(got), key=str) == sorted([
        (1, "a", "x", "p", 1, "t"), (1, "a", "x", "p", 1, "u"), (1, "a", "x", "q", 2, "t"), (1, "a", "x", "q", 2, "u"),
        (2, "b", None, None, None, None), (3, None, None, None, None, "v"),
    ], key=str)


def test_array_in_struct_and_array_of_arrays(spark):
    df = spark.createDataFrame([(1, ([1, 2],), [[3], [], None])], "id int, s struct<xs:array<int>>, aa array<array<int>>")
    got = sorted(spark_rows(flatten_nested(df)), key=str)
    assert got == sorted([(1, x, y) for x in (1, 2) for y in (3, None, None)], key=str)


def test_dotted_name_and_clash(spark):
    df = spark.createDataFrame([(1, (2,))], "`a.b` int, c struct<`d.e`:int>")
    assert flatten_structs(df).columns == ["a.b", "c_d.e"]
    clash = spark.createDataFrame([(1, (2,))], "a_b int, a struct<b:int>")
    with pytest.raises(NameClashError):
        flatten_structs(clash)
