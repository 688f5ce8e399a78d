"""Key-value, document and link jobs against SQL, plus write/read rules on built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tagloom.functions.common import utc_instant
from tagloom.plans import keyvalue, links
from tagloom.plans.stores import job_database
from tagloom.sinks.keyed import VersionStore, upsert_columns
from tagloom.sources import kv as kv_source
from conftest import assert_same_rows, duck_for, duck_rows, spark_rows


def _expected_person_rows(duck):
    rows = []
    for doc_id, doc in duck.execute("SELECT doc_id, doc FROM user_docs").fetchall():
        try:
            obj = json.loads(doc)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        name, age = obj.get("name"), obj.get("age")
        name = None if name is None else str(name)
        age = None if age is None else str(age)
        if name is None and age is None:
            continue
        rows.append((doc_id, name, age))
    return rows


def test_kv_ttl_write_read(spark, sf_dir, duck):
    t0 = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    got = keyvalue.kv_ttl_write_read(spark, sf_dir, written_at=t0)
    assert_same_rows(spark_rows(got), _expected_person_rows(duck))
    assert keyvalue.kv_ttl_write_read(spark, sf_dir, written_at=t0, read_after_seconds=30).count() == 0


def test_kv_people_fixture(spark):
    people = spark.createDataFrame([("p1", "a", 30), ("p2", "b", 45)], "id string, name string, age int")
    from tagloom.sinks.kv import kv_frame

    t0 = utc_instant("2024-01-01T00:00:00Z")
    frame = kv_frame(people, "person", "id", {"name": F.col("name"), "age": F.col("age")}, t0, 30)
    at29 = kv_source.read_pattern(frame, "person:*", [("id", "int"), ("name", "string"), ("age", "int")],
                                  F.timestamp_add("SECOND", F.lit(29), t0))
    assert sorted(spark_rows(at29)) == [("person:p1", None, "a", 30), ("person:p2", None, "b", 45)]
    at30 = kv_source.read_table(frame, "person", F.timestamp_add("SECOND", F.lit(30), t0), ["name"])
    assert at30.count() == 0


def test_glob_escapes_regex():
    assert kv_source.glob_to_regex("a.b:*") == r"(?s)\Aa\.b:.*\z"


def _json_docs(pairs):
    return sorted((k, json.dumps(json.loads(v), sort_keys=True)) for k, v in pairs)


def test_index_replaces_whole_documents(spark):
    from tagloom.sinks.documents import DocumentIndex

    db, root = job_database(spark, "index-test")
    index = DocumentIndex.open(spark, f"{db}.idx", f"{root}/idx")
    index.write(spark.createDataFrame([("k", '{"x":"1","y":"2"}')], "doc_id string, doc string"))
    written = index.write(spark.createDataFrame([("k", '{"x":"9"}')], "doc_id string, doc string"))
    assert written == 1
    assert spark_rows(index.read()) == [("k", '{"x":"9"}')]


def test_keyed_upsert_keeps_stored_columns(spark):
    stored = spark.createDataFrame([("k", 1, 2), ("j", 5, 6)], "key string, x int, y int")
    incoming = spark.createDataFrame([("k", 9)], "key string, x int")
    got = sorted(spark_rows(upsert_columns(stored, incoming, ["key"])))
    assert got == [("j", 5, 6), ("k", 9, 2)]


def test_link_upsert_twice_unchanged(spark, sf_dir):
    batch = links.link_projection(links.links_of_day(spark, sf_dir, "2026-03-10"))
    batch = batch.groupBy("mac").agg(F.max("uid").alias("uid"), F.first("did").alias("did"))
    db, root = job_database(spark, "links-test")
    store = links.open_link_store(spark, f"{db}.links", f"{root}/links")
    store.put(batch)
    once = sorted(spark_rows(store.read()), key=str)
    store.put(batch)
    assert sorted(spark_rows(store.read()), key=str) == once


def test_a_version_store_keeps_the_newest_row_of_each_key(spark):
    schema = "key string, value int, at int"
    db, root = job_database(spark, "versions")
    store = VersionStore(spark, f"{db}.v", f"{root}/v", schema, "key", ["at"], merge_at=3)
    want = {}
    for batch, rows in enumerate([[("a", 1, 5), ("b", 1, 1)], [("a", 2, 4)], [("c", 3, 1)], [("b", 4, 2)], [], [("a", 5, 5)]]):
        before = set(store.table.read().inputFiles())
        for _ in range(2):
            store.put(spark.createDataFrame(rows, schema), batch)
        if len(store.batches()) > 2:
            assert before <= set(store.table.read().inputFiles())
        for key, value, at in rows:
            if key not in want or at >= want[key][1]:
                want[key] = (value, at)
        assert {r.key: (r.value, r.at) for r in store.read().collect()} == want
    assert len(store.batches()) <= 3
    store.merge()
    assert store.batches() == [-1]
    assert {r.key: (r.value, r.at) for r in store.read().collect()} == want
