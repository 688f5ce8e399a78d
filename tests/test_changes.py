"""Comparing versions of a table: row by row, as bags of rows, and by the usual number of rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tagloom.functions.rowhash import bag_hash
from tagloom.operators.changes import applied, changes, differences
from tagloom.plans import activation, load_sql, payments
from tagloom.plans.stores import job_database
from tagloom.plans.warehouse import day_volumes, warehouse_volume_audit
from tagloom.sinks import warehouse
from conftest import assert_same_rows, duck_rows, spark_rows

SCHEMA = "id long, a string, b string, n int"


def random_copy(rng: random.Random) -> dict[int, tuple]:
    return {i: (i, rng.choice([None, "x", ""]), rng.choice([None, "x"]), rng.choice([None, 0, 1])) for i in range(60) if rng.random() < 0.8}


def test_changes_turn_one_copy_into_the_other(spark):
    rng = random.Random(1)
    old, new = random_copy(rng), random_copy(rng)
    before, after = (spark.createDataFrame(list(c.values()), SCHEMA) for c in (old, new))
    found = changes(before, after, ["id"]).collect()
    want = {i: ("insert" if i not in old else "update", *new[i][1:]) for i in new if old.get(i) != new[i]}
    want |= {i: ("delete", *old[i][1:]) for i in old if i not in new}
    assert {r.id: tuple(r)[1:] for r in found} == want and {w[0] for w in want.values()} == {"insert", "update", "delete"}
    assert_same_rows(spark_rows(applied(before, changes(before, after, ["id"]), ["id"])), list(new.values()))
    assert changes(after, after, ["id"]).count() == 0


def test_order_copies_are_compared_after_cleaning(spark, small_dir):
    orders = spark.read.parquet(f"{small_dir}/pay_orders.parquet")
    first = orders.agg(F.min("order_id")).first()[0]
    snapshots = payments.OrderSnapshots(spark)
    snapshots.add(orders, "2026-03-01")
    name = F.when(F.col("order_id") == first, F.concat("product_name", F.lit("\n"))).otherwise(F.col("product_name"))
    snapshots.add(orders.withColumn("product_name", name), "2026-03-02")
    snapshots.add(orders.where(F.col("order_id") != first), "2026-03-03")
    assert snapshots.changes("2026-03-01", "2026-03-02").count() == 0
    assert [(r.order_id, r.change) for r in snapshots.changes("2026-03-02", "2026-03-03").collect()] == [(first, "delete")]


def test_bags_of_rows_are_told_apart(spark):
    rows = [("d", "a", None), ("d", None, "a"), ("d", "a", None), ("e", "a", "b")]
    table = spark.createDataFrame(rows, "day string, a string, b string")

    def content(df):
        return df.agg(bag_hash(["a", "b"])).first()[0]

    assert content(table) == content(table.orderBy(F.rand(3)).repartition(4)) != content(table.dropDuplicates())
    assert content(spark.createDataFrame(rows[:1], table.schema)) != content(spark.createDataFrame(rows[1:2], table.schema))
    found = differences(table, spark.createDataFrame(rows[1:3] + [("f", "z", "z")], table.schema), "day").collect()
    assert {tuple(r) for r in found} == {("d", 1, 0), ("e", 1, 0), ("f", 0, 1)}


def activation_lines(spark, prices: dict[str, list[int]]):
    rows = []
    for day, values in prices.items():
        lines = ["header", *(f"m{i},d,x,p,c,{day} 00:00:00,{v}" for i, v in enumerate(values))]
        rows += [(f"landing/activation/day={day}/f.csv", i, line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_one_changed_field_fails_a_load_and_is_repaired(spark):
    lines = activation_lines(spark, {"2026-03-01": [5, 5, 7], "2026-03-02": [1], "2026-03-03": [2]})
    db, root = job_database(spark, "repair-test")
    table = activation.ActivationWarehouse(spark, db, root)
    table.load(lines)
    good = sorted(map(tuple, table.rows().collect()), key=str)
    changed = table.rows("2026-03-01").withColumn("price_cents", F.when(F.col("price_cents") == 7, 8).otherwise(F.col("price_cents")))
    parsed = activation.parse_activation(lines)
    warehouse.overwrite_partitions(changed.checkpoint(), table.table)
    warehouse.drop_partition(spark, table.table, "2026-03-02")
    with pytest.raises(activation.ReconcileError, match="2026-03-01"):
        activation.check_reconciled(activation.reconcile(parsed, table.rows()))
    want = {("2026-03-01", 3, 3, 1, 1, True), ("2026-03-02", 1, 0, 1, 0, True), ("2026-03-03", 1, 1, 0, 0, False)}
    assert {tuple(r) for r in table.repair(lines).collect()} == want
    assert sorted(map(tuple, table.rows().collect()), key=str) == good
    assert not any(r.reloaded for r in table.repair(lines).collect())


def test_half_a_day_is_reported_and_a_weekend_is_not(spark):
    days = [dt.date(2026, 3, 1) + dt.timedelta(i) for i in range(28)]
    sizes = {d.isoformat(): (40 if d.weekday() >= 5 else 100) + d.day % 3 for d in days}
    sizes["2026-03-11"] //= 2
    sizes["2026-03-20"] = 0
    rows = spark.createDataFrame([(d,) for d, n in sizes.items() for _ in range(n)], "day string")
    found = day_volumes(rows, spark.createDataFrame([(d,) for d in sizes], "day string")).collect()
    assert {r.day: r.status for r in found if r.status != "ok"} == {"2026-03-11": "low", "2026-03-20": "missing"}


def test_volume_audit_matches_sql(spark, duck, sf_dir):
    assert_same_rows(spark_rows(warehouse_volume_audit(spark, sf_dir)), duck_rows(duck, load_sql("warehouse_volume_audit")))
