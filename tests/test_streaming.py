"""Streaming jobs: single-batch runs against SQL, and multi-batch runs with a restart against them."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagloom.plans.activity import EVENT_COLUMNS
from tagloom.plans.stores import job_database
from tagloom.streaming import activation as s_activation
from tagloom.streaming import delivery, events, load_sql
from tagloom.streaming.runner import file_stream, run_batches
from conftest import assert_same_rows, duck_rows, spark_rows
from test_activation import expected as expected_activation


def landed_parts(spark, source_df, order_col, parts, name):
    """Write a table as ``parts`` files in ``order_col`` order, named so they land in that order."""
    folder = tempfile.mkdtemp(prefix=f"tagloom-landing-{name}-")
    ranked = source_df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder


def run_in_two_sittings(spark, folder, store, process_name, per_trigger=1):
    """Take the first half of the landed parts, stop, then resume from the checkpoint."""
    import os
    import shutil

    parts = sorted(os.listdir(folder))
    half = len(parts) // 2
    live = tempfile.mkdtemp(prefix="tagloom-live-")
    for p in parts[:half]:
        shutil.copytree(f"{folder}/{p}", f"{live}/{p}")
    checkpoint = tempfile.mkdtemp(prefix="tagloom-ckpt-")
    def source():
        return file_stream(spark, f"{live}/*", "part-*.parquet", per_trigger)

    run_batches(source(), store.process, checkpoint, f"{process_name}_1")
    for p in parts[half:]:
        shutil.copytree(f"{folder}/{p}", f"{live}/{p}")
    run_batches(source(), store.process, checkpoint, f"{process_name}_2")
    return store.read()


def test_active_devices_single_batch(spark, sf_dir, duck):
    got = events.streaming_active_devices(spark, sf_dir)
    assert_same_rows(spark_rows(got), duck_rows(duck, load_sql("streaming_active_devices")))


def test_active_devices_many_batches(spark, small_dir):
    from conftest import duck_for

    source = spark.read.parquet(f"{small_dir}/device_events.parquet")
    folder = landed_parts(spark, source, "received_at", 6, "active")
    db, root = job_database(spark, "stream-active-test")
    store = events.StreamingActiveDevices(spark, db, root)
    got = run_in_two_sittings(spark, folder, store, "active_test")
    assert_same_rows(spark_rows(got), duck_rows(duck_for(small_dir), load_sql("streaming_active_devices")))


def _dedup_keys(duck):
    return duck_rows(duck, "SELECT event_id, min(received_at), arg_min(day, received_at) FROM device_events GROUP BY 1")


def test_dedup_single_and_many_batches(spark, small_dir):
    from conftest import duck_for

    got = events.streaming_event_dedup(spark, small_dir)
    want = _dedup_keys(duck_for(small_dir))
    assert_same_rows(spark_rows(got.select("event_id", "received_at", "day")), want)
    source = spark.read.parquet(f"{small_dir}/device_events.parquet")
    folder = landed_parts(spark, source, "received_at", 5, "dedup")
    db, root = job_database(spark, "stream-dedup-test")
    store = events.StreamingDedup(spark, db, root)
    many = run_in_two_sittings(spark, folder, store, "dedup_test")
    assert many.columns == EVENT_COLUMNS
    assert_same_rows(spark_rows(many.select("event_id", "received_at", "day")), want)


def test_topic(spark, sf_dir, duck):
    got = delivery.streaming_day_macs_topic(spark, sf_dir)
    assert_same_rows(spark_rows(got), duck_rows(duck, load_sql("streaming_day_macs_topic")))


def test_csv_stream(spark, small_dir):
    from conftest import duck_for

    loaded, _ = expected_activation(duck_for(small_dir))
    assert_same_rows(spark_rows(s_activation.streaming_csv_ingest(spark, small_dir)), loaded)
    lines = spark.read.parquet(f"{small_dir}/csv_lines.parquet")
    folder = tempfile.mkdtemp(prefix="tagloom-landing-csv-")
    files = [r[0] for r in lines.select("file_path").distinct().orderBy("file_path").collect()]
    for i, f in enumerate(files):
        lines.where(F.col("file_path") == f).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    db, root = job_database(spark, "stream-csv-test")
    store = s_activation.StreamingActivation(spark, db, root)
    assert_same_rows(spark_rows(run_in_two_sittings(spark, folder, store, "csv_test")), loaded)


def test_dedup_reads_no_state_older_than_it_needs(spark, small_dir):
    db, root = job_database(spark, "dedup-state")
    dedup = events.StreamingDedup(spark, db, root)
    dedup.process(spark.read.parquet(f"{small_dir}/device_events.parquet"), 0)
    recent = dedup.seen_since(dt.date(2026, 3, 28), 1)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "received_date" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert 0 < recent.count() < dedup.read().count()


def plain_dedup(rows: list[tuple]) -> list[tuple]:
    """Each id's first copy, and every later one that comes more than 72 hours after the last one passed on."""
    passed: dict[int, dt.datetime] = {}
    out = []
    for received, event in sorted((r.received_at, r.event_id) for r in rows):
        if event not in passed or received - passed[event] > dt.timedelta(hours=72):
            passed[event] = received
            out.append((event, received))
    return sorted(out)


@pytest.mark.parametrize("batches", [1, 5, 50])
def test_late_copies_are_new_events_in_any_batches(spark, odd_dir, batches):
    """Only ids with copies far apart are taken, and few others, so that many batches don't take long."""
    source = spark.read.parquet(f"{odd_dir}/device_events.parquet")
    apart = source.groupBy("event_id").agg((F.max("received_at") - F.min("received_at")).alias("span")).where("span > interval 60 hours")
    rows = source.join(apart, "event_id", "left_semi").unionByName(source.where("event_id % 50 = 0")).select(*EVENT_COLUMNS).checkpoint()
    want = plain_dedup(rows.select("event_id", "received_at").collect())
    assert len(want) > len({event for event, _ in want})
    db, root = job_database(spark, "dedup-batches")
    dedup = events.StreamingDedup(spark, db, root)
    parts = rows.withColumn("part", F.ntile(batches).over(Window.orderBy("received_at"))).checkpoint()
    for i in range(batches):
        dedup.process(parts.where(F.col("part") == i + 1).drop("part"), i)
    assert sorted((r.event_id, r.received_at) for r in dedup.read().collect()) == want


def test_closed_dates_hold_one_partition(spark, small_dir):
    from conftest import duck_for

    rows = spark.read.parquet(f"{small_dir}/device_events.parquet")
    day = F.dayofmonth(F.to_date("day"))
    db, root = job_database(spark, "active-closing")
    store = events.StreamingActiveDevices(spark, db, root)
    late = (F.col("event_id") % 97 == 0) & (day < 10)
    for i, part in enumerate([(day < 10) & ~late, (day >= 10) & (day < 20), late, day >= 20, F.col("day") == "2026-03-30"]):
        batch = rows.where(part) if i < 4 else rows.where(part).limit(0)
        for _ in range(2):
            store.process(batch, i)
    store.close_dates(int(dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc).timestamp() * 1e6), 9)
    assert_same_rows(spark_rows(store.read()), duck_rows(duck_for(small_dir), load_sql("streaming_active_devices")))
    found = [date for date, _ in store.partials.partitions() if date <= "2026-03-27"]
    assert len(found) == len(set(found)) >= 27
    assert spark.table(store.results).count() == len(found)
