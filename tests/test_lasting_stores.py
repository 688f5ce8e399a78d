"""Jobs on a store that outlives them, stops in the middle of a switch, and the command line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagloom import cli
from tagloom.plans import activation, profiles
from tagloom.plans.stores import job_database, profile_store
from tagloom.session import new_work_dir
from tagloom.sinks import warehouse
from tagloom.streaming import activation as s_activation
from tagloom.streaming import delivery, events
from tagloom.streaming import profile as s_profile
from conftest import assert_same_rows, spark_rows


def test_daily_runs_share_one_table(spark, small_dir):
    store = new_work_dir(spark, "lasting")
    runs = [profiles.daily_tag_profile(spark, small_dir, d, store=store) for d in ("2026-03-14", "2026-03-15", "2026-03-15")]
    stored = profile_store(spark, small_dir, "unused", store=store).read()
    assert_same_rows(spark_rows(stored), spark_rows(runs[0].unionByName(runs[1])))


def test_retention_drops_a_day_of_an_earlier_run(spark, sf_dir):
    store = new_work_dir(spark, "lasting")
    for day in ("2026-03-09", "2026-03-10", "2026-03-12"):
        activation.daily_activation_load(spark, sf_dir, day, store=store)
    db, _ = job_database(spark, "unused", store)
    days = sorted(r.day for r in warehouse.partitions(spark, f"{db}.activation").collect())
    assert days == ["2026-03-10", "2026-03-12"]


STREAMS = [
    (events.streaming_event_dedup, "device_events"),
    (events.streaming_active_devices, "device_events"),
    (s_profile.streaming_tag_profile, "device_events"),
    (delivery.streaming_day_macs_topic, "device_ids"),
    (delivery.streaming_index_upsert, "device_tags"),
    (s_activation.streaming_csv_ingest, "csv_lines"),
]


@pytest.mark.parametrize("job,table", STREAMS, ids=[s[0].__name__ for s in STREAMS])
def test_streaming_jobs_resume_with_new_files_only(spark, small_dir, tmp_path, job, table):
    store = new_work_dir(spark, "lasting")
    source = spark.read.parquet(f"{small_dir}/{table}.parquet")
    path = f"{tmp_path}/{table}.parquet"
    key = "file_path" if table == "csv_lines" else "did"
    first = F.pmod(F.xxhash64(key), F.lit(2)) == 0
    source.where(first).coalesce(1).write.parquet(path)
    before = job(spark, str(tmp_path), store=store).count()
    assert job(spark, str(tmp_path), store=store).count() == before
    source.where(~first).coalesce(1).write.mode("append").parquet(path)
    both = job(spark, str(tmp_path), store=store)
    assert_same_rows(sorted(map(str, spark_rows(both.select(both.columns[0])))), sorted(map(str, spark_rows(job(spark, small_dir).select(both.columns[0])))))


def test_active_devices_do_not_depend_on_arrival_order(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/device_events.parquet")
    days = sorted(r.day for r in rows.select("day").distinct().collect())
    results = []
    for order in (days, days[::-1]):
        db, root = job_database(spark, "order-test")
        store = events.StreamingActiveDevices(spark, db, root)
        for i, part in enumerate((order[:10], order[10:])):
            store.process(rows.where(F.col("day").isin(part)), i)
        results.append(spark_rows(store.read()))
    assert_same_rows(*results)


class Stopped(Exception):
    pass


def test_a_switch_cut_short_is_carried_through(spark):
    cells = spark.createDataFrame(
        [("m1", "cf", "day2026-02-01", "a:1"), ("m1", "cf", "day2026-02-02", "a:2")],
        "row_key string, family string, qualifier string, value string",
    )
    for stop_at in range(1, 6):
        db, root = job_database(spark, "stop-test")
        store = profiles.CellTable.from_cells(spark, f"{db}.cells", f"{root}/cells", cells)
        run, seen = type(spark).sql, []

        def sql(self, text, *args, **kwargs):
            if text.startswith("ALTER TABLE"):
                seen.append(text)
                if len(seen) == stop_at:
                    raise Stopped
            return run(self, text, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(type(spark), "sql", sql)
            try:
                profiles.compact_day_cells(store, "2026-02-15")
            except Stopped:
                pass
        content = {tuple(r) for r in store.read().collect()}
        folded = {("m1", "cf", "month2026-02", "a:3")}
        assert content in ({tuple(r) for r in cells.collect()}, folded)
        profiles.compact_day_cells(store, "2026-02-15")
        assert {tuple(r) for r in store.read().collect()} == folded


def test_cells_with_empty_qualifiers_stay(spark):
    cells = [("m", "cf", "", "1"), ("m", "cf", "\x01", "2"), ("m", "ext", "a b", "3")]
    schema = "row_key string, family string, qualifier string, value string"
    db, root = job_database(spark, "empty-test")
    store = profiles.CellTable.from_cells(spark, f"{db}.cells", f"{root}/cells", spark.createDataFrame(cells, schema))
    assert {tuple(r) for r in store.read().collect()} == set(cells)
    store.put(spark.createDataFrame([("m", "cf", "", "new"), ("n", "cf", "", "5")], schema))
    assert {tuple(r) for r in store.read().collect()} == {*cells[1:], ("m", "cf", "", "new"), ("n", "cf", "", "5")}
    store.delete_rows(spark.createDataFrame([("n",), ("x",)], "row_key string"))
    store.replace_qualifiers("cf", [""], spark.createDataFrame([], schema))
    assert {tuple(r) for r in store.read().collect()} == set(cells[1:])


def test_command_line_reads_parameters_by_type():
    known = cli.jobs()
    assert {"daily_tag_profile", "streaming_tag_profile", "activation_csv_ingest"} <= set(known)
    assert cli.typed(known["trailing_tag_profile"], "lookback_days", "7") == 7
    assert cli.typed(known["event_partition_drop"], "days", "2026-03-01,2026-03-02") == ("2026-03-01", "2026-03-02")
    assert cli.typed(known["streaming_tag_profile"], "max_files_per_trigger", "5") == 5
    assert cli.typed(known["nightly_profile_publish"], "options", '{"compression": "gzip"}') == {"compression": "gzip"}
    with pytest.raises(SystemExit):
        cli.typed(known["daily_tag_profile"], "no_such", "1")
