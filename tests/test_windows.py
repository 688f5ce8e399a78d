"""Jobs that keep a window of days: the rolling profile, the nightly delivery and the filter that forgets."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagloom.functions.dates import shift_day
from tagloom.operators import bloom
from tagloom.plans import load_sql, recommend, rolling
from tagloom.plans.profiles import trailing_tag_profile
from tagloom.plans.stores import job_database
from tagloom.session import new_work_dir
from conftest import assert_same_rows, duck_for, duck_rows, spark_rows


def test_rolling_profile_matches_sql(spark, duck, sf_dir):
    assert_same_rows(spark_rows(rolling.rolling_profile_refresh(spark, sf_dir)), duck_rows(duck, load_sql("rolling_profile_refresh")))


def test_a_run_reads_only_the_days_that_change(spark, small_dir):
    """Days that stay in the window are taken away after the first run, which later runs must not notice."""
    events = spark.read.parquet(f"{small_dir}/device_events.parquet")
    db, root = job_database(spark, "rolling-test")
    profile = rolling.RollingProfile(spark, db, root, lookback_days=7)
    profile.refresh(events, "2026-03-20")
    moving = events.where(F.col("day").isin("2026-03-13", "2026-03-21"))
    for _ in range(2):
        profile.refresh(moving, "2026-03-21")
    # One date is left out.
    profile.refresh(events.where(F.col("day").isin("2026-03-14", "2026-03-15", "2026-03-22", "2026-03-23")), "2026-03-23")
    for day in ("2026-03-20", "2026-03-21", "2026-03-23"):
        cells = profile.cells.read().where(F.col("qualifier") == f"day{day}")
        assert_same_rows(spark_rows(cells), spark_rows(trailing_tag_profile(spark, small_dir, day, 7)))


def test_tags_go_with_their_last_row(spark):
    rows = [("m", "2026-03-01", {"a": 2, "b": 1}), ("m", "2026-03-02", {"a": -2}), ("n", "2026-03-01", None), ("", "2026-03-02", {"a": 1})]
    events = spark.createDataFrame(rows, "mac string, day string, tags map<string,int>")
    db, root = job_database(spark, "rolling-test")
    profile = rolling.RollingProfile(spark, db, root, lookback_days=1)
    for day in ("2026-03-02", "2026-03-03", "2026-03-04"):
        profile.refresh(events, day)
    cells = {(r.row_key, r.qualifier[3:], r.value) for r in profile.cells.read().collect()}
    assert cells == {("m", "2026-03-02", "a:0,b:1"), ("n", "2026-03-02", ""), ("m", "2026-03-03", "a:-2")}


def test_totals_hold_one_row_for_each_device(spark):
    rows = [("m", "2026-03-01", {"a": 2, "b": 1}), ("m", "2026-03-02", {"c": 3}), ("n", "2026-03-02", None), ("o", "2026-03-03", {"a": None})]
    events = spark.createDataFrame(rows, "mac string, day string, tags map<string,int>")
    db, root = job_database(spark, "rolling-test")
    profile = rolling.RollingProfile(spark, db, root, lookback_days=1)
    for day, devices in (("2026-03-02", ["m", "n"]), ("2026-03-03", ["m", "n", "o"])):
        profile.refresh(events, day)
        assert sorted(r.mac for r in profile.totals_of(day).collect()) == devices


@pytest.mark.parametrize("lookback_days,reads", [(0, 7), (3, 4), (10, 3)])
def test_run_dates_share_reads_of_the_log(spark, lookback_days, reads):
    """Dates in one call give what single ones do, with devices that pause, repeated rows, missing values and odd days."""
    rows = [("m", "2026-03-01", {"a": 2, "b": 1}), ("m", "2026-03-01", {"a": 2, "b": 1}), ("m", "2026-03-06", {"a": -2, "c": None}), ("n", "2026-03-02", None)]
    rows += [(None, "2026-03-03", {"a": 1}), ("", "2026-03-03", {"a": 1}), ("o", "2026-03-04 ", {"d": 4}), ("o", None, {"d": 5}), ("p", "2026-03-05", {})]
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    events = spark.createDataFrame(rows, "mac string, day string, tags map<string,int>")
    dates = [f"2026-03-{d:02d}" for d in range(1, 8)]
    together, single = (rolling.RollingProfile(spark, *job_database(spark, "rolling-test"), lookback_days) for _ in range(2))
    together.refresh_all(events.mapInArrow(counted, events.schema), dates)
    for day in dates:
        single.refresh(events, day)
    assert_same_rows(spark_rows(together.cells.read()), spark_rows(single.cells.read()))
    assert_same_rows(spark_rows(together.totals_of(dates[-1])), spark_rows(single.totals_of(dates[-1])))
    assert read.value == reads * len(rows)


def plain_deliveries(folder: str, days: list[dt.date]) -> list[tuple]:
    con = duck_for(folder)
    seen = defaultdict(set)
    for mac, item, day in con.execute("select mac, item_id, (shown_at at time zone 'UTC')::date from rec_history").fetchall():
        seen[mac, item].add(day)
    candidates: dict = defaultdict(lambda: defaultdict(dict))
    for mac, item, score, day in con.execute("select mac, item_id, score, day from rec_candidates where item_id is not null").fetchall():
        candidates[day][mac][item] = max(score, candidates[day][mac].get(item, 0))
    out = []
    for day in days:
        for mac, items in candidates[day.isoformat()].items():
            free = [(-score, item) for item, score in items.items() if not any(0 < (day - d).days <= 30 for d in seen[mac, item])]
            for rank, (score, item) in enumerate(sorted(free)[:10], 1):
                out.append((day.isoformat(), mac, rank, item, round(-score, 6)))
                seen[mac, item].add(day)
    return out


def test_deliveries_leave_out_recent_items(spark, odd_dir):
    found = recommend.nightly_recommendation_delivery(spark, odd_dir, end="2026-03-08")
    assert_same_rows(spark_rows(found), plain_deliveries(odd_dir, [dt.date(2026, 3, d) for d in range(1, 8)]))


def test_items_return_and_reruns_agree(spark):
    candidates = spark.createDataFrame([("m", "v1", 0.5, f"2026-03-{d:02d}") for d in range(1, 9)], "mac string, item_id string, score double, day string")
    history = spark.createDataFrame([("m", "v1", dt.datetime(2026, 2, 27, 12))], "mac string, item_id string, shown_at timestamp")
    db, root = job_database(spark, "delivery-test")
    deliveries = recommend.Deliveries(spark, db, root, memory_days=3)
    for day in [f"2026-03-{d:02d}" for d in range(1, 9)] + ["2026-03-08"]:
        deliveries.deliver(candidates, history, day)
    # Shown on 27 February, so free on 3 March; then free again after three days.
    assert sorted(r.day for r in spark.table(deliveries.delivered).collect()) == ["2026-03-03", "2026-03-07"]


@pytest.mark.parametrize("memory_days,loads", [(0, 0), (1, 9), (3, 4), (30, 2)])
def test_successive_nights_share_reads_of_the_history(spark, monkeypatch, memory_days, loads):
    """Nights in one call deliver what single nights do, also with repeated rows, missing devices and days without history."""
    candidates = spark.createDataFrame(
        [(mac, item, score, f"2026-03-{d:02d}") for d in range(1, 10) for mac, item, score in (("m", "v1", 0.5), ("m", "v1", 0.5), ("m", "v2", 0.4), (None, "v1", 0.1), ("n", None, 0.9))],
        "mac string, item_id string, score double, day string",
    )
    shown = [("m", "v1", 27, 2), ("m", "v2", 2, 3), ("m", "v2", 2, 3), ("m", "v1", 7, 3), (None, "v1", 3, 3)]
    history = spark.createDataFrame([(m, i, dt.datetime(2026, month, d, 12)) for m, i, d, month in shown], "mac string, item_id string, shown_at timestamp")
    nights = [f"2026-03-{d:02d}" for d in range(1, 10)]
    written = []
    overwrite = recommend.warehouse.overwrite_partitions
    monkeypatch.setattr(recommend.warehouse, "overwrite_partitions", lambda df, name: (written.append(name), overwrite(df, name)))
    found = []
    for calls in ([nights], [[night] for night in nights]):
        deliveries = recommend.Deliveries(spark, *job_database(spark, "delivery-test"), memory_days)
        for some in calls:
            deliveries.deliver_nights(candidates, history, some)
        found.append((spark_rows(spark.table(deliveries.delivered)), deliveries.remembered(), written.count(deliveries.shown)))
    assert_same_rows(found[0][0], found[1][0])
    assert found[0][1] == found[1][1]
    assert found[0][2] == loads


@pytest.mark.parametrize("days", [1, 5])
def test_window_filter_forgets_old_days(spark, days):
    keys = spark.range(6000).select(F.col("id").cast("string").alias("k"), F.concat(F.lit("2026-03-0"), F.col("id") % 6 + 1).alias("day"))
    filters = bloom.WindowFilter(spark, new_work_dir(spark, "window-filter"), 5000)
    for day in (f"2026-03-0{d}" for d in range(1, 7)):
        filters.add(keys.where(F.col("day") == day), "k", day)
    window = filters.window(shift_day("2026-03-06", 1 - days), "2026-03-06")
    probed = bloom.probe(keys, "k", window, flag="held").groupBy("day").agg(F.avg(F.col("held").cast("int")).alias("held")).collect()
    shares = {r.day: r.held for r in probed}
    inside = {d for d in shares if d >= shift_day("2026-03-06", 1 - days)}
    assert all(shares[d] == 1 if d in inside else shares[d] < 0.03 for d in shares)


def test_candidates_shown_lately_are_flagged(spark, small_dir):
    flagged = recommend.recent_items_probe(spark, small_dir)
    con = duck_for(small_dir)
    recent = con.execute(
        "select distinct mac || '|' || item_id from rec_history where shown_at >= '2026-02-28 00:00:00+00' and shown_at < '2026-03-30 00:00:00+00'"
    ).fetchall()
    shown = {r[0] for r in recent}
    assert all(r.might_be_recent for r in flagged.collect() if f"{r.mac}|{r.item_id}" in shown)
