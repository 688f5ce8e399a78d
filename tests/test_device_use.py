"""Sessions, link history, tag records, revenue, lapsed subscriptions and retention per device."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagloom.plans import activation, links, load_sql, profiles, revenue, sessions, trends
from tagloom.plans.stores import job_database, profile_store
from tagloom.session import new_work_dir
from conftest import assert_same_rows, duck_for, duck_rows, spark_rows

WITH_SQL = [
    sessions.viewing_sessions,
    links.device_link_history,
    revenue.product_line_revenue,
]
UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job", WITH_SQL, ids=[j.__name__ for j in WITH_SQL])
def test_job_matches_sql(spark, request, job, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, path)), duck_rows(duck_for(path), load_sql(job.__name__)))


def test_sessions_join_at_exactly_the_gap(spark):
    minute = 60_000_000
    rows = [("d", 0, 59 * minute, 1, 5), ("d", 10 * minute, 11 * minute, 1, 5), ("d", 89 * minute, 90 * minute, 1, 5)]
    rows += [("d", 120 * minute + 1, 121 * minute, 1, 5), ("e", 0, 0, 1, 0)]
    found = sessions.joined_stretches(
        spark.createDataFrame(rows, "did string, begin long, end long, events long, watched_s long"), ["did"], 30 * minute
    )
    assert {tuple(r) for r in found.collect()} == {
        ("d", 0, 90 * minute, 3, 15), ("d", 120 * minute + 1, 121 * minute, 1, 5), ("e", 0, 0, 1, 0)
    }


def test_link_history_grows_a_day_at_a_time(spark, small_dir):
    store = new_work_dir(spark, "lasting")
    days = sorted(r.day for r in spark.read.parquet(f"{small_dir}/device_ids.parquet").select("day").distinct().collect())
    for day in [*days[-4:], days[-1]]:
        grown = links.device_link_history(spark, small_dir, day, store)
    assert_same_rows(spark_rows(grown), duck_rows(duck_for(small_dir), load_sql("device_link_history")))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_lapses_match_a_walk_over_the_orders(spark, request, folder):
    path = request.getfixturevalue(folder)
    orders = spark.read.parquet(f"{path}/pay_orders.parquet")
    priced = revenue.priced_orders(orders, spark.read.parquet(f"{path}/product_prices.parquet"))
    chains = defaultdict(list)
    as_of = dt.datetime(2026, 3, 31, tzinfo=UTC)
    for r in priced.withColumn("at", F.unix_micros("created_at")).collect():
        at = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=r.at)
        if r.did and at < as_of and r.status.strip(" ").lower() == "paid" and (r.term_days or 0) > 0:
            chains[r.did, r.family].append((at, dt.timedelta(days=r.term_days)))
    want = []
    for (did, family), bought in chains.items():
        end = dt.datetime.min.replace(tzinfo=UTC)
        for at, term in sorted(bought):
            end = max(end, at) + term
        if end <= as_of:
            times = (x.replace(tzinfo=None).isoformat() for x in (max(bought)[0], end))
            want.append((did, family, len(bought), *times))
    found = revenue.subscription_lapses(spark, path)
    text = [F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(c) for c in ("last_order_at", "ended_at")]
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    got = [(a, b, n, x.removesuffix(".000000"), y.removesuffix(".000000")) for a, b, n, x, y in found.select("did", "family", "orders", *text).collect()]
    assert want
    assert_same_rows(got, want)


def test_retention_counts_devices_once(spark, small_dir):
    at = dt.datetime(2026, 3, 2, 23, tzinfo=UTC)
    activated = [("a", at), ("a", at + dt.timedelta(days=2)), ("b", at), ("c", at + dt.timedelta(days=1)), (None, at)]
    seen = [("a", "2026-03-02"), ("a", "2026-03-02"), ("b", "2026-03-04"), ("a", "2026-03-04"), ("x", "2026-03-01"), (None, "2026-03-04")]
    found = trends.retention(
        spark.createDataFrame(activated, "mac string, activated_at timestamp"), spark.createDataFrame(seen, "mac string, day string")
    )
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    assert {tuple(r) for r in found.collect()} == {(first, 0, 2, 1, 0.5), (first, 2, 2, 2, 1.0), (second, 1, 1, 0, 0.0)}
    loaded = activation.activation_csv_ingest(spark, small_dir).where("mac IS NOT NULL").select("mac").distinct().count()
    whole = trends.activation_retention(spark, small_dir).select("cohort", "devices").distinct()
    assert whole.agg(F.sum("devices")).first()[0] == loaded


def test_only_changed_profiles_are_published(spark, small_dir):
    store = new_work_dir(spark, "lasting")
    days = ("2026-03-10", "2026-03-13")
    first = spark_rows(profiles.nightly_profile_publish(spark, small_dir, *days, store=store))
    stored = spark_rows(profile_store(spark, small_dir, "unused", store=store).read())
    latest, want = {}, []
    for day in ("2026-03-10", "2026-03-11", "2026-03-12"):
        cells = profiles.daily_profile_cells(profiles.events_of_day(spark, small_dir, day), day).collect()
        want += [(day, "device_profile", c.row_key, c.value) for c in cells if latest.get(c.row_key) != c.value]
        latest |= {c.row_key: c.value for c in cells}
    assert_same_rows(first, want)
    assert_same_rows(spark_rows(profiles.nightly_profile_publish(spark, small_dir, *days, store=store)), first)
    assert_same_rows(spark_rows(profile_store(spark, small_dir, "unused", store=store).read()), stored)


def test_stored_profiles_count_as_published(spark):
    schema = "row_key string, family string, qualifier string, value string"
    stored = [("a", "cf", "day2026-02-01", "x:1"), ("a", "cf", "day2026-02-03", "x:2"), ("b", "cf", "day2026-02-05", "")]
    today = [("a", "cf", "day2026-02-05", "x:2"), ("b", "cf", "day2026-02-05", ""), ("c", "cf", "day2026-02-05", "")]
    found = profiles.changed_profiles(spark.createDataFrame(today, schema), spark.createDataFrame(stored, schema), "2026-02-05")
    assert sorted(r.row_key for r in found.collect()) == ["b", "c"]


def test_a_day_of_links_can_be_taken_in_again(spark):
    """The last day comes a second time with a late link, without one that it had, and with another device id."""
    schema = "mac string, did string, day string"
    earlier = [("m1", "a", "2026-03-01"), ("m2", "a", "2026-03-01"), ("m3", "a", "2026-03-01")]
    first = [("m1", "b", "2026-03-02"), ("m2", "b", "2026-03-02"), ("m4", "c", "2026-03-02")]
    again = [("m1", "b", "2026-03-02"), ("m2", "c", "2026-03-02"), ("m3", "d", "2026-03-02")]
    db, root = job_database(spark, "links-again")
    history = links.open_link_history(spark, f"{db}.history", f"{root}/history")
    for rows, day in ((earlier, "2026-03-01"), (first, "2026-03-02"), (again, "2026-03-02"), (again, "2026-03-02")):
        links.extend_link_history(history, spark.createDataFrame(rows, schema), day)
    want = links.link_stretches(spark.createDataFrame(earlier + again, schema))
    assert_same_rows(spark_rows(history.read().select(*links.HISTORY_COLUMNS)), spark_rows(want))
    links.extend_link_history(history, spark.createDataFrame(earlier[:1], schema).where("false"), "2026-03-02")
    assert_same_rows(spark_rows(history.read().select(*links.HISTORY_COLUMNS)), spark_rows(links.link_stretches(spark.createDataFrame(earlier, schema))))
    links.extend_link_history(history, spark.createDataFrame(again, schema), "2026-03-02")
    with pytest.raises(ValueError, match="2026-03-02"):
        links.extend_link_history(history, spark.createDataFrame(earlier, schema), "2026-03-01")
