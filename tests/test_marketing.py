"""Segments and credited orders against SQL and on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tagloom.plans import load_sql, marketing
from conftest import assert_same_rows, duck_for, duck_rows, spark_rows


@pytest.mark.parametrize("job", [marketing.audience_segments, marketing.ad_order_attribution], ids=lambda j: j.__name__)
def test_jobs_match_sql(spark, sf_dir, odd_dir, job):
    for folder in (sf_dir, odd_dir):
        found = spark_rows(job(spark, folder))
        assert found
        assert_same_rows(found, duck_rows(duck_for(folder), load_sql(job.__name__)))


def test_segments_count_missing_tags_as_zero(spark):
    rows = [("a", {"x": 3}), ("a", {"x": -1, "y": None}), ("b", None), ("", {"x": 9})]
    events = spark.createDataFrame(rows, "mac string, tags map<string,int>")
    segments = {"some": (marketing.Condition({"x": 1}, low=2),), "few": (marketing.Condition({"x": 1, "y": 1}, high=2),)}
    found = {tuple(r) for r in marketing.segment_members(events, segments).collect()}
    assert found == {("some", "a", 2), ("few", "a", 2), ("few", "b", 1)}


def test_the_last_click_gets_the_order(spark):
    def at(day: int, hour: int = 0) -> dt.datetime:
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)

    clicks = [("d", at(1), "old"), ("d", at(8), "b"), ("d", at(8), "c"), ("d", at(8), "c"), ("e", at(1), "old"), ("d", at(10), "later")]
    orders = [("d", at(8), 1), ("d", at(9), 2), ("e", at(8), 4), ("e", at(8, 1), 8), ("f", at(8), 16)]
    found = marketing.last_clicks(
        spark.createDataFrame(orders, "did string, at timestamp, amount_cents long"),
        spark.createDataFrame(clicks, "did string, at timestamp, content_id string"), 7,
    )
    assert sorted((r.amount_cents, r.content_id) for r in found.collect()) == [(1, "c"), (2, "c"), (4, "old")]
