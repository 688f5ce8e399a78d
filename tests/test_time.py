"""UTC helpers give the same answers whatever the session time zone, including daylight-saving gaps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagloom.functions.common import parse_utc_timestamp, utc_date, utc_format, utc_hour, utc_instant, utc_midnight


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def zone(spark, request):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", previous)


def test_parse_and_render_in_utc(spark, zone):
    # 2026-03-08 02:07:07 does not exist on Los Angeles clocks; as UTC text it is an ordinary instant.
    df = spark.createDataFrame([("2026-03-08 02:07:07",), ("2026-02-30 00:00:00",), ("2026-3-8 2:7:7",)], "t string")
    parsed = df.select(parse_utc_timestamp("t", "yyyy-MM-dd HH:mm:ss").alias("ts"))
    out = parsed.select(
        F.unix_micros("ts").alias("us"),
        utc_date("ts").alias("d"),
        utc_hour("ts").alias("h"),
        utc_format("ts", "yyyyMM").alias("m"),
    ).collect()
    expected_us = int(dt.datetime(2026, 3, 8, 2, 7, 7, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert (out[0]["us"], out[0]["d"], out[0]["h"], out[0]["m"]) == (expected_us, dt.date(2026, 3, 8), 2, "202603")
    assert out[1]["us"] is None and out[2]["us"] is None


def test_literal_instants_and_midnights(spark, zone):
    row = spark.range(1).select(
        F.unix_micros(utc_instant("2026-03-15T00:00:00Z")).alias("a"),
        F.unix_micros(utc_midnight(F.lit("2026-03-15"))).alias("b"),
    ).first()
    want = int(dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row["a"] == want and row["b"] == want
