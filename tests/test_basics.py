"""Sources, conforming, counted writes and delimited round trips on built rows."""

from __future__ import annotations

import tempfile


from tagloom.functions.common import conform
from tagloom.functions.dates import days_between, period_spine, run_dates
from tagloom.sinks.counted import counted_write
from tagloom.sources.delimited import read_delimited, write_delimited
from tagloom.sources.tables import range_keys
from conftest import spark_rows


def test_range_keys(spark):
    keys = range_keys(spark, 100, 105)
    assert [r[0] for r in keys.collect()] == ["100", "101", "102", "103", "104", "105"]


def test_conform_keeps_nulls_and_order(spark):
    df = spark.createDataFrame([("d1", "c", 5)], "did string, city string, extra int")
    got = conform(df, "did string, tc_version string, city string")
    assert got.columns == ["did", "tc_version", "city"]
    assert spark_rows(got) == [("d1", None, "c")]


def test_counted_write(spark):
    target = tempfile.mkdtemp(prefix="tagloom-counted-") + "/out"
    rows, seconds = counted_write(spark.range(18), lambda d: d.write.parquet(target))
    assert rows == 18 and seconds >= 0
    assert spark.read.parquet(target).count() == 18


def test_delimited_round_trip_keeps_nulls_and_newlines(spark):
    # Made-up rows for the test: an empty value, a null and a value holding a newline.
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", "x\ny")], "k string, v string")
    path = tempfile.mkdtemp(prefix="tagloom-csv-") + "/out"
    write_delimited(df, path, sep="\t")
    back = read_delimited(spark, path, "k string, v string", sep="\t", null_value="\\N", multi_line=True, day="2024-01-01")
    assert sorted(spark_rows(back)) == [("a", "", "2024-01-01"), ("b", None, "2024-01-01"), ("c", "x\ny", "2024-01-01")]


def test_run_dates_and_spines(spark):
    assert run_dates("2024-03-01") == ("2024-03-01", "2024-01-31", "2024-03-02")
    day = [r["label"] for r in period_spine(spark, "2024-02-28", "2024-03-01").collect()]
    assert day == ["2024-02-28", "2024-02-29"]
    week = [r["label"] for r in period_spine(spark, "2024-01-03", "2024-01-17", step="week").collect()]
    assert week == ["2024-01-03", "2024-01-10"]
    month = [
        r["label"] for r in period_spine(spark, "2023-11-15", "2024-02-10", step="month", label_format="compact").collect()
    ]
    assert month == ["202311", "202312", "202401"]
    for end in ("2024-01-03", "2024-01-01"):
        for step in ("day", "week", "month"):
            assert period_spine(spark, "2024-01-03", end, step=step).count() == 0
    last = period_spine(spark, "2024-01-03", "2024-01-12", step="week").orderBy("period_start").collect()[-1]
    assert (last["period_start"].isoformat(), last["period_end"].isoformat()) == ("2024-01-10", "2024-01-17")
    assert days_between("2024-02-28", "2024-03-01") == ["2024-02-28", "2024-02-29"]
