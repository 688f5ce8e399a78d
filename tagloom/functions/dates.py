"""Run dates and period spines.

A run is parameterised by a ``yyyy-MM-dd`` run date. Backfills and audits
walk a spine of periods ``[period_start, period_end)`` stepping by day, by 7
days from the start, or by calendar month. The spine is a small DataFrame
built by Spark's ``sequence``; its size depends on the date range only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPINE_SCHEMA = "period_start date, period_end date, label string"

STEPS = {"day": "1 day", "week": "7 days", "month": "1 month"}
LABEL_FORMATS = {
    ("day", "dashed"): "yyyy-MM-dd",
    ("day", "compact"): "yyyyMMdd",
    ("week", "dashed"): "yyyy-MM-dd",
    ("week", "compact"): "yyyyMMdd",
    ("month", "dashed"): "yyyy-MM",
    ("month", "compact"): "yyyyMM",
}


def parse_day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def shift_day(day: str, days: int) -> str:
    """The ``yyyy-MM-dd`` date ``days`` away from ``day``."""
    return (parse_day(day) + dt.timedelta(days=days)).isoformat()


def run_dates(run_date: str, before_days: int = 30, after_days: int = 1) -> tuple[str, str, str]:
    """The run date with the dates ``before_days`` before and ``after_days`` after it."""
    return run_date, shift_day(run_date, -before_days), shift_day(run_date, after_days)


def period_spine(
    spark: SparkSession,
    start: str,
    end: str,
    step: str = "day",
    label_format: str = "dashed",
) -> DataFrame:
    """Periods from ``start`` up to ``end`` (exclusive).

    Day and week periods start at ``start``; a last week runs its full seven
    days even past ``end``. Month periods cover the months from ``start``'s
    month up to, not including, ``end``'s month. ``start >= end`` gives no rows.
    """
    if step not in STEPS:
        raise ValueError(f"unknown step {step!r}")
    fmt = LABEL_FORMATS[(step, label_format)]
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    if step == "month":
        first, stop = F.trunc(s, "MM"), F.trunc(e, "MM")
        last = F.add_months(stop, -1)
    else:
        first, stop = s, e
        last = F.date_sub(e, 1)
    interval = F.expr(f"INTERVAL {STEPS[step]}")
    seq = F.when(first < stop, F.sequence(first, last, interval)).otherwise(F.array().cast("array<date>"))
    starts = spark.range(1).select(F.explode(seq).alias("period_start"))
    if step == "month":
        period_end = F.add_months("period_start", 1)
    elif step == "week":
        period_end = F.date_add("period_start", 7)
    else:
        period_end = F.date_add("period_start", 1)
    return starts.select(
        "period_start",
        period_end.alias("period_end"),
        F.date_format("period_start", fmt).alias("label"),
    )


def spine_bounds(start: str, end: str, step: str = "day") -> tuple[str, str]:
    """The first period start and the last period end of a spine, as ``yyyy-MM-dd``.

    Used to bound a scan to the rows any period can hold. An empty spine
    gives an empty range.
    """
    s, e = parse_day(start), parse_day(end)
    if step == "month":
        s, e = s.replace(day=1), e.replace(day=1)
    elif step == "week" and s < e:
        periods = -(-(e - s).days // 7)
        e = s + dt.timedelta(days=7 * periods)
    if s >= e:
        return start, start
    return s.isoformat(), e.isoformat()


def days_between(start: str, end: str) -> list[str]:
    """Every ``yyyy-MM-dd`` day in ``[start, end)``; empty when ``start >= end``."""
    s, e = parse_day(start), parse_day(end)
    return [(s + dt.timedelta(days=i)).isoformat() for i in range(max((e - s).days, 0))]
