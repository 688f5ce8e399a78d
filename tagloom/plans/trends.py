"""Editorial and retention reports: weekly tag trends and dormant devices.

* Weekly tag trend: per 7-day period of load days and tag, the devices and
  total weight carrying it, next to the previous period's figures, so
  editors can see which interests grow.
* Dormant devices: MACs seen in the link table but without behaviour rows
  in the last ``idle_days`` load days up to a run date, with the last day
  each was linked and seen, for re-engagement campaigns.
* Activation retention: per activation date, how many of the devices are in
  use on each later day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import present_key, utc_date
from tagloom.functions.dates import shift_day, spine_bounds
from tagloom.operators.periods import period_start_of
from tagloom.plans.activation import activation_lines, parse_activation, valid_rows
from tagloom.sources.tables import read_table


def tag_weekly_trend(
    spark: SparkSession, tables_dir: str, start: str = "2026-03-01", end: str = "2026-03-31"
) -> DataFrame:
    """Per week of load days and tag: devices and weight, with the previous week's figures.

    A tag that vanishes has a row with zeros for its first week without devices. The first
    week has nothing before it, so its change is null.
    """
    first, last_end = spine_bounds(start, end, "week")
    events = read_table(spark, tables_dir, "device_events").where(
        present_key("mac") & (F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(last_end))
    )
    exploded = events.select(
        period_start_of("day", start, "week").alias("week_start"), "mac", F.explode("tags").alias("tag", "w")
    )
    weekly = exploded.groupBy("week_start", "tag").agg(
        F.countDistinct("mac").alias("devices"), F.sum(F.col("w").cast("long")).alias("total_weight")
    )
    previous = weekly.select(
        F.date_add("week_start", 7).alias("week_start"),
        "tag",
        F.col("devices").alias("prev_devices"),
        F.col("total_weight").alias("prev_total_weight"),
    )
    previous = previous.where(F.col("week_start") < F.lit(last_end).cast("date"))
    joined = weekly.join(previous, ["week_start", "tag"], "full")
    before = F.when(F.col("week_start") > F.lit(first).cast("date"), F.coalesce("prev_devices", F.lit(0)))
    return joined.select(
        "week_start",
        "tag",
        F.coalesce("devices", F.lit(0)).alias("devices"),
        F.coalesce("total_weight", F.lit(0)).alias("total_weight"),
        "prev_devices",
        "prev_total_weight",
        (F.coalesce("devices", F.lit(0)) - before).alias("devices_change"),
    )


def dormant_devices(
    spark: SparkSession, tables_dir: str, run_date: str = "2026-03-30", idle_days: int = 7
) -> DataFrame:
    """Linked MACs with no behaviour rows in the ``idle_days`` load days ending at ``run_date``."""
    links = read_table(spark, tables_dir, "device_ids").where(present_key("mac") & (F.col("day") <= F.lit(run_date)))
    linked = links.groupBy("mac").agg(F.max("day").alias("last_link_day"))
    events = read_table(spark, tables_dir, "device_events").where(
        present_key("mac") & (F.col("day") <= F.lit(run_date))
    )
    seen = events.groupBy("mac").agg(F.max("day").alias("last_seen_day"))
    window_start = shift_day(run_date, -(idle_days - 1))
    joined = linked.join(seen, "mac", "left")
    idle = F.col("last_seen_day").isNull() | (F.col("last_seen_day") < F.lit(window_start))
    return joined.where(idle).select("mac", "last_link_day", "last_seen_day")


def retention(activations: DataFrame, events: DataFrame) -> DataFrame:
    """Per activation date and day of ``events(mac, day)`` not before it: devices activated and still active.

    A device belongs to the date of its first activation in ``activations(mac, activated_at)``.
    """
    devices = activations.where(F.col("mac").isNotNull()).groupBy("mac").agg(utc_date(F.min("activated_at")).alias("cohort"))
    sizes = devices.groupBy("cohort").agg(F.count(F.lit(1)).alias("devices"))
    seen = events.groupBy("mac", "day").agg(F.lit(1)).select("mac", F.col("day").cast("date").alias("day"))
    active = seen.join(devices, "mac").groupBy("cohort", "day").agg(F.count(F.lit(1)).alias("active"))
    days = events.select(F.col("day").cast("date").alias("day")).distinct()
    # Both sides have a row for each date only.
    cells = sizes.join(days, F.col("day") >= F.col("cohort")).join(active, ["cohort", "day"], "left")
    still = F.coalesce("active", F.lit(0))
    return cells.select(
        "cohort",
        F.date_diff("day", "cohort").alias("days_after"),
        "devices",
        still.alias("active"),
        (still / F.col("devices")).alias("share"),
    )


def activation_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices still in use on each later day, per date of their first activation."""
    loaded = valid_rows(parse_activation(activation_lines(spark, tables_dir))).select("mac", "activated_at")
    return retention(loaded, read_table(spark, tables_dir, "device_events").select("mac", "day"))
