"""Reach over any range of days, from one small summary of each day.

A day's summary is a theta sketch of the devices seen on it. Sketches can be united and subtracted, so the devices
of a range, and those lost since the range before, need no second look at the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions.common import present_key
from tagloom.plans.stores import job_database
from tagloom.sinks import warehouse
from tagloom.sinks.catalog import quote_name
from tagloom.sources.tables import read_table

#: Sketches keep about 2^14 devices: counts up to that are exact, larger ones have a standard error of 0.8%.
SKETCH_SIZE = 14


class DailyAudience:
    """A stored sketch of the devices of each day."""

    def __init__(self, spark: SparkSession, db: str, root: str):
        self.spark, self.name = spark, f"{db}.daily_audience"
        warehouse.create_partitioned_table(spark, self.name, "devices binary, day string", "day", f"{root}/daily_audience")

    def add(self, events: DataFrame) -> None:
        """Summarise the days that have no summary yet; only their rows are read."""
        stored = [r.day for r in warehouse.partitions(self.spark, self.name).collect()]
        new = events.where(present_key("mac") & ~F.col("day").isin(stored))
        warehouse.overwrite_partitions(new.groupBy("day").agg(F.theta_sketch_agg("mac", SKETCH_SIZE).alias("devices")), self.name)

    def reach(self) -> DataFrame:
        """For each range of stored days: the devices seen, and those lost since the equally long range before it.

        Sketches of ranges with the same first day grow by a day at a time. The second figure is null where the range before
        begins ahead of the first stored day.
        """
        daily = self.spark.table(quote_name(self.name)).select(F.to_date("day").alias("last"), "devices")
        span = daily.agg(F.sequence(F.min("last"), F.max("last")).alias("days"))
        # Days without rows may lie at the ends of an earlier range.
        every = span.select(F.explode("days").alias("last"), F.col("days")[0].alias("start")).join(daily, "last", "left")
        begun = every.select("last", "devices", F.explode(F.sequence("start", "last")).alias("first"))
        so_far = Window.partitionBy("first").orderBy("last")
        ranges = begun.select(
            "first", "last", F.theta_union_agg("devices", SKETCH_SIZE).over(so_far).alias("seen"),
            F.first(F.col("devices").isNotNull()).over(so_far).alias("first_has_rows"), F.col("devices").isNotNull().alias("last_has_rows"),
        )
        earlier = ranges.select(F.col("first").alias("from"), F.col("last").alias("to"), F.col("seen").alias("seen_before"))
        length = F.date_diff("last", "first") + 1
        both = ranges.where("first_has_rows AND last_has_rows").join(
            earlier, (F.col("to") == F.date_sub("first", 1)) & (F.col("from") == F.date_sub("first", length)), "left"
        )
        lost = F.theta_sketch_estimate(F.theta_difference("seen_before", "seen"))
        return both.select(
            F.col("first").cast("string").alias("first_day"),
            F.col("last").cast("string").alias("last_day"),
            F.theta_sketch_estimate("seen").cast("double").alias("devices_estimate"),
            lost.cast("double").alias("lost_estimate"),
        )


def audience_reach(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Devices seen in every range of days, and devices lost since the range before, from daily summaries."""
    db, root = job_database(spark, "audience", store)
    audience = DailyAudience(spark, db, root)
    audience.add(read_table(spark, tables_dir, "device_events"))
    return audience.reach()
