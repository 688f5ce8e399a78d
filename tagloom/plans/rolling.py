"""A trailing tag profile kept up to date from night to night.

``trailing_tag_profile`` reads a whole window of the behaviour log. Here each run starts from the totals that the one before
left, adds the days that enter the window and takes off those that leave it. Next to each sum the
totals count the rows behind it, so a tag or a device goes with the last of its rows, and
not when its weights happen to add up to zero.

For several run dates in a row, the log is read once for the changes of many dates, and not for each date.

The totals of a device are one row. So a run moves and joins devices, not each of their tags, and most tags
are only copied.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import tags as tagfn
from tagloom.functions.common import present_key
from tagloom.functions.dates import days_between, shift_day
from tagloom.operators import profile as prof
from tagloom.plans.stores import job_database
from tagloom.sinks import warehouse
from tagloom.sinks.catalog import quote_name
from tagloom.sinks.cells import CellTable
from tagloom.sources.tables import read_table

TOTALS_SCHEMA = "mac string, n_rows bigint, tags map<string, struct<weight: bigint, n_rows: bigint>>, value string, day string"


CHANGES_SCHEMA = "mac string, tag string, weight bigint, n_rows bigint, day string"


def counted_totals(events: DataFrame, sign: Column, keys: Sequence[str] = ("mac",)) -> DataFrame:
    """Per device and tag the sum of weights and the number of rows, each row times its ``sign`` (1 or -1).

    A null tag counts all rows of a device, so that one without tags is known as well.
    """
    every_row = F.array(tagfn.entry(F.lit(None).cast("string"), F.lit(0)))
    entries = events.where(present_key("mac")).select(
        *keys, sign.cast("long").alias("sign"), F.explode(F.concat(every_row, tagfn.map_entries("tags"))).alias("e")
    )
    counted = entries.where("e.weight IS NOT NULL").selectExpr(*keys, "e.tag", "e.weight * sign AS weight", "sign AS n_rows")
    return counted.groupBy(*keys, "tag").agg(F.sum("weight").alias("weight"), F.sum("n_rows").alias("n_rows"))


def by_device(totals: DataFrame) -> DataFrame:
    """One row per device with its number of rows and a map of its tags' totals."""
    tag = F.when(F.col("tag").isNotNull(), F.struct("tag", F.struct("weight", "n_rows")))
    rows = F.sum(F.when(F.col("tag").isNull(), F.col("n_rows")))
    return totals.groupBy("mac").agg(rows.alias("n_rows"), F.map_from_entries(F.collect_list(tag)).alias("tags"))


def moved_totals(stored: DataFrame, change: DataFrame) -> DataFrame:
    """Totals per device after a change; tags and devices without rows are gone."""

    def added(name: str, a: Column, b: Column) -> Column:
        return (F.coalesce(a[name], F.lit(0)) + F.coalesce(b[name], F.lit(0))).alias(name)

    both = F.map_zip_with("s.tags", "c.tags", lambda _, a, b: F.struct(added("weight", a, b), added("n_rows", a, b)))
    merged = F.map_filter(both, lambda _, total: total["n_rows"] > 0)
    joined = stored.alias("s").join(change.alias("c"), "mac", "full_outer").select(
        "mac",
        (F.coalesce("s.n_rows", F.lit(0)) + F.coalesce("c.n_rows", F.lit(0))).alias("n_rows"),
        F.coalesce(merged, "s.tags", "c.tags").alias("tags"),
    )
    return joined.where("n_rows > 0")


class RollingProfile:
    """Totals over a window of days, in a partition for each of the last two run dates, and the profile cells of all runs."""

    def __init__(self, spark: SparkSession, db: str, root: str, lookback_days: int = 30):
        self.spark, self.lookback_days = spark, lookback_days
        self.totals, self.changes = f"{db}.device_totals", f"{db}.device_changes"
        warehouse.create_partitioned_table(spark, self.totals, TOTALS_SCHEMA, "day", f"{root}/device_totals")
        warehouse.create_partitioned_table(spark, self.changes, CHANGES_SCHEMA, "day", f"{root}/device_changes")
        self.cells = CellTable.create(spark, f"{db}.profile_cells", f"{root}/profile_cells")

    def moving(self, before: str, run_date: str) -> tuple[Column, Column]:
        """Whether a row enters, and whether it leaves the window between two run dates."""
        day = F.col("day")
        leaves = (day >= shift_day(before, -self.lookback_days)) & (day < shift_day(run_date, -self.lookback_days))
        return (day > before) & (day <= run_date), leaves

    def refresh_all(self, events: DataFrame, run_dates: list[str]) -> None:
        """Refresh for run dates that follow each other.

        A pass over the log counts the changes of as many dates as move no more days than a window holds.
        """
        at_once = max((self.lookback_days + 1) // 2, 1)
        for run_date in run_dates[:1]:
            self.refresh(events, run_date)
        for i in range(1, len(run_dates), at_once):
            dates = run_dates[i : i + at_once]
            if len(dates) > 1:
                self.count_changes(events, dates)
            for run_date in dates:
                self.refresh(events, run_date, counted=len(dates) > 1)
                warehouse.drop_partition(self.spark, self.changes, run_date)

    def count_changes(self, events: DataFrame, run_dates: list[str]) -> None:
        """Store what changes on each of some successive run dates, compared with the date before it."""
        enters, leaves = self.moving(shift_day(run_dates[0], -1), run_dates[-1])
        steps = [F.when(reduce(or_, self.moving(shift_day(d, -1), d)), d) for d in run_dates]
        dated = events.where(enters | leaves).select("mac", "tags", enters.alias("enters"), F.coalesce(*steps).alias("run_date"))
        counted = counted_totals(dated, F.when(F.col("enters"), 1).otherwise(-1), ["run_date", "mac"])
        for run_date in run_dates:
            warehouse.drop_partition(self.spark, self.changes, run_date)
        warehouse.overwrite_partitions(counted.withColumnRenamed("run_date", "day").hint("rebalance", "day"), self.changes)

    def refresh(self, events: DataFrame, run_date: str, counted: bool = False) -> None:
        """Move the window to a run date and store that date's cells; running it again changes nothing.

        ``counted`` tells that the changes since the date before are stored already.
        """
        first = shift_day(run_date, -self.lookback_days)
        stored = [r.day for r in warehouse.partitions(self.spark, self.totals).collect()]
        day = F.col("day")
        before = max((d for d in stored if first <= d < run_date), default=None)
        if before is None:
            moved = by_device(counted_totals(events.where((day >= first) & (day <= run_date)), F.lit(1)))
        else:
            if counted and before == shift_day(run_date, -1):
                change = self.spark.table(quote_name(self.changes)).where(day == run_date).drop("day")
            else:
                enters, leaves = self.moving(before, run_date)
                change = counted_totals(events.where(enters | leaves), F.when(enters, 1).otherwise(-1))
            moved = moved_totals(self.totals_of(before), by_device(change))
        rendered = prof.render_totals(moved, ["mac", "n_rows", "tags"], gathered_in="tags")
        warehouse.drop_partition(self.spark, self.totals, run_date)
        warehouse.overwrite_partitions(rendered.withColumn("day", F.lit(run_date)), self.totals)
        qualifier = f"day{run_date}"
        cells = self.totals_of(run_date).select(
            F.col("mac").alias("row_key"), F.lit("cf").alias("family"), F.lit(qualifier).alias("qualifier"), "value"
        )
        self.cells.replace_qualifiers("cf", [qualifier], cells)
        for old in stored:
            if old < (before or run_date):
                warehouse.drop_partition(self.spark, self.totals, old)

    def totals_of(self, run_date: str) -> DataFrame:
        return self.spark.table(quote_name(self.totals)).where(F.col("day") == run_date).drop("day")


def rolling_profile_refresh(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2026-03-28",
    end: str = "2026-04-06",
    lookback_days: int = 30,
    store: str | None = None,
) -> DataFrame:
    """Refresh every device's trailing profile for each run date of ``[start, end)``; returns the cells of all runs.

    Only the days that enter or leave the window since the last run are read, and the whole window if there was none.
    """
    db, root = job_database(spark, "rolling-profile", store)
    profile = RollingProfile(spark, db, root, lookback_days)
    events = read_table(spark, tables_dir, "device_events")
    profile.refresh_all(events, days_between(start, end))
    return profile.cells.read()
