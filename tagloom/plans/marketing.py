"""Target lists for campaigns, and which advertisements lead to orders."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions.common import MICROS_PER_DAY, present_key
from tagloom.functions.dates import shift_day
from tagloom.functions.text import fold_name
from tagloom.plans.stores import job_database
from tagloom.sinks import warehouse
from tagloom.sinks.catalog import quote_name
from tagloom.sources.tables import read_table


@dataclass(frozen=True)
class Condition:
    """Tag totals times their factors, summed, must be at least ``low`` and at most ``high``. A tag that a device lacks counts as 0."""

    factors: dict[str, int]
    low: int | None = None
    high: int | None = None

    def holds(self, total: dict[str, Column]) -> Column:
        value = reduce(lambda a, b: a + b, [total[tag] * F.lit(factor) for tag, factor in self.factors.items()])
        bounds = [value >= self.low] if self.low is not None else []
        return reduce(lambda a, b: a & b, bounds + ([value <= self.high] if self.high is not None else []), F.lit(True))


#: Each segment's conditions, which must all hold.
SEGMENTS = {
    "film_fans": (Condition({"movie": 1}, low=10), Condition({"movie": 1, "series": -1}, low=1)),
    "families": (Condition({"kids": 1, "anime": 1, "少儿": 1}, low=15),),
    "sport_upsell": (Condition({"sports": 1, "体育": 1}, low=10), Condition({"vip": 1}, high=0)),
}


def segment_members(events: DataFrame, segments: dict[str, tuple[Condition, ...]]) -> DataFrame:
    """``segment, mac, segments``: the devices in each segment, and how many segments each is in.

    Only the tags that conditions name are summed, in one column each, so a device is one row from the first aggregation on.
    """
    tags = sorted({tag for conditions in segments.values() for c in conditions for tag in c.factors})
    rows = events.where(present_key("mac")).select("mac", F.explode_outer("tags").alias("tag", "weight"))
    sums = [F.coalesce(F.sum(F.when(F.col("tag") == tag, F.col("weight").cast("long"))), F.lit(0)) for tag in tags]
    totals = rows.groupBy("mac").agg(*[total.alias(f"t{i}") for i, total in enumerate(sums)])
    named = {tag: F.col(f"t{i}") for i, tag in enumerate(tags)}
    fits = [
        F.when(reduce(lambda a, b: a & b, [c.holds(named) for c in conditions]), F.lit(name)) for name, conditions in segments.items()
    ]
    found = totals.select("mac", F.array_compact(F.array(*fits)).alias("found"))
    return found.select(F.explode("found").alias("segment"), "mac", F.size("found").alias("segments"))


def audience_segments(
    spark: SparkSession, tables_dir: str, run_date: str = "2026-03-30", lookback_days: int = 30, store: str | None = None
) -> DataFrame:
    """Sort devices into the segments by their tags of the last days; each segment's list replaces its earlier one."""
    db, root = job_database(spark, "segments", store)
    name = f"{db}.audience_segments"
    warehouse.create_partitioned_table(spark, name, "mac string, segments int, segment string", "segment", f"{root}/audience_segments")
    events = read_table(spark, tables_dir, "device_events")
    recent = events.where(F.col("day").between(shift_day(run_date, -lookback_days), run_date))
    members = segment_members(recent, SEGMENTS).checkpoint()
    filled = {r.segment for r in members.select("segment").distinct().collect()}
    warehouse.overwrite_partitions(members, name)
    for segment in SEGMENTS.keys() - filled:
        warehouse.drop_partition(spark, name, segment, "segment")
    return spark.table(quote_name(name)).where(F.col("segment").isin(list(SEGMENTS))).select("segment", "mac", "segments")


def last_clicks(orders: DataFrame, clicks: DataFrame, days: int) -> DataFrame:
    """The orders ``(did, at, amount_cents)`` with the ``content_id`` that their device clicked last in the ``days`` before them.

    Clicks ``(did, at, content_id)`` and orders of a device are read in order of time, with the newest click kept at hand.
    Orders without such a click are left out.
    """
    both = clicks.distinct().withColumn("amount_cents", F.lit(None).cast("long")).withColumn("is_order", F.lit(False)).unionByName(
        orders.withColumns({"content_id": F.lit(None).cast("string"), "is_order": F.lit(True)})
    )
    # Rows of the same time are taken together, so a click at the time of an order counts.
    so_far = Window.partitionBy("did").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.max(F.when(~F.col("is_order"), F.struct("at", "content_id"))).over(so_far)
    credited = both.withColumn("click", newest).where("is_order")
    age = F.unix_micros("at") - F.unix_micros("click.at")
    return credited.where(age <= days * MICROS_PER_DAY).select("did", "at", "amount_cents", "click.content_id")


def ad_order_attribution(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per advertisement its clicks, and the paid orders whose device clicked it last in the ``days`` before."""
    events, orders = (read_table(spark, tables_dir, name) for name in ("device_events", "pay_orders"))
    is_click = (fold_name("event_type") == "ad_click") & present_key("did") & F.col("event_time").isNotNull() & F.col("content_id").isNotNull()
    clicks = events.where(is_click).select("did", F.col("event_time").alias("at"), "content_id", "event_id")
    paid = orders.where((fold_name("status") == "paid") & present_key("did")).select("did", F.col("created_at").alias("at"), "amount_cents")
    credited = last_clicks(paid, clicks.drop("event_id"), days).groupBy("content_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount_cents").alias("revenue_cents")
    )
    counts = clicks.groupBy("content_id").agg(F.countDistinct("event_id").alias("clicks"))
    sums = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("orders", "revenue_cents")]
    return counts.join(credited, "content_id", "left").select("content_id", "clicks", *sums)
