"""Sessions of continuous use per device, from the behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions.common import MICROS_PER_HOUR, present_key
from tagloom.sources.tables import read_table

MICROS_PER_SECOND = 1_000_000


def joined_stretches(stretches: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join each key's stretches that begin at most ``gap`` microseconds after all earlier ones end.

    Takes and returns ``keys``, ``begin`` and ``end`` (epoch microseconds), ``events`` and ``watched_s``.
    """
    order = Window.partitionBy(*keys).orderBy("begin", "end")
    latest_end = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("begin") <= latest_end + F.lit(gap), 0).otherwise(1)
    numbered = stretches.withColumn("opens", opens).withColumn(
        "session", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy(*keys, "session")
        .agg(
            F.min("begin").alias("begin"), F.max("end").alias("end"),
            F.sum("events").alias("events"), F.sum("watched_s").alias("watched_s"),
        )
        .drop("session")
    )


def viewing_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each device's sessions: first start, latest end, events and seconds watched.

    Copies of an event count once, from its earliest time and for its greatest duration. Events are
    joined within each hour first, so a device with very many of them is spread over tasks and reaches
    the join across hours with a few stretches.
    """
    events = (
        read_table(spark, tables_dir, "device_events")
        .where(present_key("did") & F.col("event_time").isNotNull())
        .groupBy("did", "event_id")
        .agg(
            F.min(F.unix_micros("event_time")).alias("begin"),
            F.greatest(F.max("duration_s"), F.lit(0)).cast("long").alias("watched_s"),
        )
    )
    stretches = events.select(
        "did",
        F.floor(F.col("begin") / F.lit(MICROS_PER_HOUR)).alias("hour"),
        "begin",
        (F.col("begin") + F.col("watched_s") * F.lit(MICROS_PER_SECOND)).alias("end"),
        F.lit(1).alias("events"),
        "watched_s",
    )
    gap = gap_minutes * 60 * MICROS_PER_SECOND
    hourly = joined_stretches(stretches, ["did", "hour"], gap).drop("hour")
    return joined_stretches(hourly, ["did"], gap).select(
        "did",
        F.timestamp_micros("begin").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        "events",
        "watched_s",
    )
