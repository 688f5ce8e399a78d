"""Jobs on the daily MAC-to-device link table: keyed upserts, dated history and topic publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions.common import present_key
from tagloom.plans.stores import job_database
from tagloom.session import new_work_dir
from tagloom.sinks import topic
from tagloom.sinks.keyed import VersionStore
from tagloom.sinks.switched import SwitchedTable
from tagloom.sources.tables import read_table

LINK_SCHEMA = "mac string, uid string, did string"
HISTORY_COLUMNS = ["mac", "did", "valid_from", "valid_to"]
HISTORY_SCHEMA = "mac string, did string, valid_from string, valid_to string, ended string"

#: Partition of the link history that holds each MAC's last stretch; the others are named for the day of their end.
OPEN = "open"


def links_of_day(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    """One day's partition of the link table; the day filter reaches the scan."""
    return read_table(spark, tables_dir, "device_ids").where(F.col("day") == F.lit(day))


def link_projection(links: DataFrame, constant_did: str = "aa") -> DataFrame:
    """``did`` renamed to ``uid`` and a constant under the old name, in one projection."""
    return links.where(present_key("mac")).select(
        "mac", F.col("did").alias("uid"), F.lit(constant_did).alias("did")
    )


def device_link_keyed_append(
    spark: SparkSession, tables_dir: str, day: str = "2026-03-10", store: str | None = None
) -> DataFrame:
    """Upsert one day's projected links into a store keyed by MAC; returns the store.

    Rows of one MAC reduce to the greatest uid (null lowest) before the
    write, as the store keeps one row per key. Applying the batch again
    leaves the store unchanged.
    """
    batch = link_projection(links_of_day(spark, tables_dir, day))
    batch = batch.groupBy("mac").agg(F.max("uid").alias("uid"), F.first("did").alias("did"))
    db, root = job_database(spark, "keyed-links", store)
    store = open_link_store(spark, f"{db}.device_links", f"{root}/device_links")
    store.put(batch)
    return store.read()


def open_link_store(spark: SparkSession, name: str, root: str) -> VersionStore:
    """The link store keyed by MAC."""
    return VersionStore(spark, name, root, LINK_SCHEMA, "mac")


def day_macs_to_topic(
    spark: SparkSession,
    tables_dir: str,
    day: str = "2026-03-10",
    topic_name: str = "device_mac",
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish every MAC of one day's links as a keyless message; returns the topic read back.

    The number sent is counted during the write and reported after it. ``fmt`` and ``options`` are those of the
    topic's Spark sink; only Parquet is read back, with others the messages themselves are returned.
    """
    links = links_of_day(spark, tables_dir, day).where(present_key("mac"))
    messages = topic.message_frame(links, topic_name, F.col("mac"))
    target = new_work_dir(spark, f"topic-{topic_name}")
    topic.publish(messages, target, fmt, options)
    return topic.read_topic(spark, target) if fmt == "parquet" else messages


def daily_links(links: DataFrame) -> DataFrame:
    """One device id per MAC and day, the greatest of those linked."""
    return links.where(present_key("mac") & present_key("did")).groupBy("mac", "day").agg(F.max("did").alias("did"))


def link_stretches(links: DataFrame) -> DataFrame:
    """The history of all days at once: per MAC, each stretch of days with the same device id."""
    by_day = Window.partitionBy("mac").orderBy("day")
    changes = daily_links(links).withColumn("before", F.lag("did").over(by_day))
    changes = changes.where(~F.col("did").eqNullSafe(F.col("before")))
    return changes.select("mac", "did", F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to"))


def open_link_history(spark: SparkSession, name: str, root: str) -> SwitchedTable:
    """The stored history, partitioned by the day on which stretches ended."""
    return SwitchedTable.open(spark, name, root, HISTORY_SCHEMA, ["ended"])


def _store_stretches(history: SwitchedTable, stretches: DataFrame, replaced: str | None = None) -> None:
    """Store stretches by the day of their end; those that ended on the ``replaced`` day are replaced even if none do now."""
    rows = stretches.withColumn("ended", F.coalesce("valid_to", F.lit(OPEN)))
    history.load(history.stage(rows, lambda r: r.hint("rebalance", "ended")), [(replaced,)] if replaced else None)


def extend_link_history(history: SwitchedTable, links: DataFrame, day: str) -> None:
    """Take the links of a day into the history. The newest stored day can be taken in again, also with other links.

    Only the open stretches are rewritten, one for each MAC, and those that ended on that day. They are first
    put back to what they were before it. Those that end go to a partition of their own.
    """
    stored = history.read().where(F.col("ended").isin(OPEN, day))
    newest = max((ended for (ended,) in history.partitions() if ended != OPEN), default="")
    newest = max(newest, stored.agg(F.max("valid_from")).first()[0] or "")
    if day < newest:
        raise ValueError(f"the history already holds {newest}, so {day} can't be taken in any more")
    today = daily_links(links.where(F.col("day") == day)).select("mac", F.col("did").alias("new_did"))
    before = stored.where(F.col("valid_from") < day).select("mac", "did", "valid_from", F.lit(None).cast("string").alias("valid_to"))
    changed = F.col("new_did").isNotNull() & ~F.col("new_did").eqNullSafe(F.col("did"))
    current = F.struct(
        F.when(changed, F.col("new_did")).otherwise(F.col("did")).alias("did"),
        F.when(changed, F.lit(day)).otherwise(F.col("valid_from")).alias("valid_from"),
        F.lit(None).cast("string").alias("valid_to"),
    )
    ended = F.when(changed & F.col("did").isNotNull(), F.struct("did", "valid_from", F.lit(day).alias("valid_to")))
    both = before.join(today, "mac", "full").select("mac", F.explode(F.array(current, ended)).alias("stretch"))
    _store_stretches(history, both.where(F.col("stretch").isNotNull()).select("mac", "stretch.*"), day)


def device_link_history(
    spark: SparkSession, tables_dir: str, run_date: str | None = None, store: str | None = None
) -> DataFrame:
    """Which device id each MAC had, from when until when, after taking in the links of ``run_date``.

    The run date defaults to the last day of the link table. An empty history first takes in all earlier
    days at once; after that, the job is run for each day in turn.
    """
    links = read_table(spark, tables_dir, "device_ids").select("mac", "did", "day")
    day = run_date or links.agg(F.max("day")).first()[0]
    db, root = job_database(spark, "link-history", store)
    history = open_link_history(spark, f"{db}.device_link_history", f"{root}/device_link_history")
    if day is not None:
        if not history.partitions():
            _store_stretches(history, link_stretches(links.where(F.col("day") < day)))
        extend_link_history(history, links, day)
    return history.read().select(*HISTORY_COLUMNS)
