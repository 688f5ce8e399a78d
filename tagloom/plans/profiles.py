"""Tag profile jobs over the behaviour log.

The daily profile job merges one load day's event tag maps per device MAC
and stores one cell per device for that run date (family ``cf``, qualifier
``day<yyyy-MM-dd>``, value ``tag:total,...``). The other jobs here are its
variants (minimum event-type profile, rule-derived tags, trailing windows)
and the reports built on the same merge.

Each job takes the folder holding the source tables. Parameters default to
the sample run used throughout the documentation.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import tags as tagfn
from tagloom.functions.common import present_key, utc_hour
from tagloom.functions.dates import days_between, shift_day
from tagloom.functions.text import fold_name
from tagloom.operators import profile as prof
from tagloom.plans.stores import profile_store
from tagloom.sinks.cells import CellTable
from tagloom.session import new_work_dir
from tagloom.sinks import topic as topics
from tagloom.sources.tables import read_table

SAMPLE_RUN_DATE = "2026-03-15"


def yesterday() -> str:
    return (dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)).isoformat()


def events_of_day(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    """The behaviour log's partition for one load day; the filter reaches the scan."""
    return read_table(spark, tables_dir, "device_events").where(F.col("day") == F.lit(day))


def daily_profile_cells(events: DataFrame, run_date: str) -> DataFrame:
    """Profile cells for one run date from that day's events."""
    return prof.profile_cells(events, "mac", tagfn.map_entries("tags"), prof.day_qualifier(run_date))


def daily_tag_profile(
    spark: SparkSession, tables_dir: str, run_date: str = SAMPLE_RUN_DATE, store: str | None = None
) -> DataFrame:
    """The daily profile job: compute the run date's cells and put them into the cell table.

    The run date's partition of the cell table is staged once (merged with
    any cells it already holds) and switched in one step; the returned frame
    is the run's cells, computed a single time. Rerunning the same date
    leaves the store unchanged.
    """
    day = run_date or yesterday()
    store = profile_store(spark, tables_dir, "daily_tag_profile", store=store)
    cells = daily_profile_cells(events_of_day(spark, tables_dir, day), day).checkpoint(eager=True)
    store.put(cells)
    return cells


def daily_event_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum profile over all days: each event gives its event type a weight of 1.

    One cell per device and load day; event types are taken exactly as stored.
    """
    events = read_table(spark, tables_dir, "device_events")
    return prof.profile_cells(
        events,
        "mac",
        tagfn.single_entry("event_type", 1),
        prof.day_qualifier(F.col("day")),
        extra_keys=["day"],
    )


def default_rules() -> list[tuple[Column, str, int]]:
    """The sample tagging rules: long plays, payers, searchers and night viewing."""
    et = F.col("event_type")
    return [
        ((et == "play") & (F.col("duration_s") >= 1800), "long_watch", 2),
        (et == "pay", "payer", 5),
        (et == "search", "searcher", 1),
        (utc_hour("event_time") < 6, "night_owl", 1),
    ]


def rule_tag_profile(
    spark: SparkSession,
    tables_dir: str,
    run_date: str = SAMPLE_RUN_DATE,
    rules: list[tuple[Column, str, int]] | None = None,
) -> DataFrame:
    """The daily profile with tags from caller-supplied rules instead of the stored tag map."""
    events = events_of_day(spark, tables_dir, run_date)
    entries = tagfn.rule_entries(rules if rules is not None else default_rules())
    return prof.profile_cells(events, "mac", entries, prof.day_qualifier(run_date))


def trailing_tag_profile(
    spark: SparkSession,
    tables_dir: str,
    run_date: str = "2026-03-30",
    lookback_days: int = 30,
) -> DataFrame:
    """Profile cells merging the run date and the ``lookback_days`` load days before it."""
    first = shift_day(run_date, -lookback_days)
    events = read_table(spark, tables_dir, "device_events").where(
        (F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(run_date))
    )
    return daily_profile_cells(events, run_date)


def device_tag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form weight totals per device and exact tag over the whole log."""
    events = read_table(spark, tables_dir, "device_events").where(present_key("mac"))
    return prof.tag_totals(events, ["mac"], tagfn.map_entries("tags"))


def normalised_tag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form weight totals per device and folded tag name over the whole log.

    Tag names that differ only in case or surrounding spaces (``'Movie'``,
    ``'  movie'``) count as one interest. The map is exploded first and the
    plain tag column folded, which keeps the step inside generated code; the
    sum is computed partially before the shuffle, so a hot MAC is reduced to
    one row per tag and task before anything moves.
    """
    events = read_table(spark, tables_dir, "device_events").where(present_key("mac"))
    exploded = events.select("mac", F.explode("tags").alias("tag", "w")).where(F.col("w").isNotNull())
    folded = exploded.select("mac", fold_name("tag").alias("tag"), F.col("w").cast("long").alias("w"))
    return folded.groupBy("mac", "tag").agg(F.sum("w").alias("weight"))


def tag_daily_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day and tag: devices and events carrying it and its total weight.

    The distinct device count is planned by Spark as a two-level aggregate
    (first per day, tag and MAC, then per day and tag), so a hot MAC is
    reduced before the second shuffle.
    """
    events = read_table(spark, tables_dir, "device_events").where(present_key("mac"))
    exploded = events.select("day", "mac", F.explode("tags").alias("tag", "w"))
    return exploded.groupBy("day", "tag").agg(
        F.countDistinct("mac").alias("devices"),
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("w").cast("long")).alias("total_weight"),
    )


def profile_day_diff(
    spark: SparkSession, tables_dir: str, d1: str = "2026-03-14", d2: str = "2026-03-15"
) -> DataFrame:
    """Tags added, removed or changed per device between two days' merged totals."""
    events = read_table(spark, tables_dir, "device_events").where(F.col("day").isin(d1, d2))
    events = events.where(present_key("mac"))
    totals = prof.tag_totals(events, ["mac", "day"], tagfn.map_entries("tags"))
    wide = totals.groupBy("mac", "tag").agg(
        F.max(F.when(F.col("day") == d1, F.col("weight"))).alias("before"),
        F.max(F.when(F.col("day") == d2, F.col("weight"))).alias("after"),
    )
    change = (
        F.when(F.col("before").isNull(), F.lit("added"))
        .when(F.col("after").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return wide.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "mac", "tag", "before", "after", change.alias("change")
    )


def stored_day_cells(cells: DataFrame) -> DataFrame:
    """Profile cells of family ``cf`` whose qualifier is ``day`` plus a valid date."""
    day_text = F.col("qualifier").substr(F.lit(4), F.length("qualifier"))
    parsed = F.try_to_date(day_text, "yyyy-MM-dd")
    ok = (
        (F.col("family") == "cf")
        & F.col("qualifier").rlike(r"^day[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & parsed.isNotNull()
    )
    return cells.where(ok).withColumn("day", parsed)


def profile_history_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily profile cells back in long form: device, day, tag, weight."""
    cells = stored_day_cells(read_table(spark, tables_dir, "profile_cells"))
    exploded = cells.select("row_key", "day", F.explode(tagfn.parse_tag_string("value")).alias("e"))
    return exploded.select("row_key", "day", F.col("e.tag").alias("tag"), F.col("e.weight").alias("weight"))


def latest_profile_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored device row's most recent daily profile cell."""
    cells = stored_day_cells(read_table(spark, tables_dir, "profile_cells"))
    latest = cells.groupBy("row_key").agg(F.max_by(F.struct("day", "value"), F.col("day")).alias("c"))
    return latest.select("row_key", F.col("c.day").alias("day"), F.col("c.value").alias("value"))


def profile_to_topic(
    spark: SparkSession,
    tables_dir: str,
    run_date: str = SAMPLE_RUN_DATE,
    topic: str = "device_profile",
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish one day's profiles as keyed messages (key MAC, value tag string).

    ``fmt`` and ``options`` are those of the topic's Spark sink; file formats write to the work folder. The
    frame returned is the topic read back after delivery, or the messages themselves for formats other than Parquet.
    """
    cells = daily_profile_cells(events_of_day(spark, tables_dir, run_date), run_date)
    messages = topics.message_frame(cells, topic, F.col("value"), key=F.col("row_key"))
    target = new_work_dir(spark, f"topic-{topic}")
    topics.publish(messages, target, fmt, options)
    return topics.read_topic(spark, target) if fmt == "parquet" else messages


def changed_profiles(cells: DataFrame, stored: DataFrame, day: str) -> DataFrame:
    """The cells of a day that differ from their device's latest stored profile before it, or are its first."""
    earlier = stored_day_cells(stored).where(F.col("day") < F.lit(day).cast("date"))
    before = earlier.groupBy("row_key").agg(F.max_by("value", "day").alias("before"))
    return cells.join(before, "row_key", "left").where(~F.col("value").eqNullSafe(F.col("before"))).select(*cells.columns)


def publish_changes(
    events: DataFrame, store: CellTable, day: str, topic: str, target: str, fmt: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Send a day's new and changed profiles, then store all of its cells; returns the messages.

    A run that stops before the cells are stored sends the same messages again. So does a later run of
    the day, as only days before it are compared.
    """
    cells = daily_profile_cells(events.where(F.col("day") == day), day).checkpoint()
    changed = changed_profiles(cells, store.read(), day)
    messages = topics.message_frame(changed, topic, F.col("value"), key=F.col("row_key")).checkpoint()
    topics.publish(messages, target, fmt, options)
    store.put(cells)
    return messages


def nightly_profile_publish(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2026-03-10",
    end: str = "2026-03-17",
    topic: str = "device_profile",
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    store: str | None = None,
) -> DataFrame:
    """Run the daily profile for each day of ``[start, end)`` on one cell table, publishing only what changed.

    ``fmt`` and ``options`` are those of the topic's Spark sink; file formats write to the work folder.
    Returns the messages of all runs with their day.
    """
    events = read_table(spark, tables_dir, "device_events")
    cells = profile_store(spark, tables_dir, "nightly_profile_publish", store=store)
    target = new_work_dir(spark, f"topic-{topic}")
    sent = spark.createDataFrame([], f"day string, {topics.MESSAGE_SCHEMA}")
    for day in days_between(start, end):
        messages = publish_changes(events, cells, day, topic, f"{target}/{day}", fmt, options)
        sent = sent.unionByName(messages.withColumn("day", F.lit(day)))
    return sent


def profile_cells_bulk_load(
    spark: SparkSession, tables_dir: str, run_date: str = SAMPLE_RUN_DATE, store: str | None = None
) -> DataFrame:
    """Stage the run date's cells as key-sorted files and load them into the cell table at once."""
    cells = daily_profile_cells(events_of_day(spark, tables_dir, run_date), run_date)
    store = profile_store(spark, tables_dir, "profile_bulk_load", store=store)
    staged = store.stage(cells)
    store.bulk_load(staged)
    return store.read()


def profile_backfill(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2026-03-10",
    end: str = "2026-03-17",
    store: str | None = None,
) -> DataFrame:
    """Recompute daily cells for ``[start, end)`` and replace exactly those days' cells.

    All days are computed in one job: each event row's load day is its
    period, so one aggregation covers the range. The store is switched to
    the new version only after it is fully written, so a failure leaves no
    partial result, and rerunning gives the same store.
    """
    events = read_table(spark, tables_dir, "device_events").where(
        (F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))
    )
    cells = prof.profile_cells(
        events, "mac", tagfn.map_entries("tags"), prof.day_qualifier(F.col("day")), extra_keys=["day"]
    )
    qualifiers = [f"day{d}" for d in days_between(start, end)]
    store = profile_store(spark, tables_dir, "profile_backfill", store=store)
    store.replace_qualifiers("cf", qualifiers, cells)
    return store.read()


DAY_QUALIFIER = re.compile(r"^day([0-9]{4}-[0-9]{2}-[0-9]{2})$")


def _qualifier_day(qualifier: str) -> str | None:
    """The date text of a valid ``day<yyyy-MM-dd>`` qualifier, else None."""
    m = DAY_QUALIFIER.match(qualifier)
    if not m:
        return None
    try:
        dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None
    return m.group(1)


def compact_day_cells(store: CellTable, cutoff: str) -> None:
    """Fold the store's daily profile cells before ``cutoff`` into one cell per device and month.

    Day cells (family ``cf``, qualifier ``day<yyyy-MM-dd>``) older than the
    cutoff are parsed, merged with any month cell already stored for the same
    month (``month<yyyy-MM>``), summed per device, month and tag, and written
    back as one month cell per device; the folded day partitions are dropped
    in the same switch. Copies of a stored cell count once. Running again
    with the same cutoff finds no day cells left and changes nothing.

    The day list comes from the table's partition list, so only the folded
    partitions are read; the merge is the same two-step aggregation as the
    daily job, so a device with many days is reduced before the shuffle.
    """
    day_parts = {q: d for f, q in store.partitions() if f == "cf" for d in [_qualifier_day(q)] if d and d < cutoff}
    if not day_parts:
        return
    month_quals = [f"month{m}" for m in sorted({d[:7] for d in day_parts.values()})]
    folded = (
        store.read()
        .where((F.col("family") == "cf") & F.col("qualifier").isin([*day_parts, *month_quals]))
        .dropDuplicates(["row_key", "qualifier"])
        .select(
            "row_key",
            F.when(F.col("qualifier").startswith("day"), F.col("qualifier").substr(4, 7))
            .otherwise(F.col("qualifier").substr(6, 7))
            .alias("month"),
            tagfn.parse_tag_string("value").alias("entries"),
        )
    )
    totals = prof.tag_totals(folded, ["row_key", "month"], F.col("entries"), keep_tagless_keys=True)
    rendered = prof.render_totals(totals, ["row_key", "month"])
    cells = rendered.select(
        "row_key", F.lit("cf").alias("family"), F.concat(F.lit("month"), F.col("month")).alias("qualifier"), "value"
    )
    store.replace_qualifiers("cf", [*day_parts, *month_quals], cells)


def profile_compaction(
    spark: SparkSession, tables_dir: str, cutoff: str = "2026-02-15", store: str | None = None
) -> DataFrame:
    """The stored profile table after folding day cells before ``cutoff`` into month cells."""
    store = profile_store(spark, tables_dir, "profile_compaction", store=store)
    compact_day_cells(store, cutoff)
    return store.read()
