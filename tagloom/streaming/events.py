"""Streaming jobs over the behaviour log: duplicate removal and active devices per event date.

Both keep bounded state in tables under the job's folder, written per
micro-batch id so a replayed batch rewrites its own rows. Re-reading a
micro-batch from its files is cheaper than caching its wide rows, so
nothing is cached.

* Dedup passes on the first copy of each event id and drops those received in the
  72 hours after it; a later copy is passed on as a new event. A batch is worked on in
  slices of three days of ``received_at``, within which an id can be passed on once. The state is
  partitioned by that date, so the check reads no older files.
* Active devices count rows and distinct MACs per UTC event date, leaving out
  rows received more than 48 hours after they happened. Once no more rows can
  count for a date, its batches are merged into one and its result is stored. Rows of files that land
  later still count: they are merged in as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import MICROS_PER_DAY, present_key, utc_date, utc_midnight
from tagloom.plans.activity import EVENT_COLUMNS
from tagloom.plans.stores import job_database
from tagloom.sinks import warehouse
from tagloom.sinks.catalog import quote_name
from tagloom.sinks.keyed import MERGED
from tagloom.sinks.switched import SwitchedTable
from tagloom.streaming.runner import run_batches, table_stream

DEDUP_SCHEMA = (
    "event_id bigint, mac string, did string, day string, event_time timestamp, received_at timestamp, "
    "event_type string, content_id string, duration_s int, tags map<string,int>, app_version string, "
    "props string, received_date date, batch_id bigint"
)
STATE_DAYS = 3
LATE_LIMIT_HOURS = 48


class StreamingDedup:
    """Passed-on events, partitioned by UTC date received and batch id, doubling as the duplicate-detection state."""

    def __init__(self, spark: SparkSession, db: str, root: str, state_days: int = STATE_DAYS):
        self.spark = spark
        self.table = f"{db}.events_first"
        self.state_days = state_days
        warehouse.create_partitioned_table(spark, self.table, DEDUP_SCHEMA, "received_date, batch_id", f"{root}/events_first")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        received = utc_date("received_at")
        first, last = batch.agg(F.min(received), F.max(received)).first()
        if first is not None:
            for days in range(0, (last - first).days + 1, self.state_days):
                self._pass_on(batch, first + dt.timedelta(days=days), batch_id)

    def _pass_on(self, batch: DataFrame, start: dt.date, batch_id: int) -> None:
        """Pass on the first copy of each id received in the days from ``start`` on, unless one was in the 72 hours before it."""
        end = start + dt.timedelta(days=self.state_days)
        rows = batch.where((F.col("received_at") >= utc_midnight(F.lit(start))) & (F.col("received_at") < utc_midnight(F.lit(end))))
        seen = self.seen_since(start - dt.timedelta(days=self.state_days), batch_id, start)
        passed = seen.groupBy("event_id").agg(F.max("received_at").alias("passed_at"))
        since = F.unix_micros("received_at") - F.unix_micros("passed_at")
        fresh = rows.join(passed, "event_id", "left").where(
            F.col("passed_at").isNull() | (since > F.lit(self.state_days * MICROS_PER_DAY))
        )
        others = [c for c in EVENT_COLUMNS if c != "event_id"]
        firsts = fresh.groupBy("event_id").agg(F.min_by(F.struct(*others), "received_at").alias("r"))
        firsts = firsts.select("event_id", *[F.col(f"r.{c}").alias(c) for c in others])
        dated = firsts.withColumns({"received_date": utc_date("received_at"), "batch_id": F.lit(batch_id).cast("long")})
        warehouse.overwrite_partitions(dated, self.table)

    def seen_since(self, since: dt.date, batch_id: int, before: dt.date | None = None) -> DataFrame:
        """Rows received from a date on that earlier batches passed on, or this one for the days ``before`` another date."""
        earlier = F.col("batch_id") < batch_id
        if before:
            earlier = earlier | ((F.col("batch_id") == batch_id) & (F.col("received_date") < F.lit(before)))
        recent = F.col("received_date") >= F.lit(since)
        return self.spark.table(quote_name(self.table)).where(earlier & recent).select("event_id", "received_at")

    def read(self) -> DataFrame:
        return self.spark.table(quote_name(self.table)).select(*EVENT_COLUMNS)


def streaming_event_dedup(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, store: str | None = None
) -> DataFrame:
    """Stream the behaviour log, passing on the first copy of each event id."""
    db, root = job_database(spark, "stream-dedup", store)
    store = StreamingDedup(spark, db, root)
    stream = table_stream(spark, tables_dir, "device_events", max_files_per_trigger)
    run_batches(stream, store.process, f"{root}/checkpoint", f"dedup_{db}")
    return store.read()


PARTIAL_SCHEMA = "mac string, rows bigint, event_date date, batch_id bigint"


def counted_rows(events: DataFrame, late_hours: int = LATE_LIMIT_HOURS) -> DataFrame:
    """Rows that count: event time present, MAC present, received at most ``late_hours`` after the event."""
    lag_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    ok = F.col("event_time").isNotNull() & present_key("mac") & (lag_us <= F.lit(late_hours * 3_600_000_000))
    return events.where(ok).withColumn("event_date", utc_date("event_time"))


class StreamingActiveDevices:
    """Rows per event date and MAC, by batch, and the results of dates that are closed."""

    def __init__(self, spark: SparkSession, db: str, root: str, late_hours: int = LATE_LIMIT_HOURS):
        self.spark = spark
        self.late_hours = late_hours
        self.partials = SwitchedTable.open(
            spark, f"{db}.active_partials", f"{root}/active_partials", PARTIAL_SCHEMA, ["event_date", "batch_id"]
        )
        self.results = f"{db}.active_dates"
        columns = "rows bigint, devices bigint, event_date date"
        warehouse.create_partitioned_table(spark, self.results, columns, "event_date", f"{root}/active_dates")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("received_at")).select(F.unix_micros("max(received_at)")).first()[0]
        if newest is None:
            return
        # Earlier batches are complete, so merging them is safe if this one is run again.
        self.close_dates(newest, batch_id)
        partial = counted_rows(batch, self.late_hours).groupBy("event_date", "mac").agg(F.count(F.lit(1)).alias("rows"))
        numbered = partial.select("mac", "rows", "event_date", F.lit(batch_id).cast("long").alias("batch_id"))
        self.partials.load(self.partials.stage(numbered, lambda r: r.hint("rebalance", "event_date")))

    def close_dates(self, received_until: int, batch_id: int) -> None:
        """Merge the earlier batches of dates for which all rows that count have been received, and store their results."""
        batches: dict[str, list[int]] = {}
        for date, batch in self.partials.partitions():
            if int(batch) < batch_id:
                batches.setdefault(date, []).append(int(batch))
        limit = dt.timedelta(days=1, hours=self.late_hours)
        until = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=received_until)
        due = [d for d, found in batches.items() if found != [MERGED] and dt.datetime.fromisoformat(d) + limit <= until]
        if not due:
            return
        of_due = F.col("event_date").isin([dt.date.fromisoformat(d) for d in due])
        rows = self.partials.read().where(of_due & (F.col("batch_id") < batch_id))
        merged = rows.groupBy("event_date", "mac").agg(F.sum("rows").alias("rows"))
        merged = merged.select("mac", "rows", "event_date", F.lit(MERGED).cast("long").alias("batch_id"))
        staged = self.partials.stage(merged, lambda r: r.hint("rebalance", "event_date"))
        self.partials.load(staged, [(d, str(b)) for d in due for b in batches[d]])
        closed = self.partials.read().where(of_due & (F.col("batch_id") == MERGED))
        warehouse.overwrite_partitions(per_date(closed), self.results)

    def read(self) -> DataFrame:
        """The stored results of closed dates, and those of dates with newer rows."""
        batches: dict[str, set[str]] = {}
        for date, batch in self.partials.partitions():
            batches.setdefault(date, set()).add(batch)
        stored = {r.event_date for r in self.spark.table(quote_name(self.results)).select("event_date").distinct().collect()}
        final = F.col("event_date").isin([d for d in stored if batches.get(d.isoformat()) == {str(MERGED)}])
        closed = self.spark.table(quote_name(self.results)).where(final)
        return per_date(self.partials.read().where(~final)).unionByName(closed)


def per_date(partials: DataFrame) -> DataFrame:
    """Rows and distinct MACs of each event date."""
    per_mac = partials.groupBy("event_date", "mac").agg(F.sum("rows").alias("rows"))
    return per_mac.groupBy("event_date").agg(F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("devices"))


def streaming_active_devices(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, store: str | None = None
) -> DataFrame:
    """Stream the behaviour log into distinct devices per event date; returns all dates."""
    db, root = job_database(spark, "stream-active", store)
    store = StreamingActiveDevices(spark, db, root)
    stream = table_stream(spark, tables_dir, "device_events", max_files_per_trigger)
    run_batches(stream, store.process, f"{root}/checkpoint", f"active_{db}")
    return store.read()
