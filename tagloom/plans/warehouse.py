"""Maintenance of day-partitioned warehouse tables: drops, retention and audits.

The jobs on the behaviour log apply their step to the table of an existing store and report the
partitions. Without a store they first load the behaviour log into a table of
their own. The volume audit reads the source tables themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions.dates import period_spine
from tagloom.operators.delimited import path_value
from tagloom.plans.stores import job_database
from tagloom.sinks import warehouse
from tagloom.sources.tables import read_table

EVENTS_SCHEMA = (
    "event_id bigint, mac string, did string, event_time timestamp, received_at timestamp, "
    "event_type string, content_id string, duration_s int, tags map<string,int>, app_version string, "
    "props string, day string"
)


def load_event_table(
    spark: SparkSession, tables_dir: str, label: str, store: str | None = None
) -> str:
    """The day-partitioned behaviour-log table of ``store``, or a new one loaded from the source; returns its name.

    Rows are gathered by day before the load, so that a day doesn't get a file from every task;
    large days are split.
    """
    db, root = job_database(spark, label, store)
    name = f"{db}.device_events"
    warehouse.create_partitioned_table(spark, name, EVENTS_SCHEMA, "day", f"{root}/device_events")
    if not store:
        warehouse.overwrite_partitions(read_table(spark, tables_dir, "device_events").hint("rebalance", "day"), name)
    return name


def event_partition_drop(
    spark: SparkSession,
    tables_dir: str,
    days: tuple[str, ...] = ("2026-03-05", "2026-04-15"),
    store: str | None = None,
) -> DataFrame:
    """Drop the given days' partitions if present; returns the remaining partitions and rows."""
    name = load_event_table(spark, tables_dir, "events-drop", store)
    for day in days:
        warehouse.drop_partition(spark, name, day)
    return warehouse.partition_row_counts(spark, name)


def event_partition_retention(
    spark: SparkSession,
    tables_dir: str,
    run_date: str = "2026-03-30",
    keep_days: int = 3,
    store: str | None = None,
) -> DataFrame:
    """After the load, drop the partition ``keep_days`` old if the run's partition holds rows."""
    name = load_event_table(spark, tables_dir, "events-retention", store)
    warehouse.apply_retention(spark, name, run_date, keep_days)
    return warehouse.partition_row_counts(spark, name)


def event_partition_audit(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2026-02-27",
    end: str = "2026-04-03",
    store: str | None = None,
) -> DataFrame:
    """For each expected day in ``[start, end)``: partition present, holds rows, row count."""
    name = load_event_table(spark, tables_dir, "events-audit", store)
    days = period_spine(spark, start, end, step="day").select(F.col("label").alias("day"))
    return warehouse.partition_audit(spark, name, days, start=start, end=end)


#: Tables that get rows every day, with the column or file path that holds the day.
DAILY_TABLES = {"device_events": "day", "device_ids": "day", "rec_candidates": "day", "csv_lines": "file_path"}


def day_volumes(rows: DataFrame, days: DataFrame) -> DataFrame:
    """How many rows each of the ``days`` has, against the usual number for its weekday.

    ``rows`` has a column ``day``. ``expected`` is the median over all days with the same weekday and ``spread`` the
    median distance from it, so a few odd days don't shift what counts as usual. A day is low if it falls short by more than three
    times the spread and by more than a quarter.
    """
    counts = rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    alike = Window.partitionBy(F.weekday(F.to_date("day")))
    few = (F.col("rows") < F.col("expected") - 3 * F.col("spread")) & (F.col("rows") < 0.75 * F.col("expected"))
    return (
        days.join(counts, "day", "left")
        .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
        .withColumn("expected", F.median("rows").over(alike))
        .withColumn("spread", F.median(F.abs(F.col("rows") - F.col("expected"))).over(alike))
        .withColumn("status", F.when(F.col("rows") == 0, "missing").when(few, "low").otherwise("ok"))
    )


def warehouse_volume_audit(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2026-03-01",
    end: str = "2026-03-31",
    tables: tuple[str, ...] = tuple(DAILY_TABLES),
) -> DataFrame:
    """Days of ``[start, end)`` on which a table is missing or holds far fewer rows than is usual for that weekday."""
    days = period_spine(spark, start, end).select(F.col("label").alias("day"))
    reports = []
    for name in tables:
        source = DAILY_TABLES[name]
        day = path_value(source, "day") if source == "file_path" else F.col(source)
        report = day_volumes(read_table(spark, tables_dir, name).select(day.alias("day")), days)
        reports.append(report.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, reports)
