"""Activity, quality and finance reports over the behaviour log, links and orders.

All of these are single-pass aggregations. Distinct counts are planned by
Spark as two-level aggregates, so a hot key (the shared placeholder MAC)
is collapsed before the second shuffle. Ratios against a table total use a
scalar subquery, never a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import present_key, utc_format
from tagloom.functions.dates import period_spine, spine_bounds
from tagloom.functions.text import fold_name
from tagloom.operators.periods import period_start_of
from tagloom.sources.tables import read_table

EVENT_COLUMNS = [
    "event_id",
    "mac",
    "did",
    "day",
    "event_time",
    "received_at",
    "event_type",
    "content_id",
    "duration_s",
    "tags",
    "app_version",
    "props",
]


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_events")


def daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: rows received, distinct present MACs and distinct device ids."""
    ev = events(spark, tables_dir)
    return ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.when(present_key("mac"), F.col("mac"))).alias("devices"),
        F.countDistinct("did").alias("dids"),
    )


def approx_daily_active_devices(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per load day: exact rows and a HyperLogLog++ estimate of distinct present MACs.

    The sketch is merged map-side, so its cost does not grow with the number
    of devices; ``rsd`` is the target relative standard deviation.
    """
    ev = events(spark, tables_dir)
    return ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(present_key("mac"), F.col("mac")), rsd).cast("double").alias(
            "devices_estimate"
        ),
    )


def hot_key_report(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """MACs holding at least ``min_share`` of all behaviour-log rows.

    The total counts every row, null MACs included; the empty MAC is a key.
    """
    ev = events(spark, tables_dir).select("mac")
    total = ev.select(F.count(F.lit(1))).scalar()
    per_mac = ev.where(F.col("mac").isNotNull()).groupBy("mac").agg(F.count(F.lit(1)).alias("rows"))
    return per_mac.where(F.col("rows") >= F.lit(min_share) * total).select(
        "mac", "rows", (F.col("rows") / total).cast("double").alias("share")
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: rows, late rows (over 24 h lag), future-dated rows, missing times, max lag."""
    ev = events(spark, tables_dir)
    lag_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    return ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag_us > F.lit(86_400_000_000), 1)).alias("late_rows"),
        F.count(F.when(lag_us < 0, 1)).alias("future_rows"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("null_time_rows"),
        F.floor(F.max(lag_us) / F.lit(1_000_000)).cast("long").alias("max_lag_s"),
    )


def event_type_cleanup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day, event types sent as a case or spacing variant of a known type.

    A type is known when some row carries it already clean (lower case, no
    surrounding spaces); a variant is a different spelling that folds to it,
    such as ``'PLAY'`` or ``' play'``. Each variant gets its rows, distinct
    present MACs and the sorted distinct app versions sending it, to find the
    client to fix.

    The known types come from one narrow scan reduced to a handful of rows per
    task; only the variant rows reach the distinct-count shuffle, and the join
    is between two small aggregates.
    """
    ev = events(spark, tables_dir).select("day", "event_type", "mac", "app_version")
    clean = F.col("event_type") == fold_name("event_type")
    known = ev.where(clean).select(F.col("event_type").alias("known_type")).distinct()
    variants = (
        ev.where(~clean)
        .groupBy("day", "event_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.when(present_key("mac"), F.col("mac"))).alias("devices"),
            F.array_sort(F.collect_set("app_version")).alias("app_versions"),
        )
        .withColumn("known_type", fold_name("event_type"))
    )
    return variants.join(known, "known_type").select(
        "day", "event_type", "known_type", "rows", "devices", "app_versions"
    )


def weekly_active_devices(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2026-03-01",
    end: str = "2026-03-31",
    step: str = "week",
) -> DataFrame:
    """Rows and distinct present MACs per period of load days; empty periods give zeros."""
    spine = period_spine(spark, start, end, step=step)
    first, last_end = spine_bounds(start, end, step)
    ev = events(spark, tables_dir).select("day", "mac")
    in_range = ev.where((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(last_end)))
    per_period = in_range.groupBy(period_start_of("day", start, step).alias("period_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.when(present_key("mac"), F.col("mac"))).alias("devices"),
    )
    joined = spine.join(F.broadcast(per_period), "period_start", "left")
    return joined.select(
        "label",
        "period_start",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
    )


def sum_count_mean(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Fold a value into 64-bit sum and count per key, with truncated and exact means.

    The integer mean truncates toward zero (-7 / 2 = -3); both means are null
    when no value is present.
    """
    agg = df.groupBy(*keys).agg(
        F.sum(F.col(value).cast("long")).alias("total"),
        F.count(value).alias("n"),
    )
    has = F.col("n") > 0
    return agg.select(
        *keys,
        "total",
        "n",
        F.when(has, F.expr("total div n")).alias("mean_int"),
        F.when(has, F.col("total") / F.col("n")).cast("double").alias("mean"),
    )


def duration_sum_count_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch-duration sum, count and means per event type exactly as stored."""
    return sum_count_mean(events(spark, tables_dir), "duration_s", ["event_type"])


def event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id: the copy received first, with all its columns.

    ``min_by`` keeps the earliest-received copy per id in one aggregation,
    computed partially before the shuffle.
    """
    ev = events(spark, tables_dir)
    first = ev.groupBy("event_id").agg(
        F.min_by(F.struct(*[c for c in EVENT_COLUMNS if c != "event_id"]), F.col("received_at")).alias("r")
    )
    return first.select("event_id", *[F.col(f"r.{c}").alias(c) for c in EVENT_COLUMNS if c != "event_id"])


def mac_did_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACs linked to two or more device ids, with the first and last day seen."""
    links = read_table(spark, tables_dir, "device_ids").where(present_key("mac") & F.col("did").isNotNull())
    agg = links.groupBy("mac").agg(
        F.countDistinct("did").alias("did_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return agg.where(F.col("did_count") >= 2)


def mac_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACs stored under more than one spelling (case or surrounding spaces), with rows per spelling.

    Every present MAC of the behaviour log and the link table is folded to
    lower case without surrounding spaces; a folded MAC written in two or
    more exact spellings splits one device into several keys. Each spelling
    gets its behaviour rows, link rows and the number of spellings of its
    folded MAC, so the sending clients can be fixed before identities are
    built.

    Both tables are reduced to one row per exact spelling before anything is
    joined, so the placeholder MAC costs one row; the spelling count is an
    aggregate over those few rows per folded MAC.
    """
    ev = read_table(spark, tables_dir, "device_events").where(present_key("mac"))
    links = read_table(spark, tables_dir, "device_ids").where(present_key("mac"))
    per_event = ev.groupBy("mac").agg(F.count(F.lit(1)).alias("event_rows"))
    per_link = links.groupBy("mac").agg(F.count(F.lit(1)).alias("link_rows"))
    spellings = (
        per_event.join(per_link, "mac", "full")
        .select(
            fold_name("mac").alias("mac_key"),
            "mac",
            F.coalesce("event_rows", F.lit(0)).alias("event_rows"),
            F.coalesce("link_rows", F.lit(0)).alias("link_rows"),
        )
        .where(F.col("mac_key") != F.lit(""))
    )
    counts = spellings.groupBy("mac_key").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") >= 2)
    return spellings.join(counts, "mac_key").select("mac_key", "mac", "event_rows", "link_rows", "spellings")


def monthly_pay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation month (UTC) and normalised status: count, total, truncated and exact mean."""
    orders = read_table(spark, tables_dir, "pay_orders").select(
        utc_format("created_at", "yyyyMM").alias("month"),
        F.lower(F.trim(F.col("status"))).alias("status"),
        "amount_cents",
    )
    agg = orders.groupBy("month", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount_cents").cast("long").alias("total_cents")
    )
    return agg.select(
        "month",
        "status",
        "orders",
        "total_cents",
        F.expr("total_cents div orders").alias("mean_int"),
        (F.col("total_cents") / F.col("orders")).cast("double").alias("mean"),
    )


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """A repeatable preview: the ``n`` orders with the smallest order id.

    Spark plans this as a per-partition top-n merged once, never a full sort.
    """
    return read_table(spark, tables_dir, "pay_orders").orderBy("order_id").limit(n)
