"""Recommendation filtering: drop items a device has already been shown.

The exclusion is an anti join against the distinct shown pairs. A Bloom filter
over the same pairs is kept for services that probe single candidates and
accept a small share of false hits.

The nightly delivery lets old items return. It remembers what was shown on each of the last days, adds
the newest day each night and forgets those that have left the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import utc_date, utc_midnight
from tagloom.functions.dates import days_between, shift_day
from tagloom.operators import bloom
from tagloom.operators.ranking import top_n_per_group
from tagloom.plans.stores import job_database
from tagloom.session import new_work_dir
from tagloom.sinks import warehouse
from tagloom.sinks.catalog import quote_name
from tagloom.sources.tables import read_table


def pair_key(mac: str = "mac", item: str = "item_id") -> Column:
    """``mac|item_id``; null when either side is null."""
    return F.concat(F.col(mac), F.lit("|"), F.col(item))


def seen_filter(history: DataFrame, fpp: float = 0.01) -> tuple[bloom.BloomFilter, int]:
    """A Bloom filter over shown pairs, sized from their estimated distinct count."""
    return bloom.build_sized(history, pair_key(), fpp)


def exclude_seen(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Candidates whose (mac, item_id) pair was never shown; repeats stay repeated.

    A candidate with a null mac or item is never seen.
    """
    return candidates.join(history.select("mac", "item_id"), ["mac", "item_id"], "left_anti")


def seen_bloom_build(spark: SparkSession, tables_dir: str, fpp: float = 0.01) -> DataFrame:
    """Build and save the shown-pairs filter; report its sizing and how full it is."""
    history = read_table(spark, tables_dir, "rec_history")
    flt, estimate = seen_filter(history, fpp)
    path = new_work_dir(spark, "seen-bloom")
    flt.save(path)
    saved = bloom.BloomFilter.load(spark, path)
    return saved.stats().select(
        F.lit(estimate).cast("long").alias("distinct_estimate"),
        "num_bits",
        "num_hashes",
        "bits_set",
        "fill",
        "expected_fpp",
    )


def candidate_bloom_probe(spark: SparkSession, tables_dir: str, fpp: float = 0.01) -> DataFrame:
    """Flag each candidate that might already have been shown."""
    history = read_table(spark, tables_dir, "rec_history")
    candidates = read_table(spark, tables_dir, "rec_candidates")
    flt, _ = seen_filter(history, fpp)
    return bloom.probe(candidates, pair_key(), flt, flag="might_be_seen")


def seen_item_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates never shown to their device."""
    history = read_table(spark, tables_dir, "rec_history")
    candidates = read_table(spark, tables_dir, "rec_candidates")
    return exclude_seen(candidates, history)


def best_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Per device and day the ``n`` items with the best score, each item once; ties go to the smaller item id."""
    best = candidates.groupBy("mac", "day", "item_id").agg(F.max("score").alias("score"))
    order = [F.col("score").desc_nulls_last(), F.col("item_id").asc()]
    ranked = top_n_per_group(best, ["mac", "day"], order, n, spread_col="item_id")
    return ranked.select("mac", "day", F.col("rank").cast("int").alias("rank"), "item_id", "score")


def top_unseen_candidates(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per device and day, the ``n`` best-scored unseen items (score desc, then item id)."""
    history = read_table(spark, tables_dir, "rec_history")
    candidates = read_table(spark, tables_dir, "rec_candidates").where(F.col("item_id").isNotNull())
    return best_candidates(exclude_seen(candidates, history), n)


class Deliveries:
    """What was delivered each night, and the items that devices were shown on the days before, by day."""

    def __init__(self, spark: SparkSession, db: str, root: str, memory_days: int = 30):
        self.spark, self.memory_days = spark, memory_days
        self.delivered, self.shown = f"{db}.deliveries", f"{db}.shown_items"
        columns = "mac string, rank int, item_id string, score double, day string"
        warehouse.create_partitioned_table(spark, self.delivered, columns, "day", f"{root}/deliveries")
        warehouse.create_partitioned_table(spark, self.shown, "mac string, item_id string, day string", "day", f"{root}/shown_items")

    def remember(self, history: DataFrame, first: str, end: str) -> None:
        """Take the days of ``[first, end)`` that are not remembered yet from the history."""
        stored = self.remembered()
        new = [d for d in days_between(first, end) if not stored or not min(stored) <= d <= max(stored)]
        if new:
            shown_at = F.col("shown_at")
            recent = history.where((shown_at >= utc_midnight(F.lit(new[0]))) & (shown_at < utc_midnight(F.lit(shift_day(new[-1], 1)))))
            dated = recent.select("mac", "item_id", utc_date("shown_at").cast("string").alias("day")).where(F.col("day").isin(new))
            warehouse.overwrite_partitions(dated.distinct().hint("rebalance", "day"), self.shown)

    def remembered(self) -> list[str]:
        return [r.day for r in warehouse.partitions(self.spark, self.shown).collect()]

    def deliver(self, candidates: DataFrame, history: DataFrame, day: str, n: int = 10) -> None:
        """Deliver a night's ``n`` best items per device that it wasn't shown on the days before; a rerun gives the same."""
        self.deliver_nights(candidates, history, [day], n)

    def deliver_nights(self, candidates: DataFrame, history: DataFrame, nights: list[str], n: int = 10) -> None:
        """Deliver successive nights.

        Later nights take in the history of several days at a time, as many as are remembered, and not
        each night's alone, which would read the history again for every night.
        """
        until = ""
        for day in nights:
            first = shift_day(day, -self.memory_days)
            if until < day:
                until = min(shift_day(day, max(self.memory_days - 1, 0)), nights[-1]) if until else day
                self.remember(history, first, until)
            for old in self.remembered():
                if old < first:
                    warehouse.drop_partition(self.spark, self.shown, old)
            within = (F.col("day") >= first) & (F.col("day") < day)
            shown, delivered = (self.spark.table(quote_name(t)).where(within).select("mac", "item_id") for t in (self.shown, self.delivered))
            tonight = candidates.where((F.col("day") == day) & F.col("item_id").isNotNull())
            warehouse.overwrite_partitions(best_candidates(exclude_seen(tonight, shown.union(delivered)), n), self.delivered)


def nightly_recommendation_delivery(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2026-03-01",
    end: str = "2026-03-31",
    memory_days: int = 30,
    store: str | None = None,
) -> DataFrame:
    """Deliver the best recommendations for each day of ``[start, end)``, without what a device was shown in the last days."""
    db, root = job_database(spark, "deliveries", store)
    deliveries = Deliveries(spark, db, root, memory_days)
    candidates, history = (read_table(spark, tables_dir, name) for name in ("rec_candidates", "rec_history"))
    deliveries.deliver_nights(candidates, history, days_between(start, end))
    return spark.table(quote_name(deliveries.delivered)).select("day", "mac", "rank", "item_id", "score")


def recent_items_probe(
    spark: SparkSession, tables_dir: str, run_date: str = "2026-03-30", memory_days: int = 30, fpp: float = 0.01
) -> DataFrame:
    """Flag a day's candidates that might have been shown in the days before, by the filters of these days."""
    first = shift_day(run_date, -memory_days)
    history = read_table(spark, tables_dir, "rec_history").withColumn("day", utc_date("shown_at").cast("string"))
    recent = history.where((F.col("day") >= first) & (F.col("day") < run_date))
    filters = bloom.WindowFilter(spark, new_work_dir(spark, "recent-items"), bloom.estimate_distinct(recent, pair_key()), fpp)
    filters.add(recent, pair_key(), F.col("day"))
    candidates = read_table(spark, tables_dir, "rec_candidates").where(F.col("day") == run_date)
    return bloom.probe(candidates, pair_key(), filters.window(first, shift_day(run_date, -1)), flag="might_be_recent")
