"""Which content each device will want next, learnt from what devices play after one another.

An item is followed by the next few plays of the same device, the nearer the stronger. The items that follow a
device's latest plays, weighted by how often they do and by how recent the plays are, become its candidates. They
have the shape of the candidates that the filter of shown items takes.

A device may hold any share of all plays, as a placeholder MAC does. So plays are put in order within each hour, and
hours are joined by their first few plays only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions.common import MICROS_PER_HOUR, present_key, utc_midnight
from tagloom.operators.ranking import top_n_per_group
from tagloom.plans.recommend import exclude_seen
from tagloom.session import new_work_dir
from tagloom.sources.tables import read_table

#: Weights and chances are summed as whole numbers of this part, so that reruns give the same scores to the last digit.
UNIT = 1_000_000_000


def known_plays(plays: DataFrame) -> DataFrame:
    """Each play of a known item on a known device once, with its MAC in lower case."""
    mac = F.lower(F.trim("mac"))
    known = plays.where(present_key(mac) & F.col("item_id").isNotNull() & F.col("started_at").isNotNull())
    return known.select("play_id", mac.alias("mac"), "item_id", "started_at").dropDuplicates(["play_id"])


def written_once(rows: DataFrame, label: str) -> DataFrame:
    """The rows from files in a new work folder, so that several readers don't each derive them again."""
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_next_items(plays: DataFrame, reach: int) -> DataFrame:
    """Per play its ``item_id`` and the items of the device's next ``reach`` plays, in order, as ``next_items``."""
    hour = F.floor(F.unix_micros("started_at") / F.lit(MICROS_PER_HOUR))
    within = Window.partitionBy("mac", "hour").orderBy("started_at", "play_id")
    after = Window.partitionBy("mac").orderBy("hour").rowsBetween(1, reach)

    def first(items: Column) -> Column:
        return F.slice(items, 1, reach)

    ordered = plays.withColumn("hour", hour).select(
        "mac", "hour", "item_id",
        F.row_number().over(within).alias("place"),
        F.collect_list("item_id").over(within.rowsBetween(1, reach)).alias("same_hour"),
    )
    begins = ordered.where("place = 1").select("mac", "hour", first(F.concat(F.array("item_id"), "same_hour")).alias("begin"))
    later = begins.select("mac", "hour", first(F.flatten(F.collect_list("begin").over(after))).alias("later"))
    return ordered.join(later, ["mac", "hour"]).select("item_id", first(F.concat("same_hour", "later")).alias("next_items"))


def followers(plays: DataFrame, reach: int = 5, kept: int = 100) -> DataFrame:
    """Per ``item_id`` the ``kept`` items that follow it most, the likeliest first, as ``next_items`` and their ``chances``.

    The play right after an item counts fully, the second by a half and so on. Chances are shares of all that follows
    the item; an item doesn't follow itself.
    """
    pairs = with_next_items(plays, reach).select("item_id", F.posexplode("next_items").alias("distance", "next_item"))
    weight = (F.lit(UNIT) / (F.col("distance") + 1)).cast("long")
    counted = pairs.where("item_id != next_item").groupBy("item_id", "next_item").agg(F.sum(weight).alias("weight"))
    counted = written_once(counted, "followers")
    all_of_item = counted.groupBy("item_id").agg(F.sum("weight").alias("all"))
    best = top_n_per_group(counted, ["item_id"], [F.desc("weight"), F.asc("next_item")], kept, spread_col="next_item")
    chance = (F.col("weight") / F.col("all")).alias("chance")
    listed = best.join(all_of_item, "item_id").groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("rank", "next_item", chance))).alias("l"))
    return listed.select("item_id", F.col("l.next_item").alias("next_items"), F.col("l.chance").alias("chances"))


def recommended(plays: DataFrame, latest: int = 5, n: int = 50) -> DataFrame:
    """Per device the ``n`` best items that it hasn't played, with a ``score`` from 0 to 1.

    The score is the mean chance of following the device's ``latest`` plays, in which the last play counts fully, the
    one before by a half and so on. A device gets fewer items if fewer follow its plays.
    """
    plays = written_once(known_plays(plays), "known-plays")
    newest = [F.desc("started_at"), F.desc("play_id")]
    recent = top_n_per_group(plays, ["mac"], newest, latest, spread_col="play_id").select("mac", "item_id", "rank")
    n_plays = plays.groupBy("mac").agg(F.count(F.lit(1)).alias("n_plays"))
    # Whole lists go to the devices, which is far less to move than each follower with its device.
    lists = recent.join(n_plays, "mac").join(followers(plays), "item_id").repartition("mac")
    found = lists.select("mac", "n_plays", "rank", F.inline(F.arrays_zip("next_items", "chances")).alias("item_id", "chance"))
    total = sum(1 / rank for rank in range(1, latest + 1))
    share = (F.col("chance") / F.col("rank") * F.lit(UNIT / total)).cast("long")
    score = F.round(F.sum(share) / F.lit(UNIT), 6).alias("score")
    scored = found.groupBy("mac", "n_plays", "item_id").agg(score)
    # The latest plays of a device have a bounded number of followers, so one window ranks them.
    best_first = Window.partitionBy("mac").orderBy(F.desc("score"), "item_id")
    place = F.row_number().over(best_first)
    # A device has played no more items than it has plays, so what stands further back can't be among its n best.
    near = scored.withColumn("place", place).where(F.col("place") <= F.col("n_plays") + n)
    ranked = exclude_seen(near.select("mac", "item_id", "score"), plays).withColumn("rank", place)
    return ranked.where(F.col("rank") <= n).select("mac", "item_id", "score")


def content_recommendations(spark: SparkSession, tables_dir: str, run_date: str = "2026-03-30") -> DataFrame:
    """The candidates of ``run_date`` for every device, from all plays that started before it."""
    plays = read_table(spark, tables_dir, "content_plays").where(F.col("started_at") < utc_midnight(F.lit(run_date)))
    return recommended(plays).select("mac", "item_id", "score", F.lit(run_date).alias("day"))
