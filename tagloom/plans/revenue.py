"""Payments by product line: monthly revenue and subscriptions that have run out.

Orders name a product as the source database typed it, so names are cleaned first. An order's
price is the price list's entry for that product in force when the order was created.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions.common import MICROS_PER_DAY, present_key, utc_format, utc_instant
from tagloom.functions.text import fold_name, product_name
from tagloom.sources.tables import read_table

UNLISTED = "unlisted"


def price_spans(prices: DataFrame) -> DataFrame:
    """Each product's prices with the time they hold, ``valid_from`` up to ``valid_until`` (null: still).

    Of entries for the same time, that with the greatest ``price_id`` corrects the others.
    """
    entry = F.max(F.struct("price_id", "family", "list_cents", "term_days")).alias("price")
    changes = Window.partitionBy("product_name").orderBy("valid_from")
    return (
        prices.groupBy("product_name", "valid_from")
        .agg(entry)
        .withColumn("valid_until", F.lead("valid_from").over(changes))
        .select("product_name", "valid_from", "valid_until", "price.family", "price.list_cents", "price.term_days")
    )


def priced_orders(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``family``, ``list_cents`` and ``term_days`` in force at ``created_at``; null without a price.

    The join is on the product's name, so each order meets only the few prices of its product.
    """
    p = price_spans(prices).alias("p")
    in_force = (F.col("created_at") >= F.col("valid_from")) & (
        F.col("valid_until").isNull() | (F.col("created_at") < F.col("valid_until"))
    )
    named = orders.withColumn("product", product_name("product_name")).drop("product_name")
    return named.join(p, (F.col("product") == F.col("p.product_name")) & in_force, "left").select(
        *named.columns, F.coalesce("family", F.lit(UNLISTED)).alias("family"), "list_cents", "term_days"
    )


def product_line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of order creation and product line: orders, money taken, refunds and list prices of sales."""
    orders = read_table(spark, tables_dir, "pay_orders").select("product_name", "amount_cents", "status", "created_at")
    status = fold_name("status")

    def total(cents: str, of: str) -> Column:
        return F.coalesce(F.sum(F.when(status == of, F.col(cents))), F.lit(0)).cast("long")

    return (
        priced_orders(orders, read_table(spark, tables_dir, "product_prices"))
        .groupBy(utc_format("created_at", "yyyyMM").alias("month"), "family")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            total("amount_cents", "paid").alias("paid_cents"),
            total("amount_cents", "refunded").alias("refunded_cents"),
            total("list_cents", "paid").alias("list_cents"),
        )
    )


def _chained(terms: DataFrame, keys: list[str]) -> DataFrame:
    """Join terms that follow one another into one for each key.

    A row of ``terms(at, term, ends, orders)`` ends at ``ends`` if nothing ran before it, and runs for
    ``term`` otherwise. So a chain ends at the latest of its rows' own ends, each moved back by the terms
    after it. The result has the same columns and can be chained again.
    """
    later = Window.partitionBy(*keys).orderBy("at").rowsBetween(1, Window.unboundedFollowing)
    moved = terms.withColumn("ends", F.col("ends") + F.coalesce(F.sum("term").over(later), F.lit(0)))
    return moved.groupBy(*keys).agg(
        F.max("at").alias("at"), F.sum("term").alias("term"), F.max("ends").alias("ends"), F.sum("orders").alias("orders")
    )


def subscription_lapses(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-31T00:00:00Z") -> DataFrame:
    """Devices and product lines whose paid terms have all run out by ``as_of``.

    A term starts when it is bought or, if later, when the one before it ends. Terms are chained within
    each day first, so a device with very many orders is spread over tasks.
    """
    orders = (
        read_table(spark, tables_dir, "pay_orders")
        .where(present_key("did") & (F.col("created_at") < utc_instant(as_of)) & (fold_name("status") == "paid"))
        .select("did", "product_name", "created_at")
    )
    at = F.unix_micros("created_at")
    term = F.col("term_days").cast("long") * F.lit(MICROS_PER_DAY)
    terms = (
        priced_orders(orders, read_table(spark, tables_dir, "product_prices"))
        .where("term_days > 0")
        .select(
            "did", "family", F.floor(at / F.lit(MICROS_PER_DAY)).alias("day"),
            at.alias("at"), term.alias("term"), (at + term).alias("ends"), F.lit(1).alias("orders"),
        )
    )
    chains = _chained(_chained(terms, ["did", "family", "day"]), ["did", "family"])
    ended_at = F.timestamp_micros("ends")
    return chains.where(ended_at <= utc_instant(as_of)).select(
        "did", "family", "orders", F.timestamp_micros("at").alias("last_order_at"), ended_at.alias("ended_at")
    )
