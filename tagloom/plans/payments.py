"""Payment-order transfers between the relational source and the warehouse.

The snapshot import copies the whole order table into one warehouse day
partition with delimiter characters stripped from text; the change feed
compares two such copies, so that other stores take only what changed; the query export
saves a query's result as tab-delimited UTF-8 text. In production the
source is read with :func:`tagloom.sources.jdbc.read_table_parallel`;
these jobs take the same rows from the tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import utc_instant
from tagloom.functions.text import strip_delimiters_all
from tagloom.operators.changes import changes
from tagloom.plans.stores import job_database
from tagloom.session import new_work_dir
from tagloom.sinks import warehouse
from tagloom.sinks.catalog import quote_name
from tagloom.sources.tables import read_table

ORDER_SCHEMA = (
    "order_id bigint, mac string, did string, product_name string, amount_cents bigint, "
    "status string, created_at timestamp, updated_at timestamp"
)
EXPORT_SCHEMA = "order_id bigint, mac string, amount_cents bigint, created_at timestamp"
EXPORT_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def snapshot_rows(orders: DataFrame, day: str) -> DataFrame:
    """The orders with delimiter characters stripped from text and the partition day added."""
    return strip_delimiters_all(orders).withColumn("day", F.lit(day))


def pay_orders_snapshot_import(
    spark: SparkSession, tables_dir: str, day: str = "2026-03-31", store: str | None = None
) -> DataFrame:
    """Copy all orders into partition ``day`` of the warehouse order table; returns that partition.

    Only partition ``day`` is overwritten, so a rerun gives the same partition.
    """
    snapshots = OrderSnapshots(spark, store)
    snapshots.add(read_table(spark, tables_dir, "pay_orders"), day)
    return snapshots.rows(day)


class OrderSnapshots:
    """Full copies of the order table, each in a day partition of one warehouse table."""

    def __init__(self, spark: SparkSession, store: str | None = None):
        db, root = job_database(spark, "orders-snapshot", store)
        self.spark, self.name = spark, f"{db}.pay_orders"
        warehouse.create_partitioned_table(spark, self.name, f"{ORDER_SCHEMA}, day string", "day", f"{root}/pay_orders")

    def add(self, orders: DataFrame, day: str) -> None:
        """Keep a copy under its day, with delimiter characters stripped from text; a rerun replaces it."""
        warehouse.overwrite_partitions(snapshot_rows(orders, day), self.name)

    def rows(self, day: str) -> DataFrame:
        return self.spark.table(quote_name(self.name)).where(F.col("day") == F.lit(day))

    def changes(self, old_day: str, new_day: str) -> DataFrame:
        """One row for each order that was inserted, updated or deleted between two copies."""
        return changes(self.rows(old_day).drop("day"), self.rows(new_day).drop("day"), ["order_id"])


def paid_orders_of_month(orders: DataFrame, start: str = "2026-03-01", end: str = "2026-04-01") -> DataFrame:
    """The export query: paid orders created in ``[start, end)`` UTC."""
    lo, hi = utc_instant(f"{start}T00:00:00Z"), utc_instant(f"{end}T00:00:00Z")
    return orders.where(
        (F.col("status") == F.lit("paid")) & (F.col("created_at") >= lo) & (F.col("created_at") < hi)
    ).select("order_id", "mac", "amount_cents", "created_at")


def export_delimited(df: DataFrame, path: str) -> None:
    """Write tab-delimited UTF-8 text with one header line per file and ``\\N`` for null."""
    df.write.options(**EXPORT_OPTIONS).csv(path)


def read_delimited_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.options(**EXPORT_OPTIONS, multiLine="true").schema(schema).csv(path)


def pay_orders_query_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the paid-orders query, export it as tab-delimited text and read the files back."""
    result = paid_orders_of_month(read_table(spark, tables_dir, "pay_orders"))
    path = new_work_dir(spark, "orders-export")
    export_delimited(result, path)
    return read_delimited_export(spark, path, EXPORT_SCHEMA)
