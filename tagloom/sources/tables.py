"""Reading the warehouse's source tables.

A tables folder holds each table as Parquet, in one file or in a folder that
may be partitioned by day. ``catalog:<database>`` in place of a folder names
tables of the catalog. Reads are lazy; filters and projections applied
afterwards reach the Parquet scan, so a job that needs one day and three
columns reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CATALOG = "catalog:"

#: Tables kept in day partitions. A path gives the day as a date and last; the schema keeps it text and in place.
DAY_TABLES = {
    "device_events": (
        "event_id bigint, mac string, did string, day string, event_time timestamp, received_at timestamp, "
        "event_type string, content_id string, duration_s int, tags map<string,int>, app_version string, props string"
    ),
    "device_ids": "mac string, did string, day string, model string, source string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_schema(spark: SparkSession, tables_dir: str, name: str) -> StructType:
    """A table's declared schema, or that of its files."""
    if name in DAY_TABLES:
        return StructType.fromDDL(DAY_TABLES[name])
    return spark.read.parquet(table_path(tables_dir, name)).schema


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table by name from a tables folder or a catalog database."""
    if tables_dir.startswith(CATALOG):
        table = spark.table(f"`{tables_dir.removeprefix(CATALOG)}`.`{name}`")
        return table.select(*StructType.fromDDL(DAY_TABLES[name]).names) if name in DAY_TABLES else table
    schema = table_schema(spark, tables_dir, name)
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(*schema.names)


def table_scan(spark: SparkSession, sql_text: str, args: dict | None = None) -> DataFrame:
    """Run a catalog query, with named parameters bound rather than pasted in."""
    return spark.sql(sql_text, args=args or None)


def range_keys(spark: SparkSession, first: int, last: int, name: str = "key", partitions: int | None = None) -> DataFrame:
    """Keys ``first`` to ``last`` inclusive as text, generated in parallel by the executors."""
    return spark.range(first, last + 1, numPartitions=partitions).select(F.col("id").cast("string").alias(name))
