"""Relational sources and targets through Spark's JDBC data source.

Reads split a table over ``num_partitions`` parallel queries on a numeric
column, or run a caller's query as a subquery. Writes either empty the
target first (``truncate`` keeps the table's definition) or append.
Connection settings are always supplied by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table with ``num_partitions`` range queries on ``column``."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run a query on the database and return its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str,
    properties: dict[str, str] | None = None,
) -> None:
    """Load rows into a table: ``mode`` is ``full`` (empty it first) or ``append``."""
    if mode not in ("full", "append"):
        raise ValueError("mode must be 'full' or 'append'")
    writer = df.write.option("truncate", "true") if mode == "full" else df.write
    writer.jdbc(url, table, mode="overwrite" if mode == "full" else "append", properties=properties or {})
