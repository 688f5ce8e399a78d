"""Date-partitioned warehouse tables: partition overwrite, drop, audit and retention.

Tables are Parquet catalog tables partitioned by a ``day`` text column.
Writes overwrite only the partitions present in the written rows (dynamic
partition overwrite), so a rerun of one day never touches another.
Partition listings come from the catalog; row counts come from the data,
because an empty Parquet file still has bytes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.sinks.catalog import quote_name


def create_partitioned_table(
    spark: SparkSession, name: str, schema_ddl: str, partition_col: str, location: str
) -> None:
    """Create an external Parquet table partitioned by ``partition_col`` unless it exists."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({schema_ddl}) USING parquet "
        f"PARTITIONED BY ({partition_col}) LOCATION '{location}'"
    )


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay."""
    spark = df.sparkSession
    target_cols = spark.table(quote_name(name)).columns
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.select(*target_cols).write.option("partitionOverwriteMode", "dynamic").insertInto(
            quote_name(name), overwrite=True
        )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows to a table; existing rows stay."""
    target_cols = df.sparkSession.table(quote_name(name)).columns
    df.select(*target_cols).write.insertInto(quote_name(name), overwrite=False)


def truncate(spark: SparkSession, name: str) -> None:
    """Remove all rows, keeping the table's definition."""
    spark.sql(f"TRUNCATE TABLE {quote_name(name)}")


def partitions(spark: SparkSession, name: str, partition_col: str = "day") -> DataFrame:
    """The partitions the catalog lists, as one ``partition_col`` column."""
    listed = spark.sql(f"SHOW PARTITIONS {quote_name(name)}")
    return listed.select(F.regexp_extract("partition", f"{partition_col}=([^/]*)", 1).alias(partition_col))


def partition_row_counts(
    spark: SparkSession,
    name: str,
    partition_col: str = "day",
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Rows per partition, counted from the data, for partitions in ``[start, end)``.

    The bounds prune partitions before any file is opened; the count reads
    no columns, only Parquet footers.
    """
    table = spark.table(quote_name(name))
    if start is not None:
        table = table.where(F.col(partition_col) >= F.lit(start))
    if end is not None:
        table = table.where(F.col(partition_col) < F.lit(end))
    return table.groupBy(partition_col).agg(F.count(F.lit(1)).alias("rows"))


def drop_partition(spark: SparkSession, name: str, value: str, partition_col: str = "day") -> None:
    """Drop one partition if it exists; a missing partition is not an error."""
    spark.sql(f"ALTER TABLE {quote_name(name)} DROP IF EXISTS PARTITION ({partition_col} = '{value}')")


def drop_partitions_matching(
    spark: SparkSession, name: str, spec: dict[str, str], keep: dict[str, str] | None = None
) -> int:
    """Drop every partition whose values equal ``spec``, except those also matching ``keep``.

    Returns how many partitions were dropped.
    """
    where = ", ".join(f"{k} = '{v}'" for k, v in spec.items())
    listed = [r["partition"] for r in spark.sql(f"SHOW PARTITIONS {quote_name(name)} PARTITION ({where})").collect()]
    specs = []
    for text in listed:
        parts = [p.split("=", 1) for p in text.split("/")]
        if keep and all(dict(parts).get(k) == v for k, v in keep.items()):
            continue
        specs.append("PARTITION (" + ", ".join(f"{k} = '{v}'" for k, v in parts) + ")")
    if not specs:
        return 0
    spark.sql(f"ALTER TABLE {quote_name(name)} DROP IF EXISTS {', '.join(specs)}")
    return len(specs)


def partition_has_rows(spark: SparkSession, name: str, value: str, partition_col: str = "day") -> bool:
    """Whether a partition exists and holds at least one row (one row is read at most)."""
    rows = spark.table(quote_name(name)).where(F.col(partition_col) == F.lit(value)).limit(1)
    return len(rows.take(1)) > 0


def apply_retention(
    spark: SparkSession, name: str, run_date: str, keep_days: int = 3, partition_col: str = "day"
) -> str | None:
    """Drop the partition ``keep_days`` before ``run_date``, only if the run's partition holds rows.

    Returns the dropped day, or None when the guard kept everything. Exactly
    one day is dropped; older days are not swept.
    """
    if not partition_has_rows(spark, name, run_date, partition_col):
        return None
    old = (dt.date.fromisoformat(run_date) - dt.timedelta(days=keep_days)).isoformat()
    drop_partition(spark, name, old, partition_col)
    return old


def partition_audit(
    spark: SparkSession,
    name: str,
    days: DataFrame,
    partition_col: str = "day",
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """For each expected day: whether its partition exists, holds rows, and how many.

    ``days`` has one text column ``day``. Counts are one row per partition,
    so the joins are small whatever the table's size.
    """
    listed = partitions(spark, name, partition_col).withColumnRenamed(partition_col, "day").withColumn(
        "_listed", F.lit(True)
    )
    counts = partition_row_counts(spark, name, partition_col, start, end).withColumnRenamed(partition_col, "day")
    out = days.select("day").join(listed, "day", "left").join(counts, "day", "left")
    return out.select(
        "day",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("exists"),
        (F.coalesce(F.col("rows"), F.lit(0)) > 0).alias("has_rows"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("row_count"),
    )
