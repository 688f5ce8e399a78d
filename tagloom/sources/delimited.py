"""Reading delimited files with a declared schema.

Files are read in parallel with Spark's CSV reader under an explicit
schema (no inference pass). A null marker keeps empty and null values
apart, and ``multi_line`` lets quoted fields span lines, at the cost of
reading each file in one task. The load day of a date-partitioned target
can be added as a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str = ",",
    header: bool = True,
    null_value: str | None = None,
    multi_line: bool = False,
    day: str | None = None,
    day_col: str = "day",
) -> DataFrame:
    """Read delimited text files from any Hadoop path under ``schema``."""
    reader = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("multiLine", str(multi_line).lower())
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    df = reader.csv(path)
    return df.withColumn(day_col, F.lit(day)) if day is not None else df


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, null_value: str = "\\N") -> None:
    """Write delimited UTF-8 text with one header line per file."""
    df.write.option("sep", sep).option("header", str(header).lower()).option("nullValue", null_value).option(
        "encoding", "UTF-8"
    ).csv(path)


def landed_lines(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """The lines of the files under ``folder/day=<yyyy-MM-dd>/``, numbered from 1 in each file.

    With a ``day`` only that folder is read. Large files are read in blocks by many tasks: a line's number
    is its place in the block plus the lines of the blocks before, so only counts are brought together.
    """
    files = spark.read.schema("value string, day string").option("lineSep", "\n").text(folder)
    chosen = files if day is None else files.where(F.col("day") == day)
    lines = chosen.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n_lines"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.withColumn("lines_before", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0))).drop("n_lines")
    line_no = F.col("place") - F.col("first") + F.col("lines_before") + 1
    return lines.join(before, ["file_path", "block"]).select("file_path", line_no.alias("line_no"), "line")
