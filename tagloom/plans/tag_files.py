"""Loading daily files of device tag records whose columns change over time.

Each file begins with the names of its columns. A load takes every column by its name, fills those that a file lacks with null,
and reports what each file lacks or adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.delimited import by_header
from tagloom.plans.stores import job_database
from tagloom.sinks import warehouse
from tagloom.sinks.catalog import quote_name
from tagloom.sources.delimited import landed_lines

TEXT_COLUMNS = (
    "did tc_version chip city event_tags content_tags source size model app_version pay_tags user_tags province batch"
).split()
FILE_COLUMNS = [*TEXT_COLUMNS[:-1], "updated_at", "batch"]


def load_tag_files(spark: SparkSession, folder: str, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load all files under ``folder/day=<yyyy-MM-dd>/`` into the tag record table; returns it and the report on columns.

    ``updated_at`` is written in ISO form with its offset from UTC. The report has a row for each file.
    """
    db, root = job_database(spark, "tag-files", store)
    table, report_table = f"{db}.device_tag_records", f"{db}.file_columns"
    columns = ", ".join(f"{c} {'timestamp' if c == 'updated_at' else 'string'}" for c in FILE_COLUMNS)
    warehouse.create_partitioned_table(spark, table, f"{columns}, day string", "day", f"{root}/device_tag_records")
    report_columns = "file_path string, missing array<string>, added array<string>, day string"
    warehouse.create_partitioned_table(spark, report_table, report_columns, "day", f"{root}/file_columns")
    lines = landed_lines(spark, folder)
    rows, report = by_header(lines, FILE_COLUMNS)
    typed = rows.withColumn("updated_at", F.to_timestamp("updated_at"))
    warehouse.overwrite_partitions(typed.withColumn("day", F.coalesce(F.to_date("updated_at").cast("string"), F.lit("none"))), table)
    warehouse.overwrite_partitions(report.withColumn("day", F.regexp_extract("file_path", "day=([^/]+)/", 1)), report_table)
    return spark.table(quote_name(table)).drop("day"), spark.table(quote_name(report_table))
