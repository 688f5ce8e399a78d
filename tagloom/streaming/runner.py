"""Running streaming queries over landed files.

Sources are folders of Parquet files read with Structured Streaming's file
source under an explicit schema; the query's checkpoint records which files
were taken in which micro-batch, so a restarted query resumes where it
stopped and never takes a file twice. Sinks written from ``foreachBatch``
overwrite the partitions of their own batch id, so a batch replayed after a
failure rewrites the same rows instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagloom.sources.tables import table_path, table_schema


def file_stream(
    spark: SparkSession,
    folder: str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``name_glob``."""
    schema = spark.read.option("pathGlobFilter", name_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a source table kept as ``<name>.parquet``, one file or a folder that may be partitioned by day."""
    path = table_path(tables_dir, name)
    schema = table_schema(spark, tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    # The source takes a folder as it is, but a single file only by a pattern.
    stream = reader.parquet(path if files.getFileStatus(location).isDirectory() else f"{path}*")
    return stream.select(*schema.names)


def run_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    available_now: bool = True,
):
    """Run ``process`` on each micro-batch; with ``available_now`` stop once all input is taken."""
    writer = stream.writeStream.queryName(name).foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def run_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    name: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
):
    """Write a stream to files exactly once (the file sink keeps its own commit log)."""
    writer = stream.writeStream.queryName(name).format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
