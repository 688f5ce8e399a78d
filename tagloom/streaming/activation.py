"""Loading activation files as they land.

Each landed file arrives whole in one micro-batch (the file source takes
whole files), is parsed and validated exactly as the batch ingest does, and
its valid and quarantined records go to day partitions under the batch's
id, so a replayed batch rewrites its own rows. Each batch is reconciled
before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.plans.activation import (
    ACTIVATION_FIELDS,
    ACTIVATION_SCHEMA,
    QUARANTINE_SCHEMA,
    check_reconciled,
    parse_activation,
    quarantined,
    reconcile,
    valid_rows,
)
from tagloom.plans.stores import job_database
from tagloom.sinks import warehouse
from tagloom.sinks.catalog import quote_name
from tagloom.streaming.runner import run_batches, table_stream


class StreamingActivation:
    """Loaded and quarantined activation records, partitioned by day and batch id."""

    def __init__(self, spark: SparkSession, db: str, root: str):
        self.spark = spark
        self.table = f"{db}.activation"
        self.quarantine = f"{db}.activation_quarantine"
        warehouse.create_partitioned_table(
            spark, self.table, f"{ACTIVATION_SCHEMA}, day string, batch_id bigint", "day, batch_id", f"{root}/activation"
        )
        warehouse.create_partitioned_table(
            spark, self.quarantine, f"{QUARANTINE_SCHEMA}, batch_id bigint", "day, batch_id",
            f"{root}/activation_quarantine",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_activation(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).checkpoint(eager=True)
        warehouse.overwrite_partitions(valid_rows(parsed).withColumn("batch_id", F.lit(batch_id).cast("long")), self.table)
        warehouse.overwrite_partitions(
            quarantined(parsed).withColumn("batch_id", F.lit(batch_id).cast("long")), self.quarantine
        )
        loaded = self.spark.table(quote_name(self.table)).where(F.col("batch_id") == F.lit(batch_id))
        check_reconciled(reconcile(parsed, loaded))

    def read(self) -> DataFrame:
        return self.spark.table(quote_name(self.table)).select(*ACTIVATION_FIELDS, "day")


def streaming_csv_ingest(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, store: str | None = None
) -> DataFrame:
    """Load landed activation line files as they arrive; returns the loaded table.

    Each file of the ``csv_lines`` table holds whole landed files, so a
    micro-batch never splits one.
    """
    db, root = job_database(spark, "stream-activation", store)
    store = StreamingActivation(spark, db, root)
    stream = table_stream(spark, tables_dir, "csv_lines", max_files_per_trigger)
    run_batches(stream, store.process, f"{root}/checkpoint", f"activation_{db}")
    return store.read()
