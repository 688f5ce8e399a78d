"""Loading landed activation files into the warehouse and relational targets.

Activation files land as comma-delimited text with the header
``mac,did,model,province,city,activated_at,price_cents`` under
``landing/activation/day=<yyyy-MM-dd>/``. A record is valid when it has
exactly seven fields, ``activated_at`` is ``yyyy-MM-dd HH:mm:ss`` (UTC) and
``price_cents`` is empty or a 64-bit integer; every other record is quarantined
with its file, starting line and the first failing check. A load is
reconciled before it counts: per day, parsed records must equal loaded
plus quarantined rows, and the loaded rows must hold what was parsed. A table
can be checked against its files again later, and the days that differ reloaded.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import parse_utc_timestamp
from tagloom.functions.dates import days_between
from tagloom.functions.rowhash import row_hash
from tagloom.operators import delimited as dl
from tagloom.operators.changes import bag_summary, differences
from tagloom.plans.stores import job_database
from tagloom.sinks import warehouse
from tagloom.sinks.catalog import quote_name
from tagloom.sources.delimited import landed_lines
from tagloom.sources.tables import read_table

log = logging.getLogger(__name__)

ACTIVATION_FIELDS = ["mac", "did", "model", "province", "city", "activated_at", "price_cents"]
ACTIVATION_SCHEMA = (
    "mac string, did string, model string, province string, city string, "
    "activated_at timestamp, price_cents bigint"
)
LANDING = "landing/activation"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
QUARANTINE_SCHEMA = "file_path string, line_no bigint, record string, reason string, day string"


class ReconcileError(RuntimeError):
    """A table that doesn't hold the records parsed from its files."""


def parse_activation(lines: DataFrame, chunk_rows: int = dl.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every data record with its typed fields, path day and rejection reason (null when valid)."""
    records = dl.assemble_records(lines, chunk_rows=chunk_rows)
    fields = dl.split_fields("record")
    withf = records.select("file_path", "line_no", "record", fields.alias("_f"))
    text = {name: dl.unquote(dl.field_at(F.col("_f"), i)) for i, name in enumerate(ACTIVATION_FIELDS)}
    activated = parse_utc_timestamp(text["activated_at"], TIME_FORMAT)
    price = text["price_cents"]
    cents = F.when(dl.integer_text(price), price.try_cast("long"))
    reason = dl.first_failure(
        [
            ("field_count", F.size("_f") != F.lit(len(ACTIVATION_FIELDS))),
            ("bad_time", activated.isNull()),
            ("bad_price", price.isNotNull() & cents.isNull()),
        ]
    )
    return withf.select(
        "file_path",
        "line_no",
        "record",
        *[text[n].alias(n) for n in ACTIVATION_FIELDS[:5]],
        activated.alias("activated_at"),
        cents.alias("price_cents"),
        dl.path_value("file_path", "day").alias("day"),
        reason.alias("reason"),
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*ACTIVATION_FIELDS, "day")


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "record", "reason", "day")


def reconcile(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per day: parsed records against loaded and quarantined rows, and whether the loaded rows are the parsed ones.

    Content is compared by a hash that doesn't depend on the order of rows, summed in the pass that counts them.
    """
    content = [*ACTIVATION_FIELDS]
    valid_hash = F.when(F.col("reason").isNull(), row_hash(content)).cast("decimal(38,0)")
    source = parsed.groupBy("day").agg(
        F.count(F.lit(1)).alias("source_records"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined_rows"),
        F.coalesce(F.sum(valid_hash), F.lit(0)).alias("source_hash"),
    )
    joined = source.join(bag_summary(loaded.select(*content, "day"), "day", "loaded"), "day", "left")
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("long")
    return joined.select(
        "day",
        F.col("source_records").cast("long").alias("source_records"),
        loaded_rows.alias("loaded_rows"),
        F.col("quarantined_rows").cast("long").alias("quarantined_rows"),
        (F.col("source_records") == loaded_rows + F.col("quarantined_rows")).alias("matches"),
        (F.col("source_hash") == F.coalesce("loaded_hash", F.lit(0))).alias("same_content"),
    )


def file_days(lines: DataFrame) -> DataFrame:
    """Every day that appears in a landed file path, whether or not its files hold records."""
    return lines.select(dl.path_value("file_path", "day").alias("day")).distinct()


def check_reconciled(report: DataFrame) -> DataFrame:
    """Raise when any day differs in its counts or its content; returns the counts."""
    bad = report.where(~(F.col("matches") & F.col("same_content"))).select("day").limit(20).collect()
    if bad:
        raise ReconcileError(f"load does not reconcile for days {[r['day'] for r in bad]}")
    return report.drop("same_content")


class ActivationWarehouse:
    """The activation table (partitioned by day) and its quarantine table, in one database."""

    def __init__(self, spark: SparkSession, db: str, root: str):
        self.spark = spark
        self.table = f"{db}.activation"
        self.quarantine = f"{db}.activation_quarantine"
        warehouse.create_partitioned_table(
            spark, self.table, f"{ACTIVATION_SCHEMA}, day string", "day", f"{root}/activation"
        )
        warehouse.create_partitioned_table(
            spark, self.quarantine, QUARANTINE_SCHEMA, "day", f"{root}/activation_quarantine"
        )

    def load(self, lines: DataFrame) -> DataFrame:
        """Parse, load valid rows and quarantine the rest, replacing every day of the input.

        A day that has no valid rows now, or no rejected ones, loses what an earlier load left.

        The parse is checkpointed once, to the shared checkpoint folder, so
        the load, the quarantine and the reconciliation read the same
        records. Returns the reconciliation
        report after checking it.
        """
        staged = parse_activation(lines).checkpoint(eager=True)
        all_days = file_days(lines)
        in_input = {r["day"] for r in all_days.collect()}
        for rows, table in ((valid_rows(staged), self.table), (quarantined(staged), self.quarantine)):
            warehouse.overwrite_partitions(rows, table)
            for day in sorted(in_input - {r["day"] for r in rows.select("day").distinct().collect()}):
                warehouse.drop_partition(self.spark, table, day)
        days = staged.select("day").distinct()
        loaded = self.spark.table(quote_name(self.table)).join(days, "day", "left_semi")
        report = reconcile(staged, loaded)
        report = all_days.join(report, "day", "left").select(
            "day",
            F.coalesce("source_records", F.lit(0)).cast("long").alias("source_records"),
            F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
            F.coalesce("quarantined_rows", F.lit(0)).cast("long").alias("quarantined_rows"),
            F.coalesce("matches", F.lit(True)).alias("matches"),
            F.coalesce("same_content", F.lit(True)).alias("same_content"),
        )
        return check_reconciled(report)

    def load_day(self, lines: DataFrame, day: str, keep_days: int) -> None:
        """Load one day's lines; if that leaves the day with rows, drop the partition ``keep_days`` before it."""
        self.load(lines)
        dropped = warehouse.apply_retention(self.spark, self.table, day, keep_days)
        log.info("retention dropped %s", dropped)

    def repair(self, lines: DataFrame) -> DataFrame:
        """Check the table against its landed files by content, and reload the days that differ.

        A first pass over both compares a count and a hash per day. Rows are only compared for days that
        differ: per day of the files, how many the table lacked and how many it had beyond them, each repeat counted.
        """
        source = valid_rows(parse_activation(lines)).checkpoint()
        summary = bag_summary(source, "day", "source").join(bag_summary(self.rows(), "day", "table"), "day", "left").checkpoint()
        differs = ~F.col("source_hash").eqNullSafe(F.col("table_hash")) | ~F.col("source_rows").eqNullSafe(F.col("table_rows"))
        days = [r.day for r in summary.where(differs).select("day").collect()]
        changed = F.col("day").isin(days)
        found = differences(source.where(changed), self.rows().where(changed), "day").checkpoint()
        warehouse.overwrite_partitions(source.where(changed), self.table)
        left = bag_summary(self.rows(), "day", "left")
        still = summary.join(left, "day", "left").where(
            ~F.col("source_hash").eqNullSafe(F.col("left_hash")) | ~F.col("source_rows").eqNullSafe(F.col("left_rows"))
        )
        if bad := [r.day for r in still.select("day").limit(20).collect()]:
            raise ReconcileError(f"reloaded days still differ from their files: {bad}")
        counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("source_rows", "table_rows", "missing", "surplus")]
        report = summary.join(found, "day", "left").select("day", *counts)
        return report.withColumn("reloaded", (F.col("missing") > 0) | (F.col("surplus") > 0))

    def rows(self, day: str | None = None) -> DataFrame:
        table = self.spark.table(quote_name(self.table))
        return table if day is None else table.where(F.col("day") == F.lit(day))


def activation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines")


def activation_csv_ingest(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load all landed activation files into the day-partitioned table; returns the loaded rows."""
    db, root = job_database(spark, "activation", store)
    wh = ActivationWarehouse(spark, db, root)
    wh.load(activation_lines(spark, tables_dir))
    return wh.rows()


def activation_csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed records of the landed files with their place and the reason."""
    return quarantined(parse_activation(activation_lines(spark, tables_dir))).drop("day")


def activation_load_reconcile(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Load the landed files and report, per day, parsed against loaded and quarantined rows."""
    db, root = job_database(spark, "activation-check", store)
    wh = ActivationWarehouse(spark, db, root)
    return wh.load(activation_lines(spark, tables_dir))


def _relational_target(spark: SparkSession, label: str) -> str:
    db, _ = job_database(spark, label)
    name = f"{db}.activations"
    spark.sql(f"CREATE TABLE {quote_name(name)} ({ACTIVATION_SCHEMA}) USING parquet")
    return name


def activation_relational_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty the target table, keeping its definition, then load every valid record."""
    name = _relational_target(spark, "relational-full")
    valid = valid_rows(parse_activation(activation_lines(spark, tables_dir))).drop("day").checkpoint(eager=True)
    warehouse.append_rows(valid, name)
    warehouse.truncate(spark, name)
    warehouse.append_rows(valid, name)
    return spark.table(quote_name(name))


def activation_relational_append(
    spark: SparkSession, tables_dir: str, existing_before: str = "2026-03-15"
) -> DataFrame:
    """Append every valid record to a target that already holds the early files' records."""
    name = _relational_target(spark, "relational-append")
    valid = valid_rows(parse_activation(activation_lines(spark, tables_dir))).checkpoint(eager=True)
    warehouse.append_rows(valid.where(F.col("day") < F.lit(existing_before)).drop("day"), name)
    warehouse.append_rows(valid.drop("day"), name)
    return spark.table(quote_name(name))


def daily_activation_load(
    spark: SparkSession,
    tables_dir: str,
    run_date: str = "2026-03-12",
    keep_days: int = 3,
    store: str | None = None,
) -> DataFrame:
    """The scheduled load for one run date: ingest that day's files, reconcile, then apply retention.

    Only files under ``day=<run_date>`` are read; only partition
    ``run_date`` is overwritten, so a rerun after a failure gives the same
    table. Retention runs only after a reconciled load with rows.
    """
    lines = activation_lines(spark, tables_dir).where(F.col("file_path").startswith(f"{LANDING}/day={run_date}/"))
    db, root = job_database(spark, "activation-daily", store)
    wh = ActivationWarehouse(spark, db, root)
    wh.load_day(lines, run_date, keep_days)
    return wh.rows(run_date)


def activation_month_load(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2026-03-01",
    end: str = "2026-03-31",
    keep_days: int = 3,
    store: str | None = None,
) -> DataFrame:
    """Run the daily load for each day of ``[start, end)`` on one table; returns what retention leaves in it.

    Reads the files landed under ``landing/activation/day=<yyyy-MM-dd>/`` of the tables folder, each day's
    folder once.
    """
    db, root = job_database(spark, "activation-month", store)
    wh = ActivationWarehouse(spark, db, root)
    for day in days_between(start, end):
        wh.load_day(landed_lines(spark, f"{tables_dir.rstrip('/')}/{LANDING}", day), day, keep_days)
    return wh.rows()
