"""Daily profile cells kept current from the behaviour-log stream.

Each micro-batch is reduced to per-``(mac, day, tag)`` partial totals,
written under its own batch id. The cells of every load day the batch
touched are recomputed from that day's totals and overwrite the day's
qualifier partition of the cell table. Rows arriving late carry their own
load day and update that day's cells.

State stays one partition per day: after the cells are written, the day's
merged totals are stored as a compacted partition under the batch id and
the older partials are dropped. A merge uses the latest compacted totals of
a day plus the raw partials of later batches only, so a crash between the
compaction and the drop double-counts nothing, and a batch replayed after
its compaction is recognised and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import present_key
from tagloom.functions.tags import map_entries
from tagloom.operators.profile import day_qualifier, render_totals, tag_totals
from tagloom.plans.stores import job_database
from tagloom.sinks import warehouse
from tagloom.sinks.catalog import quote_name
from tagloom.streaming.runner import run_batches, table_stream

PARTIAL_SCHEMA = "mac string, tag string, weight bigint, compacted boolean, day string, batch_id bigint"
CELL_SCHEMA = "row_key string, family string, value string, qualifier string"


class StreamingProfile:
    """The partial totals and the cell table of a streaming profile job."""

    def __init__(self, spark: SparkSession, db: str, root: str):
        self.spark = spark
        self.partials = f"{db}.profile_partials"
        self.cells = f"{db}.profile_cells"
        warehouse.create_partitioned_table(
            spark, self.partials, PARTIAL_SCHEMA, "day, batch_id", f"{root}/profile_partials"
        )
        warehouse.create_partitioned_table(spark, self.cells, CELL_SCHEMA, "qualifier", f"{root}/profile_cells")

    def _stored(self) -> DataFrame:
        return self.spark.table(quote_name(self.partials))

    def _already_compacted(self, batch_id: int) -> bool:
        done = self._stored().where((F.col("batch_id") == F.lit(batch_id)) & F.col("compacted")).limit(1)
        return len(done.take(1)) > 0

    def _current_totals(self, days: list[str]) -> DataFrame:
        """Per day: the latest compacted totals plus raw partials of later batches, summed."""
        rows = self._stored().where(F.col("day").isin(days))
        latest = rows.where(F.col("compacted")).groupBy("day").agg(F.max("batch_id").alias("_base"))
        base = F.coalesce(F.col("_base"), F.lit(-1))
        live = rows.join(F.broadcast(latest), "day", "left").where(
            (F.col("compacted") & (F.col("batch_id") == base)) | (~F.col("compacted") & (F.col("batch_id") > base))
        )
        return live.groupBy("mac", "day", "tag").agg(F.sum("weight").alias("weight"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._already_compacted(batch_id):
            return
        rows = batch.where(present_key("mac"))
        partial = tag_totals(rows, ["mac", "day"], map_entries("tags"), keep_tagless_keys=True)
        staged = (
            partial.withColumn("compacted", F.lit(False))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .checkpoint(eager=True)
        )
        warehouse.overwrite_partitions(staged, self.partials)
        days = [r["day"] for r in staged.select("day").distinct().collect()]
        if not days:
            return
        totals = self._current_totals(days).checkpoint(eager=True)
        rendered = render_totals(totals, ["mac", "day"])
        cells = rendered.select(
            F.col("mac").alias("row_key"), F.lit("cf").alias("family"), "value", day_qualifier(F.col("day")).alias("qualifier")
        )
        warehouse.overwrite_partitions(cells, self.cells)
        self._compact(days, batch_id, totals)

    def _compact(self, days: list[str], batch_id: int, totals: DataFrame) -> None:
        """Keep the touched days' totals as this batch's compacted partitions; drop their older partials.

        Nothing is done when the touched days hold no other batch's partials.
        """
        listed = self.spark.sql(f"SHOW PARTITIONS {quote_name(self.partials)}").collect()
        older = []
        for r in listed:
            spec = dict(p.split("=", 1) for p in r["partition"].split("/"))
            if spec["day"] in days and spec["batch_id"] != str(batch_id):
                older.append(spec)
        if not older:
            return
        compacted = totals.withColumn("compacted", F.lit(True)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        warehouse.overwrite_partitions(compacted, self.partials)
        specs = ", ".join(f"PARTITION (day = '{o['day']}', batch_id = {o['batch_id']})" for o in older)
        self.spark.sql(f"ALTER TABLE {quote_name(self.partials)} DROP IF EXISTS {specs}")

    def read(self) -> DataFrame:
        return self.spark.table(quote_name(self.cells)).select("row_key", "family", "qualifier", "value")


def streaming_tag_profile(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, store: str | None = None
) -> DataFrame:
    """Stream the behaviour log into daily profile cells; returns the cells once all input is taken."""
    db, root = job_database(spark, "stream-profile", store)
    store = StreamingProfile(spark, db, root)
    stream = table_stream(spark, tables_dir, "device_events", max_files_per_trigger)
    run_batches(stream, store.process, f"{root}/checkpoint", f"profile_{db}")
    return store.read()
