"""Jobs on the wide-column cell table.

The stored profile cells are registered as a cell table in a job's own
catalog database; puts, row deletes and bulk loads write a new version of
the table and switch to it, and the job returns the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import present_key
from tagloom.operators import cells as ops
from tagloom.plans.stores import job_database, profile_store
from tagloom.sinks import catalog
from tagloom.sinks.cells import CellTable
from tagloom.sources.tables import read_table

TAG_FIELDS = [
    "tc_version",
    "chip",
    "city",
    "event_tags",
    "content_tags",
    "source",
    "size",
    "model",
    "app_version",
    "pay_tags",
    "user_tags",
    "province",
]


def model_cells(links: DataFrame) -> DataFrame:
    """One ``ext:model`` cell per MAC from the link table: the latest day wins, then the greater model."""
    rows = links.where(present_key("mac") & F.col("model").isNotNull())
    cells = ops.rows_to_cells(rows, "mac", "ext", "model", F.col("model"), carry=["day"])
    return ops.last_put_per_cell(cells, ["day"])


def cell_put(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Put each MAC's device model into the cell table as an ``ext:model`` cell."""
    links = read_table(spark, tables_dir, "device_ids")
    store = profile_store(spark, tables_dir, "cell_put", store=store)
    store.put(model_cells(links))
    return store.read()


def cell_row_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole cell table as one row per row key with all its cells."""
    return ops.cells_by_row(read_table(spark, tables_dir, "profile_cells"))


def cell_range_scan(
    spark: SparkSession, tables_dir: str, start: str = "3e:", stop: str = "ae:00:00:00:01"
) -> DataFrame:
    """Cells with ``start <= row_key < stop`` in byte order."""
    return ops.key_range(read_table(spark, tables_dir, "profile_cells"), start, stop)


def day_keys(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    """The MACs of one day's link partition, as named row keys."""
    links = read_table(spark, tables_dir, "device_ids").where(F.col("day") == F.lit(day))
    return links.select(F.col("mac").alias("row_key"))


def cell_get(spark: SparkSession, tables_dir: str, day: str = "2026-03-10") -> DataFrame:
    """All cells of the row keys named by one day's links."""
    cells = read_table(spark, tables_dir, "profile_cells")
    return ops.get_rows(cells, day_keys(spark, tables_dir, day))


def cell_delete_rows(
    spark: SparkSession, tables_dir: str, day: str = "2026-03-10", store: str | None = None
) -> DataFrame:
    """Remove every cell of the row keys named by one day's links; returns the table after."""
    store = profile_store(spark, tables_dir, "cell_delete", store=store)
    store.delete_rows(day_keys(spark, tables_dir, day))
    return store.read()


def cell_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell rendered as ``family:row_key,qualifier:value`` with its value as UTF-8 bytes."""
    return ops.render_cells(read_table(spark, tables_dir, "profile_cells"))


def _cell_counts(spark: SparkSession, db: str, names: list[str]) -> DataFrame:
    counts = [
        spark.table(catalog.quote_name(f"{db}.{n}")).agg(F.count(F.lit(1)).alias("cells")).select(
            F.lit(n).alias("table_name"), "cells"
        )
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def cell_table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create cell tables unless they exist: the stored one is kept, a new one starts empty."""
    db, root = job_database(spark, "cell_create")
    CellTable.from_cells(spark, f"{db}.profile_cells", f"{root}/profile_cells", read_table(spark, tables_dir, "profile_cells"))
    # The second round finds both tables and changes nothing.
    for _ in range(2):
        for name in ("profile_cells", "profile_new"):
            CellTable.create(spark, f"{db}.{name}", f"{root}/{name}", family="cf")
    return _cell_counts(spark, db, ["profile_cells", "profile_new"])


def cell_table_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop tables if they exist; dropping a missing table is not an error."""
    db, root = job_database(spark, "cell_drop")
    cells = read_table(spark, tables_dir, "profile_cells")
    CellTable.from_cells(spark, f"{db}.profile_cells", f"{root}/profile_cells", cells)
    CellTable.from_cells(spark, f"{db}.profile_copy", f"{root}/profile_copy", cells)
    for name in ("profile_copy", "profile_copy", "profile_missing"):
        catalog.drop_table(spark, f"{db}.{name}")
    names = ["profile_cells", "profile_copy", "profile_missing"]
    rows = [(n, spark.catalog.tableExists(f"{db}.{n}")) for n in names]
    return spark.createDataFrame(rows, "table_name string, exists boolean")


def device_tags_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device tag records as ``info`` cells, one per device and field, applied as puts in time order.

    Each record puts its non-null fields; the cell keeps the value of the
    latest version that set it, ties going to the greater value.
    """
    tags = read_table(spark, tables_dir, "device_tags")
    cells = ops.columns_to_cells(tags, "did", "info", TAG_FIELDS, carry=["updated_at"])
    return ops.last_put_per_cell(cells, ["updated_at"])
