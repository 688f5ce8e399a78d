"""Erasing all data of devices whose owners asked for it, from every table that holds devices.

A request names a device id. The MACs linked to it are erased as well, except placeholders that many devices share. Each table is
written anew without the rows, and the catalog entry then points to the new files; old files are left to the
storage's own clean-up. A run that was stopped can be repeated: tables that are done have nothing more to erase.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import present_key
from tagloom.functions.text import fold_name
from tagloom.plans.stores import job_database
from tagloom.sinks.catalog import drop_table, quote_name
from tagloom.sources.tables import read_table

#: Where each table holds MACs and device ids, as SQL expressions.
DEVICE_KEYS: dict[str, tuple[Sequence[str], Sequence[str]]] = {
    "device_ids": (["mac"], ["did"]),
    "device_events": (["mac"], ["did"]),
    "device_tags": ([], ["did"]),
    "profile_cells": (["row_key"], []),
    "device_reports": (["device.mac"], ["device.did"]),
    "kv_records": (["fields['mac']", "CASE WHEN key LIKE 'device:%' THEN substring(key, 8) END"], ["fields['did']"]),
    "rec_history": (["mac"], []),
    "rec_candidates": (["mac"], []),
    "content_plays": (["mac"], []),
}


class ErasureError(RuntimeError):
    """Rows that should have been erased are still in a table."""


def linked_macs(links: DataFrame, requested: DataFrame, shared_by: int = 50) -> DataFrame:
    """The MACs, in lower case without outer spaces, linked to a requested ``did``; not those linked to more than ``shared_by``."""
    folded = links.select(fold_name("mac").alias("mac"), "did").where(present_key("mac"))
    shared = folded.groupBy("mac").agg(F.countDistinct("did").alias("n")).where(F.col("n") > shared_by)
    return folded.join(requested, "did", "left_semi").select("mac").distinct().join(shared, "mac", "left_anti")


def with_erased(rows: DataFrame, macs: DataFrame, dids: DataFrame, mac_keys: Sequence[str], did_keys: Sequence[str]) -> DataFrame:
    """Add ``_erased``: whether any of a row's keys is to be erased. ``macs(mac)`` and ``dids(did)`` are distinct."""
    keys: list[tuple[Column, DataFrame]] = [(fold_name(F.expr(k)), macs) for k in mac_keys] + [(F.expr(k), dids) for k in did_keys]
    marked = rows.select("*", *[key.alias(f"_key{i}") for i, (key, _) in enumerate(keys)])
    for i, (_, wanted) in enumerate(keys):
        marked = marked.join(wanted.toDF(f"_key{i}").withColumn(f"_hit{i}", F.lit(True)), f"_key{i}", "left")
    hit = F.coalesce(*[F.col(f"_hit{i}") for i in range(len(keys))], F.lit(False))
    return marked.select(*rows.columns, hit.alias("_erased"))


def erase_devices(spark: SparkSession, tables_dir: str, requests: DataFrame, store: str | None = None) -> DataFrame:
    """Erase the devices of ``requests(did)``; returns each table's rows before and the rows erased.

    The tables are those of ``store`` where it has them, and else copies of the source tables.
    """
    db, root = job_database(spark, "erasure", store)
    dids = requests.select("did").where(present_key("did")).distinct().checkpoint()
    # All links count, also those that an earlier, stopped run has erased from the stored table.
    macs = linked_macs(read_table(spark, tables_dir, "device_ids"), dids).checkpoint()
    report = []
    for table, keys in DEVICE_KEYS.items():
        name = f"{db}.{table}"
        rows = spark.table(quote_name(name)) if spark.catalog.tableExists(name) else read_table(spark, tables_dir, table)
        seen = Observation(table)
        counted = with_erased(rows, macs, dids, *keys).observe(
            seen, F.count(F.lit(1)).alias("rows"), F.count_if("_erased").alias("erased")
        )
        path = f"{root}/{table}-{uuid.uuid4().hex[:12]}"
        counted.where("NOT _erased").drop("_erased").write.parquet(path)
        if not with_erased(spark.read.schema(rows.schema).parquet(path), macs, dids, *keys).where("_erased").isEmpty():
            raise ErasureError(f"{table} still holds rows of erased devices")
        drop_table(spark, name)
        spark.catalog.createTable(name, path=path, source="parquet", schema=rows.schema)
        report.append((table, int(seen.get["rows"]), int(seen.get["erased"])))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long")
