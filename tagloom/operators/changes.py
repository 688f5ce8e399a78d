"""Differences between two versions of a table.

``changes`` takes full copies with a key and gives the inserts, updates and deletes between them. It first compares one
short row per key: the key with a hash of its other columns. Only the keys that differ are then looked up in the
copies, so the wide rows of a copy that hardly changed are never shuffled.

``differences`` takes tables without a key, as bags of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.rowhash import bag_hash, row_hash


def changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What turns ``old`` into ``new``: its rows with a ``change`` of insert, update or delete after the keys.

    Both have the same columns and one row a key, and keys are never null. Inserts and updates carry the new row, deletes the old one.
    Two nulls are equal, a null and a value differ.
    """
    values = [c for c in new.columns if c not in keys]
    content = F.struct(row_hash(values, "first"), row_hash(values, "second"))
    nothing = F.lit(None).cast("struct<a:bigint,b:bigint>")
    sides = old.select(*keys, content.alias("before"), nothing.alias("after")).union(
        new.select(*keys, nothing.alias("before"), content.alias("after"))
    )
    kind = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    changed = (
        sides.groupBy(*keys)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .select(*keys, kind.alias("change"))
    )
    return new.join(changed.where("change != 'delete'"), list(keys)).select(*keys, "change", *values).union(
        old.join(changed.where("change = 'delete'"), list(keys)).select(*keys, "change", *values)
    )


def applied(old: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The copy that results from applying ``changes`` to the old one."""
    kept = old.join(changed.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changed.where("change != 'delete'").drop("change"))


def bag_summary(rows: DataFrame, by: str, prefix: str) -> DataFrame:
    """Rows per value of ``by`` and a hash of their content, as ``<prefix>_rows`` and ``<prefix>_hash``."""
    content = [c for c in rows.columns if c != by]
    return rows.groupBy(by).agg(F.count(F.lit(1)).alias(f"{prefix}_rows"), bag_hash(content).alias(f"{prefix}_hash"))


def differences(source: DataFrame, table: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``: rows of ``source`` missing in ``table`` and rows that it has beyond them. Repeated rows count."""
    columns = source.columns
    both = source.withColumn("n", F.lit(1)).union(table.select(*columns, F.lit(-1)))
    lacking = both.groupBy(*columns).agg(F.sum("n").alias("n"))
    return lacking.groupBy(by).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("surplus")
    )
