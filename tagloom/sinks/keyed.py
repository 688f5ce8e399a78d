"""Upserts into keyed stores and document indexes.

A keyed store (wide-row database, search index) replaces what it holds
under a key when a write with that key arrives.

* ``VersionStore`` holds such a store in a catalog table. A write adds its own
  rows and reads take the newest version of each key.
* ``upsert_columns`` computes the state after a write that lacks some columns:
  incoming columns replace the stored ones, others are kept (a column-family
  database).

Within one batch the caller first reduces the rows to one per key, since
nothing orders two writes of the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.sinks.switched import SwitchedTable

#: Partition of the versions that were merged; later batches are numbered from 0.
MERGED = -1


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (nulls lowest).

    ``order`` should end with a column that separates rows left tied, or the
    winner among equal orders is arbitrary.
    """
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), rank).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def upsert_columns(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The store after upserting ``incoming`` (one row per key) into ``stored``."""
    s = stored.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in stored.columns if c not in keys])
    i = incoming.select(*keys, F.lit(True).alias("_in"), *[F.col(c).alias(f"_i_{c}") for c in incoming.columns if c not in keys])
    joined = s.join(i, list(keys), "full_outer")
    cols = []
    for c in [*stored.columns, *[c for c in incoming.columns if c not in stored.columns]]:
        if c in keys:
            cols.append(F.col(c))
        elif c in incoming.columns and c in stored.columns:
            cols.append(F.when(F.col("_in").isNotNull(), F.col(f"_i_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
        elif c in incoming.columns:
            cols.append(F.col(f"_i_{c}").alias(c))
        else:
            cols.append(F.col(f"_s_{c}").alias(c))
    return joined.select(*cols)


class VersionStore:
    """A table with one row per key, partitioned by the batch that wrote each version.

    A write costs as much as its own rows, however large the store is. Once ``merge_at`` batches have
    gathered, they are merged into one, so a row is rewritten once for that many writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str,
        schema: str,
        key: str,
        order: Sequence[str] = (),
        merge_at: int = 32,
    ):
        """``order`` names the columns by which versions are newer; without any the later batch wins."""
        self.key, self.order, self.merge_at = key, [*order, "batch"], merge_at
        self.table = SwitchedTable.open(spark, name, root, f"{schema}, batch bigint", ["batch"])

    def batches(self) -> list[int]:
        return [int(batch) for (batch,) in self.table.partitions()]

    def put(self, rows: DataFrame, batch: int | None = None, writers: int | None = None) -> None:
        """Write ``rows``, one for each key; writing a numbered batch again replaces it.

        ``writers`` sets the number of parallel writers, to limit load on the store.
        """
        stored = self.batches()
        if len(stored) >= self.merge_at:
            self.merge()
            stored = self.batches()
        number = max(stored, default=MERGED) + 1 if batch is None else batch
        arrange = (lambda r: r.repartition(writers)) if writers else None
        self.table.load(self.table.stage(rows.withColumn("batch", F.lit(number).cast("long")), arrange))

    def read(self) -> DataFrame:
        """The newest version of each key."""
        rows = self.table.read()
        newest = latest_per_key(rows, [self.key], self.order) if len(self.batches()) > 1 else rows
        return newest.select(*[c for c in rows.columns if c != "batch"])

    def merge(self) -> None:
        """Keep only the newest versions, in one partition."""
        stored = [(str(batch),) for batch in self.batches()]
        self.table.load(self.table.stage(self.read().withColumn("batch", F.lit(MERGED).cast("long"))), replaced=stored)
