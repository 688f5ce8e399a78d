"""Hashes that tell whether rows, or whole tables of rows, are the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: str = "") -> Column:
    """A 64-bit hash of the named columns' values; hashes of different seeds are independent.

    Spark skips nulls when it hashes several columns, so the places of the nulls go in as well. Maps can't be hashed.
    """
    named = [F.col(f"`{c}`") for c in columns]
    nulls = F.concat(*[F.when(c.isNull(), "n").otherwise("v") for c in named])
    return F.xxhash64(F.lit(seed), nulls, *named)


def bag_hash(columns: Sequence[str]) -> Column:
    """Aggregate: a hash of a bag of rows. It depends on how often each row occurs, but not on their order."""
    return F.coalesce(F.sum(row_hash(columns).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
