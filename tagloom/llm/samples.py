"""Repeatable row samples of bounded size, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """The part, 0 to ``parts - 1``, in which a document falls for holding rows out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def sampled_ids(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows of ``rows(doc_id, ...)``, one a doc_id, chosen by a hash of the id.

    Equal ids agree on the greatest of their other columns; null ids are left out.
    """
    others = [F.max(c).alias(c) for c in rows.columns if c != "doc_id"]
    distinct = rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n"), *others).drop("_n")
    return distinct.orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(limit)


def with_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """The rows of ``documents`` named in a sample made by ``sampled_ids``, small enough to broadcast."""
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
