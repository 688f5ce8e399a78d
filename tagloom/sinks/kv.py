"""Writing key-value records: ``key, fields map<string,string>, expires_at``.

A record's key is ``<table>:<id>``; ``expires_at`` null means no expiry and
a record is live while ``as_of < expires_at``. Shaping, expiry and reads
are plain column expressions, so a dump of any size is filtered where it
lies. Delivery to a key-value server goes through its Spark connector; the
frames here are what such a write stores and such a read returns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.common import col_of

KV_SCHEMA = "key string, fields map<string,string>, expires_at timestamp"


def kv_frame(
    df: DataFrame,
    table: str,
    id_col: str | Column,
    fields: Mapping[str, Column],
    written_at: Column,
    ttl_seconds: int | None = None,
) -> DataFrame:
    """Shape rows into records under ``table``; null fields are not stored.

    Records without any field are not written. With ``ttl_seconds`` the
    record expires that long after ``written_at``.
    """
    entries = F.array(*[F.struct(F.lit(n).alias("k"), v.cast("string").alias("v")) for n, v in fields.items()])
    present = F.filter(entries, lambda e: e["v"].isNotNull())
    expires = (
        F.timestamp_add("SECOND", F.lit(ttl_seconds), written_at) if ttl_seconds is not None else F.lit(None)
    ).cast("timestamp")
    shaped = df.select(
        F.concat(F.lit(f"{table}:"), col_of(id_col).cast("string")).alias("key"),
        F.map_from_entries(present).alias("fields"),
        expires.alias("expires_at"),
    )
    return shaped.where(F.col("key").isNotNull() & (F.size("fields") > 0))


def live(kv: DataFrame, as_of: Column) -> DataFrame:
    """Records not expired at ``as_of``."""
    return kv.where(F.col("expires_at").isNull() | (as_of < F.col("expires_at")))


def purge_expired(kv: DataFrame, as_of: Column) -> DataFrame:
    """The table after removing records whose time to live has passed."""
    return live(kv, as_of)
