"""Jobs on the key-value dump: table and pattern reads, expiry purge, TTL writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import utc_instant
from tagloom.session import new_work_dir
from tagloom.sinks import kv as kv_sink
from tagloom.sources import kv as kv_source
from tagloom.sources.documents import is_json_object
from tagloom.sources.tables import read_table

SAMPLE_AS_OF = "2026-03-15T00:00:00Z"
PERSON_SCHEMA = [("id", "int"), ("name", "string"), ("age", "int"), ("sex", "string")]


def kv_table_read(
    spark: SparkSession,
    tables_dir: str,
    table: str = "device",
    as_of: str = SAMPLE_AS_OF,
    fields: tuple[str, ...] = ("did", "model", "last_day"),
) -> DataFrame:
    """Live records of one named table with the key id exposed and fields as stored text."""
    kv = read_table(spark, tables_dir, "kv_records")
    return kv_source.read_table(kv, table, utc_instant(as_of), list(fields))


def kv_pattern_read(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = "person:*",
    as_of: str = SAMPLE_AS_OF,
) -> DataFrame:
    """Live records whose key matches a glob, read under an explicit schema."""
    kv = read_table(spark, tables_dir, "kv_records")
    return kv_source.read_pattern(kv, pattern, PERSON_SCHEMA, utc_instant(as_of))


def kv_expired_purge(spark: SparkSession, tables_dir: str, as_of: str = SAMPLE_AS_OF) -> DataFrame:
    """The key-value table after removing records expired at ``as_of``."""
    return kv_sink.purge_expired(read_table(spark, tables_dir, "kv_records"), utc_instant(as_of))


def plain_number(doc: str, path: str) -> Column:
    """A JSON field as text, with numbers in exponent form (``1.0E10``) written out."""
    text, value = F.get_json_object(doc, path), F.try_variant_get(F.try_parse_json(F.col(doc)), path, "variant")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+\z", "")
    exponent = text.contains("E") | text.contains("e")
    return F.when(exponent & (F.schema_of_variant(value) != "STRING"), F.coalesce(digits, text)).otherwise(text)


def person_records(docs: DataFrame, written_at: Column, ttl_seconds: int = 30) -> DataFrame:
    """Person records from user documents: name and age as text, expiring after ``ttl_seconds``."""
    valid = docs.where(is_json_object("doc"))
    return kv_sink.kv_frame(
        valid,
        "person",
        "doc_id",
        {"name": F.get_json_object("doc", "$.name"), "age": plain_number("doc", "$.age")},
        written_at,
        ttl_seconds,
    )


def kv_ttl_write_read(
    spark: SparkSession,
    tables_dir: str,
    written_at: dt.datetime | None = None,
    read_after_seconds: int = 29,
    ttl_seconds: int = 30,
) -> DataFrame:
    """Write person records with a 30 s time to live, then read table ``person`` back.

    The read happens ``read_after_seconds`` after the write time; at 29 s
    every record is live, at 30 s none is.
    """
    t0 = written_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    t0_text = t0.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = person_records(read_table(spark, tables_dir, "user_docs"), utc_instant(t0_text), ttl_seconds)
    path = new_work_dir(spark, "kv-person")
    records.write.parquet(path)
    stored = spark.read.schema(kv_sink.KV_SCHEMA).parquet(path)
    as_of = F.timestamp_add("SECOND", F.lit(read_after_seconds), utc_instant(t0_text))
    return kv_source.read_table(stored, "person", as_of, ["name", "age"])
