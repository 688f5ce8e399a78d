"""Reading key-value records by table or by key pattern.

Reads keep only live records (``as_of < expires_at`` or no expiry) and
take fields by exact name from the record's map; a field never written is
null. Both are filters and projections that run where the rows lie.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.sinks.kv import live


def key_id() -> Column:
    """The key text after the first ``:``."""
    return F.col("key").substr(F.instr(F.col("key"), ":") + 1, F.length("key"))


def read_table(kv: DataFrame, table: str, as_of: Column, field_names: list[str], id_col: str = "id") -> DataFrame:
    """Live records of one table with the id exposed and the named fields as stored text."""
    rows = live(kv, as_of).where(F.col("key").startswith(f"{table}:"))
    return rows.select(
        key_id().alias(id_col), *[F.try_element_at("fields", F.lit(n)).alias(n) for n in field_names]
    )


def glob_to_regex(pattern: str) -> str:
    """A whole-key regular expression for a glob where ``*`` is any text and ``?`` one character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return r"(?s)\A" + "".join(out) + r"\z"


def _typed(text: Column, type_name: str) -> Column:
    if type_name in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(type_name))
    if type_name == "string":
        return text
    return text.try_cast(type_name)


def read_pattern(kv: DataFrame, pattern: str, schema: list[tuple[str, str]], as_of: Column) -> DataFrame:
    """Live records whose whole key matches a glob, with fields read under an explicit schema.

    Integer fields hold the value of plain integer text and are null for
    anything else; fields never written are null.
    """
    rows = live(kv, as_of).where(F.col("key").rlike(glob_to_regex(pattern)))
    return rows.select(
        "key", *[_typed(F.try_element_at("fields", F.lit(n)), t).alias(n) for n, t in schema]
    )
