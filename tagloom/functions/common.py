"""Small column helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present_key(c: str | Column) -> Column:
    """True for a key that is neither null nor the empty string.

    Keys are compared exactly as stored, so a key of spaces is present.
    """
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(""))


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, computed from its epoch value (no session time zone)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The UTC hour (0-23) of an instant."""
    return F.floor(F.pmod(F.unix_micros(col_of(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_format(ts: str | Column, date_fmt: str) -> Column:
    """Render the UTC date of an instant with a date-only pattern such as ``yyyyMM``."""
    return F.date_format(utc_date(ts), date_fmt)


def utc_midnight(day: str | Column) -> Column:
    """The instant a date starts in UTC."""
    return F.timestamp_micros(F.unix_date(F.to_date(col_of(day))).cast("long") * F.lit(MICROS_PER_DAY))


def parse_utc_timestamp(text: str | Column, fmt: str) -> Column:
    """Parse wall-clock text written in UTC into an instant; text not matching ``fmt`` gives null.

    The text is read with an explicit ``+00:00`` offset, so the session's
    time zone (and its daylight-saving gaps) plays no part.
    """
    return F.try_to_timestamp(F.concat(col_of(text), F.lit("+00:00")), F.lit(f"{fmt}XXX"))


def utc_instant(text: str) -> Column:
    """A literal instant from ISO text such as ``2026-03-15T00:00:00Z``."""
    clean = text.replace("T", " ").rstrip("Z")
    return F.to_timestamp(F.lit(f"{clean}+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Map rows by column name onto a fixed record: missing columns become null, types are cast."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in struct.fields
        ]
    )
