"""Flattening nested records into leaf columns.

Struct fields become top-level columns named by their path joined with
``_`` (``device.geo.city`` becomes ``device_geo_city``) and keep their
place in the schema. Arrays are exploded with ``explode_outer``: one row
per element, and one row of nulls for a null or empty array or a null
element. Sibling arrays multiply rows, so callers can limit which arrays
are exploded. Maps are left as they are. Two paths that flatten to the
same name raise an error instead of silently shadowing each other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


class NameClashError(ValueError):
    """Two nested paths flatten to the same column name."""


def field(df: DataFrame, name: str) -> Column:
    """A top-level column by its exact name, even when the name holds dots."""
    return df["`" + name.replace("`", "``") + "`"]


def _check_unique(names: list[str]) -> None:
    seen: set[str] = set()
    for n in names:
        if n in seen:
            raise NameClashError(f"flattening gives two columns named {n!r}")
        seen.add(n)


def _lift_structs_once(df: DataFrame, sep: str) -> tuple[DataFrame, bool]:
    cols: list[Column] = []
    names: list[str] = []
    changed = False
    for f in df.schema.fields:
        if isinstance(f.dataType, StructType):
            changed = True
            for sub in f.dataType.fields:
                name = f"{f.name}{sep}{sub.name}"
                cols.append(field(df, f.name).getField(sub.name).alias(name))
                names.append(name)
        else:
            cols.append(field(df, f.name).alias(f.name))
            names.append(f.name)
    _check_unique(names)
    return (df.select(*cols) if changed else df), changed


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Lift every nested struct field to a top-level column; arrays and maps stay."""
    changed = True
    while changed:
        df, changed = _lift_structs_once(df, sep)
    return df


def explode_keep_empty(df: DataFrame, column: str) -> DataFrame:
    """One row per element of ``column``; one null row for a null or empty array."""
    cols = [
        F.explode_outer(field(df, f.name)).alias(f.name) if f.name == column else field(df, f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def flatten_nested(df: DataFrame, sep: str = "_", explode: Iterable[str] | None = None) -> DataFrame:
    """Flatten structs and explode arrays until only leaves (and maps) remain.

    ``explode`` limits exploding to the named top-level arrays (after struct
    lifting); by default every array is exploded, at every nesting level.
    """
    allowed = set(explode) if explode is not None else None
    while True:
        df = flatten_structs(df, sep)
        target = next(
            (
                f.name
                for f in df.schema.fields
                if isinstance(f.dataType, ArrayType) and (allowed is None or f.name in allowed)
            ),
            None,
        )
        if target is None:
            return df
        df = explode_keep_empty(df, target)
