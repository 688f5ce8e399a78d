"""Wide-column cells as a DataFrame: ``row_key, family, qualifier, value``.

These are the pure transforms behind the cell table: puts, gets, row
deletes, key-range scans, row assembly and rendering. A cell is identified
by ``(row_key, family, qualifier)``; a put replaces exactly that cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.common import col_of

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]
CELL_KEY = ["row_key", "family", "qualifier"]
CELL_SCHEMA = "row_key string, family string, qualifier string, value string"


def as_cells(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in CELL_COLUMNS])


def rows_to_cells(
    df: DataFrame,
    row_key: str | Column,
    family: str,
    qualifier: str | Column,
    value: str | Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Turn each row into one cell; the qualifier is literal text or a column.

    ``carry`` columns (such as a version time) are kept beside the cell.
    """
    q = F.lit(qualifier) if isinstance(qualifier, str) else qualifier
    return df.select(
        col_of(row_key).cast("string").alias("row_key"),
        F.lit(family).alias("family"),
        q.cast("string").alias("qualifier"),
        col_of(value).cast("string").alias("value"),
        *carry,
    )


def columns_to_cells(
    df: DataFrame, row_key: str, family: str, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """One cell per row and non-null column: the column name is the qualifier.

    Empty strings are values and are kept; ``carry`` columns stay beside the cell.
    """
    stacked = df.select(
        F.col(row_key).cast("string").alias("row_key"),
        *carry,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("c"),
    )
    return stacked.where(F.col("c.value").isNotNull()).select(
        "row_key",
        F.lit(family).alias("family"),
        F.col("c.qualifier").alias("qualifier"),
        F.col("c.value").alias("value"),
        *carry,
    )


def last_put_per_cell(cells: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Resolve several puts to the same cell: the greatest ``order`` wins, then the greater value.

    This is the state a store reaches when the puts are applied in ``order``.
    Null orders sort lowest.
    """
    rank = F.struct(*[col_of(o) for o in order], F.col("value"))
    return cells.groupBy(*CELL_KEY).agg(F.max_by(F.col("value"), rank).alias("value"))


def apply_puts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The table after a batch of puts with one cell per key.

    Each incoming cell replaces the stored cell with the same key or is
    added; every other stored cell stays. Applying a batch twice gives the
    same table.
    """
    kept = stored.join(incoming.select(*CELL_KEY), CELL_KEY, "left_anti")
    return as_cells(kept).unionByName(as_cells(incoming))


def get_rows(cells: DataFrame, keys: DataFrame, key_col: str = "row_key") -> DataFrame:
    """All cells of each named row key, each cell once however often its key is named."""
    wanted = keys.select(F.col(key_col).alias("row_key")).where(F.col("row_key").isNotNull())
    return cells.join(wanted, "row_key", "left_semi")


def delete_rows(cells: DataFrame, keys: DataFrame, key_col: str = "row_key") -> DataFrame:
    """The table without any cell of the named row keys. Null keys delete nothing."""
    doomed = keys.select(F.col(key_col).alias("row_key")).where(F.col("row_key").isNotNull())
    return cells.join(doomed, "row_key", "left_anti")


def key_range(cells: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` in UTF-8 byte order; an empty bound is open.

    The comparison is a plain string comparison, which Spark performs on
    UTF-8 bytes, and it reaches the Parquet scan as a pushed filter.
    """
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cells.where(cond)


def _ranges_per_key(keys: DataFrame, valid: DataFrame) -> DataFrame:
    """Each distinct ``row_key`` that lies in a range, and in how many ``ranges``: those begun less those ended up to it.

    Keys and borders are counted together in order, within stretches of about equal size. Whatever the keys have in
    common, a task holds one stretch, and stretches are joined by one row each.
    """
    borders = valid.selectExpr("stack(2, start, 1L, stop, -1L) AS (row_key, change)")
    points = borders.withColumn("stored", F.lit(False)).union(keys.select("row_key", F.lit(0), F.lit(True)))
    points = points.groupBy("row_key").agg(F.sum("change").alias("change"), F.max("stored").alias("stored"))
    # Where stretches begin is decided anew on each run, so they are kept.
    placed = points.repartitionByRange("row_key").withColumn("stretch", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begun = placed.groupBy("stretch").agg(F.sum("change").alias("change")).select(
        "stretch", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("stretch").orderBy("row_key").rowsBetween(Window.unboundedPreceding, 0)
    counted = placed.withColumn("inside", F.sum("change").over(inside)).join(F.broadcast(begun), "stretch")
    return counted.select("row_key", (F.col("before") + F.col("inside")).alias("ranges"), "stored").where("stored AND ranges > 0").drop("stored")


def in_ranges(cells: DataFrame, ranges: DataFrame) -> DataFrame:
    """Cells whose row key lies in at least one of many ranges ``start <= row_key < stop``, with the number of ``ranges`` it lies in.

    The ranges may overlap. They are counted once for each row key, and its cells are joined to that number.
    """
    valid = ranges.where("start < stop")
    first, last = valid.agg(F.min("start"), F.max("stop")).first()
    if last is None:
        return cells.where("false").withColumn("ranges", F.lit(0).cast("long"))
    near = key_range(cells, first, last).where(F.col("row_key").isNotNull())
    return near.join(_ranges_per_key(near, valid), "row_key").select(*cells.columns, "ranges")


def cells_by_row(cells: DataFrame) -> DataFrame:
    """One row per row key with its cells sorted by family then qualifier."""
    return cells.groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("family", "qualifier", "value"))).alias("cells")
    )


def render_cells(cells: DataFrame) -> DataFrame:
    """Render each cell as ``family:row_key,qualifier:value`` and encode its value as UTF-8."""
    return cells.select(
        *CELL_KEY,
        F.concat_ws("", "family", F.lit(":"), "row_key", F.lit(","), "qualifier", F.lit(":"), "value").alias(
            "rendered"
        ),
        F.encode(F.col("value"), "UTF-8").alias("value_bytes"),
    )


def decode_value(value_bytes: str | Column) -> Column:
    return F.decode(col_of(value_bytes), "UTF-8")
