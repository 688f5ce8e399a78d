"""Merging tag entries per key and shaping them into profile cells.

The merge runs as two aggregations. The first sums weights per
``(key..., tag)``; Spark computes it partially before the shuffle, so a hot
key (a placeholder MAC holding a large share of rows) is reduced to one row
per tag and partition before anything moves. The second gathers the few
distinct tags of each key into one rendered value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.common import col_of, present_key


def tag_totals(
    rows: DataFrame,
    keys: Sequence[str],
    entries: Column,
    keep_tagless_keys: bool = False,
) -> DataFrame:
    """Sum entry weights per key and exact tag text, as 64-bit integers.

    Returns ``(keys..., tag, weight)``. Null weights are ignored, a tag whose
    weights are all null gives no row, and zero and negative totals are kept.
    With ``keep_tagless_keys`` every key also gets one row with a null tag, so
    keys whose rows carry no tags survive into the profile.
    """
    exploded = rows.select(*keys, F.explode_outer(entries).alias("e")).select(
        *keys, F.col("e.tag").alias("tag"), F.col("e.weight").cast("long").alias("w")
    )
    if keep_tagless_keys:
        # An entry without a weight only marks its key as present.
        exploded = exploded.withColumn("tag", F.when(F.col("w").isNotNull(), F.col("tag")))
    summed = exploded.groupBy(*keys, "tag").agg(F.sum("w").alias("weight"))
    if keep_tagless_keys:
        return summed.where(F.col("tag").isNull() | F.col("weight").isNotNull())
    return summed.where(F.col("tag").isNotNull() & F.col("weight").isNotNull())


def render_totals(totals: DataFrame, keys: Sequence[str], gathered_in: str | None = None) -> DataFrame:
    """Gather each key's totals into one ``tag:weight,...`` value sorted by tag (code point order).

    Rows with a null tag only mark the key as present; a key with no real
    tags renders as the empty string. A tag holding ``,`` cannot be rendered
    and fails the job. Each piece is rendered before it is gathered and the
    sorted pieces are joined by field, so no lambda runs per entry.

    If each key is one row already, ``gathered_in`` names its map from tag to a struct
    with the ``weight``, and nothing is grouped or moved.
    """

    def piece(tag: Column, weight: Column) -> Column:
        return F.struct(tag.alias("tag"), F.concat(tag, F.lit(":"), weight.cast("string")).alias("text"))

    if gathered_in:
        gathered = totals.select(
            *keys,
            F.sort_array(F.transform(F.map_entries(gathered_in), lambda e: piece(e["key"], e["value"]["weight"]))).alias("pieces"),
            F.exists(F.map_keys(gathered_in), lambda tag: tag.contains(",")).alias("has_comma"),
        )
    else:
        valid = F.col("tag").isNotNull() & F.col("weight").isNotNull()
        gathered = totals.groupBy(*keys).agg(
            F.sort_array(F.collect_list(F.when(valid, piece(F.col("tag"), F.col("weight"))))).alias("pieces"),
            F.max(valid & F.col("tag").contains(",")).alias("has_comma"),
        )
    value = F.array_join(F.col("pieces.text"), ",")
    checked = F.when(
        F.col("has_comma"), F.raise_error(F.lit("a tag containing ',' cannot be rendered"))
    ).otherwise(value)
    return gathered.select(*keys, checked.alias("value"))


def profile_cells(
    rows: DataFrame,
    key: str,
    entries: Column,
    qualifier: Column,
    family: str = "cf",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """One profile cell per key (and per extra key such as the load day).

    Rows with a null or empty key are dropped; every other row counts,
    repeated rows included. The cell value lists the merged tag totals.
    """
    keys = [key, *extra_keys]
    kept = rows.where(present_key(key))
    totals = tag_totals(kept, keys, entries, keep_tagless_keys=True)
    rendered = render_totals(totals, keys)
    return rendered.select(
        F.col(key).alias("row_key"),
        F.lit(family).alias("family"),
        qualifier.alias("qualifier"),
        F.col("value"),
    )


def day_qualifier(day: str | Column) -> Column:
    """The profile qualifier for a day: ``day`` followed by ``yyyy-MM-dd``."""
    d = F.lit(day) if isinstance(day, str) else col_of(day)
    return F.concat(F.lit("day"), d)
