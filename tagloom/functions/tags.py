"""Tag entries: deriving them from rows, rendering and parsing tag strings.

A tag entry is ``struct<tag: string, weight: long>``. Rows carry their tags
as an array of entries, which lets a tag map, an event type or a set of
caller-supplied rules feed the same merge.

The stored text form of a profile is ``tag:weight,tag:weight`` sorted by tag
in code point order. A tag may hold ``:`` because the weight follows the
last one; a tag holding ``,`` cannot be rendered and fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagloom.functions.common import col_of

ENTRY_TYPE = "struct<tag:string,weight:bigint>"


def entry(tag: Column, weight: Column) -> Column:
    return F.struct(tag.alias("tag"), weight.cast("long").alias("weight"))


def map_entries(tags: str | Column) -> Column:
    """Entries of a ``map<string, int>`` column; a null map gives an empty array."""
    # A cast renames the (key, value) fields and widens the weight by
    # position; unlike a lambda over the entries it runs in generated code.
    entries = F.map_entries(col_of(tags)).cast(f"array<{ENTRY_TYPE}>")
    return F.coalesce(entries, F.array().cast(f"array<{ENTRY_TYPE}>"))


def single_entry(tag: str | Column, weight: int | Column = 1) -> Column:
    """One entry per row, such as the event type with weight 1."""
    w = F.lit(weight) if isinstance(weight, int) else weight
    return F.array(entry(col_of(tag), w))


def rule_entries(rules: Sequence[tuple[Column, str, int]]) -> Column:
    """Entries from rules ``(condition, tag, weight)``; each rule that holds adds its tag.

    A condition that evaluates to null counts as false.
    """
    if not rules:
        return F.array().cast(f"array<{ENTRY_TYPE}>")
    items = [F.when(cond, entry(F.lit(tag), F.lit(weight))) for cond, tag, weight in rules]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def parse_tag_string(value: str | Column) -> Column:
    """Parse ``tag:weight,...`` back into entries.

    Each piece splits at its last ``:``; the tag is everything before it and
    the weight the integer after it. Pieces that do not parse are skipped and
    an empty string gives an empty array. Nothing is trimmed.
    """
    pieces = F.filter(F.split(col_of(value), ",", -1), lambda p: p != F.lit(""))

    def to_entry(p: Column) -> Column:
        cut = F.length(p) - F.locate(":", F.reverse(p)) + F.lit(1)
        has_colon = F.locate(":", F.reverse(p)) > 0
        tag = F.when(has_colon, p.substr(F.lit(1), cut - 1))
        num = F.when(has_colon, p.substr(cut + 1, F.length(p)))
        weight = F.when(num.rlike(r"\A[+-]?[0-9]+\z"), num.try_cast("long"))
        return F.when(tag.isNotNull() & weight.isNotNull(), entry(tag, weight))

    return F.filter(F.transform(pieces, to_entry), lambda x: x.isNotNull())
