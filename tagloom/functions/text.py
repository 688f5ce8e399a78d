"""Text clean-up for delimited exports and for names sent in varying case or spacing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagloom.functions.common import col_of

# Characters that break line- and \x01-delimited warehouse text files.
DELIMITER_CHARS = "[\n\r\x01]"


def strip_delimiters(c: str | Column) -> Column:
    """Remove newlines, carriage returns and ``\\x01``; tabs and everything else stay; null stays null."""
    return F.regexp_replace(col_of(c), DELIMITER_CHARS, "")


def strip_delimiters_all(df: DataFrame) -> DataFrame:
    """Apply :func:`strip_delimiters` to every string column, keeping names and order."""
    cols = [
        strip_delimiters(df[f"`{f.name}`"]).alias(f.name) if isinstance(f.dataType, StringType) else df[f"`{f.name}`"]
        for f in df.schema.fields
    ]
    return df.select(*cols)


def fold_name(c: str | Column) -> Column:
    """Lower-case a name and drop the spaces around it, so ``'  Movie'`` and ``'movie'`` agree.

    Only the space character is trimmed; inner spaces and other characters
    stay. Null stays null.
    """
    return F.lower(F.trim(col_of(c)))


def product_name(c: str | Column) -> Column:
    """A product's name as the price list has it.

    Stray ``\\x01`` characters stand for spaces, and whatever follows a tab or line break was added later.
    """
    first_part = F.regexp_extract(F.translate(col_of(c), "\x01", " "), r"^[^\t\r\n]*", 0)
    return F.trim(first_part)
