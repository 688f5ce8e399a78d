"""Assigning rows to periods without a range join.

A row's period is computed from its date (days since the spine start
divided by the step, or the month it falls in), so grouping by period is a
plain aggregation. The spine itself is only joined in afterwards to give
empty periods their zero rows; it is sized by the date range, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagloom.functions.common import col_of


def period_start_of(day: str | Column, start: str, step: str) -> Column:
    """The start date of the period holding ``day`` on a spine beginning at ``start``."""
    d = F.to_date(col_of(day))
    s = F.to_date(F.lit(start))
    if step == "month":
        return F.trunc(d, "MM")
    width = 7 if step == "week" else 1
    offset = F.floor(F.datediff(d, s) / F.lit(width)).cast("int") * F.lit(width)
    return F.date_add(s, offset)
