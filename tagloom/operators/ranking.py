"""Top-n rows per group, safe for hot groups.

A plain window over the group would sort a hot group (one device holding a
third of all candidates) inside a single task. Instead rows are first
spread over ``buckets`` sub-groups by a hash of a tie-free column; each
sub-group keeps its own top n, and only those ``n * buckets`` survivors per
group are ranked in the final window. The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    spread_col: str,
    rank_col: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``; ``rank`` starts at 1.

    ``order`` must be total within a group (end it with a unique column) so
    that ranks are the same however the rows are spread.
    """
    spread = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets)))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = spread.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= n)
    return ranked.drop("_bucket", "_r")
