"""Counting what a write delivers, in the same pass, and timing it."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def counted_write(df: DataFrame, write: Callable[[DataFrame], None]) -> tuple[int, float]:
    """Run ``write`` on ``df`` and return (rows written, seconds taken), known only after success.

    The count is an observed metric of the write itself, not a second job.
    """
    observation = Observation("written")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    start = time.perf_counter()
    write(observed)
    elapsed = time.perf_counter() - start
    return int(observation.get["rows"]), elapsed
