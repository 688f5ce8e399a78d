"""Embedding vectors in Arrow batches as numpy matrices, and which of them can be used."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: str, limit: float = float("inf")) -> Column:
    """True for vectors whose components are all there, finite and smaller in size than ``limit``."""
    # NaN is greater than any number here, so it fails the comparison as well.
    return F.coalesce(F.forall(embedding, lambda x: F.abs(x.cast("double")) < F.lit(limit)), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of doubles."""
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 1)
