"""Embedding vectors as whole numbers, so that sums and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components beyond this count as it: distances then fit 64 bits.
LARGEST = 1 << 22


def finite(vector: Column) -> Column:
    """Whether a vector has no null, infinite or NaN component; null for a null
    vector."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""

    def whole(x: Column) -> Column:
        held = F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))
        return F.floor(held).cast("int")

    return F.transform(vector, whole)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of ``width`` components as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number that no other row has, to tell apart and spread
    rows that are alike."""
    return df.withColumn(name, F.monotonically_increasing_id())
