"""What the vector operators share: which rows hold a usable vector, and their numpy form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _finite(vector: Column) -> Column:
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))


def usable_vectors(table: DataFrame) -> tuple[DataFrame, int]:
    """The rows of ``table`` with a finite ``embedding``, and the vectors' length.

    Rows whose vector is null or empty, or has null or non-finite components, are
    left out. So are vectors of another length than that of the smallest
    ``vec_id``, which cannot be compared with the rest. Without any, the length is 0.
    """
    rows = table.where(_finite(F.col("embedding")))
    length = rows.agg(F.min_by(F.size("embedding"), F.struct("vec_id", F.size("embedding")))).first()[0] or 0
    return rows.where(F.size("embedding") == length), length


def as_matrix(column: pa.Array, length: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix with one row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)
