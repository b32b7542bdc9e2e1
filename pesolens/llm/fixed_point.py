"""Vectors as whole numbers, on which sums and inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed_point(vector: str | Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale)))


def of_common_length(vectors: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """The rows whose vector has the commonest length (the larger of equally common ones), and that length.

    Rows without a vector are left out.  The length is 0 if there is none.
    """
    sizes = vectors.filter(F.col(vector_col).isNotNull()).groupBy(F.size(vector_col).alias("length"))
    first = sizes.agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    length = first["length"] if first else 0
    return vectors.filter(F.size(vector_col) == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of vectors, all of one length, as the rows of an integer matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), length)
