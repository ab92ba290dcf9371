"""Common handling of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether the vector is there, not empty and made of finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def one_per_id(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns ``id`` and ``vector`` (double) of the usable rows that have an id. An id that
    occurs more than once keeps the least of its vectors."""
    return (
        vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & usable(F.col("vector")))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def matrix(column: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64) -> np.ndarray:
    """Vectors of a list column as rows; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = np.asarray(column.flatten()).astype(dtype, copy=False)
    lengths = np.asarray(column.value_lengths())
    if len(lengths) and (lengths == width).all():
        return values.reshape(-1, width)
    full = np.zeros((len(lengths), width), dtype)
    full[np.arange(width) < lengths[:, None]] = values
    return full
