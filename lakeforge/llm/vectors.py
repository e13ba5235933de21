"""Valid vectors of a table, and their use as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def valid_vectors(df: DataFrame, id_col: str, vector_col: str, *more: str) -> DataFrame:
    """(id, vector, more...) of the rows that have a direction: an id and a vector that is not null, not zero
    and free of null and non-finite numbers. Vectors may differ in length; only equal lengths compare."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), *more)
    return rows.where(F.col("id").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps very small and large numbers in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)
