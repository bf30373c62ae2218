"""Columns of vectors as numpy arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import bounded_sample


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def pivots(vectors: DataFrame, n: int, id_column: str, vector_column: str) -> np.ndarray:
    """At most n of the vectors, chosen by the hash of their ids."""
    table = bounded_sample(vectors, n, id_column).select(vector_column).toArrow().combine_chunks()
    return matrix(table[vector_column].combine_chunks()) if table.num_rows else np.zeros((0, 0))


def distances(x: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two matrices."""
    square = (x**2).sum(axis=1)[:, None] + (to**2).sum(axis=1)[None, :] - 2 * x @ to.T
    return np.sqrt(np.maximum(square, 0))
