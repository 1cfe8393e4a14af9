"""Moving numeric arrays between Arrow and NumPy inside tasks, and into MLlib vectors."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    struct,
    to_json,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructType


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix of doubles, one row per list."""
    column = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    cells = column.flatten().to_numpy(zero_copy_only=False)
    return cells.astype(float, copy=False).reshape(len(column), -1)


def to_rows(column: pa.Array) -> list:
    """A column's cells, with each list of numbers as a NumPy view; a null list reads as empty."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    items = column.flatten()
    cells = to_rows(items) if pa.types.is_list(items.type) else np.asarray(items)
    bounds = np.append(0, np.cumsum(column.value_lengths().fill_null(0)))
    return [cells[start:stop] for start, stop in pairwise(bounds)]


def to_list_array(matrix: np.ndarray, is_null: np.ndarray | None = None) -> pa.Array:
    """A matrix as a column of lists, with null for the rows marked in ``is_null``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if is_null is None else pa.array(is_null)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)


def vector_entries(vector: Column) -> tuple[Column, Column]:
    """The arrays of the indexes and the values that a sparse or dense MLlib vector stores."""
    stored = unwrap_udt(vector)
    every_index = transform(stored["values"], lambda _, index: index)
    return coalesce(stored["indices"], every_index), stored["values"]


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """An MLlib vector from an array of rising indexes and one of their values."""
    stored = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    # Reading a vector's stored form from JSON is the one way to build it without leaving the JVM.
    text = to_json(struct(stored.alias("vector")))
    return from_json(text, StructType().add("vector", VectorUDT()))["vector"]
