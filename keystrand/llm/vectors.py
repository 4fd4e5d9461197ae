"""Embedding validation and conversion to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from keystrand.llm.arrays import flatten_lists

_PRODUCTS_PER_BATCH = 1 << 18


def is_valid_vector(vector: Column) -> Column:
    """Return false for a vector that is null, empty or all zeros, or contains a null or non-finite component."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more valid, equal-length vectors as the rows of a float64 matrix."""
    return flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def inner_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the dot product of each indexed row pair, summing in component order for bitwise reproducibility."""
    products = np.empty(len(left_indices))
    batch_size = max(1, _PRODUCTS_PER_BATCH // left.shape[1])
    for start in range(0, len(left_indices), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.cumsum(
            left[left_indices[batch]] * right[right_indices[batch]], axis=1
        )[:, -1]
    return products
