"""Near-duplicate embedding detection: a tiled int8 prefilter with strict error bounds, then full-precision checks."""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystrand.llm.frames import fingerprint, materialize, saved_result
from keystrand.llm.links import link_in_tiles, build_node_clusters, with_cluster_columns
from keystrand.llm.vectors import as_matrix, inner_products, is_valid_vector

_MAX_QUANTISED_VALUE = 127
_CHUNK_ROWS = 128
_COMPONENTS_PER_BLOCK_ROW = 512
# Well above the rounding error of the few floating-point operations that compare a dot product with its bound.
_ROUNDING_TOLERANCE = 1e-5


def embedding_duplicates(
    rows: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 4096,
) -> DataFrame:
    """Link rows that share a ``within`` value and have a double-precision cosine similarity of at least ``threshold``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum id in the row's connected
    component) and ``kept`` (whether the row has that id). There are no false negatives or false positives.

    Rows are never linked if ``within`` is null or the vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions are not linked. Identical vectors, including duplicate rows, are always linked and
    get the same result. A null id is the minimum only if the component has no other id.

    Vectors are deduplicated before comparison. Each group is split into blocks of about ``block_rows``, and a task
    holds two blocks. Compute is quadratic in a group's distinct vectors; per-task memory and output are not.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1")
    vector = F.col(vector_column)
    label = F.col(within) if within else F.lit(0)
    node_key = fingerprint(label, vector)
    valid_df = rows.where(label.isNotNull() & is_valid_vector(vector)).select(
        fingerprint(label, F.size(vector)).alias("group"),
        node_key.alias("node"),
        vector.alias("vector"),
        F.col(id_column).alias("id"),
    )
    return with_cluster_columns(
        rows, node_key, id_column, _vector_classes(valid_df, threshold, block_rows)
    )


@saved_result
def _vector_classes(usable: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    nodes = usable.groupBy("group", "node", "vector").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id")
    )
    nodes = materialize(nodes, "distinct-vectors")
    row_weight = (
        F.greatest(F.size("vector") / _COMPONENTS_PER_BLOCK_ROW, F.lit(1)) / block_rows
    )
    links = link_in_tiles(
        nodes.drop("first_id"),
        row_weight,
        functools.partial(_find_similar_pairs, threshold),
    )
    return build_node_clusters(nodes.select("node", "copies", "first_id"), links)


def quantise(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quantise unit vectors to int8. Return each vector's codes, scale factor and quantisation error norm."""
    scales = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_VALUE
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)


def find_candidate_pairs(
    unit_vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray | None,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row pairs that may meet the threshold, between ``left`` and ``right`` or within ``left``.

    If u = p + e and v = q + f are unit vectors with quantised forms p and q, then u·v - p·q = e·v + p·f, which is
    at most |e| + (1 + |e|) |f|.
    """
    codes, scales, errors = quantise(unit_vectors)
    # Float matrix multiplication is fast, and float32 is exact for the integer codes while sums stay below 2**24.
    exact_dtype = (
        np.float32
        if unit_vectors.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    codes = codes.astype(exact_dtype)
    scales = scales.astype(exact_dtype)
    errors = errors.astype(exact_dtype)
    for start in range(0, len(left), _CHUNK_ROWS):
        left_rows = left[start : start + _CHUNK_ROWS]
        right_rows = left[start:] if right is None else right
        bounds = codes[left_rows] @ codes[right_rows].T
        bounds *= scales[left_rows, None]
        bounds *= scales[right_rows]
        bounds += (1 + errors[left_rows].max()) * errors[right_rows]
        is_candidate = bounds >= (
            threshold - _ROUNDING_TOLERANCE - errors[left_rows, None]
        )
        i, j = np.nonzero(np.triu(is_candidate, 1) if right is None else is_candidate)
        yield left_rows[i], right_rows[j]


def _find_similar_pairs(
    threshold: float, tile: pa.Table, left: np.ndarray, right: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors = as_matrix(tile["vector"])
    # Scaling by a power of two preserves cosine similarity and avoids overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    all_rows = np.arange(len(vectors))
    norms = np.sqrt(inner_products(vectors, all_rows, vectors, all_rows))
    for i, j in find_candidate_pairs(vectors / norms[:, None], left, right, threshold):
        is_similar = (
            inner_products(vectors, i, vectors, j) / (norms[i] * norms[j]) >= threshold
        )
        yield i[is_similar], j[is_similar]
