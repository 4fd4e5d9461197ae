"""Approximate nearest neighbours by inner product, in a k-means tree whose search is calibrated to a recall."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from keystrand.llm.arrays import (
    to_list_array,
    flatten_lists,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
)
from keystrand.llm.frames import materialize, with_computed_columns
from keystrand.llm.kmeans_tree import KMeansTree
from keystrand.llm.vectors import as_matrix, inner_products, is_valid_vector
from keystrand.operators.skew import lookup_join
from keystrand.sources.tables import ensure_parallelism

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_EMPTY_HITS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
).empty_table()
_MAX_SAMPLE_COMPONENTS = 1 << 23
_SCORES_PER_BATCH = 1 << 21

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """Every usable vector as ``(id, vector, leaf)``, the tree, and how many rows each of its nodes holds as a leaf."""

    rows: DataFrame
    tree: KMeansTree
    leaf_rows: np.ndarray


def build_index(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_rows: int = 32_768,
    branching: int = 16,
    leaf_size: int = 32,
    seed: int = 0,
) -> VectorIndex:
    """Fit a tree on at most ``sample_rows`` vectors (and 64 MB), and file every row under its leaf.

    Rows with a null id, and vectors that are null, empty or zero or hold a null or non-finite component, take no
    part. Nor do vectors of another length than the most common one. An id counts once, with its greatest vector.
    """
    usable = _select_valid_vectors(rows, id_column, vector_column)
    commonest = (
        usable.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimension = commonest["size"] if commonest else 1
    vectors = materialize(_deduplicate_by_id(usable, dimension), "vectors")
    sample = _sample_vectors(
        vectors, max(1, min(sample_rows, _MAX_SAMPLE_COMPONENTS // dimension)), seed
    )
    points = as_matrix(sample["vector"]) if commonest else np.zeros((1, dimension))
    tree = KMeansTree.fit(points, branching, leaf_size, seed)

    def leaves_of(batch: pa.Array) -> list[pa.Array]:
        return [pa.array(tree.leaves_of(as_matrix(batch)))]

    filed = materialize(
        with_computed_columns(vectors, F.col("vector"), leaves_of, "leaf int", 8 << 20),
        "vector-index",
    )
    leaf_rows = np.zeros(len(tree.children), np.int64)
    for leaf, count in filed.groupBy("leaf").count().collect():
        leaf_rows[leaf] = count
    return VectorIndex(filed, tree, leaf_rows)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    calibration_queries: int = 256,
    block_rows: int = 16_384,
) -> DataFrame:
    """The ``k`` indexed rows with the largest inner product found for each query, other than the row with its id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact product in double precision. Ties go
    to the smaller id. A query gets fewer than ``k`` rows only if the index has no more. Queries take part under the
    same rules as indexed rows, and other columns are ignored.

    Up to ``calibration_queries`` of the queries are first answered exactly, against all rows. The number of leaves
    to visit is widened until their recall, less two standard errors, reaches ``recall``. Leaves are packed, and
    large ones split, into cells of about ``block_rows`` rows. A task meets one cell with as many of its visitors, so
    a cell is sent only as often as it is in demand.
    """
    asked = materialize(
        _deduplicate_by_id(
            _select_valid_vectors(queries, id_column, vector_column),
            index.tree.centres.shape[1],
        ),
        "queries",
    )
    visits = _calibrate_probe_count(
        index, _sample_vectors(asked, calibration_queries, seed=1), k, recall
    )
    first_cells, cell_counts = _assign_leaf_cells(index.leaf_rows, block_rows)
    layout = pa.table(
        {
            "leaf": np.arange(len(first_cells)),
            "first_cell": first_cells,
            "cells": cell_counts,
        }
    )
    # One row per node of the tree, which the size of its sample bounds.
    filed = index.rows.join(
        F.broadcast(queries.sparkSession.createDataFrame(layout)), "leaf"
    )
    filed = filed.select(
        *index.rows.columns,
        (F.col("first_cell") + F.pmod(F.xxhash64("id"), "cells")).alias("cell"),
    )

    probes = materialize(
        _build_probes(
            ensure_parallelism(asked),
            index.tree,
            index.leaf_rows,
            first_cells,
            cell_counts,
            visits,
            k,
        ),
        "probes",
    )
    demand = materialize(
        probes.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("blocks")),
        "cell-demand",
    )

    def in_blocks(rows: DataFrame, block: Column) -> GroupedData:
        numbered = lookup_join(rows, ["cell"], demand, spread_by="id").withColumn(
            "block", block
        )
        return numbered.drop("blocks").groupBy("cell", "block")

    def search(visitors: pa.Table, cell: pa.Table) -> pa.Table:
        return (
            _search_cell(visitors, cell, k)
            if len(visitors) and len(cell)
            else _EMPTY_HITS
        )

    asking = in_blocks(probes, F.pmod(F.xxhash64("id"), "blocks"))
    answering = in_blocks(filed, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return _rank_hits(asking.cogroup(answering).applyInArrow(search, _HITS_SCHEMA), k)


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    named = rows.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    return named.where(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))


def _deduplicate_by_id(usable: DataFrame, dimension: int) -> DataFrame:
    return (
        usable.where(F.size("vector") == dimension)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _sample_vectors(vectors: DataFrame, count: int, seed: int) -> pa.Table:
    """At most ``count`` rows, chosen and ordered by a hash of the id. Only ids are sorted."""
    ids = vectors.select("id").orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(count)
    return vectors.join(F.broadcast(ids), "id").toArrow().sort_by("id")


def _calibrate_probe_count(
    index: VectorIndex, trials: pa.Table, k: int, recall: float
) -> int:
    """The fewest leaf visits with which the trial queries find enough of their true neighbours."""
    if not len(trials):
        return 1
    trial_ids = trials["id"].to_numpy()
    trial_vectors = as_matrix(trials["vector"])

    def exhaustively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["id"].to_numpy()
            vectors = as_matrix(batch["vector"])
            yield from _select_top_k(
                trial_vectors @ vectors.T, trial_ids, trial_vectors, ids, vectors, k
            ).to_batches()

    truth = _rank_hits(index.rows.mapInArrow(exhaustively, _HITS_SCHEMA), k)
    homes = index.rows.join(F.broadcast(truth), F.col("id") == F.col("vec_id"))
    true_leaves = dict(homes.groupBy("query_id").agg(F.collect_list("leaf")).collect())
    gains = []
    for query_id, query in zip(trial_ids.tolist(), trial_vectors):
        if leaves := true_leaves.get(query_id):
            shares = np.bincount(leaves, minlength=len(index.leaf_rows)) / len(leaves)
            gains.append(shares[list(index.tree.best_bins(query))])
    if not gains:
        return 1
    recalls = np.cumsum(gains, axis=1)
    is_enough = (
        recalls.mean(axis=0) - 2 * recalls.std(axis=0) / math.sqrt(len(recalls))
        >= recall
    )
    visits = (
        int(is_enough.argmax()) + 1
        if is_enough.any() and recall < 1
        else len(is_enough)
    )
    log.info(
        "visiting %d of %d leaves gives a recall of %.3f",
        visits,
        len(is_enough),
        recalls[:, visits - 1].mean(),
    )
    return visits


def _assign_leaf_cells(
    leaf_rows: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """The first cell of each leaf and its number of cells. Small leaves share a cell; a large one has its own."""
    counts = -(-leaf_rows // capacity)
    shared = np.cumsum(np.where(counts > 1, 0, leaf_rows)) // capacity
    own = np.where(counts > 1, counts, 0)
    return np.where(counts > 1, shared[-1] + 1 + np.cumsum(own) - own, shared), counts


def _build_probes(
    queries: DataFrame,
    tree: KMeansTree,
    leaf_rows: np.ndarray,
    first_cells: np.ndarray,
    cell_counts: np.ndarray,
    visits: int,
    k: int,
) -> DataFrame:
    """One row for each query and cell that it visits, with the ``leaves`` that it visits there."""
    sizes = leaf_rows.tolist()

    def visited(query: np.ndarray) -> list[int]:
        leaves, rows = [], 0
        for leaf in tree.best_bins(query):
            leaves.append(leaf)
            rows += sizes[leaf]
            if len(leaves) >= visits and rows > k:
                break
        return leaves

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, _SCORES_PER_BATCH // 8 // (visits + int(cell_counts.max())))
        for batch in (
            whole.slice(start, step)
            for whole in batches
            for start in range(0, len(whole), step)
        ):
            tours = [visited(query) for query in as_matrix(batch["vector"])]
            leaves = np.concatenate(tours).astype(np.int32)
            cells = concat_ranges(first_cells[leaves], cell_counts[leaves])
            stops = counts_to_parent_indices(cell_counts[leaves])
            askers = counts_to_parent_indices(np.array([len(tour) for tour in tours]))[
                stops
            ]
            order = np.lexsort((cells, askers))
            starts, counts = find_runs(askers[order], cells[order])
            probes = batch.take(askers[order][starts]).append_column(
                "cell", pa.array(cells[order][starts])
            )
            yield probes.append_column(
                "leaves", to_list_array(leaves[stops][order], counts)
            )

    return queries.mapInArrow(
        route, f"{queries.schema.toDDL()}, cell bigint, leaves array<int>"
    )


def _search_cell(visitors: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    """Score each leaf of a cell against the queries that visit it."""
    cell = cell.sort_by("leaf")
    ids = cell["id"].to_numpy()
    vectors = as_matrix(cell["vector"])
    homes = cell["leaf"].to_numpy()
    step = max(1, _SCORES_PER_BATCH // len(cell))
    hits = []
    for strip in (
        visitors.slice(start, step) for start in range(0, len(visitors), step)
    ):
        queries, (leaves, counts) = as_matrix(strip["vector"]), flatten_lists(
            strip["leaves"]
        )
        order = np.argsort(leaves, kind="stable")
        leaves = leaves[order]
        askers = counts_to_parent_indices(counts)[order]
        scores = np.full((len(strip), len(cell)), -np.inf)
        for start, count in zip(*find_runs(leaves)):
            members = slice(*np.searchsorted(homes, [leaves[start], leaves[start] + 1]))
            asking = askers[start : start + count]
            scores[asking, members] = queries[asking] @ vectors[members].T
        hits.append(
            _select_top_k(scores, strip["id"].to_numpy(), queries, ids, vectors, k)
        )
    return pa.concat_tables(hits)


def _select_top_k(
    scores: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.Table:
    """Each query's ``k`` best rows. Matrix products round unevenly, so all that come near are scored again."""
    scores[query_ids[:, None] == ids] = -np.inf
    last = min(k, len(ids))
    rounding = (
        1e-11 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    needed = np.partition(scores, -last, axis=1)[:, -last] - rounding
    one, other = np.nonzero((scores >= needed[:, None]) & (scores > -np.inf))
    exact = inner_products(queries, one, vectors, other)
    order = np.lexsort((ids[other], -exact, one))
    best = order[concat_ranges(0, find_runs(one)[1]) < k]
    return pa.table(
        {
            "query_id": query_ids[one[best]],
            "vec_id": ids[other[best]],
            "score": exact[best],
        }
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
