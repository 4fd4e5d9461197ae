import math

import numpy as np
import pytest

from keystrand.llm.embedding_dedup import embedding_duplicates, find_candidate_pairs
from keystrand.llm.kmeans_tree import KMeansTree
from keystrand.llm.neighbours import build_index, find_nearest_neighbours
from tests.llm.brute_force import cosine_components, dot, nearest
from tests.support import assert_rows, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
LABELLED_VECTOR_SCHEMA = f"{VECTOR_SCHEMA}, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def make_clustered_vectors(
    count: int, clusters: int, noise: float, dimension: int = 12
) -> np.ndarray:
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(clusters, dimension))[
        rng.integers(clusters, size=count)
    ]
    return (centroids + noise * rng.normal(size=centroids.shape)) * rng.uniform(
        0.5, 2, size=(count, 1)
    )


@pytest.mark.parametrize("block_rows", [1024, 40])
def test_dedup_matches_brute_force(table, block_rows):
    rows = [
        (n, vector, min(n % 5, 2))
        for n, vector in enumerate(make_clustered_vectors(500, 6, 0.3).tolist())
    ]
    edge_cases = [
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [1.0, 2.0],
        [2.0, 4.0],
        [1.0, 2.0, 0.0],
    ]
    rows += [(600 + n, vector, 0) for n, vector in enumerate(edge_cases)]
    rows += [
        rows[0],
        (700, rows[1][1], 1),
        (701, rows[1][1], None),
        (702, rows[1][1], None),
        (None, rows[2][1], 2),
    ]
    result_df = embedding_duplicates(
        table(rows, LABELLED_VECTOR_SCHEMA), block_rows=block_rows
    )
    assert_rows(
        result_df.select("vec_id", "n_links", "component_id", "kept"),
        cosine_components(rows, 0.93),
    )


def test_classifies_near_threshold_pairs_at_any_scale(table):
    def vector(cosine, scale):
        return [cosine * scale, math.sqrt(1 - cosine**2) * scale]

    rows = [
        (1, vector(1, 1e-200), 0),
        (2, vector(0.93 + 1e-12, 1e200), 0),
        (3, vector(1, 1), 1),
        (4, vector(0.93 - 1e-12, 1), 1),
    ]
    result_df = embedding_duplicates(table(rows, LABELLED_VECTOR_SCHEMA))
    assert_rows(
        result_df.select("vec_id", "component_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


@pytest.mark.parametrize("dimension", [3, 64, 1500])
def test_int8_bound_is_tight_and_has_no_false_negatives(dimension):
    vectors = make_clustered_vectors(600, 5, 0.27, dimension)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines, (left, right) = vectors @ vectors.T, np.hstack(
        list(find_candidate_pairs(vectors, np.arange(600), None, 0.93))
    )
    assert (cosines[left, right] >= 0.93).sum() == np.triu(cosines >= 0.93, 1).sum() > 0
    assert cosines[left, right].min() > 0.9


def test_dedup_handles_extra_columns_and_empty_input(table, check_extra_columns):
    df = table(
        [(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, None, 0)], LABELLED_VECTOR_SCHEMA
    )
    check_extra_columns(embedding_duplicates, df, ["n_links", "component_id", "kept"])


@pytest.mark.parametrize(
    ("clusters", "noise", "block_rows"), [(30, 0.3, 16_384), (1, 50.0, 10)]
)
def test_search_meets_target_recall_with_exact_scores(
    table, caplog, clusters, noise, block_rows
):
    rows = list(enumerate(make_clustered_vectors(2000, clusters, noise).tolist()))
    index = build_index(
        table(rows, VECTOR_SCHEMA), sample_rows=1000, branching=6, leaf_size=12
    )
    with caplog.at_level("INFO", "keystrand.llm.neighbours"):
        queries_df = table(rows[::20], VECTOR_SCHEMA)
        hits = collect_tuples(
            find_nearest_neighbours(
                index, queries_df, 10, calibration_queries=40, block_rows=block_rows
            )
        )
    ground_truth = {
        (query_id, vec_id) for query_id, _, vec_id, _ in nearest(rows, rows[::20], 10)
    }
    assert index.leaf_rows.sum() == 2000 and len(hits) == 1000
    assert (
        sum((query_id, vec_id) in ground_truth for query_id, _, vec_id, _ in hits)
        >= 900
    )
    assert all(
        score == dot(rows[query_id][1], rows[vec_id][1])
        for query_id, _, vec_id, score in hits
    )
    assert sorted(hits) == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    n_probes, n_leaves, _ = caplog.records[-1].args
    assert n_probes < n_leaves / 2


def test_search_breaks_ties_by_smallest_id(table):
    rows = [(n, [0.1, 0.7, 0.3]) for n in range(300)]
    result_df = find_nearest_neighbours(
        build_index(table(rows, VECTOR_SCHEMA)),
        table(rows[::100], VECTOR_SCHEMA),
        3,
        block_rows=50,
    )
    assert_rows(result_df, nearest(rows, rows[::100], 3))


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(table):
    valid_rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.5]), (3, [0.0, 2.0])]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 1.0]),
        (9, [1.0, 1.0, 1.0]),
        *enumerate(INVALID_VECTORS, 10),
    ]
    rows = table(
        [(*row, "x", "y", "z") for row in rows],
        f"{VECTOR_SCHEMA}, id string, leaf string, score string",
    )
    assert_rows(
        find_nearest_neighbours(build_index(rows), rows),
        nearest(valid_rows, valid_rows, 20),
    )


@pytest.mark.parametrize(("indexed", "asked"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_search_returns_empty_result_without_neighbours(table, indexed, asked):
    df = table([(1, [1.0])], VECTOR_SCHEMA)
    result_df = find_nearest_neighbours(build_index(df.limit(indexed)), df.limit(asked))
    assert result_df.isEmpty()
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )


def test_best_bins_visits_every_leaf_once():
    points = make_clustered_vectors(500, 8, 0.5)
    tree = KMeansTree.fit(points, branching=4, leaf_size=10, seed=0)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert sorted(tree.best_bins(points[0])) == leaves and set(
        tree.leaves_of(points).tolist()
    ) <= set(leaves)
