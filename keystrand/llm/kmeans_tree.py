"""Hierarchical k-means tree with best-bin-first search."""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree indexed by node id. The root is node 0, and leaves have an empty ``children`` range."""

    centres: np.ndarray
    # Expected inner-product margin of a node's best member over its centroid, for a unit-length query.
    reach: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Split the sample with k-means until each leaf has at most ``leaf_size`` vectors or only identical ones."""
        rng = np.random.default_rng(seed)
        queue = deque([sample])
        centroids, margins, children = [], [], []
        while queue:
            points = queue.popleft()
            centroids.append(points.mean(axis=0))
            margins.append(
                math.sqrt(2 * math.log(len(points)) * points.var(axis=0).mean())
            )
            clusters = _k_means(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            clusters = clusters if len(clusters) > 1 else []
            first_child = len(centroids) + len(queue)
            children.append(range(first_child, first_child + len(clusters)))
            queue.extend(clusters)
        return cls(np.array(centroids), np.array(margins), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest centroid."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if child_ids := self.children[node]:
                nearest = _find_nearest_centroids(
                    vectors[rows], self.centres[child_ids.start : child_ids.stop]
                )
                stack.extend(
                    (child_ids[child], rows[nearest == child])
                    for child in np.unique(nearest)
                )
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, always expanding the queued node with the highest estimated inner product."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if child_ids := self.children[node]:
                child_slice = slice(child_ids.start, child_ids.stop)
                scores = (
                    self.centres[child_slice] @ query
                    + query_norm * self.reach[child_slice]
                )
                for entry in zip((-scores).tolist(), child_ids):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Partition the points into at most ``n_clusters`` non-empty clusters."""
    if n_clusters < 2:
        return [points]
    _, unique_idx = np.unique(
        points @ rng.standard_normal(points.shape[1]), return_index=True
    )
    centroids = points[
        rng.choice(unique_idx, min(n_clusters, len(unique_idx)), replace=False)
    ]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _find_nearest_centroids(points, centroids)
        membership = nearest == np.unique(nearest)[:, None]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return [points[mask] for mask in membership]


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        points @ centroids.T - 0.5 * np.square(centroids).sum(axis=1), axis=1
    )
