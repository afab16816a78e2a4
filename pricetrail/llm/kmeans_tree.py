"""A hierarchical k-means tree and its best-bin-first traversal.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A tree rooted at node 0. Leaves have no `children` entry. Siblings have consecutive ids."""

    centres: np.ndarray
    children: dict[int, range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> KMeansTree:
        """Split `sample` until each leaf has at most `leaf_size` points or only identical ones."""
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(sample.shape[1])]
        children = {}
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) <= leaf_size:
                continue
            means = k_means(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            assignments = _nearest_centroid(points, means)
            cluster_ids = np.unique(assignments)
            if len(cluster_ids) > 1:
                children[node] = range(
                    len(centroids), len(centroids) + len(cluster_ids)
                )
                centroids.extend(means[cluster_ids])
                stack.extend(
                    zip(children[node], (points[assignments == i] for i in cluster_ids))
                )
        return cls(np.array(centroids), children)

    def with_children(self, centroids_by_leaf: Mapping[int, np.ndarray]) -> KMeansTree:
        """Return a new tree with each given leaf split into one child per centroid."""
        children = dict(self.children)
        next_id = len(self.centres)
        for leaf, centroids in centroids_by_leaf.items():
            children[leaf] = range(next_id, next_id + len(centroids))
            next_id += len(centroids)
        return KMeansTree(
            np.vstack([self.centres, *centroids_by_leaf.values()]), children
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if child_ids := self.children.get(node):
                assignments = _nearest_centroid(
                    points[rows], self.centres[child_ids.start : child_ids.stop]
                )
                stack.extend(
                    (child_ids[i], rows[assignments == i])
                    for i in np.unique(assignments)
                )
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and queues its siblings by distance, and the next
        descent starts from the nearest node in the queue.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while child_ids := self.children.get(node):
                distances = (
                    (self.centres[child_ids.start : child_ids.stop] - query) ** 2
                ).sum(axis=1)
                (_, node), *siblings = sorted(zip(distances.tolist(), child_ids))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * (points @ centroids.T), axis=1)


def k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialization.

    Returns fewer than `k` centroids if there are too few distinct points.
    """
    squared_norms = np.einsum("ij,ij->i", points, points)
    seeds = [rng.integers(len(points))]
    min_distances = np.inf
    while len(seeds) < k:
        distances = (
            squared_norms + squared_norms[seeds[-1]] - 2 * (points @ points[seeds[-1]])
        )
        min_distances = np.minimum(
            min_distances, np.where(distances > 1e-12, distances, 0)
        )
        if not min_distances.any():
            break
        seeds.append(rng.choice(len(points), p=min_distances / min_distances.sum()))
    centroids = points[seeds]
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centroid(points, centroids)
        centroids = np.array(
            [points[assignments == i].mean(axis=0) for i in np.unique(assignments)]
        )
    return centroids
