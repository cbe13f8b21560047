"""Nearest-centroid search using Orchard's algorithm (ICASSP 1991) with exact integer arithmetic.

By the triangle inequality, if a vector is at distance d from its current centroid, any centroid more than 2d from
that centroid cannot be closer to the vector. Each centroid therefore stores its neighbours sorted by distance,
and the search scans only a prefix of the current centroid's list.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from termgrove.llm.vectors import max_abs, widen_if_overflow


class NearestCentroids(NamedTuple):
    """Per-vector results: nearest ``cluster``, squared ``distance`` and number of centroids checked (``measured``)."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


class NeighbourLists:
    """A search index over one or more integer ``centroids``, storing each one's neighbours sorted by distance."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        widened = self._widened(centroids)
        pairwise_distances = np.array(
            [_squared_norms(widened - centroid) for centroid in widened]
        )
        self._neighbours = np.argsort(pairwise_distances, axis=1, kind="stable").astype(
            np.int32
        )
        self._gaps = np.take_along_axis(pairwise_distances, self._neighbours, axis=1)

        centred = centroids - centroids.mean(axis=0)
        self._axis = np.linalg.svd(centred, full_matrices=False)[2][0]
        self._along_axis = np.argsort(centroids @ self._axis, kind="stable")
        projections = np.sort(centroids @ self._axis)
        self._borders = (projections[1:] + projections[:-1]) / 2

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find the nearest centroid for all rows of ``vectors`` at once, breaking ties by lowest centroid index.

        Each search starts at the nearest centroid along the centroids' first principal component. It stops only when
        the centroid-to-centroid distance strictly exceeds twice the current best distance, because a centroid exactly
        at that bound can still tie.
        """
        all_rows = np.arange(len(vectors))
        cluster = self._along_axis[np.searchsorted(self._borders, vectors @ self._axis)]
        vectors = self._widened(vectors)
        distance = _squared_norms(vectors - self.centroids[cluster])
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[all_rows, cluster] = True
        cursor = np.zeros(len(vectors), int)
        active = all_rows
        while len(active := active[cursor[active] < len(self.centroids)]):
            active = active[
                self._gaps[cluster[active], cursor[active]] <= 4 * distance[active]
            ]
            candidate = self._neighbours[cluster[active], cursor[active]]
            cursor[active] += 1
            unvisited = ~visited[active, candidate]
            rows = active[unvisited]
            candidate = candidate[unvisited]
            visited[rows, candidate] = True
            new_distance = _squared_norms(vectors[rows] - self.centroids[candidate])
            closer = (new_distance < distance[rows]) | (
                (new_distance == distance[rows]) & (candidate < cluster[rows])
            )
            improved = rows[closer]
            cluster[improved], distance[improved], cursor[improved] = (
                candidate[closer],
                new_distance[closer],
                0,
            )
        return NearestCentroids(cluster, distance, visited.sum(axis=1))

    def _widened(self, vectors: np.ndarray) -> np.ndarray:
        return widen_if_overflow(
            vectors,
            4 * vectors.shape[1] * (max_abs(vectors) + max_abs(self.centroids)) ** 2,
        )


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=1)
