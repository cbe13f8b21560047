"""Build and search a flat proximity graph over one shard of unit vectors (Subramanya et al., 2019)."""

from __future__ import annotations

import numpy as np

# Prune an edge if a nearer neighbour is closer to its target by at least this factor.
_PRUNING_FACTOR = 1.2
_BUILD_ROWS = 512
# Maximum vector components gathered in one per-edge expansion step. Queries over their share are expanded in bulk.
_MAX_GATHERED_VALUES = 1 << 24

# Parallel arrays of query indices and vector indices.
Pairs = tuple[np.ndarray, np.ndarray]


def build_graph(
    unit_vectors: np.ndarray, degree: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each vector's adjacency list as row indices, padded with -1.

    Candidates are the ``degree`` nearest vectors plus half as many random ones, which provide long-range
    edges. Robust pruning visits them nearest first, and each retained candidate prunes those it occludes.
    """
    num_vectors, blocks = len(unit_vectors), []
    for start in range(0, num_vectors, _BUILD_ROWS):
        rows = np.arange(start, min(start + _BUILD_ROWS, num_vectors))
        dists = 1 - unit_vectors[rows] @ unit_vectors.T
        nearest = np.argpartition(dists, min(degree, num_vectors - 1), axis=1)[
            :, : degree + 1
        ]
        candidates = np.hstack(
            [nearest, rng.integers(num_vectors, size=(len(rows), degree // 2))]
        )
        candidates = _take(
            candidates, _take(dists, candidates).argsort(axis=1, kind="stable")
        )
        dists = _take(dists, candidates)
        pairwise_dists = 1 - unit_vectors[candidates] @ unit_vectors[
            candidates
        ].transpose(0, 2, 1)
        keep_mask = candidates != rows[:, None]
        for rank in range(candidates.shape[1]):
            # Cosine distance is half the squared Euclidean distance, so the factor is squared too.
            occluded = (
                _PRUNING_FACTOR**2 * pairwise_dists[:, rank, rank + 1 :]
                <= dists[:, rank + 1 :]
            )
            keep_mask[:, rank + 1 :] &= ~(occluded & keep_mask[:, rank, None])
        blocks.append(np.where(keep_mask, candidates, -1))
    return np.vstack(blocks)


def adjacency_to_edges(neighbours: np.ndarray) -> Pairs:
    """Convert padded adjacency lists to arrays of edge sources and targets."""
    return np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0]


class ProximityGraph:
    """A graph of unit vectors, with adjacency lists stored as row indices padded with -1."""

    def __init__(self, unit_vectors: np.ndarray, neighbours: np.ndarray):
        self.units = unit_vectors
        self.neighbours = neighbours
        self.medoid = int((unit_vectors @ unit_vectors.sum(axis=0)).argmax())
        # Pruning can leave a vector with no incoming edges, so range expansion treats edges as undirected.
        src, dst = adjacency_to_edges(neighbours)
        edges = np.sort(
            np.append(src * len(unit_vectors) + dst, dst * len(unit_vectors) + src)
        )
        sources, self.targets = np.divmod(
            edges[np.diff(edges, prepend=-1) > 0], len(unit_vectors)
        )
        self.degrees = np.bincount(sources, minlength=len(unit_vectors))

    def range_search(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        min_cosine: float,
        beam_width: int,
    ) -> np.ndarray:
        """Return a query-by-vector mask of the matches found with cosine similarity of at least ``min_cosine``.

        A greedy search starts from the medoid and the query's own ``entry_points``. The candidate set is then
        expanded, with no size limit, until it yields no new vectors within range.
        """
        start_nodes = np.hstack(
            [
                np.full((len(queries), 1), self.medoid),
                np.where(entry_points == self.medoid, -1, entry_points),
            ]
        )
        cosines = self._descend(queries, start_nodes, min_cosine, beam_width)
        matches = cosines >= min_cosine
        visited = cosines > -np.inf
        query_ids, nodes = np.divmod(np.flatnonzero(matches), len(self.units))
        is_dense = np.zeros(len(queries), bool)
        while len(query_ids):
            is_dense |= (
                np.bincount(query_ids, self.degrees[nodes], len(queries)) * queries.size
                > _MAX_GATHERED_VALUES
            )
            is_sparse = ~is_dense[query_ids]
            query_ids, nodes = self._expand_by_edge(
                queries, (query_ids[is_sparse], nodes[is_sparse]), visited, min_cosine
            )
            matches[query_ids, nodes] = True
        if is_dense.any():
            matches[is_dense] = self._expand_in_bulk(
                queries[is_dense], matches[is_dense], min_cosine
            )
        return matches

    def _expand_by_edge(
        self,
        queries: np.ndarray,
        frontier: Pairs,
        visited: np.ndarray,
        min_cosine: float,
    ) -> Pairs:
        """Return the frontier's unvisited neighbours within range, and mark all its neighbours as ``visited``."""
        query_ids, sources = frontier
        degrees = self.degrees[sources]
        edge_indices = np.arange(degrees.sum()) + (
            self.degrees.cumsum()[sources] - degrees.cumsum()
        ).repeat(degrees)
        query_ids = query_ids.repeat(degrees)
        nodes = self.targets[edge_indices]
        query_ids, nodes = np.divmod(
            np.unique(
                (query_ids * len(self.units) + nodes)[~visited[query_ids, nodes]]
            ),
            len(self.units),
        )
        visited[query_ids, nodes] = True
        in_range = (
            np.einsum("ij,ij->i", queries[query_ids], self.units[nodes]) >= min_cosine
        )
        return query_ids[in_range], nodes[in_range]

    def _expand_in_bulk(
        self, queries: np.ndarray, matches: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Fully expand queries in dense regions with multi-source BFS, 64 queries per word (Then et al., 2014)."""
        in_range = _pack_bits(self.units @ queries.T >= min_cosine)
        reached = _pack_bits(matches.T)
        sources = np.flatnonzero(self.degrees)
        offsets = (self.degrees.cumsum() - self.degrees)[sources]
        while (unreached := (in_range & ~reached)[sources]).any():
            newly_reached = (
                np.bitwise_or.reduceat(reached[self.targets], offsets) & unreached
            )
            if not newly_reached.any():
                break
            reached[sources] |= newly_reached
        return (
            np.unpackbits(reached.view(np.uint8), axis=1, count=len(queries))
            .view(bool)
            .T
        )

    def _descend(
        self,
        queries: np.ndarray,
        start_nodes: np.ndarray,
        min_cosine: float,
        beam_width: int,
    ) -> np.ndarray:
        """Run a batched beam search. Return the cosine similarity of each visited vector, and -inf for the rest.

        A query stops early once its entire beam is within range, since range expansion finds any further matches.
        """
        cosines = np.full((len(queries), len(self.units) + 1), -np.inf, np.float32)
        active = np.arange(len(queries))
        candidates = start_nodes
        beam = np.full((len(queries), beam_width), -1)
        unexpanded = np.zeros(beam.shape, bool)
        while len(active):
            candidates = np.where(
                cosines[active[:, None], candidates] > -np.inf, -1, candidates
            )
            rows, cols = np.nonzero(candidates >= 0)
            query_ids = active[rows]
            nodes = candidates[rows, cols]
            cosines[query_ids, nodes] = np.einsum(
                "ij,ij->i", queries[query_ids], self.units[nodes]
            )
            pool = np.hstack([beam, candidates])
            pending = np.hstack([unexpanded, candidates >= 0])
            order = np.argsort(-cosines[active[:, None], pool], axis=1)[:, :beam_width]
            beam = _take(pool, order)
            unexpanded = _take(pending, order)
            still_active = unexpanded.any(axis=1) & (
                cosines[active, beam[:, -1]] < min_cosine
            )
            active = active[still_active]
            beam = beam[still_active]
            unexpanded = unexpanded[still_active]
            to_expand = np.arange(len(active)), unexpanded.argmax(axis=1)
            unexpanded[to_expand] = False
            candidates = self.neighbours[beam[to_expand]]
        return cosines[:, :-1]


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    """Pack each row of booleans into 64-bit words."""
    padded = np.zeros((len(mask), -(-mask.shape[1] // 64) * 64), bool)
    padded[:, : mask.shape[1]] = mask
    return np.packbits(padded, axis=1).view(np.uint64)


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, indices, axis=1)
