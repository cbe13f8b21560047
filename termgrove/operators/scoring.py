"""Score a block of concepts against a block of candidates within one task, without materializing a row per pair."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

SCORE_SCHEMA = "id long, member long, total long"

# Approximate number of pairwise scores held in memory at once.
_MAX_CELLS = 1 << 18
# Features shared by more than this fraction of candidates are scored by matrix product, the rest by inverted index.
_DENSITY_THRESHOLD = 1 / 16

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def top_k_candidates(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates scoring at least ``to_beat`` for each query ``id``. Ties go to the smaller id.

    A candidate's score (``total``) is the sum of the weights (``worth``) of the query's features (``crowds``) that
    also appear in the candidate's ``profile``.
    """
    candidates = candidates.sort_by("id")
    query_ids, min_scores, candidate_ids = (
        column.to_numpy()
        for column in (queries["id"], queries["to_beat"], candidates["id"])
    )
    (query_idx, query_features), (candidate_idx, candidate_features) = _flatten_lists(
        queries["crowds"]
    ), _flatten_lists(candidates["profile"])
    weights = _flatten_lists(queries["worth"])[1].astype(float)
    order = np.argsort(candidate_features)
    candidate_idx = candidate_idx[order]
    candidate_features = candidate_features[order]
    starts = np.searchsorted(candidate_features, query_features)
    sizes = np.searchsorted(candidate_features, query_features, "right") - starts
    is_dense = sizes > _DENSITY_THRESHOLD * len(candidates)
    dense_features = np.unique(query_features[is_dense])
    feature_matrix = np.zeros((len(dense_features), len(candidates)))
    dense_mask = np.isin(candidate_features, dense_features)
    feature_matrix[
        np.searchsorted(dense_features, candidate_features[dense_mask]),
        candidate_idx[dense_mask],
    ] = 1

    results = [np.zeros((3, 0), np.int64)]
    batch_size = _MAX_CELLS // (len(candidates) + len(dense_features) + 1) + 1
    for offset in range(0, len(query_ids), batch_size):
        rows = np.arange(min(batch_size, len(query_ids) - offset))
        entries = np.arange(*query_idx.searchsorted([offset, offset + batch_size]))
        weight_matrix = np.zeros((len(rows), len(dense_features)))
        selected = entries[is_dense[entries]]
        weight_matrix[
            query_idx[selected] - offset,
            np.searchsorted(dense_features, query_features[selected]),
        ] = weights[selected]
        scores = weight_matrix @ feature_matrix
        selected = entries[~is_dense[entries]]
        pairs = np.repeat(selected, sizes[selected])
        posting_idx = (
            starts[pairs]
            + np.arange(len(pairs))
            - np.repeat(sizes[selected].cumsum() - sizes[selected], sizes[selected])
        )
        np.add.at(
            scores.reshape(-1),
            (query_idx[pairs] - offset) * len(candidates) + candidate_idx[posting_idx],
            weights[pairs],
        )
        for _ in range(min(k, len(candidates))):
            best_idx = scores.argmax(axis=1)
            scored = np.stack(
                [
                    query_ids[offset + rows],
                    candidate_ids[best_idx],
                    scores[rows, best_idx].astype(np.int64),
                ]
            )
            results.append(scored[:, scored[2] >= min_scores[offset + rows]])
            scores[rows, best_idx] = -1
    return pa.table(dict(zip(("id", "member", "total"), np.hstack(results))))


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``lists`` into parallel arrays of row indices and values."""
    row_idx = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    return row_idx, pc.list_flatten(lists).to_numpy()
