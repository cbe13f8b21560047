"""Tests for Orchard's nearest-neighbour search and the k-means built on it, using brute force as the reference."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from termgrove.llm import queries, statements
from termgrove.llm.clustering import cluster_vectors
from termgrove.llm.orchard import NeighbourLists
from tests.llm.support import run_duckdb_query, table, with_clashing_columns
from tests.support import bag

SCHEMA = "vec_id long, embedding array<double>"


def nearest(vector: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    distances = [
        sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_k_means(
    rows: list[tuple], k: int, iterations: int = 10
) -> tuple[list[tuple], list[list[int]]]:
    rows = [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in rows
    ]
    by_hash = sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            hashlib.sha256(f"0:{row[0]}".encode()).hexdigest(),
            row[1],
        ),
    )
    centroids = [vector for _, vector in by_hash[:k]]
    for _ in range(iterations):
        members = [[] for _ in centroids]
        for _, vector in rows:
            members[nearest(vector, centroids)[0]].append(vector)
        centroids = [
            [sum(dim) // len(group) for dim in zip(*group)] or prev
            for group, prev in zip(members, centroids)
        ]
    return [(vec_id, *nearest(vector, centroids)) for vec_id, vector in rows], centroids


@pytest.mark.parametrize(
    ("dimensions", "span", "count"),
    [(1, 4, 9), (2, 3, 20), (8, 50, 1), (8, 50, 40), (3, 2**62, 6)],
)
def test_search_matches_brute_force(dimensions, span, count):
    rng = np.random.default_rng(count)
    centroids, vectors = (
        rng.integers(-span, span, (num_rows, dimensions)) for num_rows in (count, 400)
    )
    result = NeighbourLists(centroids).nearest(vectors)
    assert [*zip(result.cluster, result.distance)] == [
        nearest(vec, centroids.tolist()) for vec in vectors.tolist()
    ]


@pytest.mark.parametrize("centroids", [[[0], [10]], [[10], [0]]])
def test_tie_at_pruning_boundary_selects_lowest_cluster_index(centroids):
    assert NeighbourLists(np.array(centroids)).nearest(
        np.array([[5]])
    ).cluster.tolist() == [0]


def test_search_prunes_most_centroids_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-10_000, 10_000, (200, 4))
    vectors = centroids[rng.integers(0, 200, 2000)] + rng.integers(-100, 100, (2000, 4))
    assert NeighbourLists(centroids).nearest(vectors).measured.mean() < 25


def test_embedding_clusters_match_reference_sql(spark, data_dirs):
    expected = run_duckdb_query(
        data_dirs["medium"], statements.EMBEDDING_CLUSTERS, "embeddings"
    )
    assert expected and bag(
        queries.embedding_clusters(spark, data_dirs["medium"])
    ) == bag(expected)


def test_handles_edge_case_rows_across_partitions(shuffling_spark):
    rng = np.random.default_rng(1)
    valid = [
        (vec_id, vector)
        for vec_id, vector in enumerate(rng.normal(size=(150, 3)).tolist())
    ]
    valid += [(200 + i, [-0.25, 0.0, 0.5]) for i in range(100)] + [
        valid[0],
        (None, [1.0, 1.0, -1.0]),
    ]
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [0.0, math.inf, 0.0],
        [-math.inf, 0.0, 0.0],
    ]
    vectors_df = table(
        shuffling_spark, valid + list(enumerate(invalid, 900)), SCHEMA
    ).repartition(7)
    result = cluster_vectors(
        with_clashing_columns(vectors_df), dimensions=3, clusters=12, iterations=4
    )
    assignments, centroids = reference_k_means(valid, 12, 4)
    assert bag(result.assignments) == bag(assignments)
    for cluster, centroid, size, inertia in result.clusters.rows.collect():
        distances = [
            distance
            for _, assigned_cluster, distance in assignments
            if assigned_cluster == cluster
        ]
        assert (centroid, size, inertia) == (
            centroids[cluster],
            len(distances),
            sum(distances),
        )


def test_empty_cluster_keeps_its_centroid(spark):
    result = cluster_vectors(
        table(spark, [(1, [0.5]), (2, [0.5])], SCHEMA), dimensions=1
    )
    assert sorted(map(tuple, result.clusters.rows.collect())) == [
        (0, [512], 2, 0),
        (1, [512], 0, 0),
    ]


def test_overflowing_distances_are_null_and_assignments_stay_exact(spark):
    rows = [
        (vec_id, [value])
        for vec_id, value in enumerate([0.0, 1.0, 2e15, 8e15, 8e15, 8.5e15])
    ]
    assignments, _ = reference_k_means(rows, 3)
    result = cluster_vectors(
        table(spark, rows, SCHEMA).coalesce(1), dimensions=1, clusters=3
    )
    expected = [
        (vec_id, cluster, distance if distance < 2**63 else None)
        for vec_id, cluster, distance in assignments
    ]
    assert bag(result.assignments) == bag(expected) and any(
        distance is None for *_, distance in expected
    )


def test_empty_input_returns_no_clusters(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.embedding_clusters(spark, str(tmp_path)).collect() == []
