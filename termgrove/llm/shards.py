"""Partition vectors into overlapping shards of bounded size, using a k-means tree that stays on the executors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.llm.tasks import to_list_array, to_matrix
from termgrove.sources.scratch import Checkpoint, save, clear_partitioning

MAX_CHILDREN = 128
SAMPLES_PER_CHILD = 64

_LLOYD_STEPS = 5
_ROWS_PER_TASK = 8192
_SAMPLING_BUCKETS = 1 << 40


def unit_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise non-zero vectors in double precision, rescaling them first to avoid overflow."""
    vectors = to_matrix(list_array).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def group_by_dimension(
    list_array: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and normalised vectors for each distinct vector dimension."""
    dimensions = pc.list_value_length(list_array).to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        yield row_indices, unit_vectors(list_array.take(row_indices))


@dataclass(frozen=True)
class Shards:
    """Vectors with their assigned ``clusters`` (``placed``), and the slice count per ``cluster`` (``slices``)."""

    placed: DataFrame
    slices: Checkpoint

    @classmethod
    def of(cls, assigned_df: DataFrame, shard_size: int) -> Shards:
        by_cluster = assigned_df.select(F.explode("clusters").alias("cluster")).groupBy(
            "cluster"
        )
        return cls(
            assigned_df,
            save(by_cluster.agg(F.ceil(F.count("*") / shard_size).alias("slices"))),
        )

    def deal(self, df: DataFrame, clusters: Column) -> DataFrame:
        """Explode to one row per ``cluster``, adding its ``slices`` count and a ``slice`` hashed from ``id``."""
        exploded_df = clear_partitioning(
            df.withColumn("cluster", F.explode(clusters)).join(
                self.slices.lookup, "cluster"
            )
        )
        return exploded_df.withColumn("slice", F.pmod(F.xxhash64("id"), "slices"))


def build_overlapping_shards(
    vectors: Checkpoint, overlap: int, shard_size: int, max_seed_cosine: float
) -> Shards:
    """Assign each (``id``, ``vector``, ``copies``) row to its ``overlap`` nearest clusters.

    Clusters that still exceed ``shard_size`` rows are hash-partitioned into slices. Vectors of different dimensions
    never share a cluster. Each tree node fits its centroids on a sample of ``SAMPLES_PER_CHILD`` rows per child,
    with at most ``MAX_CHILDREN`` children, and every row is then assigned to its nearest children.
    """
    # Cluster sizes are skewed, so target a size below the threshold for splitting.
    leaf_size = max(1, shard_size // 2)
    num_leaves = max(1, vectors.count * overlap / leaf_size)
    depth = (
        math.ceil(math.log(num_leaves, MAX_CHILDREN))
        if vectors.count > shard_size
        else 0
    )
    assigned_df = vectors.rows.withColumn(
        "clusters", F.array(F.size("vector").cast("long"))
    )
    for level in range(1, depth + 1):
        # The root holds each vector once, while all later levels hold it ``overlap`` times.
        child_size = (
            leaf_size
            * num_leaves ** (1 - level / depth)
            / (overlap if level == 1 else 1)
        )
        assigned_df = save(
            vectors.rows.join(
                _nearest_children(assigned_df, child_size, overlap, max_seed_cosine),
                "id",
            )
        ).rows
    return Shards.of(assigned_df, shard_size)


def _explode_cluster_members(assigned_df: DataFrame) -> DataFrame:
    """Return one row per vector and ``cluster``, with the cluster size as ``count``."""
    members_df = assigned_df.withColumn("cluster", F.explode("clusters"))
    return clear_partitioning(
        members_df.join(save(members_df.groupBy("cluster").count()).lookup, "cluster")
    )


def _nearest_children(
    assigned_df: DataFrame, child_size: float, overlap: int, max_seed_cosine: float
) -> DataFrame:
    """Return the nearest ``clusters`` for each ``id`` among the children of its current clusters."""

    def fit_cluster(sample: pa.Table) -> pa.Table:
        vectors = unit_vectors(sample.sort_by("lot")["vector"])
        centroids = _fit_centroids(
            vectors, sample["children"][0].as_py(), max_seed_cosine
        ).astype(np.float32)
        cluster_metadata = sample.select(["cluster", "lanes"]).slice(0, 1)
        return cluster_metadata.append_column(
            "centroids", to_list_array(centroids.reshape(1, -1))
        )

    def assign_children(rows: pa.Table, centroid_table: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table([[], [], [], []], schema=candidate_schema)
        vectors = unit_vectors(rows["vector"])
        cosines = (
            vectors
            @ to_matrix(centroid_table["centroids"]).reshape(-1, vectors.shape[1]).T
        )
        nearest = np.argsort(-cosines, axis=1)[:, :overlap]
        row_indices = np.arange(len(vectors)).repeat(nearest.shape[1])
        candidates = [nearest.reshape(-1), cosines[row_indices, nearest.reshape(-1)]]
        return pa.table(
            [*rows.select(["id", "cluster"]).take(row_indices).columns, *candidates],
            schema=candidate_schema,
        )

    candidate_schema = pa.schema(
        {
            "id": pa.int64(),
            "cluster": pa.int64(),
            "child": pa.int64(),
            "cosine": pa.float64(),
        }
    )
    members_df = _explode_cluster_members(assigned_df).withColumns(
        {
            "children": F.least(
                F.ceil(F.col("count") / child_size), F.lit(MAX_CHILDREN)
            ),
            "lanes": F.ceil(F.col("count") / _ROWS_PER_TASK),
            "lot": F.pmod(F.xxhash64("cluster", "id"), F.lit(_SAMPLING_BUCKETS)),
        }
    )
    sample_df = members_df.filter(
        F.col("lot") / _SAMPLING_BUCKETS
        < SAMPLES_PER_CHILD * F.col("children") / F.col("count")
    )
    centroids_df = sample_df.groupBy("cluster").applyInArrow(
        fit_cluster, "cluster long, lanes long, centroids array<float>"
    )
    centroids_df = centroids_df.withColumn(
        "lane", F.expr("explode(sequence(0L, lanes - 1))")
    )
    salted_df = members_df.selectExpr("cluster", "lot % lanes AS lane", "id", "vector")
    candidates = salted_df.groupBy("cluster", "lane").cogroup(
        centroids_df.groupBy("cluster", "lane")
    )
    candidates = candidates.applyInArrow(
        assign_children, "id long, cluster long, child long, cosine double"
    )
    ranked_expr = "sort_array(collect_list(struct(cosine, xxhash64(cluster, child) AS child)), false)"
    return candidates.groupBy("id").agg(
        F.expr(f"sort_array(slice({ranked_expr}.child, 1, {overlap})) AS clusters")
    )


def _fit_centroids(
    vectors: np.ndarray, max_centroids: int, max_seed_cosine: float
) -> np.ndarray:
    """Run spherical k-means on unit vectors. Seeds stay below ``max_seed_cosine`` to keep near-duplicates together."""
    seeds, eligible = [], np.ones(len(vectors), bool)
    while len(seeds) < max_centroids and eligible.any():
        seeds.append(eligible.argmax())
        eligible &= vectors @ vectors[seeds[-1]] < max_seed_cosine
        eligible[seeds[-1]] = False
    centroids = vectors[seeds]
    for _ in range(_LLOYD_STEPS):
        sums = (
            np.eye(len(centroids))[(vectors @ centroids.T).argmax(axis=1)].T @ vectors
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids
