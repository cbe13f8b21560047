"""k-means with exact integer arithmetic, so that clusters do not depend on partitioning, hardware or task retries."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.llm.orchard import NeighbourLists
from termgrove.llm.tasks import to_list_array
from termgrove.llm.vectors import (
    to_long_array,
    blocks,
    is_valid_vector,
    max_abs,
    quantise,
    sum_over_blocks,
    widen_if_overflow,
)
from termgrove.sources.scratch import Checkpoint, save, spilled

log = logging.getLogger(__name__)

# Every task holds the neighbour lists in memory, at 12 bytes per centroid pair: 200 MB at this limit.
MAX_CLUSTERS = 4096


@dataclass(frozen=True)
class Clustering:
    """The result of k-means clustering.

    ``assignments`` has each vector's id, ``cluster`` and squared ``distance``.
    ``clusters`` has each ``cluster`` with its integer ``centroid``, ``size`` and ``inertia`` (the sum of squared
    distances). A distance or inertia that overflows 64 bits is null.
    """

    assignments: DataFrame
    clusters: Checkpoint


def cluster_vectors(
    embeddings: DataFrame,
    *,
    dimensions: int,
    clusters: int = 8,
    iterations: int = 10,
    scale: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Cluster vectors with Lloyd's algorithm, using Orchard's algorithm for the nearest-centroid search.

    Each component ``c`` is quantised to ``floor(scale * c)``. The initial centroids are the vectors with the smallest
    SHA-256 of ``<seed>:<id>``, in that order. Each iteration assigns every vector, breaking ties by the lowest
    cluster index, and updates each centroid to the floor of its cluster's mean. Empty clusters keep their centroid.
    A final assignment pass follows the last iteration. Only partial sums per task and cluster are shuffled, so
    skewed cluster sizes are safe.

    Vectors are dropped if they are null, have a length other than ``dimensions``, or contain a null or non-finite
    component. Duplicate rows are each counted and returned. Null ids sort last during initialization, and ties on id
    are broken by vector. With fewer vectors than ``clusters`` there is one cluster per vector, so empty input
    returns empty results. Other columns are ignored.
    """
    if not 1 <= clusters <= MAX_CLUSTERS:
        raise ValueError(f"clusters must lie between 1 and {MAX_CLUSTERS}")
    vectors = embeddings.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    valid_vectors = vectors.filter(
        is_valid_vector(F.col("vector")) & (F.size("vector") == dimensions)
    )
    with spilled(
        embeddings.sparkSession,
        valid_vectors.withColumn("vector", quantise(F.col("vector"), scale)),
    ) as rows:
        seeded_hash = F.sha2(
            F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256
        )
        initial_rows = (
            rows.withColumn("lot", seeded_hash)
            .orderBy(F.asc_nulls_last("lot"), "vector")
            .limit(clusters)
            .collect()
        )
        centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
            -1, dimensions
        )
        for _ in range(iterations if initial_rows else 0):
            centroids, previous_centroids = (
                _update_centroids(centroids, rows.select("vector")),
                centroids,
            )
            if np.array_equal(centroids, previous_centroids):
                break
        assigned = save(_assign_clusters(rows, centroids), measured=F.avg("measured"))
    log.info(
        "A vector was compared with %s of %d centroids on average",
        assigned.metrics["measured"],
        len(centroids),
    )
    assignments = assigned.rows.select(
        F.col("id").alias(id_column), "cluster", "distance"
    )
    return Clustering(assignments, _summarize_clusters(centroids, assigned.rows))


def _update_centroids(centroids: np.ndarray, vectors: DataFrame) -> np.ndarray:
    """Run one Lloyd iteration and return the new centroids. The last column of ``totals`` holds the cluster sizes."""
    neighbour_lists = NeighbourLists(centroids)
    shape = (len(centroids), centroids.shape[1] + 1)

    def sum_by_cluster(block: np.ndarray) -> np.ndarray:
        cluster_ids = neighbour_lists.nearest(block).cluster
        block = widen_if_overflow(block, len(block) * max_abs(block))
        totals = np.zeros(shape, block.dtype)
        sizes = np.bincount(cluster_ids, minlength=shape[0])
        totals[sizes > 0, :-1] = np.add.reduceat(
            block[np.argsort(cluster_ids)], (sizes.cumsum() - sizes)[sizes > 0]
        )
        totals[:, -1] = sizes
        return totals

    totals = sum_over_blocks(vectors, shape, sum_by_cluster, exact=True)
    new_centroids = centroids.copy()
    non_empty = totals[:, -1] > 0
    new_centroids[non_empty] = totals[non_empty, :-1] // totals[non_empty, -1:]
    return new_centroids


def _assign_clusters(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    neighbour_lists = NeighbourLists(centroids) if len(centroids) else None

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cluster_ids, distances, comparison_counts = map(
                np.concatenate,
                zip(*map(neighbour_lists.nearest, blocks(batch["vector"]))),
            )
            columns = {
                "cluster": cluster_ids.astype(np.int32),
                "distance": to_long_array(distances),
                "measured": comparison_counts,
            }
            yield pa.record_batch({"id": batch["id"], **columns})

    return rows.mapInArrow(
        assign_batches,
        f"{rows.select('id').schema.toDDL()}, cluster int, distance long, measured long",
    )


def _summarize_clusters(centroids: np.ndarray, assignments: DataFrame) -> Checkpoint:
    centroid_table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": to_list_array(centroids),
        }
    )
    inertia = "if(count(distance) = count(1), try_cast(sum(CAST(distance AS decimal(38, 0))) AS long), NULL) AS inertia"
    totals = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), F.expr(inertia)
    )
    summary = assignments.sparkSession.createDataFrame(centroid_table).join(
        F.broadcast(totals), "cluster", "left"
    )
    return save(
        summary.selectExpr(
            "cluster",
            "centroid",
            "coalesce(size, 0) AS size",
            "nvl2(size, inertia, 0) AS inertia",
        )
    )
