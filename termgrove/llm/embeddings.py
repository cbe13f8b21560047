"""Near-duplicate vector detection using a sharded, robust-pruned proximity graph."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.errors import TermgroveError
from termgrove.llm.components import component_roots
from termgrove.llm.crowds import find_dense_centres, resolve_dense_groups
from termgrove.llm.graph_search import search_shards
from termgrove.llm.shards import group_by_dimension, build_overlapping_shards
from termgrove.sources.scratch import Checkpoint, save

_MAX_ATTEMPTS = 3
# On a large table, the audit samples one in this many of the searched vectors.
_AUDIT_STEP = 100
_AUDIT_SAMPLE_MULTIPLIERS = (1, 8, 64)
_AUDIT_BLOCK, _QUERY_BLOCK = 32_768, 1024


def near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.95,
    shard_size: int = 4096,
    overlap: int = 3,
    degree: int = 16,
    beam: int = 8,
    min_recall: float = 0.9,
    audit_size: int = 2000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per vector with its id, ``n_links``, ``component_id``, ``kept`` flag and the ``audit_recall``.

    Two vectors are linked if their cosine similarity is at least ``min_cosine``. Each connected component is
    identified by its smallest id, and that vector is kept. Exact duplicates are merged first. Each remaining vector
    is assigned to ``overlap`` shards of at most roughly ``shard_size`` vectors and gets an adjacency list in each. It
    is then queried against the union of those lists, in its own shards and in those of its close neighbours. Every
    link is verified in double precision, so there are no false positives, and links per vector are not capped. Pairs
    are counted in place and never materialised. The core of a near-duplicate group that would overflow a shard is
    counted exactly, as described in ``crowds``.

    The recall audit covers only the graph search, that is, links between vectors outside the cores. It samples about
    ``audit_size`` or 1% of those vectors, whichever is larger, and compares them with all the others by brute force.
    While the sample has no links it is enlarged, up to 64 times ``audit_size``. If it still has none, ``audit_recall``
    is null. If recall is below ``min_recall``, the search is retried with twice the overlap and beam width, and a
    ``TermgroveError`` is raised after two failed retries.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors of different
    dimensions are never linked. Ids are integers. Rows with the same id are deduplicated, keeping the smallest valid
    vector. Rows with a null id have no links and produce a single row that has no component and is not kept. Other
    columns are ignored, and an empty input produces an empty result.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    vector = F.col(vector_column)
    is_finite = F.forall(
        vector,
        lambda value: (F.abs(value.cast("double")) < float("inf")).eqNullSafe(True),
    )
    is_valid = (
        F.isnotnull(id_column) & is_finite & F.exists(vector, lambda value: value != 0)
    )
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("own_id"),
        F.when(is_valid, vector).alias("vector"),
    )
    rows = save(rows.groupBy("own_id").agg(F.min("vector").alias("vector"))).rows
    distinct = save(
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("own_id").alias("id"), F.count("*").alias("copies"))
    )

    sample = distinct.rows.orderBy(F.xxhash64("id")).limit(audit_size).toArrow()
    search_vectors, dense_links = distinct, []
    if centres := find_dense_centres(sample, distinct.count, shard_size, min_cosine):
        search_vectors, *dense_links = resolve_dense_groups(
            distinct, centres, max(1, shard_size // 2), min_cosine
        )
    ground_truth = _sample_ground_truth(search_vectors, audit_size, min_cosine)
    for attempt in range(_MAX_ATTEMPTS):
        shards = build_overlapping_shards(
            search_vectors, overlap << attempt, shard_size, min_cosine
        )
        results = save(search_shards(shards, degree, beam << attempt, min_cosine))
        if (
            recall := _compute_recall(results.rows, ground_truth)
        ) is None or recall >= min_recall:
            break
    else:
        raise TermgroveError(
            f"only {recall:.1%} of the audited links were found; raise overlap or shard_size"
        )

    results = sum(map(save, dense_links), results)
    link_counts = save(results.rows.groupBy("id").agg(F.sum("links").alias("links")))
    roots = component_roots(
        results.rows.dropna()
        .selectExpr("greatest(id, root)", "least(id, root)")
        .distinct()
    )
    duplicates = save(distinct.rows.filter("copies > 1"))
    merged = rows.join(duplicates.lookup, "vector", "left").selectExpr(
        "own_id", "coalesce(id, own_id) AS id", "copies"
    )
    return (
        merged.join(link_counts.lookup, "id", "left")
        .join(roots.lookup, F.expr("id = node"), "left")
        .select(
            F.col("own_id").alias(id_column),
            F.expr("coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links"),
            F.expr("coalesce(root, id) AS component_id"),
            F.expr("coalesce(own_id = coalesce(root, id), false) AS kept"),
            F.lit(recall).cast("double").alias("audit_recall"),
        )
    )


def _sample_ground_truth(
    vectors: Checkpoint, audit_size: int, min_cosine: float
) -> Checkpoint:
    """Return ``id`` and ``true_links`` for the sampled vectors that have links, enlarging the sample if none do."""
    steps = {
        min(max(vectors.count // max(audit_size * factor, 1), 1), _AUDIT_STEP)
        for factor in _AUDIT_SAMPLE_MULTIPLIERS
    }
    for step in sorted(steps, reverse=True):
        ground_truth = save(
            _count_exact_links(vectors, step, min_cosine), links=F.sum("true_links")
        )
        if ground_truth.count:
            break
    return ground_truth


def _count_exact_links(vectors: Checkpoint, step: int, min_cosine: float) -> DataFrame:
    """Count links by brute force for one in ``step`` vectors, using a blockwise cross join against all vectors."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        ids, copies, is_query = (
            tile[name].to_numpy() for name in ("id", "copies", "is_asked")
        )
        counts = np.zeros(len(tile), np.int64)
        for indices, unit_vecs in group_by_dimension(tile["vector"]):
            sides = (
                np.flatnonzero(is_query[indices] == side) for side in (True, False)
            )
            for queries, targets in product(
                *(np.array_split(side, len(side) // _QUERY_BLOCK + 1) for side in sides)
            ):
                linked = unit_vecs[queries] @ unit_vecs[targets].T >= min_cosine
                has_match = linked.any(axis=1)
                query_idx = indices[queries[has_match]]
                target_idx = indices[targets]
                counts[query_idx] += (
                    linked[has_match] & (ids[query_idx, None] != ids[target_idx])
                ) @ copies[target_idx]
        return pa.table({"id": ids, "links": counts}).filter(counts > 0)

    query_blocks = vectors.count // step // _AUDIT_BLOCK + 1
    target_blocks = max(
        vectors.count // _AUDIT_BLOCK + 1,
        vectors.rows.sparkSession.sparkContext.defaultParallelism,
    )

    def replicate_to_blocks(
        df: DataFrame, is_query: bool, num_blocks: int, num_replicas: int
    ) -> DataFrame:
        block_exprs = (
            f"pmod(xxhash64(id), {num_blocks}) AS own",
            f"explode(sequence(0L, {num_replicas - 1})) AS other",
        )
        return df.selectExpr(
            "id", "copies", "vector", f"{is_query} AS is_asked", *block_exprs
        )

    sampled = replicate_to_blocks(
        vectors.rows.filter(f"pmod(xxhash64(id, 'audit'), {step}) = 0"),
        True,
        query_blocks,
        target_blocks,
    )
    tiles = sampled.union(
        replicate_to_blocks(vectors.rows, False, target_blocks, query_blocks)
    )
    tiles = tiles.withColumn(
        "tile",
        F.expr(
            f"if(is_asked, own * {target_blocks} + other, other * {target_blocks} + own)"
        ),
    )
    tile_counts = tiles.groupBy("tile").applyInArrow(
        count_tile_links, "id long, links long"
    )
    return tile_counts.groupBy("id").agg(F.sum("links").alias("true_links"))


def _compute_recall(results: DataFrame, ground_truth: Checkpoint) -> float | None:
    """Return the lower of micro-averaged (per link) and macro-averaged (per vector) recall, or None if no links."""
    if not ground_truth.count:
        return None
    audited = (
        results.join(ground_truth.lookup, "id")
        .groupBy("true_links")
        .agg(F.sum("links"))
        .collect()
    )
    macro_recall = (
        sum(links / true_links for true_links, links in sorted(audited))
        / ground_truth.count
    )
    return min(
        macro_recall, sum(links for _, links in audited) / ground_truth.metrics["links"]
    )
