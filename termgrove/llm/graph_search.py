"""Build a proximity graph per shard, merge the adjacency lists, and search the merged graph.

Each task processes a *tile*: one or two slices of a cluster. When an edge within the search range leaves a cluster,
the vector at its far end is replicated to that cluster as an *external query* (flagged ``visiting``). Two vectors that
share no cluster are therefore still linked if the graph connects them through a neighbour. Each member has a small
degree, which bounds the number of external queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from termgrove.llm.components import merge_roots
from termgrove.llm.proximity_graph import (
    ProximityGraph,
    build_graph,
    adjacency_to_edges,
)
from termgrove.llm.shards import Shards, unit_vectors
from termgrove.llm.tasks import to_list_array

# The search also traverses vectors up to this multiple of the link threshold, measured in squared distance.
_RANGE_SLACK = 1.5
_QUERY_BLOCK_SIZE = 1024
_TILE_KEY = ["cluster", "host", "guest"]
_PASSTHROUGH_COLUMNS = ["id", "copies", "clusters"]


def search_shards(
    shards: Shards, degree: int, beam: int, min_cosine: float
) -> DataFrame:
    """Return rows with an ``id``, a partial count of its ``links``, and a nullable ``root`` in the same component.

    The build and search stages reuse the same shuffle of the vectors. Only the adjacency lists and external queries
    are shuffled between the two.
    """
    search_cosine = 1 - _RANGE_SLACK * (1 - min_cosine) - 1e-5

    def build_tile(tile: pa.Table) -> pa.Table:
        return (
            _build_slice_graph(tile.sort_by("id"), degree, search_cosine)
            if tile["host"][0] == tile["guest"][0]
            else pa.table({})
        )

    def search_tile(members: pa.Table, adjacency: pa.Table) -> pa.Table:
        tile = adjacency.sort_by([("visiting", "ascending"), ("id", "ascending")])
        vectors = members.sort_by("id")["vector"], tile["vector"].slice(len(members))
        unit_vecs = np.vstack([unit_vectors(part) for part in vectors if len(part)])
        return _count_links(
            tile,
            unit_vecs,
            _generate_candidates(
                tile, unit_vecs.astype(np.float32), search_cosine, beam
            ),
            min_cosine,
        )

    tiles = _replicate_to_tiles(shards.deal(shards.placed, F.col("clusters"))).select(
        *_TILE_KEY, *_PASSTHROUGH_COLUMNS, "vector"
    )
    shuffled = tiles.repartition(*_TILE_KEY).groupBy(*_TILE_KEY)
    list_fields = [
        StructField(name, ArrayType(LongType())) for name in ("neighbours", "visits")
    ]
    graph_schema = StructType(
        [
            *(
                StructField(name, tiles.schema[name].dataType)
                for name in [*_PASSTHROUGH_COLUMNS, "vector"]
            ),
            *list_fields,
        ]
    )
    union_aggs = (
        f"sort_array(array_distinct(flatten(collect_list({field.name})))) AS {field.name}"
        for field in list_fields
    )
    passthrough_aggs = (
        f"any_value({name}, true) AS {name}"
        for name in ("copies", "clusters", "vector")
    )
    graph = (
        shuffled.applyInArrow(build_tile, graph_schema)
        .groupBy("id")
        .agg(*map(F.expr, [*union_aggs, *passthrough_aggs]))
    )
    adjacency = shards.deal(graph, F.concat("clusters", "visits"))
    adjacency = adjacency.withColumn(
        "visiting", F.array_contains("visits", F.col("cluster"))
    )
    adjacency = _replicate_to_tiles(
        adjacency.withColumn("vector", F.when(F.col("visiting"), F.col("vector")))
    )
    return shuffled.cogroup(adjacency.groupBy(*_TILE_KEY)).applyInArrow(
        search_tile, "id long, links long, root long"
    )


def _replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row once per slice of its cluster. The lower of that slice and its own is the tile's ``host``."""
    paired = df.withColumn("other", F.expr("explode(sequence(0L, slices - 1))"))
    tile_columns = {
        "host": F.least("slice", "other"),
        "guest": F.greatest("slice", "other"),
    }
    return paired.withColumns(tile_columns).drop("other", "slices")


def _build_slice_graph(tile: pa.Table, degree: int, search_cosine: float) -> pa.Table:
    """Return each row's in-slice ``neighbours``, other clusters to query (``visits``) and, if any, its ``vector``."""
    ids = tile["id"].to_numpy()
    unit_vecs = unit_vectors(tile["vector"]).astype(np.float32)
    neighbours = build_graph(unit_vecs, degree, np.random.default_rng(0))
    src, dst = adjacency_to_edges(neighbours)
    in_range = np.einsum("ij,ij->i", unit_vecs[src], unit_vecs[dst]) >= search_cosine
    cluster_ids, memberships = _index_clusters(tile)
    visit_mask = np.zeros((len(tile), len(cluster_ids) + 1), bool)
    visit_mask[dst[in_range, None], memberships[src[in_range]]] = True
    np.put_along_axis(visit_mask, memberships, False, axis=1)
    visit_mask = visit_mask[:, :-1]
    return pa.table(
        {
            **{name: tile[name] for name in _PASSTHROUGH_COLUMNS},
            "vector": tile["vector"].take(
                pa.array(np.arange(len(tile)), mask=~visit_mask.any(axis=1))
            ),
            "neighbours": to_list_array(ids[neighbours], neighbours >= 0),
            "visits": to_list_array(
                np.broadcast_to(cluster_ids, visit_mask.shape), visit_mask
            ),
        }
    )


def _generate_candidates(
    tile: pa.Table, unit_vecs: np.ndarray, search_cosine: float, beam: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the query indices, target slice indices and boolean candidate matrix for each block of queries.

    Cluster members search only the host slice, which covers every pair of members. External queries search both.
    """
    ids, slices, is_external = (
        tile[name].to_numpy() for name in ("id", "slice", "visiting")
    )
    host, guest = (tile[name][0].as_py() for name in ("host", "guest"))
    for target_slice, query_slice in sorted({(host, guest), (guest, host)}):
        targets = np.flatnonzero(~is_external & (slices == target_slice))
        member_blocks = (
            _split_into_blocks(np.flatnonzero(~is_external & (slices == query_slice)))
            if target_slice == host
            else []
        )
        external_blocks = _split_into_blocks(
            np.flatnonzero(is_external & (slices == query_slice))
        )
        if not len(targets) or not (member_blocks or external_blocks):
            continue
        neighbours = _ids_to_indices(tile["neighbours"], ids[targets])
        search = ProximityGraph(unit_vecs[targets], neighbours[targets]).range_search
        if member_blocks:
            hits = np.vstack(
                [
                    search(unit_vecs[block], neighbours[block], search_cosine, beam)
                    for block in member_blocks
                ]
            )
            for block, mask in zip(
                member_blocks,
                _split_into_blocks(
                    np.tril(hits | hits.T, -1) if host == guest else hits
                ),
            ):
                yield block, targets, mask
        for block in external_blocks:
            yield block, targets, search(
                unit_vecs[block], neighbours[block], search_cosine, beam
            )


def _count_links(
    tile: pa.Table,
    unit_vecs: np.ndarray,
    candidates: Iterator[tuple],
    min_cosine: float,
) -> pa.Table:
    """Verify the ``candidates`` in double precision and count each link in only one cluster to avoid double counting.

    A link is counted in the first cluster containing both endpoints or, if there is none, in the first where one is a
    member and the other an external query.
    """
    ids, copies, is_external = (
        tile[name].to_numpy() for name in ("id", "copies", "visiting")
    )
    cluster_ids, memberships = _index_clusters(tile)
    cluster_idx = np.searchsorted(cluster_ids, tile["cluster"][0].as_py())
    prior_memberships, prior_visits = (
        np.where(indices < cluster_idx, indices, -1)
        for indices in (memberships, _ids_to_indices(tile["visits"], cluster_ids))
    )
    links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for block, slice_rows, hits in candidates:
        query_mask = hits.any(axis=1)
        target_mask = hits.any(axis=0)
        queries = block[query_mask]
        targets = slice_rows[target_mask]
        linked = hits[query_mask].compress(target_mask, axis=1) & (
            unit_vecs[queries] @ unit_vecs[targets].T >= min_cosine
        )
        exclusions = (
            [
                (memberships, memberships),
                (prior_visits, memberships),
                (memberships, prior_visits),
            ]
            if is_external[block[0]]
            else [(prior_memberships, memberships)]
        )
        for query_clusters, target_clusters in exclusions:
            _mask_overlapping_pairs(
                linked, query_clusters[queries], target_clusters[targets]
            )
        links[queries] += np.einsum("ij,j", linked, copies[targets])
        links[targets] += np.einsum("ij,i", linked, copies[queries])
        roots = merge_roots(roots, queries, targets, linked)
    table = pa.table(
        {
            "id": ids,
            "links": links,
            "root": pa.array(ids[roots], mask=ids[roots] == ids),
        }
    )
    return table.filter(links > 0)


def _mask_overlapping_pairs(
    mask: np.ndarray, row_lists: np.ndarray, column_lists: np.ndarray
) -> None:
    """Clear ``mask`` in place for the pairs whose padded lists share a value."""
    if len(common := np.intersect1d(row_lists[row_lists >= 0], column_lists)):
        left, right = (
            (lists[:, :, None] == common).any(axis=1).astype(np.float32)
            for lists in (row_lists, column_lists)
        )
        mask &= left @ right.T == 0


def _index_clusters(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids in ``clusters`` and each row's indices into them (see ``_ids_to_indices``)."""
    cluster_ids = np.unique(pc.list_flatten(tile["clusters"]).to_numpy())
    return cluster_ids, _ids_to_indices(tile["clusters"], cluster_ids)


def _ids_to_indices(id_lists: pa.ChunkedArray, sorted_ids: np.ndarray) -> np.ndarray:
    """Convert lists of ids to indices into ``sorted_ids``, padded with -1. Ids not in ``sorted_ids`` are dropped."""
    id_lists = id_lists.combine_chunks()
    row_idx = pc.list_parent_indices(id_lists).to_numpy()
    values = id_lists.flatten().to_numpy()
    indices = np.searchsorted(sorted_ids, values).clip(max=len(sorted_ids) - 1)
    present = sorted_ids[indices] == values
    row_idx = row_idx[present]
    indices = indices[present]
    column_idx = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
    padded = np.full((len(id_lists), column_idx.max(initial=0) + 1), -1)
    padded[row_idx, column_idx] = indices
    return padded


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _QUERY_BLOCK_SIZE]
        for start in range(0, len(rows), _QUERY_BLOCK_SIZE)
    ]
