"""Tests for graph and forest operators against Python reference implementations, on random and edge-case graphs."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from termgrove.operators import structure
from termgrove.operators.forest import (
    added,
    fold_ancestors,
    aggregate_descendants,
    uppermost,
)
from termgrove.operators.vocabulary import CHILD, PARENT, Hierarchy, downward
from termgrove.operators.walks import nearest_seed
from termgrove.sources.scratch import save
from tests.support import bag, index_by_key, create_df

SIZE = 14
RING = {*pairwise([*range(SIZE), 0])}
CHAINED_CYCLES = {
    (5, 6),
    (6, 5),
    (6, 0),
    (0, 7),
    (7, 8),
    (8, 7),
    (8, 1),
    (1, 9),
    (9, 1),
    (9, 9),
    (0, 0),
}
IDS = range(40 * SIZE)


def generate_graphs(seed, max_edges=24):
    """Generate 40 small graphs with disjoint ids, so that one operator run covers them all."""
    rng = random.Random(seed)
    return {
        (offset + rng.randrange(SIZE), offset + rng.randrange(SIZE))
        for offset in IDS[::SIZE]
        for _ in range(rng.randint(max_edges // 3, max_edges))
    }


def links(spark, edges):
    return create_df(spark, edges, **{PARENT: "bigint", CHILD: "bigint"})


def hierarchy(spark, edges):
    return Hierarchy.of(links(spark, edges))


def concepts(spark, ids=IDS):
    return create_df(spark, zip(ids), concept_id="bigint")


def compute_distances(edges, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for parent, child in edges:
            if parent == node and child not in distances:
                distances[child] = distances[node] + 1
                queue.append(child)
    return distances


def compute_transitive_closure(edges, ids=IDS):
    return {
        (start, node): depth
        for start in ids
        for node, depth in compute_distances(edges, start).items()
    }


@pytest.mark.parametrize(
    "edges", [generate_graphs(4), CHAINED_CYCLES], ids=["random", "chained"]
)
def test_cycle_groups(spark, edges):
    closure = compute_transitive_closure(edges)
    groups = {
        node: [
            other
            for other in IDS
            if (node, other) in closure and (other, node) in closure
        ]
        for node in IDS
    }
    assert bag(structure.cycle_groups(hierarchy(spark, edges))) == bag(
        (node, min(group), len(group), (node, node) in edges)
        for node, group in groups.items()
        if len(group) > 1 or (node, node) in edges
    )


@pytest.mark.parametrize("edges", [generate_graphs(1), RING], ids=["random", "ring"])
def test_connected_components(spark, edges):
    components = {
        node: compute_distances([*edges, *(edge[::-1] for edge in edges)], node).keys()
        for node in IDS
    }
    children = {child for _, child in edges}
    assert bag(structure.components(concepts(spark), save(links(spark, edges)))) == bag(
        (node, min(members), len(members), len(members - children))
        for node, members in components.items()
    )


def test_long_path_with_alternating_edge_directions_is_one_component(spark):
    ids = random.Random(5).sample(range(1000), 1000)
    edges = [
        pair if index % 2 else pair[::-1] for index, pair in enumerate(pairwise(ids))
    ]
    result_df = structure.components(
        concepts(spark, ids), save(links(spark, edges))
    ).drop("concept_id")
    assert bag(result_df) == {(0, 1000, 500): 1000}


def test_nearest_seed(spark):
    edges = generate_graphs(5)
    seeds = IDS[::5]
    closure = compute_transitive_closure(edges)
    candidates = {
        node: [(closure[seed, node], seed) for seed in seeds if (seed, node) in closure]
        for node in IDS
    }
    result = nearest_seed(
        create_df(spark, zip(seeds), node="bigint"), downward(save(links(spark, edges)))
    )
    assert bag(result.rows) == bag(
        (node, *min(pairs)) for node, pairs in candidates.items() if pairs
    )


def test_counts_paths_without_enumerating_them(spark):
    layers = [
        [0],
        *([10 * level + offset for offset in range(10)] for level in range(1, 14)),
    ]
    edges = [
        (parent, child)
        for parents, children in pairwise(layers)
        for parent in parents
        for child in children
    ]
    depths = index_by_key(
        structure.compute_concept_depths(hierarchy(spark, [*edges, (0, 139)])),
        "concept_id",
    )
    assert tuple(depths[139]) == (0, 139, 1, 13, 1e12 + 1)


def test_max_depth_and_path_count_are_unbounded_only_through_cycles(spark):
    edges = [*pairwise(range(20)), (12, 3), *pairwise([1, *range(100, 125)]), (200, 15)]
    depths = {
        row[:2]: row[2:]
        for row in structure.compute_concept_depths(hierarchy(spark, edges)).collect()
    }
    assert depths.keys() == compute_transitive_closure(edges, [0, 200]).keys()
    for pair, depth in compute_transitive_closure(edges, [0, 200]).items():
        assert depths[pair] == (
            (depth, None, None)
            if pair[0] == 0 and 3 <= pair[1] < 20
            else (depth, depth, 1)
        )


@pytest.mark.parametrize("depth", [1, 3, 4, 5, 15, 16, 17, 18, 600])
@pytest.mark.parametrize("above_top", [None, -1], ids=["top", "missing parent"])
def test_aggregates_ancestors_and_descendants_at_any_depth(spark, depth, above_top):
    rng = random.Random(depth)
    parents = {0: above_top, **{node: node - 1 for node in range(1, depth + 1)}}
    parents |= {1000 + node: rng.randrange(depth) for node in range(30)}
    paths = {}
    for node, parent in parents.items():
        paths[node] = [*paths.get(parent, []), node]
    cyclic_parents = {2000: 2001, 2001: 2002, 2002: 2000, 2003: 2002, 2004: 2004}
    nodes_df = create_df(
        spark, (parents | cyclic_parents).items(), id="bigint", parent_id="bigint"
    )

    input_df = nodes_df.withColumns({"top": F.col("id"), "total": F.col("id")})
    ancestor_totals = fold_ancestors(input_df, top=uppermost, total=added).collect()
    assert {row.id for row in ancestor_totals if row.endless} == cyclic_parents.keys()
    assert {
        row.id: (row.top, row.total, row.depth)
        for row in ancestor_totals
        if not row.endless
    } == {node: (0, sum(path), len(path) - 1) for node, path in paths.items()}

    descendant_distances = {node: {} for node in parents}
    for node, path in paths.items():
        for distance, ancestor in enumerate(reversed(path[:-1]), 1):
            descendant_distances[ancestor][node] = distance
    descendant_totals_df = aggregate_descendants(input_df, "total").rows.filter(
        "id < 2000"
    )
    assert bag(
        descendant_totals_df.select("id", "children", "descendants", "height", "total")
    ) == bag(
        (
            node,
            [*descendants.values()].count(1),
            len(descendants),
            max(descendants.values()),
            sum(descendants),
        )
        for node, descendants in descendant_distances.items()
        if descendants
    )
