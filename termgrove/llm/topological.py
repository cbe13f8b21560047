"""Topologically sort many dependency graphs at once, using Kahn's algorithm in column expressions and joins."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.operators.frames import union_all
from termgrove.sources.scratch import Checkpoint, save, clear_partitioning

# Sentinel level for nodes that depend on a cycle, so that they sort last.
UNRESOLVED_LEVEL = 2**31 - 1


def dependency_levels(edges: Checkpoint, max_edges_per_row: int = 2048) -> DataFrame:
    """Return ``graph``, ``node`` and ``level`` (longest dependency chain length) for each node with dependencies.

    ``edges`` has the non-null columns ``graph``, ``node`` and ``needs``. A graph with at most
    ``max_edges_per_row`` edges is sorted within a single row, so its depth adds no stages. Larger graphs stay
    distributed and require one join per level. Both strategies give the same result.
    """
    large_graphs = save(
        edges.rows.groupBy("graph")
        .count()
        .filter(F.col("count") > max_edges_per_row)
        .select("graph")
    )
    if not large_graphs.count:
        return _levels_by_arrays(edges.rows)
    small_df = clear_partitioning(
        edges.rows.join(large_graphs.lookup, "graph", "left_anti")
    )
    levels = union_all(
        _levels_by_joins(
            save(edges.rows.join(large_graphs.lookup, "graph", "left_semi"))
        )
    )
    return _levels_by_arrays(small_df).unionByName(
        levels.groupBy("graph", "node").agg(F.max("level").alias("level"))
    )


def _levels_by_arrays(edges: DataFrame) -> DataFrame:
    graphs = edges.groupBy("graph").agg(
        F.collect_list(F.struct("node", "needs")).alias("edges")
    )
    initial_state = F.expr(
        "struct(edges AS waiting, array(array_except(edges.needs, edges.node)) AS waves)"
    )
    # The edge count bounds the longest path, so aggregating over the edges runs enough iterations.
    sorted_df = graphs.select(
        "graph",
        F.inline(F.array(F.aggregate("edges", initial_state, _advance_frontier))),
    )
    levels = sorted_df.selectExpr(
        "graph",
        "posexplode(array(array_distinct(waiting.node)) || waves) AS (place, nodes)",
    )
    level_expr = f"if(place = 0, {UNRESOLVED_LEVEL}, place - 1) AS level"
    return levels.filter("place <> 1").selectExpr(
        "graph", "explode(nodes) AS node", level_expr
    )


def _advance_frontier(state: Column, _step: Column) -> Column:
    """Drop the edges resolved by the current frontier. Nodes with no remaining edges form the next frontier."""
    pending = state["waiting"]
    frontiers = state["waves"]
    frontier = F.element_at(frontiers, -1)
    remaining = F.filter(
        pending, lambda edge: ~F.array_contains(frontier, edge["needs"])
    )
    next_frontier = F.array_except(pending["node"], remaining["node"])
    next_state = F.struct(
        remaining.alias("waiting"),
        F.concat(frontiers, F.array(next_frontier)).alias("waves"),
    )
    return F.when(F.size(frontier) > 0, next_state).otherwise(state)


def _levels_by_joins(pending: Checkpoint) -> Iterator[DataFrame]:
    """Yield the nodes at or above each level. If an iteration removes no edges, the rest depend on a cycle."""
    level = 0
    while pending.count and level != UNRESOLVED_LEVEL:
        blocked_nodes = pending.distinct("graph", "node AS needs")
        remaining = save(
            pending.rows.join(blocked_nodes.lookup, ["graph", "needs"], "left_semi")
        )
        level = UNRESOLVED_LEVEL if remaining.count == pending.count else level + 1
        yield pending.rows.select("graph", "node", F.lit(level).alias("level"))
        pending = remaining
