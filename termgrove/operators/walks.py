"""Graph traversals implemented as iterative joins between a frontier and an edge table.

Each row holds its current ``node`` and any state columns. The ``by`` columns identify independent
traversals, so many can share the same joins while the rows of one large traversal are still
distributed across all tasks. Levels are planned in batches that share one shuffle or broadcast of the
edges and one checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.operators.frames import union_all
from termgrove.sources.buckets import SALT_COLUMN, BucketedTable
from termgrove.sources.scratch import Checkpoint, save, clear_partitioning

LEVELS_PER_CHECKPOINT = 6

# Advances each row along every outgoing edge of its node.
Hop = Callable[[DataFrame], DataFrame]


def make_hop(edges: Checkpoint, source: str, target: str, *extra_columns: str) -> Hop:
    """Build a hop from ``source`` to ``target`` that also adds the edge's ``extra_columns``.

    An edge table too large to broadcast is not shuffled if it is already bucketed by ``source``.
    """
    use_buckets = (
        isinstance(edges, BucketedTable) and edges.key == source and not edges.is_small
    )
    join_keys = ["_from", SALT_COLUMN] if use_buckets else ["_from"]
    edges_df = (edges.rows if use_buckets else edges.lookup).filter(
        f"{source} IS NOT NULL AND {target} IS NOT NULL"
    )
    edges_df = edges_df.selectExpr(
        f"{source} AS _from", *join_keys[1:], f"{target} AS node", *extra_columns
    )

    def hop(df: DataFrame) -> DataFrame:
        df = (df if edges.is_small else clear_partitioning(df)).withColumnRenamed(
            "node", "_from"
        )
        return (
            (edges.to_slices(df, "_from") if use_buckets else df)
            .join(edges_df, join_keys)
            .drop(*join_keys)
        )

    return hop


def propagate_values(
    seeds: DataFrame,
    hop: Hop,
    by: Sequence[str] = (),
    step: str = "value",
    merge: Callable[[Column | str], Column] = F.min,
) -> Checkpoint:
    """Propagate each seed's ``value`` along the edges until all node values converge.

    ``step`` is a SQL expression for the value after traversing an edge. ``merge`` aggregates a node's
    incoming values and must be idempotent so that cycles are safe. Seeds whose optional ``open`` column
    is false are treated as already propagated, which allows resuming from an earlier result.
    Returns ``by``, ``node`` and ``value`` for every reachable node, including the seeds.
    """
    keys = [*by, "node"]
    next_value = F.expr(step).alias("value")
    merged_value = merge("value").alias("value")
    is_open = (~merge("value").eqNullSafe(merge("passed_on"))).alias("open")

    def expand_frontier(df: DataFrame) -> DataFrame:
        return hop(df).select(*keys, next_value)

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(merged_value)

    state = seeds if "open" in seeds.columns else seeds.withColumn("open", F.lit(True))
    while True:
        frontier = state.filter("open").drop("open")
        *intermediate_levels, last_level = _next_levels(
            frontier, expand_frontier, aggregate_by_node
        )
        propagated = union_all([state.drop("open"), *intermediate_levels]).withColumn(
            "passed_on", F.col("value")
        )
        checkpoint = save(
            union_all([propagated, last_level])
            .groupBy(*keys)
            .agg(merged_value, is_open),
            open=F.count_if("open"),
        )
        state = checkpoint.rows
        if not checkpoint.metrics["open"]:
            return checkpoint.view(state.drop("open"))


def reach(seeds: DataFrame, hop: Hop, by: Sequence[str] = ()) -> Checkpoint:
    """Return every ``node`` reachable from the seeds, with its shortest-path ``depth``. Seeds have depth 0."""
    reachable = propagate_values(
        seeds.select(*by, "node", F.lit(0).alias("value")), hop, by, step="value + 1"
    )
    return reachable.view(reachable.rows.withColumnRenamed("value", "depth"))


def nearest_seed(
    seeds: DataFrame, hop: Hop, by: Sequence[str] = (), length: str = "1"
) -> Checkpoint:
    """Return every reachable node with its ``depth`` and nearest ``seed``, breaking ties by lowest seed.

    ``length`` is a SQL expression for the edge weight. It can reference a column added by the hop.
    """
    initial_state = seeds.selectExpr(
        *by, "node", "struct(0 AS depth, node AS seed) AS value"
    )
    reachable = propagate_values(
        initial_state,
        hop,
        by,
        step=f"struct(value.depth + {length} AS depth, value.seed AS seed)",
    )
    return reachable.view(
        reachable.rows.select(*by, "node", "value.depth", "value.seed")
    )


def measure_paths(
    seeds: DataFrame, hop: Hop, by: Sequence[str], depth_limit: float = math.inf
) -> Checkpoint:
    """Count the paths from each traversal's seed to every node without enumerating them.

    Returns ``by``, ``node``, ``min_depth``, ``max_depth``, ``paths`` and ``open``. Nodes remain open if
    the traversal hits a cycle or stops at the first checkpoint beyond ``depth_limit``. In that case,
    ``max_depth`` and ``paths`` are incomplete for the open nodes and all nodes reachable from them.
    """
    keys = [*by, "node"]
    level_aggs = [F.max("depth").alias("depth"), F.sum("paths").alias("paths")]
    state_aggs = [
        F.min("min_depth").alias("min_depth"),
        F.max("max_depth").alias("max_depth"),
        F.sum("paths").alias("paths"),
        F.sum("open_paths").alias("open_paths"),
    ]

    def expand_frontier(df: DataFrame) -> DataFrame:
        return hop(df).selectExpr(*keys, "depth + 1 AS depth", "paths")

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*level_aggs)

    state = seeds.selectExpr(
        *keys, "0 AS min_depth", "0 AS max_depth", "1D AS paths", "1D AS open_paths"
    )
    while True:
        frontier = state.filter("open_paths > 0").selectExpr(
            *keys, "max_depth AS depth", "open_paths AS paths"
        )
        *intermediate_levels, last_level = _next_levels(
            frontier, expand_frontier, aggregate_by_node
        )
        visits = union_all(
            [*intermediate_levels, last_level.withColumn("open_paths", F.col("paths"))]
        )
        visits = visits.selectExpr(
            *keys, "depth AS min_depth", "depth AS max_depth", "paths", "open_paths"
        )
        checkpoint = save(
            union_all([state.drop("open_paths"), visits])
            .groupBy(*keys)
            .agg(*state_aggs),
            open=F.count("open_paths"),
            depth=F.max("max_depth"),
            last_discovery=F.max("min_depth"),
        )
        state = checkpoint.rows
        metrics = checkpoint.metrics
        if (
            not metrics["open"]
            or metrics["depth"] > depth_limit
            or (
                metrics["last_discovery"] < metrics["depth"]
                and _only_cycles_remain(state, by)
            )
        ):
            return checkpoint.view(
                state.withColumn("open", F.isnotnull("open_paths")).drop("open_paths")
            )


def _only_cycles_remain(state: DataFrame, by: Sequence[str]) -> bool:
    """Return whether a cycle has been detected in every unfinished traversal.

    In an acyclic graph, the nodes on a longest path have consecutive ``max_depth`` values starting at 0.
    A gap means that an entire level was revisited from its own successors.
    """
    may_be_acyclic = F.expr(
        "count(open_paths) > 0 AND size(collect_set(max_depth)) > max(max_depth) AS undecided"
    )
    return state.groupBy(*by).agg(may_be_acyclic).filter("undecided").isEmpty()


def list_paths(seeds: DataFrame, hop: Hop) -> Checkpoint:
    """Return one row per path of at least one hop, with the hop count as ``depth``.

    Paths are not deduplicated, so ``hop`` must guarantee that every path terminates.
    """
    checkpoints: list[Checkpoint] = []
    frontier = seeds.withColumn("depth", F.lit(0))
    next_depth = F.col("depth") + 1
    while True:
        *intermediate_levels, last_level = _next_levels(
            frontier, lambda df: hop(df).withColumn("depth", next_depth)
        )
        paths = union_all(
            [*intermediate_levels, last_level.withColumn("open", F.lit(True))]
        )
        checkpoints.append(
            save(paths.repartition(*frontier.columns), open=F.count("open"))
        )
        if not checkpoints[-1].metrics["open"]:
            break
        frontier = checkpoints[-1].rows.filter("open").drop("open")
    all_paths = sum(checkpoints[1:], checkpoints[0])
    return all_paths.view(all_paths.rows.drop("open"))


def _next_levels(
    frontier: DataFrame, expand: Hop, aggregate: Hop = lambda df: df
) -> list[DataFrame]:
    """Plan the levels up to the next checkpoint. The last is not aggregated because it feeds no join yet."""
    levels = []
    for _ in range(LEVELS_PER_CHECKPOINT - 1):
        frontier = aggregate(expand(frontier))
        levels.append(frontier)
    return [*levels, expand(frontier)]
