"""Aggregate over the paths and subtrees of a forest using pointer jumping.

A forest is a DataFrame with a unique ``id`` and a ``parent_id``, which may be null, dangling or part
of a cycle. Each pass self-joins the forest, multiplying the distance that each row covers. The
number of passes is logarithmic in the depth, and each node is represented by at most one row.
Leaf nodes, which make up most of a tree, are excluded from the passes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.functions.nodes import is_top_level
from termgrove.sources.scratch import Checkpoint, save, save_afresh

JUMPS_PER_PASS = 3

# Combines the values of two adjacent path segments, upper segment first. Must be associative.
FoldFunction = Callable[[Column, Column], Column]


def uppermost(above: Column, _below: Column) -> Column:
    """Fold function that keeps the value of the topmost node on the path."""
    return above


def added(above: Column, below: Column) -> Column:
    """Fold function that sums the values along the path."""
    return above + below


def fold_ancestors(nodes: DataFrame, **folds: FoldFunction) -> DataFrame:
    """Fold the named columns over each node's ancestor path, including the node itself.

    A path ends at a node whose parent is null or unknown. ``parent_id`` is replaced by ``depth``, the
    distance to that node, and ``endless``, which is true if the path enters a cycle. On such paths the
    folds stop at an unspecified node. Other columns pass through.
    """
    folds = {**folds, "_length": added}
    nodes = nodes.withColumn("_length", F.lit(1))
    parents = nodes.join(
        nodes.selectExpr("parent_id AS id").distinct(), "id", "left_semi"
    )
    is_complete = F.isnull("parent_id")
    metrics = {
        "open": F.count("parent_id"),
        "longest": F.max(F.when(is_complete, F.col("_length")).otherwise(0)),
    }
    paths = save(parents.select("id", "parent_id", *folds), **metrics)
    span = 1
    # If an incomplete path is acyclic, the path of one of its ancestors must have just completed.
    while paths.metrics["open"] and paths.metrics["longest"] >= span - 1:
        # When the table is too large to broadcast, every jump shuffles, so completed paths skip the joins.
        jump = _make_pointer_jump(paths, folds)
        extended = paths.rows if paths.is_small else paths.rows.filter(~is_complete)
        for _ in range(JUMPS_PER_PASS):
            extended = jump(extended)
        extended = (
            extended
            if paths.is_small
            else extended.unionByName(paths.rows.filter(is_complete))
        )
        paths = _checkpoint_pass(extended, span, **metrics)
        span = span * (JUMPS_PER_PASS + 1)
    folded = _make_pointer_jump(paths, folds)(nodes)
    return folded.withColumns(
        {"depth": F.col("_length") - 1, "endless": ~is_complete}
    ).drop("parent_id", "_length")


def _checkpoint_pass(rows: DataFrame, span: int, **metrics: Column) -> Checkpoint:
    """Checkpoint the result of a pass.

    Two passes cover a typical tree. Later passes reset Spark's size estimate, which would otherwise keep compounding.
    """
    return (save if span <= JUMPS_PER_PASS + 1 else save_afresh)(rows, **metrics)


def _make_pointer_jump(
    paths: Checkpoint, folds: Mapping[str, FoldFunction]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that extends each row's path with the path starting at its ``parent_id``."""
    parent_paths = paths.lookup.select(
        F.col("id").alias("_start"), F.struct("parent_id", *folds).alias("_upper")
    )
    # Completed paths join on their own id to avoid skew: a null join key would send them all to one task.
    join_condition = F.coalesce("parent_id", "id") == F.col("_start")
    has_parent = F.isnotnull("parent_id") & F.isnotnull("_start")
    updates = {
        name: F.when(has_parent, fold(F.col(f"_upper.{name}"), F.col(name))).otherwise(
            F.col(name)
        )
        for name, fold in folds.items()
    }
    updates["parent_id"] = F.when(has_parent, F.col("_upper.parent_id"))
    return (
        lambda rows: rows.join(parent_paths, join_condition, "left")
        .withColumns(updates)
        .drop("_start", "_upper")
    )


def browsable_nodes(
    tree: DataFrame, *columns: Column | str, **folds: FoldFunction
) -> DataFrame:
    """Return ``id``, ``top_id``, ``depth`` and ``columns`` for the top-level nodes and their descendants."""
    nodes = tree.select(
        "id", "parent_id", F.when(is_top_level(), F.col("id")).alias("top_id"), *columns
    )
    return (
        fold_ancestors(nodes, top_id=uppermost, **folds)
        .filter("top_id IS NOT NULL")
        .drop("endless")
    )


def find_nearest_marked_ancestors(tree: DataFrame, marked: Checkpoint) -> DataFrame:
    """Return each node's ``id`` with the ``marked_id`` and ``distance`` of its nearest ancestor in ``marked``.

    The search starts at the parent. Nodes without a marked ancestor are omitted.
    """
    marked_parents = marked.lookup.selectExpr("id AS parent_id", "id AS marked_id")
    nodes = tree.select("id", "parent_id").join(marked_parents, "parent_id", "left")
    truncated = nodes.withColumn(
        "parent_id", F.when(F.isnull("marked_id"), F.col("parent_id"))
    )
    folded = fold_ancestors(truncated, marked_id=uppermost)
    return folded.filter("marked_id IS NOT NULL").selectExpr(
        "id", "marked_id", "depth + 1 AS distance"
    )


def find_cycle_nodes(nodes: DataFrame) -> Checkpoint:
    """Return the ``id`` of each node that is its own ancestor.

    Each pass keeps only the nodes that some pointer targets, then advances the pointers. Once a pass drops no nodes,
    the pointers form a permutation, so every remaining node is on a cycle.
    """
    pointers = save(nodes.select("id", "parent_id").dropna())
    span = 1
    while True:
        advanced = pointers.rows.join(
            pointers.distinct("parent_id AS id").lookup, "id", "left_semi"
        )
        for _ in range(JUMPS_PER_PASS):
            advanced = (
                advanced.toDF("id", "_via")
                .join(pointers.lookup.toDF("_via", "parent_id"), "_via")
                .drop("_via")
            )
        remaining = _checkpoint_pass(advanced, span)
        span = span * (JUMPS_PER_PASS + 1)
        if remaining.count in (0, pointers.count):
            return remaining.view(remaining.rows.select("id"))
        pointers = remaining


def aggregate_descendants(nodes: DataFrame, *weights: str) -> Checkpoint:
    """Compute ``children``, ``descendants``, ``height`` and the sums of ``weights`` for each non-leaf node.

    The sums cover descendants only, not the node itself. Results are undefined for nodes on a cycle.
    """
    sum_columns = ["descendants", *weights]
    sums = [F.sum(name).alias(name) for name in sum_columns]
    maxima = [F.max(name).alias(name) for name in ("_up", "children", "height")]
    child_totals = (
        nodes.withColumn("descendants", F.lit(1))
        .groupBy(F.col("parent_id").alias("id"))
        .agg(*sums)
    )
    parents = nodes.selectExpr("id", "parent_id AS _up").join(child_totals, "id")
    totals = save(parents.selectExpr("*", "descendants AS children", "1 AS height"))
    span = 1
    while True:
        merged = (
            _shares(totals, span, sum_columns)
            .groupBy("id")
            .agg(*sums, *maxima)
            .filter("children IS NOT NULL")
        )
        next_span = span * (JUMPS_PER_PASS + 1)
        # A node whose subtree is not fully aggregated must have a descendant whose subtree has just completed.
        totals = _checkpoint_pass(
            merged, span, unfinished=F.count_if(F.col("height") == next_span - 1)
        )
        span = next_span
        if not totals.metrics["unfinished"]:
            return totals.view(totals.rows.drop("_up"))


def _shares(totals: Checkpoint, span: int, sum_columns: list[str]) -> DataFrame:
    """Emit each node's partial totals over ``span`` levels to itself and to ancestors at ``span``-level intervals."""
    rows = totals.rows.withColumnsRenamed({"id": "_up0", "_up": "_up1"})
    for jump in range(1, JUMPS_PER_PASS + 1):
        pointers = totals.lookup.selectExpr("id AS _start", "_up AS _next")
        rows = rows.join(
            pointers, F.coalesce(f"_up{jump}", "_up0") == F.col("_start"), "left"
        )
        rows = rows.withColumn(
            f"_up{jump + 1}", F.when(F.isnotnull(f"_up{jump}"), F.col("_next"))
        )
        rows = rows.drop("_start", "_next")
    target_ids = F.array(*(f"_up{jump}" for jump in range(JUMPS_PER_PASS + 1)))
    contributions = rows.select(
        "*", F.posexplode(target_ids).alias("_jumps", "id")
    ).filter("id IS NOT NULL")
    is_self = F.col("_jumps") == 0
    return contributions.select(
        "id",
        *sum_columns,
        F.when(is_self, F.col(f"_up{JUMPS_PER_PASS + 1}")).alias("_up"),
        F.when(is_self, F.col("children")).alias("children"),
        (F.col("height") + F.col("_jumps") * span).alias("height"),
    )
