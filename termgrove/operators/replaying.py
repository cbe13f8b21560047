"""Compute the result of a script of imports and deletes without executing it step by step.

Requests reference only nodes of the initial tree, and an import attaches all its nodes under one of them. The full
history can therefore be derived from one value per initial node: the position of the first delete on an ancestor.
The cost scales with the size of the tables, not with the length of the script.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrove.operators.cascade import Subtrees, earliest_ancestor_request
from termgrove.operators.expansion import Expansion
from termgrove.operators.frames import union_all
from termgrove.operators.grafting import last_per_target
from termgrove.operators.numbering import number_rows, add_prefix_sum
from termgrove.sources.scratch import Checkpoint, save


@dataclass(frozen=True)
class ReplayResult:
    """The result of replaying a script.

    ``removed`` holds the ``id`` of each node deleted from the initial tree and the ``position`` of that delete.
    ``imports`` holds the import requests that take effect, with their ``position``. Their ``undone_at`` and
    ``target_removed_at`` are the positions at which the imported nodes and the target are deleted, if ever.
    """

    removed: Checkpoint
    imports: Checkpoint

    @property
    def lasting_imports(self) -> Checkpoint:
        """The imports whose nodes still exist at the end of the script."""
        return self.imports.view(self.imports.rows.filter("undone_at IS NULL"))

    @property
    def final_stamps(self) -> Checkpoint:
        """The last import for each target. The metadata it sets on the target persists even if its nodes are deleted."""
        return last_per_target(self.imports, "position")


def order_script(imports: DataFrame, deletes: DataFrame) -> Checkpoint:
    """Number the requests by time, then by action (deletes first), then by id.

    The result has the columns ``action``, ``request_id``, ``node_id`` and ``position``.
    """
    steps = union_all(
        [
            imports.selectExpr("'import' AS action", "request_id", "requested_at"),
            deletes.selectExpr(
                "'delete' AS action", "request_id", "requested_at", "node_id"
            ),
        ]
    )
    return save(
        number_rows(steps, "position", ["requested_at", "action", "request_id"]).drop(
            "requested_at"
        )
    )


def replay_script(
    script: Checkpoint, expansion: Expansion, subtrees: Subtrees
) -> ReplayResult:
    """Combine imports and deletes that were validated independently against the initial tree."""
    deletes = _effective_deletes(
        script.rows.filter("action = 'delete'").select("node_id", "position"), subtrees
    )
    removed = save(
        earliest_ancestor_request(subtrees.below.rows, deletes.rows, "position")
    )

    positions = script.lookup.filter("action = 'import'").select(
        "request_id", "position"
    )
    removals = removed.lookup.selectExpr(
        "id AS target_id", "position AS target_removed_at"
    )
    imports = expansion.accepted.rows.join(positions, "request_id").join(
        removals, "target_id", "left"
    )
    imports = imports.filter(
        "target_removed_at IS NULL OR target_removed_at > position"
    )

    # Imported nodes are removed by the next delete on their target or with the target itself, whichever comes first.
    target_deletes = deletes.rows.dropna().selectExpr(
        "node_id AS target_id", "position", "position AS cleared_at"
    )
    lookahead_window = Window.partitionBy("target_id").orderBy(F.desc("position"))
    undone_at = F.least(
        F.min("cleared_at").over(lookahead_window), F.col("target_removed_at")
    )
    timeline = union_all([imports, target_deletes]).withColumn("undone_at", undone_at)
    return ReplayResult(
        removed, save(timeline.filter("cleared_at IS NULL").drop("cleared_at"))
    )


def _effective_deletes(deletes: DataFrame, subtrees: Subtrees) -> Checkpoint:
    """Return the deletes whose blockers, if any, were all removed by earlier effective deletes."""
    effective = save(subtrees.permitted(deletes))
    descendant_blockers = subtrees.blockers.view(
        subtrees.blockers.rows.filter("id <> node_id")
    )
    if descendant_blockers.rows.isEmpty():
        return effective
    blocker_ancestors = save(
        subtrees.below.rows.join(descendant_blockers.lookup, "id", "left_semi")
    )
    while True:
        removals = earliest_ancestor_request(
            blocker_ancestors.rows, effective.rows, "position"
        )
        blockers = subtrees.blockers.rows.join(removals, "id", "left").groupBy(
            "node_id"
        )
        blocker_status = blockers.agg(
            F.bool_and(F.isnotnull("position")).alias("all_go"),
            F.max("position").alias("last"),
        )
        unblocked = deletes.join(blocker_status, "node_id", "left").filter(
            "all_go IS NULL OR (all_go AND last < position)"
        )
        previous = effective
        effective = save(unblocked.select("node_id", "position"))
        if effective.count == previous.count:
            return effective


def count_nodes_per_step(
    script: Checkpoint, result: ReplayResult, initial_node_count: int
) -> DataFrame:
    """Return ``nodes_added``, ``nodes_removed`` and the running total ``tree_nodes`` for each step of the script."""
    imports = result.imports.rows.selectExpr(
        "stack(2, position, links_found, 0L, undone_at, 0L, links_found) AS (position, nodes_added, nodes_removed)"
    )
    deletes = result.removed.rows.selectExpr(
        "position", "0L AS nodes_added", "1L AS nodes_removed"
    )
    count_columns = ["nodes_added", "nodes_removed"]
    changes = (
        union_all([imports, deletes])
        .groupBy("position")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    steps = script.rows.join(changes, "position", "left").fillna(0, count_columns)
    steps = steps.withColumn("growth", F.col("nodes_added") - F.col("nodes_removed"))
    tree_nodes = (F.col("earlier_growth") + F.col("growth") + initial_node_count).alias(
        "tree_nodes"
    )
    steps = add_prefix_sum(steps, "earlier_growth", "growth", ["position"])
    return steps.select("action", "request_id", "position", *count_columns, tree_nodes)
