"""Incrementally update parent links and reachability from nodes and relationships that arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.operators import linking
from termgrove.operators.frames import union_all
from termgrove.operators.vocabulary import (
    CHILD,
    PARENT,
    SUBSUMES,
    downward,
    has_label,
    hierarchy_links,
)
from termgrove.operators.walks import propagate_values
from termgrove.sources.schemas import CONCEPT, IMPORT_REQUEST, RELATIONSHIP, TREE
from termgrove.sources.scratch import Checkpoint, save, checkpoint_all
from termgrove.sources.workspace import Workspace
from termgrove.streaming.runner import KeyedTable, run_stream

PENDING_NODES = "arrived_pending_nodes"
PARENT_CANDIDATES = "arrived_key_holders"
ARRIVED_LINKS = "arrived_links"
PARENT_LINKS = KeyedTable("parent_links", ["id"])
REACHABLE = KeyedTable("reachable_concepts", ["root_concept_id", "concept_id"])


def stream_link_parents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the best parent for each pending node in ``parent_links`` as tree nodes arrive.

    A node may arrive before its parent, and a better candidate replaces the previous match.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    nodes = workspace.stream(TREE, files_per_batch)
    nodes = nodes.select(
        "id",
        "parent_id",
        "root_id",
        "external_id",
        "external_parent_id",
        "add_datetime",
    )
    return PARENT_LINKS.read(
        run_stream(workspace, "parent-links", nodes, _update_parent_links, interval)
    )


def _update_parent_links(workspace: Workspace, arrived: DataFrame) -> None:
    """Resolve parents for new pending nodes and for stored ones whose join key matches a new candidate."""
    pending, new_candidates = checkpoint_all(
        linking.pending_nodes(arrived),
        linking.prune_candidates(linking.nodes_with_external_key(arrived)),
    )
    to_resolve = pending
    candidates = new_candidates.rows
    to_append = new_candidates.rows
    if workspace.is_stored(PARENT_CANDIDATES):
        affected = workspace.table(PENDING_NODES).join(
            new_candidates.distinct("external_key").lookup, "external_key"
        )
        to_resolve = pending + save(affected)
        keys = save(
            pending.rows.select("external_key")
            .union(new_candidates.rows.select("external_key"))
            .distinct()
        )
        existing_candidates = save(
            workspace.table(PARENT_CANDIDATES).join(
                keys.lookup, "external_key", "left_semi"
            )
        )
        candidates = new_candidates.rows.unionByName(existing_candidates.rows)
        to_append = linking.prune_candidates(candidates).join(
            existing_candidates.lookup, "id", "left_anti"
        )
    staged_links = PARENT_LINKS.upsert(
        workspace, linking.select_best_parents(to_resolve, candidates)
    )
    staged_state = workspace.write(
        {PENDING_NODES: pending.rows, PARENT_CANDIDATES: to_append}
    )
    workspace.commit(staged_links | staged_state, append=staged_state)


def stream_reachable_concepts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the descendants of each requested root and their depths as relationships arrive.

    A link takes effect once its parent is reachable, and a shorter path found later reduces descendant depths.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    df = workspace.stream(RELATIONSHIP, files_per_batch).filter(has_label(SUBSUMES))
    df = df.select("concept_id_1", "concept_id_2", "relationship_id")
    return REACHABLE.read(
        run_stream(workspace, "reachable", df, _update_reachable_concepts, interval)
    ).filter("depth > 0")


def _update_reachable_concepts(workspace: Workspace, arrived: DataFrame) -> None:
    """Traverse from the roots in the first micro-batch and incrementally afterwards, upserting the changes."""
    concept, requests = workspace.tables(CONCEPT, IMPORT_REQUEST)
    roots = (
        requests.selectExpr("root_concept_id", "root_concept_id AS node", "0 AS value")
        .dropna()
        .distinct()
    )
    new_links, roots = checkpoint_all(hierarchy_links(concept, arrived), roots)
    if workspace.is_stored(ARRIVED_LINKS):
        updates = _traverse_incrementally(workspace, roots.rows, new_links.rows)
    else:
        updates = propagate_values(
            roots.rows, downward(new_links), ["root_concept_id"], step="value + 1"
        ).rows
    staged = REACHABLE.upsert(workspace, updates.toDF(*REACHABLE.keys, "depth"))
    workspace.commit(
        staged | workspace.write({ARRIVED_LINKS: new_links.rows}),
        append=[ARRIVED_LINKS],
    )


def _traverse_incrementally(
    workspace: Workspace, roots: DataFrame, new_links: DataFrame
) -> DataFrame:
    """Traverse from new roots and links, expanding only concepts that are newly reached or whose depth decreases.

    Stored tables are used only for lookups, so checkpoint size is proportional to the change.
    """
    keys = list(REACHABLE.keys)
    links = workspace.table(ARRIVED_LINKS).unionByName(new_links)

    def expand_frontier(frontier: Checkpoint, edges: DataFrame) -> DataFrame:
        outgoing_edges = edges.join(
            frontier.lookup.withColumnRenamed("concept_id", PARENT), PARENT
        )
        return outgoing_edges.selectExpr(
            "root_concept_id", f"{CHILD} AS concept_id", "depth + 1 AS depth"
        )

    stored_depths = workspace.table(REACHABLE.name).select(*keys, "depth")
    parents = save(new_links.selectExpr(f"{PARENT} AS concept_id").distinct())
    candidates = expand_frontier(
        save(stored_depths.join(parents.lookup, "concept_id")), new_links
    ).union(roots)
    updates = stored_depths.limit(0)
    while True:
        best_candidates = save(
            candidates.groupBy(*keys).agg(F.min("depth").alias("depth"))
        )
        known_depths = union_all([stored_depths, updates]).join(
            best_candidates.lookup, keys, "left_semi"
        )
        joined = best_candidates.rows.join(
            known_depths.groupBy(*keys).agg(F.min("depth").alias("known")), keys, "left"
        )
        frontier = save(joined.filter("known IS NULL OR depth < known").drop("known"))
        if not frontier.count:
            return updates.groupBy(*keys).agg(F.min("depth"))
        updates = updates.unionByName(frontier.rows)
        candidates = expand_frontier(frontier, links)
