"""Catalog maintenance jobs. Each publishes the repaired tables and returns its changes."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.functions.guids import new_seed
from termgrove.functions.nodes import run_timestamp
from termgrove.operators import indexing, linking, repairs
from termgrove.operators.cascade import (
    list_rows,
    pointer_values,
    remap_ids,
    select_node_rows,
)
from termgrove.operators.expansion import DEFAULT_BATCH_SIZE
from termgrove.operators.ids import require_unused, sequential_ids
from termgrove.operators.patients import unused_nodes
from termgrove.operators.vocabulary import hierarchy_links
from termgrove.plans.editing import (
    WrittenTables,
    write_tables_concurrently,
    remap_dependent_rows,
    patch_and_append,
    patch_table,
    publish_updates,
    publish_deletes,
    make_delete_edit,
    make_remap_edit,
)
from termgrove.sources.schemas import (
    CATALOG_TABLES,
    CONCEPT,
    DEPENDENT_REFERENCES,
    DEPENDENT_TABLES,
    FACTS,
    OWNER_REFERENCES,
    RELATIONSHIP,
    SEARCH_INDEXES,
    TREE,
    NodeReference,
    get_guid_columns,
)
from termgrove.sources.scratch import Checkpoint, run_concurrently, save
from termgrove.sources.store import StoredTable
from termgrove.sources.workspace import Workspace, name_quarantine_tables

log = logging.getLogger(__name__)

ID_MAP = "node_id_map"


def publish_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the tree and its six dependent tables as one version with lower-case GUIDs, and list its rows."""
    workspace = Workspace(spark, data_dir, store_dir)
    workspace.publish(workspace.catalog())
    return list_rows(workspace.catalog())


def generate_ids(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    count: int | None = None,
    seed: str | None = None,
) -> DataFrame:
    """Generate ``count`` new, ascending GUIDs, defaulting to one per node in the tree.

    The ids are deterministic for a given ``seed``. A count below 1 returns no rows.
    """
    tree = Workspace(spark, data_dir, store_dir).table(TREE)
    ids = sequential_ids(spark, tree.count() if count is None else count, seed)
    if seed is not None:
        require_unused(ids, tree)
    return ids


def rekey_catalog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    seed: str | None = None,
) -> DataFrame:
    """Assign every node a new sequential id, oldest first, to avoid id collisions with a copy of the catalog.

    All node references are remapped; values that match no node are unchanged. The mapping from old to new ids is
    published with the catalog as ``node_id_map``, and returned.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    catalog = workspace.catalog()
    new_ids = save(repairs.assign_new_ids(catalog[TREE], seed or new_seed()))
    if seed is not None:
        guid_columns = [
            NodeReference(table, column)
            for table in catalog
            for column in get_guid_columns(table)
        ]
        require_unused(
            new_ids.rows.selectExpr("new_id AS id"),
            pointer_values(catalog, guid_columns),
        )
    id_map = new_ids.view(new_ids.rows.withColumnRenamed("id", "old_id"))
    workspace.publish({**remap_ids(catalog, new_ids), ID_MAP: id_map.rows})
    nodes = workspace.table(TREE).selectExpr(
        "id AS new_id", "parent_id AS new_parent_id", "root_id AS new_root_id"
    )
    return nodes.join(id_map.lookup, "new_id").select(
        "old_id", "position", "new_id", "new_parent_id", "new_root_id"
    )


def link_pending_nodes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    added_at: datetime | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Link the nodes that interrupted imports left without a parent, optionally only those added at ``added_at``.

    External ids are compared case-insensitively unless a Spark ``collation`` such as ``UTF8_BINARY`` is given. Trailing
    spaces are always ignored. Returns each pending node with its new ``parent_id`` and its number of ``candidates``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    tree = workspace.table(TREE)
    pending = save(linking.pending_nodes(tree, added_at, collation))
    candidates = linking.nodes_with_external_key(tree, collation)
    parents, candidate_counts = run_concurrently(
        spark,
        lambda: linking.select_best_parents(pending, candidates),
        lambda: linking.count_candidates(pending, candidates),
    )
    links = save(parents.join(candidate_counts, "id"), linked=F.count("parent_id"))
    metrics = {"pending": links.count, "linked": links.metrics["linked"]}
    publish_updates(
        workspace,
        links.lookup.select("id", "parent_id"),
        notes={"last linking": metrics},
    )
    log.info("Linked %(linked)d of %(pending)d pending nodes", metrics)
    return links.rows


def link_exact_matches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Link pending nodes using a case-sensitive match on external id, as required for codes like Pa and pA."""
    return link_pending_nodes(spark, data_dir, store_dir, collation="UTF8_BINARY")


def link_top_n(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    n: int = DEFAULT_BATCH_SIZE,
    collation: str | None = None,
) -> DataFrame:
    """Link only the ``n`` pending nodes with the lowest ids, to process a backlog in bounded batches.

    Nodes without a candidate parent do not count toward the limit, so repeated calls always make progress. For
    ``collation``, see ``link_pending_nodes``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    tree = workspace.table(TREE)
    pending = save(linking.pending_nodes(tree, collation=collation))
    links = save(
        linking.limit_links(
            linking.select_best_parents(
                pending, linking.nodes_with_external_key(tree, collation)
            ),
            n,
        )
    )
    publish_updates(workspace, links.lookup.select("id", "parent_id"))
    return links.rows


def link_first_hundred(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Link the first 100 pending nodes, a batch small enough to review manually before linking the rest."""
    return link_top_n(spark, data_dir, store_dir, n=100)


def relabel_nodes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Update the labels of imported nodes whose concept was renamed, and set their update timestamp to the run time."""
    workspace = Workspace(spark, data_dir, store_dir)
    tree, concept = workspace.tables(TREE, CONCEPT)
    outdated = save(repairs.find_outdated_labels(tree, concept))
    changes = outdated.lookup.selectExpr(
        "id", "new_name AS ui_display_name", "new_text AS ui_display_text"
    )
    changes = changes.withColumn(
        "content_last_update_datetime", run_timestamp(run_time or datetime.now())
    )
    publish_updates(workspace, changes)
    return outdated.rows


def update_search_index(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Index the labels of the nodes listed by ``search_index_gaps``. Run after an import or relabeling.

    A label with no words falls back to the display text, then to the concept code. A node with no words in any of
    these keeps its existing index rows. Publishes both indexes, unless there is nothing to index, and returns each
    indexed node with its number of ``words``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    tree, *indexes = workspace.tables(TREE, *SEARCH_INDEXES)
    nodes = save(indexing.label_words(tree, indexing.index_gaps(tree, *indexes)))
    if nodes.count:
        workspace.commit(
            write_search_indexes(workspace, nodes, run_time or datetime.now())
        )
    return nodes.rows.select("id", F.size("words").alias("words"))


def write_search_indexes(
    workspace: Workspace,
    nodes: Checkpoint,
    run_time: datetime,
    deleted_ids: Checkpoint | None = None,
) -> WrittenTables:
    """Upsert entries for ``nodes`` (from ``label_words``) into both indexes, and delete those for ``deleted_ids``."""

    def upsert_index(name: str) -> StoredTable:
        delete_stale = make_delete_edit(
            name, nodes.view(nodes.rows.filter("NOT is_new")), OWNER_REFERENCES
        )
        entries = indexing.index_entries(name, workspace.table(name), nodes, run_time)
        return patch_and_append(
            workspace,
            name,
            (
                make_delete_edit(name, deleted_ids).then(delete_stale)
                if deleted_ids
                else delete_stale
            ),
            entries,
        )

    return write_tables_concurrently(workspace, SEARCH_INDEXES, upsert_index)


def repair_parent_flags(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Correct ``is_parent`` to reflect whether each node has children."""
    workspace = Workspace(spark, data_dir, store_dir)
    tree = workspace.table(TREE)
    corrections = save(repairs.find_wrong_parent_flags(tree))
    publish_updates(workspace, corrections.lookup.select("id", "is_parent"))
    return corrections.rows


def repair_root_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Correct ``root_id`` to reference each node's actual root. Detached nodes are left unchanged."""
    workspace = Workspace(spark, data_dir, store_dir)
    tree = workspace.table(TREE)
    corrections = save(repairs.find_wrong_roots(tree))
    publish_updates(workspace, corrections.lookup.select("id", "root_id"))
    return corrections.rows


def merge_duplicate_nodes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate a repeated import: keep the oldest node per link, and remap children and dependent rows to it."""
    workspace = Workspace(spark, data_dir, store_dir)
    catalog = workspace.catalog()
    duplicates = save(repairs.find_duplicate_nodes(catalog[TREE]))

    def merge_duplicates(name: str) -> StoredTable:
        if name == TREE:
            return patch_table(
                workspace,
                TREE,
                make_delete_edit(TREE, duplicates).then(
                    make_remap_edit(TREE, duplicates)
                ),
            ).table
        return remap_dependent_rows(workspace, name, duplicates)

    workspace.commit(
        write_tables_concurrently(workspace, CATALOG_TABLES, merge_duplicates)
    )
    return repairs.count_node_references(duplicates, catalog).withColumnRenamed(
        "new_id", "kept_id"
    )


def roll_back_stopped_imports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Roll back imports that left nodes unlinked, including descendants. Regular deletes cannot reach those nodes."""
    workspace = Workspace(spark, data_dir, store_dir)
    incomplete_import_nodes = save(
        repairs.find_incomplete_import_nodes(workspace.table(TREE))
    )
    publish_deletes(workspace, incomplete_import_nodes)
    return incomplete_import_nodes.rows


def sweep_detached_nodes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Move nodes that are unreachable from any root, and their dependent rows, to ``<table>_quarantine``.

    The ``cause`` is ``unlinked``, ``missing_parent`` or ``cycle``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    catalog = workspace.catalog()
    detached = save(repairs.find_detached_nodes(catalog[TREE]))
    publish_deletes(
        workspace,
        detached,
        append=name_quarantine_tables(select_node_rows(catalog, detached)),
    )
    return detached.rows


def sweep_orphan_dependents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Move dependent rows that reference a missing node to ``<table>_quarantine``, and list the dangling references."""
    workspace = Workspace(spark, data_dir, store_dir)
    catalog = workspace.catalog()
    missing_ids = save(repairs.find_missing_node_ids(catalog))
    orphans = name_quarantine_tables(
        select_node_rows(
            {name: catalog[name] for name in DEPENDENT_TABLES}, missing_ids
        )
    )

    def delete_orphans(name: str) -> StoredTable:
        return patch_table(workspace, name, make_delete_edit(name, missing_ids)).table

    cleaned_tables, quarantine_tables = run_concurrently(
        spark,
        lambda: write_tables_concurrently(workspace, DEPENDENT_TABLES, delete_orphans),
        lambda: workspace.write(orphans),
    )
    workspace.commit(cleaned_tables | quarantine_tables, append=quarantine_tables)
    dangling_refs = pointer_values(catalog, DEPENDENT_REFERENCES, "row_key").join(
        missing_ids.lookup, "id", "left_semi"
    )
    return dangling_refs.selectExpr(
        "table_name", "row_key", "column_name", "id AS missing_id"
    )


def prune_unused_nodes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete imported branches that have no matching facts. A node is kept if any of its descendants is kept."""
    workspace = Workspace(spark, data_dir, store_dir)
    tree, concept, relationship, facts = workspace.tables(
        TREE, CONCEPT, RELATIONSHIP, FACTS
    )
    unused = unused_nodes(
        tree, concept, save(hierarchy_links(concept, relationship)), facts
    )
    prunable = save(
        repairs.find_prunable_nodes(
            tree, save(unused.select("id", "parent_id", "external_id"))
        )
    )
    publish_deletes(workspace, prunable)
    return prunable.rows
