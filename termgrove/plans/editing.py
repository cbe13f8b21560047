"""Copy-on-write catalog edits that rewrite only the affected folders. Shared by the other jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.functions.nodes import is_top_level
from termgrove.operators.cascade import remove_nodes, remap_ids, select_node_rows
from termgrove.operators.frames import changed_by, union_all, update_by_id
from termgrove.operators.sieve import filter_possible_matches
from termgrove.plans.indexes import OUTLINE_POSITIONS
from termgrove.sources.origins import is_current, record_lineage
from termgrove.sources.parts import (
    Edit,
    Patch,
    unpartitioned_folders,
    partition_numbers,
    rewrite,
    select_partitions,
    find_affected_folders,
)
from termgrove.sources.schemas import (
    CASCADE_RULES,
    CATALOG_TABLES,
    DEPENDENT_TABLES,
    OWNER_REFERENCES,
    TREE,
    WORD_INDEX,
    Catalog,
    NodeReference,
    get_guid_columns,
)
from termgrove.sources.scratch import Checkpoint, run_concurrently, save
from termgrove.sources.store import Store, StoredTable
from termgrove.sources.workspace import Workspace

# Staged tables (written but not yet published), keyed by name.
WrittenTables = dict[str, StoredTable]


def make_delete_edit(
    table: str, ids: Checkpoint, rules: Sequence[NodeReference] = CASCADE_RULES
) -> Edit:
    """Build an edit that deletes a catalog table's rows that reference the node ``ids`` under any of the ``rules``."""
    return Edit(
        lambda df: select_node_rows({table: df}, ids, rules)[table],
        lambda df: remove_nodes({table: df}, ids, rules)[table],
    )


def make_remap_edit(table: str, id_mapping: Checkpoint) -> Edit:
    """Build an edit that remaps each ``id`` to its ``new_id`` in every GUID column of a catalog table."""
    references = [NodeReference(table, column) for column in get_guid_columns(table)]
    return Edit(
        make_delete_edit(table, id_mapping, references).touched,
        lambda df: remap_ids({table: df}, id_mapping)[table],
    )


def update(changes: DataFrame) -> Edit:
    """Build an edit that updates nodes with the column values in ``changes``, matching on ``id``."""
    return Edit(
        partial(changed_by, changes=changes), partial(update_by_id, changes=changes)
    )


def patch_table(
    workspace: Workspace, name: str, edit: Edit, among: StoredTable | None = None
) -> Patch:
    """Apply an edit. ``among``, if given, must cover all affected folders. An input table is written in full."""
    store = workspace.store
    if not workspace.is_stored(name):
        staged_table = store.write(name, edit.applied(workspace.table(name)))
        return Patch(
            replace(staged_table, folders=[]),
            replace(staged_table, folders=[]),
            staged_table,
        )
    table = workspace.version.tables[name]
    return rewrite(
        store, name, table, find_affected_folders(store, among or table, edit), edit
    )


def patch_and_append(
    workspace: Workspace, name: str, edit: Edit, new_rows: DataFrame
) -> StoredTable:
    """Apply an edit and append ``new_rows`` to unpartitioned folders, which every later edit scans."""
    store = workspace.store
    if not workspace.is_stored(name):
        return store.write(
            name, union_all([edit.applied(workspace.table(name)), new_rows])
        )
    tasks = partial(patch_table, workspace, name, edit), partial(
        store.write, name, new_rows
    )
    patch, staged_rows = run_concurrently(workspace.spark, *tasks)
    return store.extend(name, patch.table, staged_rows)


def remap_dependent_rows(
    workspace: Workspace, name: str, id_mapping: Checkpoint
) -> StoredTable:
    """Remap node IDs in a dependent table. Updated rows leave their partition, as the new node may be in another."""
    edit = make_remap_edit(name, id_mapping)
    if not workspace.is_stored(name):
        return patch_table(workspace, name, edit).table
    store = workspace.store
    patch = patch_table(workspace, name, make_delete_edit(name, id_mapping))
    if not patch.replaced.folders:
        return patch.table
    return store.extend(
        name,
        patch.table,
        store.write(name, edit.applied(edit.touched(store.read(patch.replaced)))),
    )


def write_tables_concurrently(
    workspace: Workspace, names: Sequence[str], write: Callable[[str], StoredTable]
) -> WrittenTables:
    """Call ``write`` concurrently for each table name and return the staged tables."""
    return dict(
        zip(
            names,
            run_concurrently(
                workspace.spark, *(partial(write, name) for name in names)
            ),
        )
    )


def split_unpartitioned_rows(workspace: Workspace) -> tuple[WrittenTables, Catalog]:
    """Split a stored catalog into partitions to retain and rows that need a partition assigned.

    The latter are all unpartitioned rows, plus rows in any partition that belong to an unpartitioned node.
    """
    store = workspace.store
    stored_tables = workspace.version.tables
    retained = {
        name: stored_tables[name] - unpartitioned_folders(stored_tables[name])
        for name in CATALOG_TABLES
    }
    unassigned = {
        name: store.read(unpartitioned_folders(stored_tables[name]))
        for name in CATALOG_TABLES
    }
    ids = save(unassigned[TREE].select("id"))
    edits = {
        name: make_delete_edit(name, ids, OWNER_REFERENCES)
        for name in DEPENDENT_TABLES
        if ids.count
    }

    def remove_from_partitions(name: str) -> Patch:
        return rewrite(
            store,
            name,
            retained[name],
            find_affected_folders(store, retained[name], edits[name]),
            edits[name],
        )

    for name, patch in zip(
        edits,
        run_concurrently(
            workspace.spark, *(partial(remove_from_partitions, name) for name in edits)
        ),
    ):
        retained[name] = patch.table
        unassigned[name] = unassigned[name].unionByName(
            edits[name].touched(store.read(patch.replaced))
        )
    return retained, unassigned


def patch_catalog_tables(
    workspace: Workspace,
    ids: Checkpoint,
    changes: DataFrame | None = None,
    *,
    reparent_edit: Edit | None = None,
    dependents: Sequence[str] = DEPENDENT_TABLES,
) -> dict[str, Patch]:
    """Delete the nodes in ``ids``, cascade to ``dependents``, and apply ``changes``, which must not move any node.

    In a partitioned catalog, dependent table scans are pruned to the partitions that can contain matching rows.
    ``ids`` must include all descendants of its nodes, so that a current tree outline stays valid once the same nodes
    are deleted from it. If ``reparent_edit`` is given, that requirement is lifted and the outline is not maintained.
    That edit applies to the remaining nodes and may reparent any of them except top-level nodes.
    """
    store = workspace.store
    stored_tables = workspace.version.tables
    tree_edit = (
        make_delete_edit(TREE, ids).then(reparent_edit)
        if reparent_edit
        else make_delete_edit(TREE, ids)
    )
    tree_edit = tree_edit if changes is None else tree_edit.then(update(changes))
    tasks = {
        name: partial(patch_table, workspace, name, make_delete_edit(name, ids))
        for name in dependents
    }
    tasks[TREE] = partial(patch_table, workspace, TREE, tree_edit)
    if workspace.is_stored(TREE):
        affected_folders = find_affected_folders(store, stored_tables[TREE], tree_edit)
        tasks[TREE] = partial(
            rewrite, store, TREE, stored_tables[TREE], affected_folders, tree_edit
        )
        partition_filter = _candidate_partition_filter(store, affected_folders, ids)
        for name in filter(workspace.is_stored, dependents):
            edit = (
                _make_word_delete_edit(ids)
                if name == WORD_INDEX
                else make_delete_edit(name, ids)
            )
            tasks[name] = partial(
                patch_table,
                workspace,
                name,
                edit,
                among=select_partitions(stored_tables[name], partition_filter),
            )
    maintain_outline = workspace.is_stored(OUTLINE_POSITIONS) and not reparent_edit
    if maintain_outline and is_current(
        workspace, OUTLINE_POSITIONS, workspace.table(TREE)
    ):
        tasks[OUTLINE_POSITIONS] = partial(
            patch_table, workspace, OUTLINE_POSITIONS, make_delete_edit(TREE, ids)
        )
    patches = dict(zip(tasks, run_concurrently(workspace.spark, *tasks.values())))
    if OUTLINE_POSITIONS in patches:
        record_lineage(workspace, OUTLINE_POSITIONS, store.read(patches[TREE].table))
    return patches


def _make_word_delete_edit(ids: Checkpoint) -> Edit:
    """Build the word index delete edit for ``patch_table``, which only needs the ``_file`` of each affected row.

    This lets a single scan check both node reference columns. References are deduplicated map-side before a shuffle
    to avoid skew, since all rows with the same root would otherwise go to one task. An inner join is used because the
    optimizer would push a semi join below the deduplication.
    """

    def find_affected_rows(df: DataFrame) -> DataFrame:
        references = df.select(
            "_file", F.explode(F.array(*get_guid_columns(WORD_INDEX))).alias("id")
        )
        references = (
            references
            if ids.is_small
            else filter_possible_matches(references, ids, "id").distinct()
        )
        return references.join(ids.lookup.select("id"), "id")

    return replace(make_delete_edit(WORD_INDEX, ids), touched=find_affected_rows)


def _candidate_partition_filter(
    store: Store, tree_folders: StoredTable, ids: Checkpoint
) -> Callable[[int | None], bool]:
    """Return a predicate for partitions that may reference ``ids``, given the ``tree_folders`` containing those nodes.

    Nothing is pruned if any node is unpartitioned, or is a top-level node that rows in any partition may use as root.
    """
    node_partitions = set(partition_numbers(tree_folders))
    if (
        None in node_partitions
        or not store.read(tree_folders)
        .filter(is_top_level())
        .join(ids.lookup, "id", "left_semi")
        .isEmpty()
    ):
        return lambda partition: True
    return (
        lambda partition: partition is None
        or partition < 0
        or partition in node_partitions
    )


def get_patched_tables(patches: Mapping[str, Patch]) -> WrittenTables:
    return {name: patch.table for name, patch in patches.items()}


def publish_deletes(
    workspace: Workspace,
    ids: Checkpoint,
    *,
    append: Mapping[str, DataFrame] | None = None,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Publish a version that deletes the nodes in ``ids`` and their dependent rows and adds the rows in ``append``."""
    patches, staged_appends = run_concurrently(
        workspace.spark,
        lambda: patch_catalog_tables(workspace, ids),
        lambda: workspace.write(append or {}),
    )
    workspace.commit(
        get_patched_tables(patches) | staged_appends, append=staged_appends, notes=notes
    )


def publish_updates(
    workspace: Workspace, changes: DataFrame, notes: Mapping[str, Any] | None = None
) -> None:
    """Update tree nodes with the column values in ``changes``, matching on ``id``, and publish the result."""
    workspace.commit(
        {TREE: patch_table(workspace, TREE, update(changes)).table}, notes=notes
    )
