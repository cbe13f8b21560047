"""Resumable imports and deletes that checkpoint their progress.

Each run is identified by a ``run_id``. Completed steps are recorded in a journal alongside the catalog, and the
catalog changes only in the final step. To resume from any process, call the job again with the same ``store_dir``
and ``run_id``. Rerunning a completed run is a no-op. If another job has published in the meantime, the final step
raises ``VersionConflictError`` instead of overwriting that job's changes; start a new run in that case.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.operators.cascade import list_rows
from termgrove.operators.frames import union_all
from termgrove.operators.grafting import (
    Run,
    build_nodes,
    import_log,
    last_per_target,
    place_links,
    target_stamps,
)
from termgrove.operators.numbering import number_rows
from termgrove.operators.vocabulary import CHILD, PARENT, with_endpoint_names
from termgrove.plans.deletes import REFUSED_DELETES, resolve_subtrees
from termgrove.plans.editing import patch_table, make_delete_edit, update
from termgrove.plans.imports import (
    IMPORT_LOG,
    IMPORTED_NODES,
    expand_import_requests,
    write_nodes,
)
from termgrove.sources.schemas import CATALOG_TABLES, DELETE_REQUEST, TREE
from termgrove.sources.scratch import save
from termgrove.sources.store import StoredTable
from termgrove.sources.workspace import Workspace

log = logging.getLogger(__name__)

DEFAULT_WAVES = 8

_REQUESTS = "judged_requests"
_LINKS = "staged_links"
_NODES_TO_DELETE = "doomed_nodes"


def import_in_waves(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str,
    waves: int = DEFAULT_WAVES,
    stop_after: int | None = None,
) -> DataFrame:
    """Start or resume an import of all valid requests, and return the nodes written so far.

    The links are staged once, then written as nodes in ``waves`` equal batches. ``stop_after`` limits the number
    of batches processed in this call. The id seed and the run time are fixed when the run starts.
    """
    if waves < 1:
        raise ValueError("an import needs at least one wave")
    workspace = Workspace(spark, data_dir, store_dir)
    journal = workspace.journal(f"import-{run_id}")
    if not journal.is_stored(_LINKS):
        _stage_import(workspace, journal, waves)
    metadata = journal.version.notes
    run = Run(metadata["seed"], datetime.fromisoformat(metadata["time"]))
    valid_requests = save(journal.table(_REQUESTS).filter("status = 'ok'"))

    remaining_batches = range(metadata["waves_stored"], metadata["waves"])
    for batch_id in remaining_batches[:stop_after]:
        nodes = build_nodes(
            journal.table(_LINKS).filter(F.col("wave") == batch_id), valid_requests, run
        )
        stored_nodes = write_nodes(journal, nodes, valid_requests)
        if journal.is_stored(IMPORTED_NODES):
            stored_nodes += journal.version.tables[IMPORTED_NODES]
        journal.commit(
            {IMPORTED_NODES: stored_nodes}, notes={"waves_stored": batch_id + 1}
        )
        log.info(
            "Import %s has stored %d of %d waves",
            run_id,
            batch_id + 1,
            metadata["waves"],
        )
    if not journal.is_stored(IMPORTED_NODES):
        return build_nodes(journal.table(_LINKS).limit(0), valid_requests, run)

    stored_nodes = journal.table(IMPORTED_NODES)
    if journal.version.notes["waves_stored"] == metadata["waves"] and not _is_finished(
        workspace, journal
    ):
        patched_tree = patch_table(
            workspace, TREE, update(target_stamps(last_per_target(valid_requests)))
        )
        written = workspace.write(
            {IMPORT_LOG: import_log(journal.table(_REQUESTS), stored_nodes, run)}
        )
        written[IMPORTED_NODES] = journal.version.tables[IMPORTED_NODES]
        written[TREE] = patched_tree.table + written[IMPORTED_NODES]
        _commit_run(journal, written, append=(IMPORTED_NODES, IMPORT_LOG))
    return stored_nodes


def _stage_import(workspace: Workspace, journal: Workspace, waves: int) -> None:
    expanded = expand_import_requests(workspace)
    run = Run()
    links = save(
        number_rows(
            expanded.links_of(expanded.accepted).rows,
            "position",
            ["request_id", PARENT, CHILD],
        )
    )
    waves = max(min(waves, links.count), 1)
    batch_id = F.expr(f"(position - 1) * {waves} div {links.count or 1}")
    staged_df = with_endpoint_names(place_links(links), expanded.concept).withColumns(
        {"wave": batch_id, "folder": batch_id}
    )
    metadata = {
        "seed": run.seed,
        "time": run.time.isoformat(),
        "waves": waves,
        "waves_stored": 0,
    }
    written = journal.write({_REQUESTS: expanded.requests.rows})
    written[_LINKS] = journal.store.write(
        _LINKS, staged_df.drop("position"), partition_by="folder"
    )
    journal.commit(written, notes=_initial_run_metadata(workspace) | metadata)


def resume_import(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str = "drill",
) -> DataFrame:
    """Simulate a recovery: interrupt an import halfway, resume it from persisted state, and return its new nodes.

    The nodes are read back from the published tree.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    import_in_waves(
        spark, data_dir, workspace.store_dir, run_id=run_id, waves=2, stop_after=1
    )
    imported_df = import_in_waves(spark, data_dir, workspace.store_dir, run_id=run_id)
    output_columns = (
        "external_parent_id",
        "external_id",
        "root_id",
        "is_parent",
        "id",
        "parent_id",
    )
    nodes = (
        workspace.reopened()
        .table(TREE)
        .select(*output_columns)
        .join(imported_df.select("id", "request_id"), "id")
    )
    return nodes.select("request_id", *output_columns)


def delete_table_by_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Start or resume processing all delete requests, and return the ids of the nodes being deleted.

    The ids to delete are staged once, then the seven tables are rewritten sequentially.
    ``stop_after`` limits the number of tables processed in this call.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    journal = workspace.journal(f"delete-{run_id}")
    if not journal.is_stored(_NODES_TO_DELETE):
        requests = workspace.table(DELETE_REQUEST)
        subtrees = resolve_subtrees(workspace, requests)
        ids = subtrees.doomed.rows.select("id").distinct()
        journal = stage_delete(workspace, run_id, ids, subtrees.refused(requests))
    if _is_finished(workspace, journal):
        return journal.table(_NODES_TO_DELETE)

    nodes_to_delete = save(journal.table(_NODES_TO_DELETE))
    remaining_tables = [name for name in CATALOG_TABLES if not journal.is_stored(name)]
    for name in remaining_tables[:stop_after]:
        journal.commit(
            {
                name: patch_table(
                    workspace, name, make_delete_edit(name, nodes_to_delete)
                ).table
            }
        )
    if all(map(journal.is_stored, CATALOG_TABLES)):
        written = {
            name: journal.version.tables[name]
            for name in (*CATALOG_TABLES, REFUSED_DELETES)
        }
        _commit_run(journal, written, append=(REFUSED_DELETES,))
    return nodes_to_delete.rows


def stage_delete(
    workspace: Workspace, run_id: str, ids: DataFrame, rejected_requests: DataFrame
) -> Workspace:
    """Initialize and return the journal for a ``delete_table_by_table`` run that deletes the distinct ``ids``."""
    journal = workspace.journal(f"delete-{run_id}")
    journal.publish(
        {_NODES_TO_DELETE: ids, REFUSED_DELETES: rejected_requests},
        notes=_initial_run_metadata(workspace),
    )
    return journal


def resume_delete(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_id: str = "drill",
) -> DataFrame:
    """Simulate a recovery: interrupt a delete between two tables, then resume it from persisted state.

    Returns each catalog table's row count as seen by a reader before, during and after the interruption.
    """
    initial = Workspace(spark, data_dir, store_dir)
    if not all(map(initial.is_stored, CATALOG_TABLES)):
        initial.publish(initial.catalog())
    delete_table_by_table(
        spark,
        data_dir,
        initial.store_dir,
        run_id=run_id,
        stop_after=len(CATALOG_TABLES) // 2,
    )
    interrupted = initial.reopened()
    delete_table_by_table(spark, data_dir, initial.store_dir, run_id=run_id)

    snapshots = {
        "rows_before": initial,
        "rows_while_stopped": interrupted,
        "rows_after": initial.reopened(),
    }
    names_df = spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(CATALOG_TABLES))).alias("table_name")
    )
    snapshot_dfs = (
        list_rows(snapshot.catalog()).withColumn(column, F.lit(True))
        for column, snapshot in snapshots.items()
    )
    return (
        union_all([names_df, *snapshot_dfs])
        .groupBy("table_name")
        .agg(*(F.count(column).alias(column) for column in snapshots))
    )


def _initial_run_metadata(workspace: Workspace) -> dict[str, int | str]:
    """Return the run's base version and a unique token that identifies the version it will publish."""
    return {"base_version": workspace.version.number, "token": uuid.uuid4().hex}


def _is_finished(workspace: Workspace, journal: Workspace) -> bool:
    """Return whether this run committed the version immediately after its base version."""
    metadata = journal.version.notes
    if workspace.version.number == metadata["base_version"]:
        return False
    return (
        workspace.store.version(metadata["base_version"] + 1).notes.get("last run")
        == metadata["token"]
    )


def _commit_run(
    journal: Workspace, written: Mapping[str, StoredTable], append: tuple[str, ...]
) -> None:
    metadata = journal.version.notes
    base_workspace = Workspace(
        journal.spark,
        journal.data_dir,
        journal.store_dir,
        version=metadata["base_version"],
    )
    base_workspace.commit(written, append=append, notes={"last run": metadata["token"]})
