"""Jobs that expire old versions.

A job only deletes data that it created. For a caller-provided store, it expires versions and lists the folders that
are safe to delete, leaving the deletion to the storage owner.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.errors import VersionExpiredError
from termgrove.operators.cascade import (
    earliest_ancestor_request,
    find_subtrees,
    list_rows,
)
from termgrove.operators.frames import literal_rows, union_all
from termgrove.plans.editing import publish_deletes
from termgrove.plans.recovery import delete_table_by_table, stage_delete
from termgrove.sources.retention import expire_all_but, unneeded_folders
from termgrove.sources.schemas import CATALOG_TABLES, DELETE_REQUEST, TREE
from termgrove.sources.scratch import run_concurrently, save
from termgrove.sources.store import Store
from termgrove.sources.workspace import Workspace

log = logging.getLogger(__name__)


def expire_versions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    keep: int,
    grace_minutes: int = 0,
) -> DataFrame:
    """Expire all but the latest ``keep`` versions and return the removable folders with their sizes in bytes.

    Opening an expired version raises ``VersionExpiredError``, which prevents partial reads. The result excludes
    folders shared with a retained version or needed to resume an interrupted run, and includes orphaned output from
    failed jobs. A job that is still writing is indistinguishable from a failed one, so if any may be running, set
    ``grace_minutes`` above the maximum job duration to exclude recently modified folders. Once the listed folders
    are deleted, a second call returns no rows.
    """
    store = Workspace(spark, data_dir, store_dir).store
    removable_folders = _expire(store, keep, grace_minutes)
    rows = [
        (folder.split("/")[1], str(store.root / folder), size)
        for folder, size in removable_folders.items()
    ]
    return literal_rows(spark, rows, "table_name string, folder string, bytes bigint")


def _expire(store: Store, keep: int, grace_minutes: int = 0) -> dict[str, int]:
    expired_versions, folders = expire_all_but(store, keep), list(
        unneeded_folders(store)
    )
    if grace_minutes:
        folders = [
            folder
            for folder in folders
            if (store.root / folder).modified() < time.time() - 60 * grace_minutes
        ]
    folder_sizes = {folder: (store.root / folder).size() for folder in folders}
    log.info(
        "Expired %d versions; %d folders of %d bytes are free to go",
        len(expired_versions),
        len(folder_sizes),
        sum(folder_sizes.values()),
    )
    return folder_sizes


def expire_catalog_versions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, keep: int = 2
) -> DataFrame:
    """Exercise version expiry during an interrupted delete and report which versions remain readable.

    The catalog is published as version 0, followed by one version per calendar week of ``delete_request``. The last
    delete is interrupted between two tables and resumed from storage after all but ``keep`` complete versions have
    expired. Without a ``store_dir`` the job creates its own store, and only then does it also delete unreferenced
    folders. Returns each version and table as ``expired``, ``kept`` or ``resumed``, with its ``row_count``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    catalog, requests_df = workspace.catalog(), workspace.table(DELETE_REQUEST)
    requests_df = requests_df.withColumn(
        "week", F.trunc(F.to_date("requested_at"), "week")
    )
    _, subtrees, (weeks,) = run_concurrently(
        spark,
        lambda: workspace.publish(catalog),
        lambda: find_subtrees(catalog[TREE], requests_df),
        requests_df.agg(F.sort_array(F.collect_set("week"))).first,
    )
    base_version = workspace.version.number
    run_id = f"expiry-{workspace.version.number}"
    nodes_to_delete = save(
        earliest_ancestor_request(subtrees.doomed.rows, requests_df, "week")
    )
    weekly_batches = [
        nodes_to_delete.view(
            nodes_to_delete.rows.filter(F.col("week") == week).select("id")
        )
        for week in weeks
    ]
    for batch in weekly_batches[:-1]:
        publish_deletes(workspace, batch)
    if weeks:
        stage_delete(
            workspace, run_id, weekly_batches[-1].rows, subtrees.refused(requests_df)
        )
        delete_table_by_table(
            spark,
            data_dir,
            workspace.store_dir,
            run_id=run_id,
            stop_after=len(CATALOG_TABLES) // 2,
        )

    removable_folders = _expire(workspace.store, keep)
    if not store_dir:
        for folder in removable_folders:
            (workspace.store.root / folder).remove()
        log.info(
            "Removed %d folders of %d bytes",
            len(removable_folders),
            sum(removable_folders.values()),
        )

    if weeks:
        delete_table_by_table(spark, data_dir, workspace.store_dir, run_id=run_id)
    statuses = ["kept"] * len(weeks) + ["resumed" if weeks else "kept"]
    version_rows_df = union_all(
        _read_version_rows(workspace, base_version + version, status).withColumn(
            "version", F.lit(version).cast("long")
        )
        for version, status in enumerate(statuses)
    )
    row_count = F.when(F.col("status") != "expired", F.count("row_id")).alias(
        "row_count"
    )
    return version_rows_df.groupBy("version", "table_name", "status").agg(row_count)


def _read_version_rows(
    workspace: Workspace, version_number: int, status: str
) -> DataFrame:
    """Return a version's rows plus one placeholder row (null ``row_id``) per table, tagged with ``status``.

    For an expired version, return only the placeholders, tagged ``expired``.
    """
    placeholder_df = literal_rows(
        workspace.spark, zip(CATALOG_TABLES), "table_name string, row_id string"
    )
    try:
        snapshot = Workspace(
            workspace.spark,
            workspace.data_dir,
            workspace.store_dir,
            version=version_number,
        )
    except VersionExpiredError:
        return placeholder_df.withColumn("status", F.lit("expired"))
    return union_all([placeholder_df, list_rows(snapshot.catalog())]).withColumn(
        "status", F.lit(status)
    )
