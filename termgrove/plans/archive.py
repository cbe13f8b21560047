"""Jobs for reversible deletes, which move deleted rows to archive tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.errors import TermgroveError
from termgrove.functions.nodes import run_timestamp
from termgrove.operators.cascade import (
    list_rows,
    remove_nodes,
    select_node_rows,
    with_first_request,
)
from termgrove.plans.deletes import REFUSED_DELETES, resolve_subtrees
from termgrove.plans.editing import publish_deletes
from termgrove.sources.schemas import CATALOG_TABLES, DELETE_REQUEST
from termgrove.sources.scratch import checkpoint_all
from termgrove.sources.workspace import Workspace

# Active delete requests and the descendants of their target nodes. Both record the version in ``deleted_in``.
ARCHIVED_REQUESTS = "archived_delete_requests"
ARCHIVED_SUBTREES = "archived_subtrees"
ARCHIVES = {name: f"{name}_archive" for name in CATALOG_TABLES}

_SUBTREE_KEYS = ["deleted_in", "node_id"]


def delete_to_archive(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply all requests in ``delete_request`` and move the deleted rows to ``<table>_archive``.

    The catalog and the archive are published in a single version. Returns all rows now in the archive.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    catalog = workspace.catalog()
    requests = workspace.table(DELETE_REQUEST)
    subtrees = resolve_subtrees(workspace, requests)
    ids_to_delete = subtrees.doomed_ids()
    version = F.lit(workspace.version.number + 1).alias("deleted_in")
    tables_to_append = {
        **{
            ARCHIVES[name]: df
            for name, df in select_node_rows(catalog, ids_to_delete).items()
        },
        ARCHIVED_REQUESTS: requests.select(
            "request_id", "requested_at", "node_id", version
        ),
        ARCHIVED_SUBTREES: subtrees.doomed.rows.select("node_id", "id", version),
        REFUSED_DELETES: subtrees.refused(requests),
    }
    publish_deletes(workspace, ids_to_delete, append=tables_to_append)
    return list_rows(
        {name: workspace.table(archive_name) for name, archive_name in ARCHIVES.items()}
    )


def undo_deletes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, since: datetime
) -> DataFrame:
    """Revert archived deletes requested at or after ``since``, reading only from the store.

    A row is restored with all its columns unless an active request also deletes it. Restored rows are
    appended to the catalog and removed from the archive in a single version, so the job is idempotent. Returns
    the restored catalog rows, each with the lowest reverted ``request_id`` that had deleted it.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    if not workspace.is_stored(ARCHIVED_REQUESTS):
        raise TermgroveError(
            "the store holds no archive; only the deletes of delete_to_archive can be undone"
        )
    requests, subtrees = workspace.tables(ARCHIVED_REQUESTS, ARCHIVED_SUBTREES)
    should_revert = F.col("requested_at") >= run_timestamp(since)
    min_request_id = F.min("request_id").alias("request_id")
    retained_subtrees = subtrees.join(
        requests.filter(~should_revert), _SUBTREE_KEYS, "left_semi"
    )
    reverted_ids, still_deleted_ids = checkpoint_all(
        subtrees.join(
            requests.filter(should_revert).groupBy(*_SUBTREE_KEYS).agg(min_request_id),
            _SUBTREE_KEYS,
        )
        .groupBy("id")
        .agg(min_request_id),
        retained_subtrees.select("id").distinct(),
    )
    archive = dict(zip(ARCHIVES, workspace.tables(*ARCHIVES.values())))
    if reverted_ids.count:
        updated_archive = {
            ARCHIVES[name]: df
            for name, df in select_node_rows(archive, still_deleted_ids).items()
        }
        updated_archive |= {
            ARCHIVED_REQUESTS: requests.filter(~should_revert),
            ARCHIVED_SUBTREES: retained_subtrees,
        }
        workspace.publish(
            updated_archive, append=remove_nodes(archive, still_deleted_ids)
        )
    return with_first_request(
        list_rows(select_node_rows(workspace.catalog(), reverted_ids)), reverted_ids
    )


def restore_deleted_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: datetime = datetime(2025, 1, 8),
) -> DataFrame:
    """Run ``delete_to_archive`` followed by ``undo_deletes`` and return the restored rows."""
    store_dir = Workspace(spark, data_dir, store_dir).store_dir
    delete_to_archive(spark, data_dir, store_dir)
    return undo_deletes(spark, data_dir, store_dir, since=since)
