"""Streaming jobs that process import and delete requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.operators import cascade
from termgrove.operators.expansion import expand_requests, build_import_hierarchy
from termgrove.operators.frames import union_all
from termgrove.operators.grafting import last_per_target
from termgrove.operators.vocabulary import Hierarchy
from termgrove.plans.deletes import REFUSED_DELETES
from termgrove.plans.editing import publish_deletes
from termgrove.plans.imports import IMPORT_LOG, IMPORTED_NODES, write_import
from termgrove.plans.indexes import load_stored_hierarchy
from termgrove.sources.schemas import (
    CONCEPT,
    DELETE_REQUEST,
    IMPORT_REQUEST,
    RELATIONSHIP,
    TREE,
)
from termgrove.sources.scratch import save
from termgrove.sources.workspace import Workspace
from termgrove.streaming.runner import run_stream

PROCESSED_IMPORTS = "served_imports"
SERVED_NODES = "served_import_nodes"
DELETED_NODES = "served_delete_nodes"
REMOVED_ROWS = "served_delete_rows"


def stream_import_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply incoming import requests to the stored tree, once per ``request_id``.

    Each request is validated independently of earlier ones, so a node added by this stream is not a valid
    target. Rejected requests are recorded and do not stop the stream. The vocabulary is read at job
    startup. Return all requests processed so far, each with its ``status`` and stored node counts.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    request_stream = workspace.stream(IMPORT_REQUEST, files_per_batch)
    vocabulary = workspace.tables(CONCEPT, RELATIONSHIP)
    hierarchy = load_stored_hierarchy(workspace, *vocabulary) or build_import_hierarchy(
        *vocabulary
    )
    process_batch = partial(_process_import_batch, vocabulary, hierarchy)
    workspace = run_stream(
        workspace, "imports", request_stream, process_batch, interval
    )

    processed = workspace.table(PROCESSED_IMPORTS).select(
        "request_id", "target_id", "status"
    )
    nodes_by_request = (
        workspace.table(SERVED_NODES)
        .join(processed, "request_id")
        .groupBy("request_id")
    )
    node_counts = nodes_by_request.agg(
        F.count("*").alias("nodes"),
        F.count_if("is_parent").alias("parent_nodes"),
        F.count_if(F.col("parent_id") == F.col("target_id")).alias("target_children"),
    )
    return processed.drop("target_id").join(node_counts, "request_id", "left").fillna(0)


def _process_import_batch(
    vocabulary: list[DataFrame],
    hierarchy: Hierarchy,
    workspace: Workspace,
    requests: DataFrame,
) -> None:
    processed = workspace.table_or_empty(
        PROCESSED_IMPORTS, "request_id bigint, target_id string, status string"
    )
    requests = requests.dropDuplicates(["request_id"]).join(
        processed, "request_id", "left_anti"
    )
    tree = workspace.table(TREE)
    targets = save(requests.selectExpr("target_id AS id").distinct())
    imported = (
        workspace.table_or_empty(SERVED_NODES, "id string")
        .select("id")
        .join(targets.lookup, "id", "left_semi")
    )
    eligible_nodes = tree.join(targets.view(imported).lookup, "id", "left_anti")
    expanded = expand_requests(
        requests, *vocabulary, eligible_nodes, hierarchy=hierarchy
    )
    # The request with the highest id updates the target node, even if a lower id arrives later.
    all_accepted = save(
        union_all([expanded.accepted.rows, processed.filter("status = 'ok'")])
    )
    target_updates = all_accepted.view(
        last_per_target(all_accepted).rows.filter("root_external_id IS NOT NULL")
    )
    staged = write_import(workspace, expanded, stamps=target_updates)
    # Register the same files under stream-specific table names to separate them from batch imports in this store.
    staged |= {
        PROCESSED_IMPORTS: staged[IMPORT_LOG],
        SERVED_NODES: staged[IMPORTED_NODES],
    }
    workspace.commit(staged, append=staged.keys() - {TREE})


def stream_delete_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply each micro-batch of delete requests atomically to all seven stored catalog tables.

    Each request is validated independently of earlier ones. Rejected requests are written to
    ``refused_deletes``. Return all rows deleted so far, each with the lowest ``request_id`` that deletes it.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    request_stream = workspace.stream(DELETE_REQUEST, files_per_batch)
    workspace = run_stream(
        workspace, "deletes", request_stream, _DeleteBatchProcessor(), interval
    )

    deleted_nodes = save(
        workspace.table(DELETED_NODES)
        .groupBy("id")
        .agg(F.min("request_id").alias("request_id"))
    )
    return cascade.with_first_request(
        workspace.table(REMOVED_ROWS), deleted_nodes
    ).drop("refers_to")


class _DeleteBatchProcessor:
    """Process micro-batches of delete requests, rebuilding the cached edges only after another job commits."""

    def __init__(self) -> None:
        self._left_version: int | None = None

    def __call__(self, workspace: Workspace, requests: DataFrame) -> None:
        catalog = workspace.catalog()
        if workspace.version.number != self._left_version:
            deleted = workspace.table_or_empty(
                DELETED_NODES, "id string, parent_id string"
            ).select("id", "parent_id")
            self._edges = (
                catalog[TREE].select("id", "parent_id").unionByName(deleted.distinct())
            )
            self._inner = save(cascade.inner_edges(self._edges))
        subtrees = cascade.find_subtrees(self._edges, requests, inner=self._inner)
        nodes_to_delete = save(subtrees.first_requests(requests))
        audit_tables = {
            DELETED_NODES: self._edges.join(nodes_to_delete.lookup, "id"),
            REMOVED_ROWS: cascade.list_rows(
                cascade.select_node_rows(catalog, nodes_to_delete)
            ),
            REFUSED_DELETES: subtrees.refused(requests),
        }
        publish_deletes(workspace, nodes_to_delete, append=audit_tables)
        self._left_version = workspace.version.number
