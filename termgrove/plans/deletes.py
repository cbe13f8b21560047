"""Jobs that cascade-delete a node's descendants from the catalog, and their dry runs.

A delete keeps its target node and follows ``parent_id`` even if that node no longer exists. It is
rejected if the node is part of a parent cycle or has descendants beyond the depth limit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.errors import RequestRejectedError
from termgrove.operators import cascade
from termgrove.operators.cascade import Subtrees, find_subtrees
from termgrove.operators.numbering import number_rows
from termgrove.plans.editing import publish_deletes
from termgrove.plans.indexes import outline_tree, load_stored_outline
from termgrove.sources.schemas import DELETE_REQUEST, QUERY_DEPENDENCY, TREE
from termgrove.sources.scratch import save
from termgrove.sources.workspace import Workspace

log = logging.getLogger(__name__)

REFUSED_DELETES = "refused_deletes"


def delete_descendants(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply all requests in ``delete_request`` as one batch and return the remaining catalog rows.

    Publishes the seven catalog tables in a single version and appends rejected requests to ``refused_deletes``.
    For stored tables, only folders containing deleted rows are rewritten.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    requests = workspace.table(DELETE_REQUEST)
    return _apply_deletes(workspace, requests, resolve_subtrees(workspace, requests))


def delete_below(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    node_id: str | None,
) -> DataFrame:
    """Delete one node's descendants and their dependent rows, and return the remaining catalog rows.

    A null or unknown ID deletes nothing. Raises ``RequestRejectedError`` if the delete is rejected.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    return _apply_deletes(workspace, *resolve_single_subtree(workspace, node_id))


def resolve_subtrees(workspace: Workspace, requests: DataFrame) -> Subtrees:
    """Find the descendants of each ``node_id``, by range join if a current outline is stored or else by traversal."""
    tree = workspace.table(TREE)
    outline = load_stored_outline(workspace, tree)
    return outline.subtrees(requests) if outline else find_subtrees(tree, requests)


def resolve_single_subtree(
    workspace: Workspace, node_id: str | None
) -> tuple[DataFrame, Subtrees]:
    """Return a single-row delete request for ``node_id`` and its subtree. Raises if the delete is rejected."""
    node_id_col = F.lower(F.lit(node_id).cast("string")).alias("node_id")
    request = workspace.spark.range(1, 2, numPartitions=1).select(
        F.col("id").alias("request_id"), node_id_col
    )
    subtrees = resolve_subtrees(workspace, request)
    if subtrees.blockers.count:
        raise RequestRejectedError(
            subtrees.refused(request).first()["reason"],
            f"nothing was deleted below {node_id}",
        )
    return request, subtrees


def _apply_deletes(
    workspace: Workspace, requests: DataFrame, subtrees: Subtrees
) -> DataFrame:
    ids_to_delete = subtrees.doomed_ids()
    log.info("Deleting %d nodes", ids_to_delete.count)
    if subtrees.blockers.count:
        log.warning("Some delete requests were refused; see %s", REFUSED_DELETES)
    rejections = {REFUSED_DELETES: subtrees.refused(requests)}
    publish_deletes(
        workspace,
        ids_to_delete,
        append=rejections,
        notes={"last delete": {"nodes": ids_to_delete.count}},
    )
    return cascade.list_rows(workspace.catalog()).select("table_name", "row_id")


def find_descendants(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the nodes that each request would delete, with their depth and position in descending ID order."""
    workspace = Workspace(spark, data_dir, store_dir)
    requests, tree = workspace.tables(DELETE_REQUEST, TREE)
    descendants = resolve_subtrees(workspace, requests).doomed
    nodes = tree.select("id", "parent_id", "root_id").join(descendants.lookup, "id")
    request_nodes = nodes.join(requests.select("request_id", "node_id"), "node_id")
    request_nodes = request_nodes.select(
        "request_id", "id", "parent_id", "root_id", "depth"
    )
    return number_rows(request_nodes, "position", [F.desc("id")], by=["request_id"])


def find_descendants_by_outline(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run ``find_descendants`` with a range join, calling ``outline_tree`` first if the outline is missing or stale."""
    workspace = Workspace(spark, data_dir, store_dir)
    if not load_stored_outline(workspace, workspace.table(TREE)):
        outline_tree(spark, data_dir, workspace.store_dir)
    return find_descendants(spark, data_dir, workspace.store_dir)


def delete_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Dry run: count the rows that each delete request would remove under each cascade rule."""
    workspace = Workspace(spark, data_dir, store_dir)
    catalog = workspace.catalog()
    requests = workspace.table(DELETE_REQUEST)
    return cascade.count_removals(
        catalog, requests, resolve_subtrees(workspace, requests)
    )


def delete_impact_on_queries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the saved queries that would lose node dependencies if all delete requests were applied."""
    workspace = Workspace(spark, data_dir, store_dir)
    requests, dependencies = workspace.tables(DELETE_REQUEST, QUERY_DEPENDENCY)
    return cascade.count_lost_dependencies(
        dependencies,
        save(resolve_subtrees(workspace, requests).first_requests(requests)),
    )
