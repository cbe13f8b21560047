"""Build a catalog's change feed, with one record per call and changed row.

In addition to ``OUTPUT_COLUMNS``, each record has the ``key`` that a replica uses to match the row (its ``id`` or its
``row_key`` as a string). Inserts and updates also include ``node``, the full post-image of the row after that call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrove.functions.nodes import node_key
from termgrove.operators.cascade import list_rows, with_first_request
from termgrove.operators.frames import union_all
from termgrove.operators.grafting import stamp_targets
from termgrove.operators.replaying import ReplayResult
from termgrove.sources.schemas import COLUMNS, TREE, Catalog
from termgrove.sources.scratch import Checkpoint

OUTPUT_COLUMNS = (
    "position",
    "table_name",
    "row_id",
    "action",
    "old_external_id",
    "new_external_id",
)


def node_changes(
    tree: DataFrame,
    result: ReplayResult,
    nodes: DataFrame,
    prior_feed: DataFrame,
    tree_subset: DataFrame | None = None,
) -> DataFrame:
    """Return the changes a script makes to ``tree``. ``nodes`` covers all its imports, including those later undone.

    Nodes inserted in ``prior_feed`` keep the ``row_id`` assigned there. If given, ``tree_subset`` must contain all
    removed nodes, which are then looked up there instead of in the full tree.
    """
    # An import cannot follow the delete of its target, so a deleted node has the values from its last import.
    deletes = _delete_changes(
        stamp_targets(
            tree if tree_subset is None else tree_subset, result.final_stamps
        ),
        result.removed,
    )
    existing_node_changes = _with_row_ids(
        union_all([_target_updates(tree, result.imports), deletes]), prior_feed
    )
    return _format_changes(
        union_all(
            [_imported_node_changes(tree, result.imports, nodes), existing_node_changes]
        )
    )


def node_deletes(
    tree: DataFrame, removed: Checkpoint, prior_feed: DataFrame
) -> DataFrame:
    """Like ``node_changes``, for a script without imports. ``removed`` has each deleted ``id`` and its ``position``."""
    return _format_changes(_with_row_ids(_delete_changes(tree, removed), prior_feed))


def _imported_node_changes(
    tree: DataFrame, imports: Checkpoint, nodes: DataFrame
) -> DataFrame:
    """Emit an insert for each new node, plus a delete if its import is undone. Extra columns of ``tree`` are null."""
    values = (
        F.col(name) if name in COLUMNS[TREE] else F.lit(None) for name in tree.columns
    )
    post_image = F.struct(*values).cast(tree.schema.toNullable())
    imported = nodes.join(
        imports.lookup.selectExpr("request_id", "position AS added_at", "undone_at"),
        "request_id",
    )
    events = F.expr(
        "stack(2, added_at, 'insert', NULL, image, undone_at, 'delete', external_id, NULL)"
        " AS (position, action, old_external_id, node)"
    )
    changes = imported.withColumn("image", post_image).select(
        node_key().alias("row_id"), F.col("id").alias("key"), events
    )
    return changes.dropna(subset="position")


def _target_updates(tree: DataFrame, imports: Checkpoint) -> DataFrame:
    """Emit an update for each import that changes its target, compared with its state after any previous import."""
    previous = (
        F.lag("root_external_id")
        .over(Window.partitionBy("target_id").orderBy("position"))
        .alias("previous")
    )
    calls = imports.view(
        imports.rows.select(
            F.col("target_id").alias("key"), "position", "root_external_id", previous
        )
    )
    targets = tree.select(F.col("id").alias("key"), F.struct("*").alias("given")).join(
        calls.lookup, "key"
    )
    targets = targets.withColumn(
        "old_external_id", F.coalesce("previous", "given.external_id")
    )
    is_unchanged = "old_external_id <=> root_external_id AND (previous IS NOT NULL OR given.is_parent <=> true)"
    post_image = (
        F.col("given")
        .withField("external_id", F.col("root_external_id"))
        .withField("is_parent", F.lit(True))
    )
    return targets.filter(f"NOT ({is_unchanged})").select(
        "position",
        "key",
        F.lit("update").alias("action"),
        "old_external_id",
        post_image.alias("node"),
    )


def _delete_changes(tree: DataFrame, removed: Checkpoint) -> DataFrame:
    deletes = tree.select("id", "external_id").join(removed.lookup, "id")
    deletes = deletes.selectExpr(
        "position", "id AS key", "'delete' AS action", "external_id AS old_external_id"
    )
    return deletes.withColumn("node", F.lit(None).cast(tree.schema.toNullable()))


def _with_row_ids(changes: DataFrame, prior_feed: DataFrame) -> DataFrame:
    row_ids = prior_feed.filter("action = 'insert'").select("key", "row_id")
    return changes.join(row_ids, "key", "left").withColumn(
        "row_id", F.coalesce("row_id", "key")
    )


def _format_changes(changes: DataFrame) -> DataFrame:
    enriched = changes.withColumns(
        {"table_name": F.lit(TREE), "new_external_id": F.col("node.external_id")}
    )
    return enriched.select(*OUTPUT_COLUMNS, "key", "node")


def dependent_changes(dependents: Catalog, removed: Checkpoint) -> DataFrame:
    """Emit a delete for each row that references a ``removed`` node, at the ``position`` of the first such removal."""
    calls = removed.view(removed.rows.selectExpr("id", "position AS request_id"))
    deletes = with_first_request(list_rows(dependents), calls)
    return deletes.selectExpr(
        "request_id AS position",
        "table_name",
        "row_id",
        "'delete' AS action",
        "row_id AS key",
    )


def net_changes(feed: DataFrame) -> DataFrame:
    """Compact the feed to one net ``action`` and ``node`` per ``table_name`` and ``key``.

    Rows that are inserted and later deleted are omitted.
    """
    latest = F.max_by(F.struct("action", "node"), "position").alias("last")
    compacted = feed.groupBy("table_name", "key").agg(
        latest, F.bool_or(F.col("action") == "insert").alias("is_new")
    )
    compacted = compacted.filter("NOT (is_new AND last.action = 'delete')")
    return compacted.selectExpr(
        "table_name", "key", "if(is_new, 'insert', last.action) AS action", "last.node"
    )
