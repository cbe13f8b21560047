"""Cascading deletes: find the affected rows and remove them from all catalog tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.operators.expansion import MAX_DEPTH
from termgrove.operators.frames import prune_lookup, union_all
from termgrove.operators.sieve import (
    prefilter_by_hash,
    split_possible_matches,
    filter_possible_matches,
)
from termgrove.operators.walks import make_hop, list_paths
from termgrove.sources.schemas import (
    CASCADE_RULES,
    SEARCH_INDEXES,
    TREE,
    WORD_INDEX,
    WORD_ROOT_REFERENCE,
    Catalog,
    NodeReference,
    get_guid_columns,
)
from termgrove.sources.scratch import Checkpoint, save, checkpoint_all, save_with_subset

# Tables with rows for nearly every node. The other tables are small, so their joins prefilter the ids instead.
_LARGE_TABLES = (TREE, *SEARCH_INDEXES)


@dataclass(frozen=True)
class Subtrees:
    """The strict descendants of a set of start nodes.

    ``below`` pairs a start ``node_id`` with each descendant ``id`` and its ``depth``. ``blockers`` are
    the pairs that prevent a delete: the start node reached again through a cycle, and nodes just past the
    depth limit. ``below`` does not extend past the blockers.
    """

    below: Checkpoint
    blockers: Checkpoint

    @property
    def doomed(self) -> Checkpoint:
        """The descendant pairs to delete: those whose start node has no blockers."""
        return self.below.view(self.permitted(self.below.rows))

    def doomed_ids(self) -> Checkpoint:
        """Return the distinct ids to delete across all start nodes."""
        return save(self.doomed.rows.select("id").distinct())

    def permitted(self, df: DataFrame, start_column: str = "node_id") -> DataFrame:
        """Return the rows whose ``start_column`` references a start node without blockers."""
        return df.join(self._blocked(start_column), start_column, "left_anti")

    def refused(self, requests: DataFrame) -> DataFrame:
        """Return the requests whose ``node_id`` has a blocker, with ``cycle`` or ``too_deep`` as the ``reason``."""
        return requests.join(self._blocked("node_id"), "node_id").select(
            "request_id", "node_id", "reason"
        )

    def first_requests(self, requests: DataFrame) -> DataFrame:
        """Return each ``id`` to delete with the lowest ``request_id`` that deletes it."""
        return earliest_ancestor_request(self.doomed.rows, requests, "request_id")

    def _blocked(self, id_column: str) -> DataFrame:
        reason = F.min(
            F.when(F.col("id") == F.col("node_id"), "cycle").otherwise("too_deep")
        ).alias("reason")
        return self.blockers.view(
            self.blockers.rows.groupBy(F.col("node_id").alias(id_column)).agg(reason)
        ).lookup


def inner_edges(tree: DataFrame) -> DataFrame:
    """Return the ``parent_id`` and ``id`` of nodes that have both a parent and children."""
    edges = tree.select("parent_id", "id").dropna()
    return edges.join(edges.selectExpr("parent_id AS id").distinct(), "id", "left_semi")


def find_subtrees(
    tree: DataFrame,
    start_nodes: DataFrame,
    max_depth: int = MAX_DEPTH,
    inner: Checkpoint | None = None,
) -> Subtrees:
    """Find the descendants of each ``node_id`` in ``start_nodes``. A start node need not exist in ``tree``.

    The traversal follows only ``inner_edges``, and a final join adds the children of all visited nodes.
    Callers that run several traversals can checkpoint those edges once and pass them as ``inner``.
    """
    edges = tree.select("parent_id", "id").dropna()
    start_nodes = (
        start_nodes.selectExpr("node_id", "node_id AS node", "0 AS depth")
        .dropna()
        .distinct()
    )
    inner, start_nodes = (
        (inner, save(start_nodes))
        if inner
        else checkpoint_all(inner_edges(tree), start_nodes)
    )
    is_blocker = F.expr(f"depth > {max_depth} OR (depth > 0 AND node = node_id)")
    hop_to_children = make_hop(inner, "parent_id", "id")
    parents = start_nodes + list_paths(
        start_nodes.rows, lambda frontier: hop_to_children(frontier.filter(~is_blocker))
    )

    children = edges.join(
        parents.lookup.filter(~is_blocker).withColumnRenamed("node", "parent_id"),
        "parent_id",
    )
    children = children.selectExpr(
        "node_id", "id AS node", "depth + 1 AS depth"
    ).withColumn("blocks", is_blocker)
    return Subtrees(
        *save_with_subset(children.withColumnRenamed("node", "id"), "blocks")
    )


def earliest_ancestor_request(
    pairs: DataFrame, requests: DataFrame, order_column: str
) -> DataFrame:
    """Return each ``id`` in ``pairs`` with the minimum ``order_column`` among the requests for its ``node_id``."""
    first_requests = save(
        requests.groupBy("node_id").agg(F.min(order_column).alias(order_column))
    )
    return (
        pairs.join(first_requests.lookup, "node_id")
        .groupBy("id")
        .agg(F.min(order_column).alias(order_column))
    )


def remove_nodes(
    catalog: Catalog, ids: Checkpoint, rules: Iterable[NodeReference] = CASCADE_RULES
) -> Catalog:
    """Return the given tables without the rows that reference one of ``ids`` under any of the ``rules``."""
    remaining = dict(catalog)
    for rule in rules:
        if rule.table in catalog:
            remaining[rule.table], _ = _split_by_ids(
                remaining[rule.table], rule, _select_join_ids(catalog, rule, ids)
            )
    return remaining


def select_node_rows(
    catalog: Catalog, ids: Checkpoint, rules: Iterable[NodeReference] = CASCADE_RULES
) -> Catalog:
    """Return the rows that ``remove_nodes`` would remove. A row that matches several rules appears once."""
    remaining = dict(catalog)
    removed = {name: [] for name in catalog}
    for rule in rules:
        if rule.table in catalog:
            remaining[rule.table], matched = _split_by_ids(
                remaining[rule.table], rule, _select_join_ids(catalog, rule, ids)
            )
            removed[rule.table].append(matched)
    return {name: union_all(parts) for name, parts in removed.items() if parts}


def _split_by_ids(
    df: DataFrame, rule: NodeReference, ids: Checkpoint
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by ``ids`` into (unmatched, matched) rows. Most unmatched rows of a large table skip the shuffle."""
    if not ids.is_small and rule.table not in _LARGE_TABLES:
        ids = ids.view(
            prefilter_by_hash(
                ids.rows, df.select(F.col(rule.column).alias("id")), F.xxhash64("id")
            )
        )
    deleted_ids = ids.lookup.selectExpr("id AS _gone")
    condition = F.col(rule.column) == F.col("_gone")
    if ids.is_small or rule.table not in _LARGE_TABLES:
        return df.join(deleted_ids, condition, "left_anti"), df.join(
            deleted_ids, condition, "left_semi"
        )
    unmatched, candidates = split_possible_matches(
        df, ids.view(ids.rows.select(F.col("id").alias(rule.column))), rule.column
    )
    return unmatched.unionByName(
        candidates.join(deleted_ids, condition, "left_anti")
    ), candidates.join(deleted_ids, condition, "left_semi")


def remap_ids(catalog: Catalog, id_mapping: Checkpoint) -> Catalog:
    """Replace each ``id`` in ``id_mapping`` with its ``new_id`` in every GUID column of the given tables."""
    remapped = dict(catalog)
    for table, df in catalog.items():
        for column in get_guid_columns(table):
            lookup = _select_join_ids(
                catalog, NodeReference(table, column), id_mapping
            ).lookup
            df = df.join(
                lookup.selectExpr("id AS _old", "new_id AS _new"),
                F.col(column) == F.col("_old"),
                "left",
            )
            df = df.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")
        remapped[table] = df
    return remapped


def _select_join_ids(
    catalog: Catalog, reference: NodeReference, ids: Checkpoint
) -> Checkpoint:
    """Prune ``ids`` for ``root_id`` joins so they can be broadcast, since a few roots account for nearly all rows."""
    if reference.column == "root_id":
        ids = prune_lookup(ids, "id", catalog[reference.table].select("root_id"))
    return ids


def pointer_values(
    catalog: Catalog, references: Iterable[NodeReference], *columns: str
) -> DataFrame:
    """Union the non-null values of all ``references`` as ``id``, with ``table_name``, ``column_name`` and ``columns``."""
    return union_all(
        catalog[table]
        .filter(f"{column} IS NOT NULL")
        .selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS id",
            *columns,
        )
        for table, column in references
    )


def list_rows(catalog: Catalog) -> DataFrame:
    """List every catalog row with its ``table_name``, ``row_id``, the node it ``refers_to`` and any ``root_id``."""
    return union_all(
        df.select(*_listing_columns(table)) for table, df in catalog.items()
    )


def with_first_request(
    catalog_rows: DataFrame, first_requests: Checkpoint
) -> DataFrame:
    """Return the rows from ``list_rows`` that will be deleted, each with the lowest ``request_id`` that deletes it."""
    node_ids = F.when(F.col("table_name") == TREE, F.array("row_id")).otherwise(
        F.array("refers_to", "root_id")
    )
    references = catalog_rows.withColumn("id", F.explode(node_ids))
    references = (
        references
        if first_requests.is_small
        else filter_possible_matches(references, first_requests, "id")
    )
    removed = references.join(first_requests.lookup, "id")
    return removed.groupBy("table_name", "row_id", "refers_to").agg(
        F.min("request_id").alias("request_id")
    )


def _listing_columns(table: str) -> list[Column]:
    guid_columns = get_guid_columns(table)
    row_id, refers_to = (
        ("id", "parent_id") if table == TREE else ("row_key", guid_columns[0])
    )
    return [
        F.lit(table).alias("table_name"),
        F.col(row_id).cast("string").alias("row_id"),
        F.col(refers_to).alias("refers_to"),
        (
            F.col("root_id")
            if "root_id" in guid_columns
            else F.lit(None).cast("string")
        ).alias("root_id"),
    ]


def count_removals(
    catalog: Catalog, requests: DataFrame, subtrees: Subtrees
) -> DataFrame:
    """Return ``refused`` and ``rows_removed`` per request and cascade rule, evaluating each request independently.

    A word index row that matches both of its rules counts under ``concept_id`` only. Such rows are
    subtracted from the ``root_id`` rule afterwards, which avoids a skewed join on the few hot root ids.
    """
    rule_columns = ["table_name", "column_name"]
    to_delete = subtrees.doomed.lookup.select("node_id", "id")
    removed = _preaggregate_pointers(
        pointer_values(catalog, CASCADE_RULES), subtrees.below
    ).join(to_delete, "id")
    words = _preaggregate_pointers(
        catalog[WORD_INDEX].selectExpr("concept_id AS id", "root_id"), subtrees.below
    ).join(to_delete, "id")
    words = words.groupBy("node_id", F.col("root_id").alias("id")).agg(
        (-F.sum("count")).alias("count")
    )
    double_counted = words.join(to_delete, ["node_id", "id"], "left_semi").withColumns(
        dict(zip(rule_columns, map(F.lit, WORD_ROOT_REFERENCE)))
    )
    totals = (
        union_all([removed, double_counted])
        .groupBy("node_id", *rule_columns)
        .agg(F.sum("count").alias("rows_removed"))
    )

    rules = F.array(
        *(
            F.struct(*(F.lit(v).alias(n) for n, v in zip(rule_columns, rule)))
            for rule in CASCADE_RULES
        )
    )
    validated = requests.join(
        subtrees.refused(requests).select("request_id", "reason"), "request_id", "left"
    )
    report = validated.select(
        "request_id", "node_id", F.inline(rules), F.isnotnull("reason").alias("refused")
    )
    report = report.join(totals, ["node_id", *rule_columns], "left").fillna(
        0, "rows_removed"
    )
    return report.select("request_id", *rule_columns, "refused", "rows_removed")


def _preaggregate_pointers(references: DataFrame, ids: Checkpoint) -> DataFrame:
    """Add a ``count`` to ``references`` in preparation for a join with ``ids``.

    Before a shuffle join, identical rows are pre-aggregated. Otherwise all rows for one root would go to a single task.
    """
    if ids.is_small:
        return references.withColumn("count", F.lit(1).cast("long"))
    return (
        filter_possible_matches(references, ids, "id")
        .groupBy(references.columns)
        .count()
    )


def count_lost_dependencies(
    dependencies: DataFrame, first_requests: Checkpoint
) -> DataFrame:
    """Count the total and ``lost`` dependencies of each saved query that depends on a node being deleted."""
    query_nodes = (
        dependencies.selectExpr("query_id", "depends_on AS id").dropna().distinct()
    )
    per_query = query_nodes.join(first_requests.lookup, "id", "left").groupBy(
        "query_id"
    )
    dependency_counts = per_query.agg(
        F.count("*").alias("dependencies"),
        F.count("request_id").alias("lost"),
        F.min("request_id").alias("first_request_id"),
    )
    return dependency_counts.filter("lost > 0")
