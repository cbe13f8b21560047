"""Catalog integrity checks. Each function returns the changes needed to repair one kind of inconsistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.functions.concepts import display_name, extract_external_concept_id
from termgrove.functions.guids import sequential_guid
from termgrove.functions.nodes import is_pending
from termgrove.functions.text import match_key
from termgrove.operators.cascade import pointer_values
from termgrove.operators.forest import browsable_nodes, fold_ancestors, uppermost
from termgrove.operators.frames import prefilter_if_broadcastable, union_all
from termgrove.operators.numbering import number_rows
from termgrove.operators.walks import make_hop, reach
from termgrove.sources.schemas import (
    DEPENDENT_REFERENCES,
    OWNER_REFERENCES,
    TREE,
    Catalog,
)
from termgrove.sources.scratch import Checkpoint, save


def find_outdated_labels(tree: DataFrame, concept: DataFrame) -> DataFrame:
    """Return imported nodes whose concept label has changed, with ``old_name``, ``new_name`` and ``new_text``.

    The new text preserves the existing prefix. Edited text that no longer ends with the name is left unchanged.
    """
    labels = concept.select(
        "concept_id",
        display_name(F.col("concept_name"), F.col("concept_code")).alias("new_name"),
    )
    nodes = tree.filter("external_parent_id IS NOT NULL").select(
        "id",
        extract_external_concept_id("external_id").alias("concept_id"),
        F.col("ui_display_name").alias("old_name"),
        F.col("ui_display_text").alias("old_text"),
    )
    prefix = F.left("old_text", F.length("old_text") - F.length("old_name"))
    new_text = F.when(
        F.endswith("old_text", "old_name"), F.concat(prefix, "new_name")
    ).otherwise(F.col("old_text"))
    outdated = nodes.join(labels, "concept_id").filter(
        "new_name IS NOT NULL AND new_name IS DISTINCT FROM old_name"
    )
    return outdated.select(
        "id", "concept_id", "old_name", "new_name", new_text.alias("new_text")
    )


def find_wrong_parent_flags(tree: DataFrame) -> DataFrame:
    """Return nodes whose ``old_is_parent`` flag contradicts their ``children`` count, with the correct ``is_parent``."""
    child_counts = tree.groupBy(F.col("parent_id").alias("id")).agg(
        F.count("*").alias("children")
    )
    nodes = (
        tree.selectExpr("id", "is_parent AS old_is_parent")
        .join(child_counts, "id", "left")
        .fillna(0, "children")
    )
    nodes = nodes.selectExpr(
        "id", "old_is_parent", "children > 0 AS is_parent", "children"
    )
    return nodes.filter("old_is_parent IS DISTINCT FROM is_parent")


def find_wrong_roots(tree: DataFrame) -> DataFrame:
    """Return browsable nodes whose ``old_root_id`` is not their actual root, with the correct ``root_id``."""
    nodes = browsable_nodes(tree, "root_id").filter("root_id IS DISTINCT FROM top_id")
    return nodes.selectExpr("id", "root_id AS old_root_id", "top_id AS root_id")


def find_detached_nodes(tree: DataFrame) -> DataFrame:
    """Return nodes with no path to a root, with the ``cause`` and the ``break_id`` where their ancestor chain ends."""
    cause = F.when(F.isnotnull("parent_id"), "missing_parent").when(
        is_pending(), "unlinked"
    )
    break_id = F.when(cause.isNotNull(), F.col("id"))
    nodes = tree.select(
        "id", "parent_id", cause.alias("cause"), break_id.alias("break_id")
    )
    detached = fold_ancestors(nodes, cause=uppermost, break_id=uppermost).filter(
        "cause IS NOT NULL"
    )
    return detached.selectExpr(
        "id",
        "if(endless, 'cycle', cause) AS cause",
        "if(endless, NULL, break_id) AS break_id",
    )


def find_incomplete_import_nodes(tree: DataFrame) -> DataFrame:
    """Return all nodes from imports that left a node unlinked, plus their descendants, with the ``reason``.

    An import is identified by the ``root_id`` and ``add_datetime`` that its nodes share.
    """
    import_keys = ["root_id", "add_datetime"]
    incomplete_imports = save(
        tree.filter(is_pending()).select(*import_keys).dropna().distinct()
    )
    nodes = tree.select("id", "parent_id", "external_parent_id", *import_keys)
    nodes = nodes.join(
        incomplete_imports.lookup.withColumn("stopped", F.lit(True)),
        import_keys,
        "left",
    )
    in_incomplete_import = F.isnotnull("stopped") & F.isnotnull("external_parent_id")
    flagged = nodes.select(
        "id",
        F.when(~in_incomplete_import, F.col("parent_id")).alias("parent_id"),
        "add_datetime",
        in_incomplete_import.alias("goes"),
        F.when(in_incomplete_import, "stopped_run")
        .otherwise("descendant")
        .alias("reason"),
    )
    return (
        fold_ancestors(flagged, goes=uppermost)
        .filter("goes")
        .select("id", "add_datetime", "reason")
    )


def find_duplicate_nodes(tree: DataFrame) -> DataFrame:
    """Map each ``id`` that duplicates a link within its root to ``new_id``, the oldest node for that link."""
    link_keys = ["root_id", "external_parent_id", "external_id"]
    nodes = tree.dropna(subset=link_keys).select(
        "id", "add_datetime", *(match_key(name).alias(name) for name in link_keys)
    )
    oldest_id = F.min(F.struct(F.isnull("add_datetime"), "add_datetime", "id"))["id"]
    groups = nodes.groupBy(*link_keys).agg(
        oldest_id.alias("new_id"), F.count("*").alias("copies")
    )
    duplicate_groups = save(groups.filter("copies > 1"))
    return (
        nodes.join(duplicate_groups.lookup, link_keys)
        .filter("id <> new_id")
        .select("id", "new_id")
    )


def count_node_references(nodes: Checkpoint, catalog: Catalog) -> DataFrame:
    """Add ``children`` and ``dependent_rows`` counts to each of the ``nodes``."""
    count_columns = ["children", "dependent_rows"]
    references = union_all(
        [
            catalog[TREE].selectExpr("parent_id AS id", "1 AS children"),
            pointer_values(catalog, OWNER_REFERENCES).selectExpr(
                "id", "1 AS dependent_rows"
            ),
        ]
    )
    totals = (
        prefilter_if_broadcastable(references, nodes, "id")
        .groupBy("id")
        .agg(*(F.count(name).alias(name) for name in count_columns))
    )
    return nodes.rows.join(totals, "id", "left").fillna(0, count_columns)


def find_missing_node_ids(catalog: Catalog) -> DataFrame:
    """Return each distinct ``id`` that is referenced by a dependent row but missing from the tree."""
    referenced_ids = (
        pointer_values(catalog, DEPENDENT_REFERENCES).select("id").distinct()
    )
    return referenced_ids.join(catalog[TREE].select("id"), "id", "left_anti")


def find_prunable_nodes(tree: DataFrame, unused: Checkpoint) -> DataFrame:
    """Return the ``unused`` nodes (``id`` and ``parent_id``) whose descendants are all unused too."""
    parents_of_used = (
        tree.join(unused.lookup.select("id"), "id", "left_anti")
        .selectExpr("parent_id AS id")
        .distinct()
    )
    required_parents = save(
        unused.rows.join(parents_of_used, "id", "left_semi").selectExpr("id AS node")
    )
    protected = reach(required_parents.rows, make_hop(unused, "id", "parent_id"))
    return unused.rows.join(
        protected.lookup.selectExpr("node AS id"), "id", "left_anti"
    )


def assign_new_ids(tree: DataFrame, seed: str) -> DataFrame:
    """Assign each ``id`` a ``position`` in creation order and a sequential ``new_id`` in the same order."""
    numbered = number_rows(
        tree.select("id", "add_datetime"),
        "position",
        [F.asc_nulls_last("add_datetime"), "id"],
    )
    return numbered.select(
        "id", "position", sequential_guid(seed, F.col("position")).alias("new_id")
    )
