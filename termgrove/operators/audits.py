"""Catalog audits whose findings require manual review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.functions.concepts import (
    extract_external_concept_id,
    extract_predicate_concept_id,
)
from termgrove.functions.text import match_key
from termgrove.operators.vocabulary import (
    CHILD,
    PARENT,
    in_force,
    find_replacements,
    subsumes_pairs,
)
from termgrove.sources.scratch import save, checkpoint_all, clear_partitioning


def find_duplicate_external_ids(tree: DataFrame) -> DataFrame:
    """Return each duplicate ``external_key``, with counts of the nodes that have it and those that reference it."""
    parents = tree.selectExpr("parent_id AS id", "true AS has_children").distinct()
    keyed_nodes = tree.select(
        "id", match_key("external_id").alias("external_key"), "root_id", "add_datetime"
    )
    key_counts = (
        keyed_nodes.filter("external_key <> ''")
        .join(parents, "id", "left")
        .groupBy("external_key")
        .agg(
            F.count("*").alias("nodes"),
            F.count_distinct("root_id").alias("roots"),
            F.count_distinct("add_datetime").alias("runs"),
            F.count("has_children").alias("nodes_with_children"),
        )
    )
    parent_key = match_key("external_parent_id").alias("external_key")
    reference_counts = tree.groupBy(parent_key).agg(
        F.count("*").alias("referring_nodes")
    )
    return (
        key_counts.filter("nodes > 1")
        .join(reference_counts, "external_key", "left")
        .fillna(0, "referring_nodes")
    )


def find_nodes_with_wrong_parent(tree: DataFrame) -> DataFrame:
    """Return imported nodes that have the wrong parent, with the ``parent_id`` and the first matching ``problem``."""
    parents = tree.select(
        F.col("id").alias("parent_id"),
        match_key("external_id").alias("parent_key"),
        F.col("root_id").alias("parent_root_id"),
        F.when(F.isnotnull("external_parent_id"), F.col("add_datetime")).alias(
            "parent_imported_at"
        ),
    )
    nodes = tree.filter("external_parent_id IS NOT NULL").select(
        "id",
        "parent_id",
        match_key("external_parent_id").alias("expected_key"),
        "root_id",
        "add_datetime",
    )
    problem = (
        F.when(~F.col("parent_key").eqNullSafe(F.col("expected_key")), "wrong_concept")
        .when(F.col("root_id") != F.col("parent_root_id"), "other_root")
        .when(F.col("add_datetime") != F.col("parent_imported_at"), "other_import")
    )
    return (
        nodes.join(parents, "parent_id")
        .select("id", "parent_id", problem.alias("problem"))
        .dropna()
    )


def find_nodes_with_retired_concepts(
    tree: DataFrame, concept: DataFrame, relationship: DataFrame
) -> DataFrame:
    """Return nodes whose ``concept_id`` is retired, with its ``replacement_id`` and the number of ``hops`` to it."""
    nodes = tree.select(
        "id", extract_external_concept_id("external_id").alias("concept_id")
    )
    replacements = save(find_replacements(concept, relationship))
    return nodes.join(replacements.lookup, "concept_id").select(
        "id", "concept_id", "replacement_id", "hops"
    )


def find_nodes_with_inactive_links(
    tree: DataFrame, concept: DataFrame, relationship: DataFrame, as_of: date
) -> DataFrame:
    """Return imported nodes whose link is inactive on the ``as_of`` date.

    ``problem`` is the first of ``unknown_end``, ``withdrawn`` and ``not_in_force`` that applies.
    """
    links = subsumes_pairs(relationship, in_force(as_of).alias("in_force")).groupBy(
        PARENT, CHILD
    )
    links = save(links.agg(F.bool_or("in_force").alias("in_force")))
    node_links = (
        _with_link(tree, "id").dropna().join(links.lookup, [PARENT, CHILD], "left")
    )
    for end in (PARENT, CHILD):
        node_links = node_links.join(
            concept.selectExpr(f"concept_id AS {end}", f"true AS knows_{end}"),
            end,
            "left",
        )
    problem = (
        F.when(F.isnull(f"knows_{PARENT}") | F.isnull(f"knows_{CHILD}"), "unknown_end")
        .when(F.isnull("in_force"), "withdrawn")
        .when(~F.col("in_force"), "not_in_force")
    )
    return node_links.select("id", PARENT, CHILD, problem.alias("problem")).dropna()


def find_links_without_nodes(tree: DataFrame, links: DataFrame) -> DataFrame:
    """For each ``root_id``, return links whose parent concept appears under that root but that have no node there.

    ``child_is_shown`` indicates whether another node under the root represents the child. Nodes are deduplicated
    by concept first, so the join does not multiply every copy of a concept by its children.
    """
    nodes = _with_link(tree, "root_id").dropna(subset=["root_id", CHILD])
    tree_links, tree_concepts, all_links = checkpoint_all(
        nodes.dropna().distinct(), nodes.select("root_id", CHILD).distinct(), links
    )
    expected = clear_partitioning(tree_concepts.rows.toDF("root_id", PARENT)).join(
        all_links.lookup, PARENT
    )
    missing = expected.join(tree_links.lookup, ["root_id", PARENT, CHILD], "left_anti")
    flagged = missing.join(
        tree_concepts.lookup.withColumn("child_is_shown", F.lit(True)),
        ["root_id", CHILD],
        "left",
    )
    return flagged.select("root_id", PARENT, CHILD, "child_is_shown").fillna(False)


def find_duplicate_sibling_labels(tree: DataFrame) -> DataFrame:
    """Return each ``label_key`` shared by children of the same ``parent_id`` that have different predicates."""
    labelled = tree.select(
        "id",
        "parent_id",
        match_key("ui_display_name").alias("label_key"),
        "sql_set_where",
    )
    groups = (
        labelled.dropna()
        .groupBy("parent_id", "label_key")
        .agg(
            F.count("*").alias("nodes"),
            F.count_distinct("sql_set_where").alias("predicates"),
            F.min("id").alias("first_id"),
        )
    )
    return groups.filter("predicates > 1")


def find_nodes_with_edited_predicates(
    tree: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Return imported nodes whose predicate does not match their ``concept_id``.

    ``edit`` is the type of change, and ``saved_queries`` counts the queries that depend on the node.
    """
    predicate_concept_id = extract_predicate_concept_id("sql_set_where")
    edit_type = (
        F.when(F.isnull("sql_set_where"), "removed")
        .when(predicate_concept_id.isNull(), "hand_written")
        .when(predicate_concept_id != F.col(CHILD), "other_concept")
    )
    imported = _with_link(tree, "id", "sql_set_where").dropna(subset=[PARENT, CHILD])
    edited = save(
        imported.select(
            "id", F.col(CHILD).alias("concept_id"), edit_type.alias("edit")
        ).dropna()
    )
    references = dependencies.selectExpr("depends_on AS id", "query_id").join(
        edited.lookup, "id", "left_semi"
    )
    query_counts = references.groupBy("id").agg(
        F.count_distinct("query_id").alias("saved_queries")
    )
    return edited.rows.join(query_counts, "id", "left").fillna(0, "saved_queries")


def _with_link(tree: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the parent and child concept ids, if any, parsed from each node's external ids."""
    endpoints = extract_external_concept_id("external_parent_id").alias(
        PARENT
    ), extract_external_concept_id("external_id").alias(CHILD)
    return tree.select(*columns, *endpoints)
