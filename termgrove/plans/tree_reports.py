"""Read-only jobs that report on and audit the tree.

A node is *browsable* if its ancestor chain ends at a top-level node.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termgrove.operators import audits, indexing, outline
from termgrove.operators.vocabulary import hierarchy_links
from termgrove.sources.schemas import (
    CONCEPT,
    CONSTRAINT,
    QUERY_DEPENDENCY,
    RELATIONSHIP,
    TOKEN_INDEX,
    TREE,
    WORD_INDEX,
)
from termgrove.sources.workspace import Workspace


def node_paths(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the top-level ancestor, depth and label breadcrumb of each browsable node."""
    return outline.breadcrumbs(Workspace(spark, data_dir, store_dir).table(TREE))


def subtree_sizes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the nodes, levels and dependent rows that deleting each browsable node's subtree would remove."""
    return outline.measure_subtrees(Workspace(spark, data_dir, store_dir).catalog())


def node_outline_order(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Number browsable nodes in preorder, sorting siblings by label, so each subtree is a contiguous range."""
    return outline.outline_positions(Workspace(spark, data_dir, store_dir).table(TREE))


def inherited_constraints(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the access rules that apply to each node, with the nearest node that defines each rule."""
    return outline.inherit_rules(
        *Workspace(spark, data_dir, store_dir).tables(TREE, CONSTRAINT)
    )


def ambiguous_external_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List external ids shared by multiple nodes, which make parent lookups by external id ambiguous."""
    return audits.find_duplicate_external_ids(
        Workspace(spark, data_dir, store_dir).table(TREE)
    )


def misplaced_nodes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find imported nodes whose parent is the wrong concept, or a copy from another root or import."""
    return audits.find_nodes_with_wrong_parent(
        Workspace(spark, data_dir, store_dir).table(TREE)
    )


def retired_concept_nodes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the nodes of retired concepts, with the current concept at the end of each replacement chain."""
    tables = Workspace(spark, data_dir, store_dir).tables(TREE, CONCEPT, RELATIONSHIP)
    return audits.find_nodes_with_retired_concepts(*tables)


def lapsed_link_nodes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    day: date | None = None,
) -> DataFrame:
    """List imported nodes whose vocabulary link is no longer valid as of ``day`` (default: today).

    The ``problem`` is ``unknown_end`` if either concept is missing, ``withdrawn`` if the link no longer has a
    relationship row, and ``not_in_force`` otherwise. Imports ignore validity dates, so a refresh does not fix
    ``not_in_force``.
    """
    tables = Workspace(spark, data_dir, store_dir).tables(TREE, CONCEPT, RELATIONSHIP)
    return audits.find_nodes_with_inactive_links(*tables, day or date.today())


def missing_child_nodes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """For each root, list the vocabulary links whose parent concept is present but whose child node is missing.

    These links were added by a newer release, excluded by an allow list, or had their nodes deleted. The parent's
    predicate still matches the child's facts. No import request is required. Nodes without a ``root_id`` are ignored.
    """
    tree_df, concept_df, relationship_df = Workspace(spark, data_dir, store_dir).tables(
        TREE, CONCEPT, RELATIONSHIP
    )
    return audits.find_links_without_nodes(
        tree_df, hierarchy_links(concept_df, relationship_df)
    )


def confusable_siblings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find sibling nodes with the same label but different predicates, which users could confuse.

    Label comparison ignores case and trailing spaces. Nodes without a label or predicate are ignored.
    """
    return audits.find_duplicate_sibling_labels(
        Workspace(spark, data_dir, store_dir).table(TREE)
    )


def edited_predicate_nodes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List imported nodes with manually edited predicates, which a refresh would silently overwrite.

    The ``edit`` is ``removed``, ``hand_written`` or ``other_concept``. ``saved_queries`` counts the queries
    that depend on the node and whose cohorts could change as a result.
    """
    return audits.find_nodes_with_edited_predicates(
        *Workspace(spark, data_dir, store_dir).tables(TREE, QUERY_DEPENDENCY)
    )


def search_index_gaps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List nodes with missing or stale search index entries. Imports do not index the nodes they create."""
    return indexing.index_gaps(
        *Workspace(spark, data_dir, store_dir).tables(TREE, TOKEN_INDEX, WORD_INDEX)
    )
