"""User-facing views of the tree: paths, subtree sizes, outline positions and inherited access rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.functions.text import match_key
from termgrove.operators.cascade import pointer_values
from termgrove.operators.forest import (
    added,
    browsable_nodes,
    find_nearest_marked_ancestors,
    aggregate_descendants,
)
from termgrove.operators.frames import prune_lookup, union_all
from termgrove.operators.numbering import add_prefix_sum
from termgrove.operators.walks import make_hop, list_paths, nearest_seed
from termgrove.sources.schemas import DEPENDENT_REFERENCES, TREE, WORD_INDEX, Catalog
from termgrove.sources.scratch import Checkpoint, run_concurrently, save

BREADCRUMB_SEPARATOR = " > "


def breadcrumbs(tree: DataFrame) -> DataFrame:
    """Return ``id``, ``top_id``, ``depth`` and the ``breadcrumb`` of labels for each browsable node."""
    label = F.coalesce("ui_display_name", F.lit("")).alias("breadcrumb")
    paths = browsable_nodes(
        tree,
        label,
        breadcrumb=lambda prefix, suffix: F.concat_ws(
            BREADCRUMB_SEPARATOR, prefix, suffix
        ),
    )
    return paths.select("id", "top_id", "depth", "breadcrumb")


def outline_positions(tree: DataFrame) -> DataFrame:
    """Assign each browsable node a preorder ``position`` and ``last_position``, starting at 1 for each top-level node.

    A node's offset from its parent is one plus the subtree sizes of its preceding siblings. Its position is
    the sum of these offsets along its path, so no task has to traverse a subtree.
    """
    descendant_counts = aggregate_descendants(
        tree.select("id", "parent_id")
    ).lookup.select("id", "descendants")
    nodes = tree.select(
        "id",
        "parent_id",
        "external_parent_id",
        match_key("ui_display_name").alias("label"),
    )
    nodes = nodes.join(descendant_counts, "id", "left").withColumn(
        "size", F.coalesce("descendants", F.lit(0)) + 1
    )
    children = nodes.filter("parent_id IS NOT NULL").select(
        "id", "parent_id", "label", "size"
    )
    children = add_prefix_sum(
        children, "skipped", "size", [F.asc_nulls_last("label"), "id"], by=["parent_id"]
    )
    offsets = union_all(
        [
            children.selectExpr("id", "parent_id", "size", "skipped + 1 AS position"),
            nodes.filter("parent_id IS NULL").selectExpr(
                "id", "external_parent_id", "size", "1L AS position"
            ),
        ]
    )
    positions = browsable_nodes(save(offsets).rows, "size", "position", position=added)
    return positions.selectExpr(
        "id", "top_id", "position", "position + size - 1 AS last_position"
    )


def measure_subtrees(catalog: Catalog) -> DataFrame:
    """Return ``children``, ``descendants``, ``height`` and the ``dependent_rows`` below each browsable node."""
    tree = catalog[TREE]
    ref_counts = (
        pointer_values(catalog, DEPENDENT_REFERENCES)
        .groupBy("id")
        .agg(F.count("*").alias("pointers"))
    )

    def compute_nodes_and_double_counts() -> tuple[Checkpoint, Checkpoint]:
        nodes = save(
            browsable_nodes(tree, F.col("parent_id").alias("up")).select("id", "up")
        )
        return nodes, _count_double_references(
            catalog[WORD_INDEX], nodes.view(nodes.rows.dropna())
        )

    totals, (browsable, double_counts) = run_concurrently(
        tree.sparkSession,
        lambda: aggregate_descendants(
            tree.select("id", "parent_id").join(ref_counts, "id", "left"), "pointers"
        ),
        compute_nodes_and_double_counts,
    )
    sizes = (
        browsable.rows.join(totals.lookup, "id", "left")
        .join(double_counts.lookup, "id", "left")
        .fillna(0)
    )
    return sizes.selectExpr(
        "id", "children", "descendants", "height", "pointers - twice AS dependent_rows"
    )


def _count_double_references(word_index: DataFrame, parents: Checkpoint) -> Checkpoint:
    """For each ``id``, count the word index rows whose node and root are both its descendants.

    A root is normally a top-level node with no ancestors, so only rows that reference a former root need a traversal.
    """
    roots = prune_lookup(parents, "id", word_index.select("root_id")).lookup.selectExpr(
        "id AS root_id", "up AS second"
    )
    counts = word_index.join(roots, "root_id").groupBy("concept_id", "second").count()
    counts = counts.join(
        parents.lookup.selectExpr("id AS concept_id", "up AS first"), "concept_id"
    )
    pairs = save(counts.groupBy("first", "second").agg(F.sum("count").alias("twice")))
    start_nodes = save(
        pairs.rows.select(
            F.explode(F.array("first", "second")).alias("start")
        ).distinct()
    )
    seeds = start_nodes.rows.withColumn("node", F.col("start"))
    ancestors = union_all(
        [seeds, list_paths(seeds, make_hop(parents, "id", "up")).rows]
    )
    common_ancestors = pairs.rows.join(
        ancestors.selectExpr("start AS first", "node AS id"), "first"
    ).join(
        ancestors.selectExpr("start AS second", "node AS id"),
        ["second", "id"],
        "left_semi",
    )
    return save(common_ancestors.groupBy("id").agg(F.sum("twice").alias("twice")))


def inherit_rules(tree: DataFrame, constraints: DataFrame) -> DataFrame:
    """Return each node's direct and inherited access rules, with the nearest ``source_id`` and its ``distance``.

    Rules are propagated only among the few nodes that define their own. Every other node then
    inherits the rules of its nearest such ancestor in a single join.
    """
    rule_keys = ["constraint_type", "constraint_value"]
    normalized = constraints.select(
        F.col("concept_id").alias("node"),
        *(match_key(name).alias(name) for name in rule_keys),
    )
    rules = save(
        normalized.dropna()
        .distinct()
        .join(tree.selectExpr("id AS node"), "node", "left_semi")
    )
    rule_nodes = save(rules.rows.selectExpr("node AS id").distinct())
    nearest = save(find_nearest_marked_ancestors(tree, rule_nodes))

    rule_edges = save(nearest.rows.join(rule_nodes.lookup, "id", "left_semi"))
    propagated = nearest_seed(
        rules.rows,
        make_hop(rule_edges, "marked_id", "id", "distance"),
        rule_keys,
        length="distance",
    )
    sources = union_all(
        [
            rule_nodes.rows.selectExpr("id", "id AS node", "0 AS distance"),
            nearest.rows.join(rule_nodes.lookup, "id", "left_anti").withColumnRenamed(
                "marked_id", "node"
            ),
        ]
    )
    return sources.join(propagated.lookup, "node").selectExpr(
        "id", *rule_keys, "seed AS source_id", "distance + depth AS distance"
    )
