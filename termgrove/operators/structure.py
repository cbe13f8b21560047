"""Structural analysis of the link graph: cycles, connected components and depths.

These operators avoid building the ancestor table, which grows quadratically with the size of a cycle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.operators.forest import fold_ancestors, uppermost
from termgrove.operators.frames import union_all
from termgrove.operators.vocabulary import (
    CHILD,
    PARENT,
    Hierarchy,
    downward,
    parent_hop,
)
from termgrove.operators.walks import measure_paths, reach, propagate_values
from termgrove.sources.scratch import Checkpoint, run_concurrently, save, save_afresh

_TRIMS_PER_CHECKPOINT = 2


def cycle_groups(hierarchy: Hierarchy) -> DataFrame:
    """Return each ``concept_id`` on a cycle, with ``group_id``, ``group_size`` and ``has_self_link``.

    A group is a strongly connected component, identified by its minimum concept id.
    """
    links = hierarchy.inner.view(hierarchy.inner.rows.select(PARENT, CHILD))
    self_loops = links.rows.filter(f"{PARENT} = {CHILD}")
    self_loops = self_loops.selectExpr(
        f"{CHILD} AS node", f"{CHILD} AS group_id", "1 AS selves"
    )
    members = union_all(
        [
            self_loops,
            *_strong_components(links.view(links.rows.filter(f"{PARENT} <> {CHILD}"))),
        ]
    )
    members = members.groupBy(F.col("node").alias("concept_id")).agg(
        F.min("group_id").alias("group_id"),
        (F.count("selves") > 0).alias("has_self_link"),
    )
    sizes = save(members.groupBy("group_id").agg(F.count("*").alias("group_size")))
    return members.join(sizes.lookup, "group_id").select(
        "concept_id", "group_id", "group_size", "has_self_link"
    )


@dataclass(frozen=True)
class Condensation:
    """A ``hierarchy`` with each cycle contracted to its minimum concept id; ``merges`` maps the members to that id.

    All concepts on a cycle reach the same set of concepts. Aggregates over that set are therefore computed
    once per cycle and copied to its members, without ever generating all pairs of members.
    """

    hierarchy: Hierarchy
    merges: Checkpoint

    def representatives(self, concept: DataFrame) -> DataFrame:
        """Return the rows of ``concept`` that were not merged into another concept."""
        merged_ids = self.merges.lookup.filter("id <> merged_into").selectExpr(
            "id AS concept_id"
        )
        return concept.join(merged_ids, "concept_id", "left_anti")

    def merged(self, df: DataFrame, column: str) -> DataFrame:
        """Replace each concept in ``column`` with its representative."""
        return _relabel(df, column, self.merges) if self.merges.count else df

    def for_each_member(self, df: DataFrame, column: str) -> DataFrame:
        """Expand each row whose ``column`` is a cycle's representative into one row per member of the cycle."""
        if not self.merges.count:
            return df
        df = save(df).rows
        # Unlike an outer join, an inner join lets adaptive execution split the skewed partition of a large cycle.
        expanded = df.join(
            self.merges.lookup.toDF("_member", column), column
        ).withColumn(column, F.col("_member"))
        unmerged = df.join(
            self.merges.distinct(f"merged_into AS {column}").lookup, column, "left_anti"
        )
        return unmerged.unionByName(expanded.drop("_member")).select(df.columns)


def condense(hierarchy: Hierarchy) -> Condensation:
    """Contract each strongly connected component into a single concept."""
    inner_links = hierarchy.inner.view(
        hierarchy.inner.rows.filter(f"{PARENT} <> {CHILD}").select(PARENT, CHILD)
    )
    groups = union_all(
        [
            inner_links.rows.limit(0).toDF("node", "group_id"),
            *_strong_components(inner_links),
        ]
    )
    merges = save(groups.distinct().toDF("id", "merged_into"))
    if not merges.count:
        return Condensation(hierarchy, merges)
    links = _relabel(
        _relabel(hierarchy.links.rows, CHILD, merges), PARENT, merges
    ).select(PARENT, CHILD)
    return Condensation(
        Hierarchy.of(links.filter(f"{PARENT} <> {CHILD}").distinct()), merges
    )


def _strong_components(links: Checkpoint) -> list[DataFrame]:
    """Return ``node`` and ``group_id`` for the members of strongly connected components with two or more concepts.

    Members of a component share the same minimum ancestor id and minimum descendant id. A component is resolved
    when those two labels are equal. Links whose endpoints have different labels belong to no component and are
    dropped, and the search repeats on the remaining links.
    """
    resolved = []
    while (links := _trim_dead_ends(links)).count:
        matching_links = save_afresh(
            _links_with_matching_labels(links),
            undecided=F.count_if(F.col("above") != F.col("below")),
        )
        resolved.append(
            matching_links.rows.filter("above = below").selectExpr(
                f"{PARENT} AS node", "above AS group_id"
            )
        )
        if not matching_links.metrics["undecided"]:
            break
        links = save(matching_links.rows.filter("above <> below").select(PARENT, CHILD))
    return resolved


def _links_with_matching_labels(links: Checkpoint) -> DataFrame:
    """Return links whose endpoints share a minimum ancestor id (``above``) and minimum descendant id (``below``)."""
    seeds = links.rows.selectExpr(f"{PARENT} AS node", f"{PARENT} AS value").distinct()
    min_ancestors, min_descendants = run_concurrently(
        seeds.sparkSession,
        lambda: propagate_values(seeds, downward(links)),
        lambda: propagate_values(seeds, parent_hop(links)),
    )
    labels = save(
        min_ancestors.rows.toDF("node", "above").join(
            min_descendants.lookup.toDF("node", "below"), "node"
        )
    ).lookup
    labelled = links.rows.join(labels.withColumnRenamed("node", PARENT), PARENT)
    return labelled.join(
        labels.withColumnRenamed("node", CHILD), [CHILD, "above", "below"], "left_semi"
    )


def _trim_dead_ends(links: Checkpoint) -> Checkpoint:
    """Iteratively drop links that start at a source node or end at a sink node, until no such links remain."""
    while True:
        trimmed = links
        for _ in range(_TRIMS_PER_CHECKPOINT):
            endpoints = trimmed.rows.selectExpr(
                f"stack(2, {PARENT}, 1, {CHILD}, 2) AS (node, side)"
            )
            internal_nodes = (
                endpoints.groupBy("node")
                .agg(F.bit_or("side").alias("sides"))
                .filter("sides = 3")
                .select("node")
            )
            internal_nodes = trimmed.view(internal_nodes).lookup
            filtered = trimmed.rows.join(
                internal_nodes.toDF(PARENT), PARENT, "left_semi"
            )
            trimmed = trimmed.view(
                filtered.join(internal_nodes.toDF(CHILD), CHILD, "left_semi")
            )
        trimmed = save(trimmed.rows)
        if trimmed.count in (0, links.count):
            return trimmed
        links = trimmed


def components(concept: DataFrame, links: Checkpoint) -> DataFrame:
    """Return each concept's weakly connected component: ``component_id``, ``component_size`` and ``top_concepts``."""
    children = links.distinct(f"{CHILD} AS concept_id", "true AS is_child")
    members = concept.selectExpr("concept_id", "concept_id AS label").join(
        children.lookup, "concept_id", "left"
    )
    for merges in _contractions(links):
        members = _relabel(members, "label", merges)
    members = save(members).rows
    component_stats = members.groupBy("label").agg(
        F.min("concept_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.count_if(F.isnull("is_child")).alias("top_concepts"),
    )
    members_with_stats = members.join(save(component_stats).lookup, "label")
    return members_with_stats.select(
        "concept_id", "component_id", "component_size", "top_concepts"
    )


def _contractions(links: Checkpoint) -> Iterator[Checkpoint]:
    """Yield mappings from ``id`` to ``merged_into`` that, applied in order, contract each component to one id.

    Each child is merged into its parent with the smallest id, collapsing a hierarchy into a few trees in one pass.
    The links between those trees are then directed from the lower to the higher id and contracted the same way.
    """
    while links.count:
        edges = links.rows.filter(f"{PARENT} <> {CHILD}")
        min_parents = edges.groupBy(F.col(CHILD).alias("id")).agg(
            F.min(PARENT).alias("parent_id")
        )
        trees = fold_ancestors(
            min_parents.withColumn("merged_into", F.col("parent_id")),
            merged_into=uppermost,
        )
        merges = save(trees.select("id", "merged_into"))
        yield merges
        cross_edges = _relabel(_relabel(edges, CHILD, merges), PARENT, merges).filter(
            f"{PARENT} <> {CHILD}"
        )
        cross_edges = cross_edges.select(
            F.least(PARENT, CHILD).alias(PARENT), F.greatest(PARENT, CHILD).alias(CHILD)
        )
        links = save_afresh(cross_edges.distinct())


def _relabel(df: DataFrame, column: str, merges: Checkpoint) -> DataFrame:
    joined = df.join(merges.lookup.withColumnRenamed("id", column), column, "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).drop(
        "merged_into"
    )


def compute_concept_depths(hierarchy: Hierarchy) -> DataFrame:
    """Compute ``min_depth``, ``max_depth`` and the number of ``paths`` from each root concept to each descendant.

    ``max_depth`` and ``paths`` are null for concepts on or below a cycle, where path length is unbounded.
    """
    root_column = "top_concept_id"
    hop = downward(hierarchy.inner)
    roots = hierarchy.links.rows.selectExpr(
        f"{PARENT} AS {root_column}", f"{PARENT} AS node"
    ).distinct()
    roots = roots.join(
        hierarchy.inner.distinct(f"{CHILD} AS node").lookup, "node", "left_anti"
    )
    parents = measure_paths(save(roots).rows, hop, [root_column]).rows
    unbounded = reach(parents.filter("open"), hop, [root_column]).lookup.selectExpr(
        root_column, "node", "true AS unbounded"
    )
    parents = parents.drop("open").join(unbounded, [root_column, "node"], "left")
    leaves = downward(hierarchy.outer)(parents).groupBy(root_column, "node")
    leaves = leaves.agg(
        (F.min("min_depth") + 1).alias("min_depth"),
        (F.max("max_depth") + 1).alias("max_depth"),
        F.sum("paths").alias("paths"),
        F.bool_or("unbounded").alias("unbounded"),
    )
    bounded_columns = (
        F.when(F.isnull("unbounded"), F.col(name)).alias(name)
        for name in ("max_depth", "paths")
    )
    return parents.unionByName(leaves).select(
        root_column, F.col("node").alias("concept_id"), "min_depth", *bounded_columns
    )
