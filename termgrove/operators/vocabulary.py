"""Operators for building, traversing and auditing a vocabulary hierarchy.

A link is a distinct parent-child pair of known concepts, defined by a ``Subsumes`` relationship. A
child can have multiple parents, and the graph may contain cycles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.functions.concepts import is_invalid_concept
from termgrove.functions.text import match_key
from termgrove.operators.walks import Hop, make_hop, nearest_seed, reach
from termgrove.sources.scratch import (
    Checkpoint,
    run_concurrently,
    save,
    save_with_subset,
    clear_partitioning,
)

PARENT = "parent_concept_id"
CHILD = "child_concept_id"

# Relationship labels of the OMOP vocabulary.
SUBSUMES = "Subsumes"
IS_A = "Is a"
REPLACED_BY = "Concept replaced by"
MAPS_TO = "Maps to"


def has_label(label: str) -> Column:
    """Return whether ``relationship_id`` matches ``label``, ignoring case and trailing spaces."""
    relationship_id = F.col("relationship_id")
    # Unlike the full comparison, the prefix filter can be pushed down to skip row groups with other labels.
    prefix_matches = relationship_id.startswith(
        label[0].upper()
    ) | relationship_id.startswith(label[0].lower())
    return prefix_matches & (match_key(relationship_id) == label.lower())


def in_force(as_of_date: date) -> Column:
    """Return whether a relationship is valid on ``as_of_date``. Bounds are inclusive; null means unbounded."""
    as_of = F.lit(as_of_date)
    return as_of.between(
        F.coalesce("valid_start_date", as_of), F.coalesce("valid_end_date", as_of)
    )


def subsumes_pairs(relationship: DataFrame, *columns: Column) -> DataFrame:
    """Select parent, child and ``columns`` from all ``Subsumes`` rows, including duplicates and unknown concepts."""
    subsumes_df = relationship.filter(has_label(SUBSUMES))
    return subsumes_df.select(
        F.col("concept_id_1").alias(PARENT),
        F.col("concept_id_2").alias(CHILD),
        *columns,
    )


def hierarchy_links(
    concept: DataFrame, relationship: DataFrame, *child_columns: Column
) -> DataFrame:
    """Return distinct links between known concepts, with ``child_columns`` computed from the child's concept row."""
    pairs = subsumes_pairs(relationship).distinct()
    pairs = pairs.join(
        concept.selectExpr(f"concept_id AS {PARENT}"), PARENT, "left_semi"
    )
    children = concept.select(F.col("concept_id").alias(CHILD), *child_columns)
    return clear_partitioning(
        pairs.join(children, CHILD).select(PARENT, *children.columns)
    )


@dataclass(frozen=True)
class Hierarchy:
    """Checkpoints of all ``links`` and of the ``inner`` subset whose child is not a leaf.

    Most concepts are leaves, so traversals iterate over the inner links only and reach the leaves with
    one final hop over all links.
    """

    links: Checkpoint
    inner: Checkpoint

    @classmethod
    def of(cls, links: DataFrame, parents: DataFrame | None = None) -> Hierarchy:
        """Checkpoint ``links``. ``parents`` can be any cheaper DataFrame containing a superset of their parent IDs."""
        parents = (links if parents is None else parents).selectExpr(
            f"{PARENT} AS {CHILD}", "true AS is_inner"
        )
        flagged_links = links.join(
            clear_partitioning(parents.distinct()), CHILD, "left"
        ).fillna(False, "is_inner")
        return cls(
            *save_with_subset(
                flagged_links.select(*links.columns, "is_inner"), "is_inner"
            )
        )

    @property
    def outer(self) -> Checkpoint:
        """The links to leaf concepts."""
        return self.links.view(self.links.rows.filter("NOT is_inner"))

    def reach_below(
        self,
        seeds: DataFrame,
        by: Sequence[str],
        hop_factory: Callable[[Checkpoint], Hop],
    ) -> DataFrame:
        """Return ``by``, ``node`` and the shortest-path ``depth`` for the seeds and all their descendants.

        A leaf seed that descends from another seed in the same group gets a second row with that depth.
        """
        parents = reach(seeds, hop_factory(self.inner), by).rows
        leaves = (
            hop_factory(self.outer)(parents)
            .groupBy(*by, "node")
            .agg((F.min("depth") + 1).alias("depth"))
        )
        return parents.unionByName(leaves)


def build_hierarchy(
    concept: DataFrame, relationship: DataFrame, *child_columns: Column
) -> Hierarchy:
    """Checkpoint the result of ``hierarchy_links`` for iterative traversal."""
    return Hierarchy.of(
        hierarchy_links(concept, relationship, *child_columns),
        subsumes_pairs(relationship),
    )


def downward(links: Checkpoint) -> Hop:
    """Return the hop from a concept to its children."""
    return make_hop(links, PARENT, CHILD)


def parent_hop(links: Checkpoint) -> Hop:
    """Return the hop from a concept to its parents."""
    return make_hop(links, CHILD, PARENT)


def with_endpoint_names(links: DataFrame, concept: DataFrame) -> DataFrame:
    """Add the concept name and code of the parent and child to each link."""
    for endpoint in ("parent", "child"):
        columns = (
            f"{name} AS {endpoint}_{name}"
            for name in ("concept_id", "concept_name", "concept_code")
        )
        links = links.join(concept.selectExpr(*columns), f"{endpoint}_concept_id")
    return links


def concepts_under_roots(
    requests: DataFrame, concept: DataFrame, relationship: DataFrame
) -> DataFrame:
    """Expand each known ``root_concept_id`` in ``requests`` to itself and its descendants, with their ``depth``."""
    known_concepts = concept.selectExpr(
        "concept_id AS root_concept_id", "concept_id AS node"
    )
    hierarchy, roots = run_concurrently(
        concept.sparkSession,
        lambda: build_hierarchy(concept, relationship),
        lambda: save(
            known_concepts.join(
                requests.select("root_concept_id"), "root_concept_id", "left_semi"
            )
        ),
    )
    return hierarchy.reach_below(
        roots.rows, ["root_concept_id"], downward
    ).withColumnRenamed("node", "concept_id")


def audit_links(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Return each distinct ``Subsumes`` pair with its row count (``copies``), endpoint attributes and ``status``."""
    parents = concept.selectExpr(
        f"concept_id AS {PARENT}",
        "concept_name AS parent_name",
        "concept_code AS parent_code",
        "true AS _parent",
    )
    children = concept.selectExpr(
        f"concept_id AS {CHILD}",
        "concept_name AS child_name",
        "concept_code AS child_code",
        "domain_id AS child_domain",
        "concept_class_id AS child_class",
        "true AS _child",
    )
    status = (
        F.when(F.isnull("_parent") | F.isnull("_child"), "unknown_end")
        .when(
            is_invalid_concept("parent_name", "parent_code")
            | is_invalid_concept("child_name", "child_code"),
            "bad_concept",
        )
        .otherwise("ok")
    )
    pairs = (
        subsumes_pairs(relationship)
        .groupBy(PARENT, CHILD)
        .agg(F.count("*").alias("copies"))
    )
    enriched_pairs = pairs.join(parents, PARENT, "left").join(children, CHILD, "left")
    attribute_columns = [
        "parent_name",
        "parent_code",
        "child_name",
        "child_code",
        "child_domain",
        "child_class",
    ]
    return enriched_pairs.select(
        PARENT, CHILD, "copies", *attribute_columns, status.alias("status")
    )


def find_asymmetric_pairs(relationship: DataFrame) -> DataFrame:
    """Return pairs that have either a ``Subsumes`` or an inverse ``Is a`` row, with the ``missing`` label."""
    is_subsumes = has_label(SUBSUMES)
    source_id = F.col("concept_id_1")
    target_id = F.col("concept_id_2")
    normalized_df = relationship.filter(is_subsumes | has_label(IS_A)).select(
        F.when(is_subsumes, source_id).otherwise(target_id).alias(PARENT),
        F.when(is_subsumes, target_id).otherwise(source_id).alias(CHILD),
        is_subsumes.alias("subsumes"),
    )
    pairs = normalized_df.groupBy(PARENT, CHILD).agg(
        F.bool_or("subsumes").alias("has_subsumes"),
        F.bool_or(~F.col("subsumes")).alias("has_mirror"),
    )
    missing_label = F.when(F.col("has_subsumes"), IS_A).otherwise(SUBSUMES)
    return pairs.filter("has_subsumes <> has_mirror").select(
        PARENT, CHILD, missing_label.alias("missing")
    )


def find_replacements(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Map each retired ``concept_id`` to its nearest current ``replacement_id``, with the distance in ``hops``.

    The traversal runs backward from the current concepts, so each retired concept needs only one row
    regardless of how many successors it has.
    """
    retired = concept.filter("invalid_reason IS NOT NULL").select("concept_id")
    successors = concept.selectExpr(
        "concept_id AS successor_id", "invalid_reason IS NULL AS is_current"
    )
    pairs = relationship.filter(has_label(REPLACED_BY))
    pairs = pairs.selectExpr(
        "concept_id_1 AS concept_id", "concept_id_2 AS successor_id"
    ).distinct()
    edges = save(
        pairs.join(retired, "concept_id", "left_semi").join(successors, "successor_id")
    )
    seeds = (
        edges.rows.filter("is_current").selectExpr("successor_id AS node").distinct()
    )
    nearest = nearest_seed(seeds, make_hop(edges, "successor_id", "concept_id"))
    replacements = nearest.lookup.selectExpr(
        "node AS concept_id", "seed AS replacement_id", "depth AS hops"
    )
    return retired.join(replacements, "concept_id", "left")
