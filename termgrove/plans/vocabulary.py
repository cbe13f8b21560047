"""Jobs that load, validate and profile the vocabulary, and maintain its ancestor table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termgrove.operators import ancestry, structure
from termgrove.operators.sketches import estimate_descendants
from termgrove.operators.vocabulary import (
    CHILD,
    PARENT,
    Hierarchy,
    audit_links,
    build_hierarchy,
    hierarchy_links,
    in_force,
    find_asymmetric_pairs,
)
from termgrove.sources.schemas import CONCEPT, RELATIONSHIP
from termgrove.sources.scratch import save
from termgrove.sources.workspace import Workspace, name_quarantine_tables

LINKS = "hierarchy_links"
ANCESTORS = "concept_ancestor"
# The links that the stored ancestor table was derived from.
ANCESTOR_LINKS = "concept_ancestor_links"


def load_hierarchy(workspace: Workspace) -> tuple[DataFrame, Hierarchy]:
    """Return the workspace's concept table and the hierarchy built from its relationships."""
    concept_df, relationship_df = workspace.tables(CONCEPT, RELATIONSHIP)
    return concept_df, build_hierarchy(concept_df, relationship_df)


def ancestors_and_links(
    concept_df: DataFrame, hierarchy: Hierarchy
) -> dict[str, DataFrame]:
    """Return the ancestor table and its source links, which are the baseline for the next incremental update."""
    links_df = hierarchy.links.rows.select(PARENT, CHILD)
    return {
        ANCESTORS: ancestry.ancestor_table(concept_df, hierarchy),
        ANCESTOR_LINKS: links_df,
    }


def load_vocabulary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish valid parent-child pairs as ``hierarchy_links`` and quarantine the invalid ones.

    Returns both valid and invalid pairs. The ``status`` of an invalid pair is ``unknown_end`` or ``bad_concept``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    links_df = save(audit_links(*workspace.tables(CONCEPT, RELATIONSHIP))).rows
    workspace.publish(
        {
            LINKS: links_df.filter("status = 'ok'"),
            **name_quarantine_tables({LINKS: links_df.filter("status <> 'ok'")}),
        }
    )
    return links_df


def build_concept_ancestor(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build ``concept_ancestor`` from all links and publish it. Predicates of imported nodes query this table."""
    workspace = Workspace(spark, data_dir, store_dir)
    workspace.publish(ancestors_and_links(*load_hierarchy(workspace)))
    return workspace.table(ANCESTORS)


def update_concept_ancestor(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    old_day: date = date(2023, 12, 31),
    new_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Incrementally update ``concept_ancestor`` to the links valid on ``new_day`` and return the changed pairs.

    The links are diffed against those the stored table was built from, so deleted and backdated rows in a new
    release are also detected. If no table is stored, one is first built as of ``old_day``. The job is idempotent:
    a rerun finds no changes and publishes nothing.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    concept_df, relationship_df = workspace.tables(CONCEPT, RELATIONSHIP)
    if not workspace.is_stored(ANCESTOR_LINKS):
        workspace.publish(
            ancestors_and_links(
                concept_df,
                build_hierarchy(concept_df, relationship_df.filter(in_force(old_day))),
            )
        )
    ancestors_df, old_links_df = workspace.tables(ANCESTORS, ANCESTOR_LINKS)
    new_links_df = save(
        hierarchy_links(concept_df, relationship_df.filter(in_force(new_day)))
    ).rows
    changes = save(
        ancestry.ancestor_changes(ancestors_df, concept_df, old_links_df, new_links_df)
    )
    if changes.count:
        workspace.publish(
            {
                ANCESTORS: ancestry.merge_ancestor_changes(ancestors_df, changes),
                ANCESTOR_LINKS: new_links_df,
            }
        )
    return changes.rows


def hierarchy_cycles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find groups of concepts that form cycles. An import that reaches any of these concepts fails."""
    _, hierarchy = load_hierarchy(Workspace(spark, data_dir, store_dir))
    return structure.cycle_groups(hierarchy)


def hierarchy_components(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the vocabulary's connected components, to reveal isolated hierarchies that no import reaches."""
    concept_df, relationship_df = Workspace(spark, data_dir, store_dir).tables(
        CONCEPT, RELATIONSHIP
    )
    return structure.components(
        concept_df, save(hierarchy_links(concept_df, relationship_df))
    )


def concept_depths(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each concept's depth and path count from each of its top-level concepts."""
    _, hierarchy = load_hierarchy(Workspace(spark, data_dir, store_dir))
    return structure.compute_concept_depths(hierarchy)


def import_size_by_root(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the concepts and nodes that an unfiltered import rooted at each concept would include."""
    return ancestry.import_sizes(*load_hierarchy(Workspace(spark, data_dir, store_dir)))


def approx_descendant_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each concept's descendant count, with about 2% error, without building the ancestor table."""
    return estimate_descendants(*load_hierarchy(Workspace(spark, data_dir, store_dir)))


def redundant_links(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find links transitively implied by a longer path. Each adds a duplicate of its child to an import."""
    _, hierarchy = load_hierarchy(Workspace(spark, data_dir, store_dir))
    return ancestry.implied_links(hierarchy)


def one_sided_links(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find parent-child pairs with no inverse relationship row. Imports miss pairs recorded only as ``Is a``."""
    return find_asymmetric_pairs(
        Workspace(spark, data_dir, store_dir).table(RELATIONSHIP)
    )
