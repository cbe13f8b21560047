"""Interval labelling of the concept hierarchy (Agrawal, Borgida and Jagadish, SIGMOD 1989).

Concepts are numbered so that the descendants of each one form a few ranges. The shortest paths from the root concepts
form a spanning forest. With depth-first numbering, each concept's *branch* (its subtree in that forest) is one range.
A non-tree link propagates the child's range to the parent and its ancestors, stopping at any concept whose own branch
already contains it. The cost therefore scales with the number of non-tree links, and the ancestor table is never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.operators.numbering import number_rows, explode_sequence, add_prefix_sum
from termgrove.operators.ranges import FIRST, LAST, merge_ranges
from termgrove.operators.structure import Condensation
from termgrove.operators.vocabulary import CHILD, PARENT, Hierarchy, downward
from termgrove.operators.walks import make_hop, reach, propagate_values
from termgrove.sources.scratch import Checkpoint, save

_EXTEND_PATH_SQL = (
    "struct(value.depth + 1 AS depth, array_append(value.route, node) AS route)"
)


def assign_concept_positions(concept: DataFrame, hierarchy: Hierarchy) -> Checkpoint:
    """Assign each ``concept_id`` a 1-based ``position`` and a ``branch_end``, the last position in its branch.

    Concepts are ordered by ``route``: the ids on the shortest path from a root concept, with ties broken by the lowest
    path. An unreachable concept's route contains only its own id. The numbering is deterministic for the same links.
    """
    numbered = number_rows(
        _compute_root_paths(concept, hierarchy),
        "position",
        ["route"],
        count=concept.count(),
    )
    branches = numbered.select(
        F.explode("route").alias("concept_id"), "position"
    ).groupBy("concept_id")
    return save(
        branches.agg(
            F.min("position").alias("position"), F.max("position").alias("branch_end")
        )
    )


def _compute_root_paths(concept: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    roots = hierarchy.links.rows.selectExpr(f"{PARENT} AS node").distinct()
    roots = save(
        roots.join(
            hierarchy.inner.distinct(f"{CHILD} AS node").lookup, "node", "left_anti"
        )
    )
    seeds = roots.rows.selectExpr(
        "node", "struct(0 AS depth, array(node) AS route) AS value"
    )
    parent_paths = propagate_values(
        seeds, downward(hierarchy.inner), step=_EXTEND_PATH_SQL
    ).rows
    leaf_paths = downward(hierarchy.outer)(parent_paths).selectExpr(
        "node", f"{_EXTEND_PATH_SQL} AS value"
    )
    candidates = parent_paths.unionByName(leaf_paths).unionByName(
        concept.selectExpr("concept_id AS node", "NULL AS value")
    )
    return (
        candidates.groupBy("node")
        .agg(F.coalesce(F.min("value")["route"], F.array("node")).alias("route"))
        .drop("node")
    )


def covered_ranges(branches: Checkpoint, condensed: Condensation) -> DataFrame:
    """Return each ``concept_id`` and ``position`` with the maximal ranges that cover it and its descendants.

    ``branches`` is the result of ``assign_concept_positions``. All concepts in a cycle cover the same ranges, which are
    computed once and copied to each member.
    """
    links = condensed.hierarchy.links.rows.select(PARENT, CHILD)
    parent_links = save(
        links.join(branches.lookup.withColumnRenamed("concept_id", PARENT), PARENT)
    )
    hop_to_parents = make_hop(parent_links, CHILD, PARENT, "position", "branch_end")
    branch_ranges = branches.rows.selectExpr(
        "concept_id AS node", f"position AS {FIRST}", f"branch_end AS {LAST}"
    )
    is_outside_branch = f"{FIRST} < position OR {LAST} > branch_end"
    propagated = reach(
        condensed.merged(branch_ranges, "node"),
        lambda frontier: hop_to_parents(frontier).filter(is_outside_branch),
        [FIRST, LAST],
    )
    ranges = merge_ranges(
        propagated.rows.withColumnRenamed("node", "concept_id"),
        "concept_id",
        propagated.count,
    )
    ranges = condensed.for_each_member(ranges, "concept_id").join(
        branches.lookup, "concept_id"
    )
    return ranges.select("concept_id", "position", FIRST, LAST)


def assign_new_concept_positions(
    branches: Checkpoint, positions: DataFrame
) -> Checkpoint:
    """Assign each ``concept_id`` missing from ``positions`` a ``position`` after all stored ones.

    New concepts keep their order from ``branches``, so a new branch is still a single range.
    """
    (max_position,) = positions.agg(F.coalesce(F.max("position"), F.lit(0))).first()
    numbered = number_rows(
        branches.rows.join(positions, "concept_id", "left_anti"), "place", ["position"]
    )
    return save(
        numbered.selectExpr("concept_id", f"place + {max_position} AS position")
    )


def remap_covered_ranges(
    positions: Checkpoint, branches: Checkpoint, condensed: Condensation
) -> DataFrame:
    """Compute ``covered_ranges`` for stored ``positions`` that were assigned from a different set of links.

    Ranges are computed in the current ``branches`` numbering, then split wherever the offset between the two numberings
    changes. Each segment is shifted to the stored numbering. The segment count grows with the number of changed links.
    """
    offsets = _find_offset_runs(positions, branches)
    bounds = F.min("position").alias("low"), F.max("position").alias("high")
    runs = save(offsets.rows.groupBy("stretch", "shift").agg(*bounds))
    ranges = covered_ranges(branches, condensed).drop("position")
    for end, run_column in ((FIRST, "begins_in"), (LAST, "ends_in")):
        ranges = ranges.join(
            offsets.lookup.selectExpr(f"position AS {end}", f"stretch AS {run_column}"),
            end,
        )
    ranges = save(ranges, pieces=F.expr("coalesce(sum(ends_in - begins_in + 1), 0)"))
    segments = explode_sequence(ranges.rows, "stretch", F.expr("ends_in - begins_in"))
    segments = segments.withColumn("stretch", F.expr("stretch + begins_in")).join(
        runs.lookup, "stretch"
    )
    shifted_bounds = (
        f"greatest({FIRST}, low) + shift AS {FIRST}",
        f"least({LAST}, high) + shift AS {LAST}",
    )
    merged = merge_ranges(
        segments.selectExpr("concept_id", *shifted_bounds),
        "concept_id",
        ranges.metrics["pieces"],
    )
    return merged.join(positions.lookup, "concept_id").select(
        "concept_id", "position", FIRST, LAST
    )


def _find_offset_runs(positions: Checkpoint, branches: Checkpoint) -> Checkpoint:
    """Return each ``position`` in ``branches`` with its offset to the stored position as ``shift``.

    ``stretch`` identifies each run of consecutive positions with the same offset.
    """
    joined = branches.rows.join(
        positions.lookup.selectExpr("concept_id", "position AS stored"), "concept_id"
    )
    offsets = save(joined.selectExpr("position", "stored - position AS shift"))
    with_previous = offsets.rows.join(
        offsets.lookup.selectExpr("position + 1 AS position", "shift AS last"),
        "position",
        "left",
    )
    flagged = with_previous.selectExpr(
        "position", "shift", "if(shift <=> last, 0, 1) AS begun"
    )
    cumulative = add_prefix_sum(
        flagged, "earlier", "begun", ["position"], count=offsets.count
    )
    return save(
        cumulative.selectExpr("position", "shift", "earlier + begun AS stretch")
    )
