"""Approximate distinct counts from mergeable Theta sketches, for tables where exact counts are too expensive.

A sketch has a bounded size and ignores duplicate values. The facts are scanned once and never
shuffled; only one sketch per concept and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.operators.frames import task_count
from termgrove.operators.numbering import number_rows, explode_sequence
from termgrove.operators.vocabulary import CHILD, PARENT, Hierarchy, parent_hop
from termgrove.operators.walks import reach, propagate_values
from termgrove.sources.scratch import Checkpoint, save

# A sketch of precision p has 2^p entries and a standard error of about 2^(-p/2).
PATIENT_PRECISION = 12
DESCENDANT_PRECISION = 12
OVERLAP_PRECISION = 14

# Bytes of sketch data treated as one row when sizing tasks.
_ROW_BYTES = 64


def estimate_patients(
    concept: DataFrame,
    hierarchy: Hierarchy,
    facts: DataFrame,
    precision: int = PATIENT_PRECISION,
) -> DataFrame:
    """Estimate the distinct ``patients`` of each ``concept_id`` and its descendants, omitting concepts with none.

    Leaf sketches are first merged into their parents' sketches. The upward traversal then carries only ids, and each
    sketch is joined directly to all its ancestors, which avoids reshuffling sketches at every level.
    """

    def merge_sketches(sketch: Column | str) -> Column:
        return F.theta_union_agg(sketch, precision)

    direct = (
        _concept_patient_pairs(facts)
        .groupBy("concept_id")
        .agg(F.theta_sketch_agg("person_id", precision))
    )
    direct = save(
        direct.join(concept, "concept_id", "left_semi").toDF("node", "value")
    ).rows
    seeds = save(
        direct.unionByName(parent_hop(hierarchy.outer)(direct))
        .groupBy("node")
        .agg(merge_sketches("value").alias("value"))
    )
    ancestors = reach(
        seeds.rows.selectExpr("node AS origin", "node"),
        parent_hop(hierarchy.inner),
        ["origin"],
    )
    estimated_rows = (
        seeds.size_bytes // _ROW_BYTES * ancestors.count // max(seeds.count, 1)
    )
    sketches = seeds.rows.toDF("origin", "value").repartition(
        task_count(facts.sparkSession, estimated_rows), "origin"
    )
    by_concept = sketches.join(ancestors.lookup, "origin").groupBy(
        F.col("node").alias("concept_id")
    )
    return by_concept.agg(
        F.theta_sketch_estimate(merge_sketches("value")).alias("patients")
    )


def estimate_descendants(
    concept: DataFrame, hierarchy: Hierarchy, precision: int = DESCENDANT_PRECISION
) -> DataFrame:
    """Estimate each concept's ``descendants`` using one sketch per parent instead of the full transitive closure."""
    links = hierarchy.links.rows.filter(f"{PARENT} <> {CHILD}")
    self_and_children = links.selectExpr(
        f"{PARENT} AS node", f"explode(array({PARENT}, {CHILD})) AS member"
    )
    seeds = save(
        self_and_children.groupBy("node").agg(
            F.theta_sketch_agg("member", precision).alias("value")
        )
    )
    sketches = propagate_values(
        seeds.rows,
        parent_hop(hierarchy.inner),
        merge=lambda sketch: F.theta_union_agg(sketch, precision),
    )
    descendant_count = F.greatest(F.theta_sketch_estimate("value") - 1, F.lit(1))
    estimates = sketches.rows.select(
        F.col("node").alias("concept_id"), descendant_count.alias("descendants")
    )
    return (
        concept.select("concept_id")
        .join(estimates, "concept_id", "left")
        .fillna(0, "descendants")
    )


def estimate_overlaps(
    members: Checkpoint, facts: DataFrame, precision: int = OVERLAP_PRECISION
) -> DataFrame:
    """Estimate ``shared_patients`` and ``either_patients`` for each pair of ``concepts_under`` roots with patients.

    Only fully aggregated sketches are joined, one pair per output row.
    """
    by_root = (
        _concept_patient_pairs(facts)
        .join(members.lookup, "concept_id")
        .groupBy("root_concept_id")
    )
    sketches = save(
        by_root.agg(F.theta_sketch_agg("person_id", precision).alias("sketch"))
    )
    ranked = save(number_rows(sketches.rows, "rank", ["root_concept_id"]))
    sketches_b = ranked.rows.selectExpr(
        "root_concept_id AS root_b", "sketch AS sketch_b", "rank"
    )
    sketches_a = ranked.lookup.selectExpr(
        "root_concept_id AS root_a", "sketch AS sketch_a", "rank - 1 AS partner"
    )
    pairs = explode_sequence(sketches_b, "partner", F.col("rank") - 2).join(
        sketches_a, "partner"
    )
    return pairs.select(
        "root_a",
        "root_b",
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).alias(
            "shared_patients"
        ),
        F.theta_sketch_estimate(F.theta_union("sketch_a", "sketch_b", precision)).alias(
            "either_patients"
        ),
    )


def _concept_patient_pairs(facts: DataFrame) -> DataFrame:
    return facts.selectExpr("condition_concept_id AS concept_id", "person_id").dropna()
