"""Reduce the re-identification risk of diagnoses with pseudonymous ids, relative days and generalized rare concepts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.functions.guids import hashed_guid, new_seed
from termgrove.operators.patients import FACT_ID, find_nearest_ancestors_in_tree
from termgrove.operators.structure import condense
from termgrove.operators.vocabulary import PARENT, Hierarchy, parent_hop
from termgrove.operators.walks import reach
from termgrove.sources.scratch import Checkpoint, run_concurrently, save, checkpoint_all


def common_concepts(
    concept: DataFrame, hierarchy: Hierarchy, facts: DataFrame, min_patients: int
) -> DataFrame:
    """Return each ``concept_id`` with at least ``min_patients`` distinct patients, including those of its descendants.

    A concept that meets the threshold directly qualifies along with all its ancestors. Only the few patients of the
    remaining concepts are propagated upward, and only among those concepts. A cycle counts as one concept.
    """
    patient_concepts = (
        facts.selectExpr("person_id", "condition_concept_id AS node")
        .dropna()
        .distinct()
    )
    condensed, known_pairs = run_concurrently(
        facts.sparkSession,
        lambda: condense(hierarchy),
        lambda: save(
            patient_concepts.join(concept.selectExpr("concept_id AS node"), "node")
        ).rows,
    )
    links = condensed.hierarchy.links
    frequent = condensed.merged(
        known_pairs.groupBy("node").count().filter(F.col("count") >= min_patients),
        "node",
    )
    qualified = reach(save(frequent).rows, parent_hop(links))
    remaining_pairs, remaining_links = checkpoint_all(
        condensed.merged(known_pairs, "node").join(
            qualified.lookup, "node", "left_anti"
        ),
        links.rows.join(
            qualified.lookup.withColumnRenamed("node", PARENT), PARENT, "left_anti"
        ),
    )
    counts = (
        reach(remaining_pairs.rows, parent_hop(remaining_links), ["person_id"])
        .rows.groupBy("node")
        .count()
    )
    common = (
        counts.filter(F.col("count") >= min_patients)
        .select("node")
        .union(qualified.rows.select("node"))
    )
    return condensed.for_each_member(common.toDF("concept_id"), "concept_id")


def generalize_concepts(common: DataFrame, hierarchy: Hierarchy) -> Checkpoint:
    """Each ``condition_concept_id`` at or below a ``common`` one, the nearest as ``concept_id``, and the ``levels``."""
    targets = save(common.withColumn("is_placed", F.lit(True)))
    ancestor_mappings = find_nearest_ancestors_in_tree(
        hierarchy.links.rows, targets
    ).filter("levels > 0")
    self_mappings = targets.rows.selectExpr(
        "concept_id", "concept_id AS nearest_concept_id", "0 AS levels"
    )
    return save(
        self_mappings.unionByName(ancestor_mappings).toDF(
            "condition_concept_id", "concept_id", "levels"
        )
    )


def generate_pseudonyms(facts: DataFrame) -> Checkpoint:
    """Map each ``person_id`` to a pseudonymous ``patient_id`` and ``first_day``, the date of their earliest fact.

    The ids are hashed with a random secret that is then discarded, so this table is the only way to reverse them.
    """
    persons = facts.dropna(subset="person_id").groupBy("person_id")
    persons = persons.agg(
        F.min("condition_start_datetime").cast("date").alias("first_day")
    )
    return save(
        persons.select(
            "person_id",
            hashed_guid(new_seed(), "person_id").alias("patient_id"),
            "first_day",
        )
    )


def pseudonymize_facts(
    facts: DataFrame, pseudonyms: Checkpoint, concept_map: Checkpoint
) -> DataFrame:
    """Deduplicate and pseudonymize facts, dropping those without a ``person_id``.

    Returns the fact id, ``patient_id``, generalized ``concept_id``, ``levels`` and relative ``day_number``.
    """
    events = facts.selectExpr(
        FACT_ID,
        "person_id",
        "condition_concept_id",
        "date(condition_start_datetime) AS day",
    )
    events = events.dropna(subset="person_id").distinct()
    joined = events.join(pseudonyms.lookup, "person_id").join(
        concept_map.lookup, "condition_concept_id", "left"
    )
    return joined.selectExpr(
        FACT_ID,
        "patient_id",
        "concept_id",
        "levels",
        "datediff(day, first_day) AS day_number",
    )
