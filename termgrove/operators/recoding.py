"""Recode facts to current concepts. Each concept is resolved once, however many facts reference it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.operators.patients import FACT_ID
from termgrove.operators.vocabulary import MAPS_TO, has_label, find_replacements
from termgrove.sources.scratch import checkpoint_all

# The concept that OMOP assigns when no mapping is found.
UNMAPPED_CONCEPT_ID = 0


def recode(facts: DataFrame, concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Each fact once, with a new ``condition_concept_id``, its ``old_concept_id`` and the ``recode_action``."""
    invalid_reason = F.when(
        F.col("concept_id") == UNMAPPED_CONCEPT_ID, "unmapped"
    ).otherwise(F.col("invalid_reason"))
    concept = concept.select("concept_id", invalid_reason.alias("invalid_reason"))
    valid_concepts = concept.filter("invalid_reason IS NULL").selectExpr(
        "concept_id", "concept_id AS replacement_id"
    )
    maps_to = relationship.filter(has_label(MAPS_TO))
    maps_to = maps_to.selectExpr(
        "concept_id_1 AS source_id", "concept_id_2 AS concept_id"
    )
    mappings = (
        maps_to.join(valid_concepts, "concept_id", "left_semi")
        .groupBy("source_id")
        .agg(F.min("concept_id"))
    )
    replacements, mappings = checkpoint_all(
        valid_concepts.union(
            find_replacements(concept, relationship).drop("hops").dropna()
        ).toDF("_old", "_successor"),
        mappings.toDF("_source", "_mapped").join(
            concept, F.expr("_source = concept_id"), "left_semi"
        ),
    )
    joined = (
        facts.dropDuplicates([FACT_ID])
        .join(replacements.lookup, F.expr("condition_concept_id = _old"), "left")
        .join(mappings.lookup, F.expr("condition_source_concept_id = _source"), "left")
    )
    action = (
        F.when(F.expr("_successor = _old"), "kept")
        .when(F.isnotnull("_successor"), "replaced")
        .when(F.isnotnull("_mapped"), "mapped")
        .otherwise("unresolved")
    )
    column_updates = {
        "condition_concept_id": F.coalesce(
            "_successor", "_mapped", "condition_concept_id"
        ),
        "old_concept_id": F.col("condition_concept_id"),
        "recode_action": action,
    }
    return joined.withColumns(column_updates).drop(
        "_old", "_successor", "_source", "_mapped"
    )
