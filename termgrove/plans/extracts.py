"""Job that builds a pseudonymized diagnosis extract for researchers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.operators import extracts
from termgrove.operators.patients import FACT_ID
from termgrove.plans.vocabulary import load_hierarchy
from termgrove.sources.schemas import FACTS
from termgrove.sources.scratch import Checkpoint, run_concurrently, save
from termgrove.sources.workspace import Workspace

log = logging.getLogger(__name__)

EXTRACT = "research_extract"
PATIENT_KEYS = "research_patient_keys"


def build_research_extract(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_patients: int = 10,
    key_dir: str | None = None,
) -> DataFrame:
    """Publish diagnoses with pseudonymized patient IDs, relative dates and rare concepts generalized.

    A fact keeps its concept if at least ``min_patients`` persons have a fact for that concept or its descendants.
    Otherwise it gets the nearest qualifying ancestor (lowest ID on a tie), or null if there is none. Days are counted
    from the patient's first dated fact, and facts without a person are excluded. ``research_extract`` contains only
    ``patient_id``, ``concept_id`` and ``day_number``. A patient's full history can still be unique, so the extract is
    not anonymous.

    Every run generates new IDs. ``research_patient_keys`` maps them back to ``person_id``; use ``key_dir`` to write
    it to a separate store that researchers cannot read, and restrict their access to Spark's event logs as well.

    For auditing, returns the extract with each fact's ID and the number of ``levels`` it was generalized by.
    The version's ``last extract`` note records the fact count for each outcome.
    """
    if min_patients < 1:
        raise ValueError("min_patients must be at least 1")
    workspace = Workspace(spark, data_dir, store_dir)
    facts = workspace.table(FACTS)

    def build_concept_mapping() -> Checkpoint:
        concept, hierarchy = load_hierarchy(workspace)
        return extracts.generalize_concepts(
            extracts.common_concepts(concept, hierarchy, facts, min_patients), hierarchy
        )

    count_excluded_facts = (
        facts.filter("person_id IS NULL").select(FACT_ID).distinct().count
    )
    pseudonyms, concept_mapping, excluded_count = run_concurrently(
        spark,
        lambda: extracts.generate_pseudonyms(facts),
        build_concept_mapping,
        count_excluded_facts,
    )
    outcomes = {
        "kept": "levels = 0",
        "broadened": "levels > 0",
        "without_concept": "levels IS NULL",
    }
    outcome_counts = {
        name: F.count_if(F.expr(condition)) for name, condition in outcomes.items()
    }
    pseudonymized = save(
        extracts.pseudonymize_facts(facts, pseudonyms, concept_mapping),
        **outcome_counts,
    )
    report = {**pseudonymized.metrics, "left_out": excluded_count}

    # Sort by the output columns so that row order does not leak the original fact or person ID order.
    output_columns = ["patient_id", "concept_id", "day_number"]
    tables = {
        EXTRACT: pseudonymized.rows.select(output_columns).orderBy(output_columns),
        PATIENT_KEYS: pseudonyms.rows.drop("first_day"),
    }
    if key_dir:
        Workspace(spark, data_dir, key_dir).publish(
            {PATIENT_KEYS: tables.pop(PATIENT_KEYS)}
        )
    workspace.publish(tables, notes={"last extract": report})
    log.info(
        "Facts kept: %(kept)d; broadened: %(broadened)d; without a concept: %(without_concept)d",
        report,
    )
    log.info("Facts left out for lack of a person: %(left_out)d", report)
    return pseudonymized.rows
