"""Jobs that evaluate the hierarchy against the recorded diagnoses.

A fact rolls up to its own concept and all of that concept's ancestors. Facts are
deduplicated by ``condition_occurrence_id``.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.errors import TermgroveError
from termgrove.functions.allow_lists import is_wildcard
from termgrove.operators import patients, sketches
from termgrove.operators.ancestry import condensed_pairs, pairs_below
from termgrove.operators.episodes import merge_into_episodes
from termgrove.operators.expansion import expand_requests, find_excluded_concepts
from termgrove.operators.frames import union_all
from termgrove.operators.patients import FACT_ID
from termgrove.operators.ranges import FIRST, LAST
from termgrove.operators.recoding import recode
from termgrove.operators.shelving import facts_in_ranges
from termgrove.operators.structure import condense
from termgrove.operators.vocabulary import (
    build_hierarchy,
    concepts_under_roots,
    hierarchy_links,
    in_force,
)
from termgrove.plans.indexes import (
    CONCEPT_RANGES,
    SHELVED_FACTS,
    index_facts_by_hierarchy,
    read_partitioned_facts,
)
from termgrove.plans.vocabulary import ANCESTORS, load_hierarchy
from termgrove.sources.origins import is_current
from termgrove.sources.schemas import (
    CONCEPT,
    FACT_CONCEPT_COLUMNS,
    FACTS,
    IMPORT_REQUEST,
    QUERY_DEPENDENCY,
    RELATIONSHIP,
    TREE,
)
from termgrove.sources.scratch import run_concurrently, save
from termgrove.sources.workspace import Workspace

EPISODES = "diagnosis_episodes"
NODE_COUNTS = "node_patient_counts"
RECODED_FACTS = "recoded_facts"
UNRESOLVED_FACTS = "unresolved_facts"


def facts_under_concept(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Select the facts under each requested root, matching on the request's fact column like a node predicate.

    If ``index_facts_by_hierarchy`` has indexed these facts on both columns, only the roots' ranges are scanned.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    requests, concept, relationship, facts = workspace.tables(
        IMPORT_REQUEST, CONCEPT, RELATIONSHIP, FACTS
    )
    roots = (
        _filter_diagnosis_requests(requests)
        .select("root_concept_id", "concept_id_column")
        .distinct()
    )
    if _is_indexed(workspace, concept, relationship, facts):
        return union_all(
            run_concurrently(
                spark,
                *(
                    partial(_look_up_facts, workspace, roots, column)
                    for column in SHELVED_FACTS
                ),
            )
        )
    requested_concepts = (
        concepts_under_roots(roots, concept, relationship)
        .drop("depth")
        .join(roots, "root_concept_id")
    )
    matched_facts = patients.select_facts(
        facts, save(_with_column_number(requested_concepts))
    )
    return matched_facts.select(
        "root_concept_id", "concept_id_column", FACT_ID, "person_id", "concept_id"
    )


def facts_under_concept_by_index(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run ``facts_under_concept`` using range lookups, building the index first if it is missing or stale."""
    workspace = Workspace(spark, data_dir, store_dir)
    if not _is_indexed(workspace, *workspace.tables(CONCEPT, RELATIONSHIP, FACTS)):
        index_facts_by_hierarchy(
            spark, data_dir, workspace.store_dir, source_concepts=True
        )
    return facts_under_concept(spark, data_dir, workspace.store_dir)


def _is_indexed(workspace: Workspace, *sources: DataFrame) -> bool:
    return all(
        is_current(workspace, table_name, *sources)
        for table_name in SHELVED_FACTS.values()
    )


def _look_up_facts(workspace: Workspace, asked: DataFrame, column: str) -> DataFrame:
    ranges = workspace.table(CONCEPT_RANGES).selectExpr(
        "concept_id AS root_concept_id", FIRST, LAST
    )
    ranges = ranges.join(
        asked.filter(F.col("concept_id_column") == column), "root_concept_id"
    )
    matched_facts = facts_in_ranges(read_partitioned_facts(workspace, column), ranges)
    return matched_facts.selectExpr(
        "root_concept_id",
        "concept_id_column",
        FACT_ID,
        "person_id",
        f"{column} AS concept_id",
    )


def node_patient_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    stored_ancestors: bool = False,
) -> DataFrame:
    """Count the facts and patients that each imported diagnosis node matches, and publish the counts.

    If ``stored_ancestors`` is set, the published ``concept_ancestor`` table is used instead of the vocabulary links.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    tree, facts = workspace.tables(TREE, FACTS)
    workspace.publish(
        {
            NODE_COUNTS: patients.count_by_node(
                tree, _closure(workspace, stored_ancestors), facts
            )
        }
    )
    return workspace.table(NODE_COUNTS)


def concept_patient_counts_by_year(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the facts, patients and first-time patients under each concept, by year."""
    workspace = Workspace(spark, data_dir, store_dir)
    concept, hierarchy = load_hierarchy(workspace)
    condensed = condense(hierarchy)
    counts = patients.count_by_year(
        condensed_pairs(concept, condensed), workspace.table(FACTS)
    )
    return condensed.for_each_member(counts, "concept_id")


def saved_query_cohort_sizes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    stored_ancestors: bool = False,
) -> DataFrame:
    """For each saved query, count the patients who match all of its imported diagnosis nodes.

    If ``stored_ancestors`` is set, the published ``concept_ancestor`` table is used instead of the vocabulary links.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    dependencies, tree, facts = workspace.tables(QUERY_DEPENDENCY, TREE, FACTS)
    return patients.cohort_sizes(
        dependencies, tree, _closure(workspace, stored_ancestors), facts
    )


def release_impact_on_queries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    old_day: date = date(2023, 12, 31),
    new_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Report the saved queries that gain or lose patients between the hierarchies as of two dates.

    Node predicates depend on the hierarchy, so a vocabulary release can change cohorts even if the tree is unchanged.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    concept, relationship, *tables, facts = workspace.tables(
        CONCEPT, RELATIONSHIP, QUERY_DEPENDENCY, TREE, FACTS
    )

    def closure_as_of(as_of_date: date, requested_concepts: DataFrame) -> DataFrame:
        return pairs_below(
            concept,
            build_hierarchy(concept, relationship.filter(in_force(as_of_date))),
            requested_concepts,
        )

    return patients.cohort_changes(
        *tables, partial(closure_as_of, old_day), partial(closure_as_of, new_day), facts
    )


def recode_facts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Remap diagnoses with retired, unknown or missing concepts to current ones so a refreshed tree can match them.

    ``action`` is the first that applies: ``kept``, ``replaced`` by the concept's nearest current successor,
    ``mapped`` from the fact's billing code, or ``unresolved``. Publishes the deduplicated facts with their
    ``old_concept_id`` as ``recoded_facts``, and those that need review as ``unresolved_facts``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    written = workspace.write(
        {RECODED_FACTS: recode(*workspace.tables(FACTS, CONCEPT, RELATIONSHIP))}
    )
    recoded = workspace.store.read(written[RECODED_FACTS])
    workspace.commit(
        written
        | workspace.write(
            {UNRESOLVED_FACTS: recoded.filter("recode_action = 'unresolved'")}
        )
    )
    return recoded.selectExpr(
        FACT_ID,
        "person_id",
        "old_concept_id",
        "condition_concept_id AS concept_id",
        "recode_action AS action",
    )


def diagnosis_episodes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    gap_days: int = 30,
) -> DataFrame:
    """Merge facts into episodes per patient and concept, so a condition recorded at multiple visits counts once.

    Facts at most ``gap_days`` apart belong to the same episode. Facts missing a patient, concept or start time are
    dropped. Publishes ``diagnosis_episodes``, which node predicates can filter on ``concept_id`` as they do facts.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    workspace.publish({EPISODES: merge_into_episodes(workspace.table(FACTS), gap_days)})
    return workspace.table(EPISODES)


def facts_missing_from_tree(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the recorded diagnoses that have no node, along with the nearest ancestor concept that has one."""
    workspace = Workspace(spark, data_dir, store_dir)
    tree, concept, relationship, facts = workspace.tables(
        TREE, CONCEPT, RELATIONSHIP, FACTS
    )
    return patients.find_diagnoses_without_nodes(
        tree, concept, hierarchy_links(concept, relationship), facts
    )


def facts_beyond_allow_lists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the facts that a request's nodes would match even though its allow lists exclude their concepts.

    A predicate matches all descendants of its concept, regardless of the allow lists.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    requests, facts, *other_tables = workspace.tables(
        IMPORT_REQUEST, FACTS, CONCEPT, RELATIONSHIP, TREE
    )
    restricted_requests = _filter_diagnosis_requests(requests).filter(
        ~(is_wildcard("domains") & is_wildcard("classes"))
    )
    expanded = expand_requests(restricted_requests, *other_tables)
    column_numbers = _with_column_number(expanded.accepted.lookup).select(
        "request_id", "column_number"
    )
    excluded_concepts = save(
        find_excluded_concepts(expanded).join(column_numbers, "request_id")
    )
    return patients.count_direct_facts(facts, excluded_concepts).select(
        "request_id", "concept_id", "facts", "patients"
    )


def approx_concept_patient_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the patient count under each concept (about 2% error) with one fact scan and no ancestor table."""
    workspace = Workspace(spark, data_dir, store_dir)
    return sketches.estimate_patients(
        *load_hierarchy(workspace), workspace.table(FACTS)
    )


def approx_root_overlap(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the intersection and union sizes of the patient sets for each pair of requested roots."""
    workspace = Workspace(spark, data_dir, store_dir)
    requests, concept, relationship, facts = workspace.tables(
        IMPORT_REQUEST, CONCEPT, RELATIONSHIP, FACTS
    )
    return sketches.estimate_overlaps(
        save(concepts_under_roots(requests, concept, relationship)), facts
    )


def _closure(workspace: Workspace, stored_ancestors: bool) -> patients.Closure:
    if not stored_ancestors:
        return partial(pairs_below, *load_hierarchy(workspace))
    if not workspace.is_stored(ANCESTORS):
        raise TermgroveError(
            f"the store holds no {ANCESTORS}; run build_concept_ancestor first"
        )
    return lambda _: workspace.table(ANCESTORS)


def _with_column_number(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "column_number", patients.column_number(F.col("concept_id_column"))
    )


def _filter_diagnosis_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("concept_id_column").isin(*FACT_CONCEPT_COLUMNS))
