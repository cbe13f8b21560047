"""Check each report against hand-calculated results for the tables from ``build_example_tables``."""

from __future__ import annotations

from termgrove.plans import deletes, facts, imports, tree_reports, vocabulary
from tests.support import bag, guid, runs
from tests.worked_tables import CODED, IMPORTED_AT, SOURCE

TOP, ALPHA, BETA, SHARED, STRAY, OLD = map(
    guid, ("T", "alpha", "beta", "shared", "stray", "old")
)
REMOVED_BELOW_BETA = {
    ("concept_tree", "id"): 2,
    ("panel_filter", "concept_id"): 0,
    ("query_concept_dependency", "depends_on"): 2,
    ("concept_constraint", "concept_id"): 0,
    ("concept_specialization_group", "concept_id"): 0,
    ("concept_tokenized_index", "concept_id"): 0,
    ("concept_forward_index", "concept_id"): 2,
    ("concept_forward_index", "root_id"): 1,
}
EXPECTED_RESULTS = {
    imports.stage_import_links: [
        (1, 1, 0, 3, "Alpha", "C", 4, "Shared", "C"),
        (1, 2, 0, 2, "beta", "C", 4, "Shared", "C"),
        (1, 3, 1, 1, "Root", "C", 3, "Alpha", "C"),
        (1, 4, 1, 1, "Root", "C", 2, "beta", "C"),
        (1, 5, 1, 1, "Root", "C", 4, "Shared", "C"),
        (1, 6, 2, 4, "Shared", "C", 5, "---", "C"),
    ],
    imports.import_batch_progress: [
        (1, 0, 1, 2, 2, 6, 3),
        (1, 1, 3, 5, 3, 6, 6),
        (1, 2, 6, 6, 1, 6, 6),
    ],
    imports.find_bad_links: [(2, 8, 9, "child_name_null")],
    imports.unfold_hierarchy_paths: [
        (1, "1/2", 1, 1, 2, True),
        (1, "1/3", 1, 1, 3, True),
        (1, "1/4", 1, 1, 4, True),
        (1, "1/2/4", 2, 2, 4, True),
        (1, "1/3/4", 2, 3, 4, True),
        (1, "1/4/5", 2, 4, 5, False),
        (1, "1/2/4/5", 3, 4, 5, False),
        (1, "1/3/4/5", 3, 4, 5, False),
    ],
    imports.import_report: [(1, 6, 4, 5, 1, 1, 3)],
    imports.hidden_concepts: [(1, 7, 3)],
    imports.allow_list_profile: [
        (1, "condition", "", 5, 1),
        (1, "drug", "", 1, 2),
        (8, "condition", "", 1, 1),
    ],
    imports.recover_import_calls: [(TOP, IMPORTED_AT, 5, TOP, 1, "Had ", CODED)],
    deletes.find_descendants: [
        (1, max(SHARED, STRAY), BETA, TOP, 1, 1),
        (1, min(SHARED, STRAY), BETA, TOP, 1, 2),
    ],
    deletes.delete_report: [
        *(
            (1, *rule, False, row_count)
            for rule, row_count in REMOVED_BELOW_BETA.items()
        ),
        *((2, *rule, True, 0) for rule in REMOVED_BELOW_BETA),
    ],
    deletes.delete_impact_on_queries: [(2, 2, 1, 1)],
    tree_reports.ambiguous_external_ids: [("omop:4:c", 2, 1, 1, 0, 0)],
    tree_reports.misplaced_nodes: [(STRAY, BETA, "wrong_concept")],
    tree_reports.retired_concept_nodes: [(OLD, 10, 4, 2)],
    tree_reports.node_paths: [
        (TOP, TOP, 0, ""),
        (ALPHA, TOP, 1, " > alpha"),
        (BETA, TOP, 1, " > beta"),
        (OLD, TOP, 1, " > old"),
        (SHARED, TOP, 2, " > beta > shared"),
        (STRAY, TOP, 2, " > beta > stray"),
    ],
    vocabulary.import_size_by_root: [
        *[
            (1, 3, 6, 8),
            (2, 1, 2, 2),
            (3, 2, 4, 4),
            (4, 1, 1, 1),
            (6, 1, 1, 1),
            (8, 1, 1, 1),
        ],
        *((leaf_id, 0, 0, 0) for leaf_id in (5, 7, 9, 10, 11)),
    ],
    vocabulary.redundant_links: [(1, 4, 2, 2)],
    vocabulary.one_sided_links: [(6, 7, "Is a"), (1, 99, "Subsumes")],
    facts.facts_under_concept: [
        (1, CODED, 1, 63, 2),
        (1, CODED, 2, 64, 3),
        (1, CODED, 3, 63, 7),
        (1, CODED, 4, -1, 5),
        (1, CODED, 5, None, 4),
        (8, SOURCE, 4, -1, 9),
    ],
    facts.node_patient_counts: [
        (BETA, 3, 2),
        (SHARED, 2, 1),
        (ALPHA, 4, 3),
        (STRAY, 2, 1),
    ],
    facts.concept_patient_counts_by_year: [
        *[(1, 2020, 2, 2, 2), (2, 2020, 1, 1, 1), (3, 2020, 1, 1, 1)],
        *[
            (1, 2021, 3, 2, 1),
            (2, 2021, 2, 1, 1),
            (3, 2021, 3, 2, 2),
            (4, 2021, 2, 1, 1),
        ],
        *[(5, 2021, 1, 1, 1), (6, 2021, 1, 1, 1), (7, 2021, 1, 1, 1)],
    ],
    facts.saved_query_cohort_sizes: [(1, 2, 2), (2, 1, 1)],
    facts.release_impact_on_queries: [(1, 0, 1, 1)],
    facts.facts_missing_from_tree: [
        (5, True, 1, 1, 4, 1),
        (7, True, 1, 1, 3, 2),
        (11, True, 1, 1, None, None),
        (99, False, 1, 1, None, None),
    ],
    facts.facts_beyond_allow_lists: [(1, 7, 1, 1)],
    facts.recode_facts: [
        *[
            (1, 63, 2, 2, "kept"),
            (2, 64, 3, 3, "kept"),
            (3, 63, 7, 7, "kept"),
            (4, -1, 5, 5, "kept"),
        ],
        *[
            (5, None, 4, 4, "kept"),
            (6, 0, 99, 99, "unresolved"),
            (7, 0, 11, 4, "replaced"),
            (8, 0, None, 2, "mapped"),
        ],
    ],
}


@runs(EXPECTED_RESULTS, "worked")
def test_job_returns_expected_results(job, run):
    assert bag(run.rows) == bag(EXPECTED_RESULTS[job])


@runs(imports.stage_import_links, "worked")
def test_rerun_overwrites_stale_staging_table(job, run):
    run.again()
    assert bag(run.given.reopened().table(imports.IMPORT_STAGING)) == bag(
        EXPECTED_RESULTS[job]
    )
