"""Incremental maintenance of exact per-node counts as new facts are loaded and the tree changes."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termgrove.operators.ancestry import pairs_below
from termgrove.operators.patients import TERM_KEYS, node_terms, build_term_bitmaps
from termgrove.operators.recounting import update_term_counts
from termgrove.operators.shelving import find_new_facts
from termgrove.plans.facts import NODE_COUNTS
from termgrove.plans.vocabulary import load_hierarchy
from termgrove.sources.origins import (
    record_incremental_lineage,
    read_new_rows,
    read_processed_rows,
)
from termgrove.sources.schemas import COLUMNS, CONCEPT, FACTS, RELATIONSHIP, TREE
from termgrove.sources.scratch import run_concurrently, save
from termgrove.sources.workspace import Workspace

log = logging.getLogger(__name__)

PATIENT_BITMAPS = "patient_bitmaps"
TERM_COUNTS = "term_patient_counts"

_TERM_COUNTS_SCHEMA = (
    "column_number int, concept_id bigint, facts bigint, patients bigint"
)


def update_patient_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Incrementally update ``node_patient_counts`` from the fact files added since the last run.

    The counts exactly match those of the ``node_patient_counts`` job. ``patient_bitmaps`` stores the patients for
    each diagnosis, and only the histories of patients in the new files are recounted. Redelivered facts are
    skipped. Newly imported nodes are counted from the bitmaps without scanning any facts.
    All counts are recomputed on the first run, or if the vocabulary or a previously processed fact file has changed.

    Returns each imported diagnosis node with its ``facts`` and ``patients`` totals and its ``new_facts`` and
    ``new_patients`` deltas. The deltas equal the totals if the node's predicate had no previous count.
    """
    workspace = Workspace(spark, data_dir, store_dir, vocabulary_dir=vocabulary_dir)
    tree, facts, *vocabulary = workspace.tables(TREE, FACTS, CONCEPT, RELATIONSHIP)
    new_facts = _new_facts(workspace, facts, vocabulary)
    record_incremental_lineage(workspace, PATIENT_BITMAPS, facts, *vocabulary)
    bitmaps, hierarchy, nodes = run_concurrently(
        spark,
        lambda: workspace.store.write(
            PATIENT_BITMAPS,
            build_term_bitmaps(facts if new_facts is None else new_facts),
        ),
        lambda: load_hierarchy(workspace),
        lambda: save(node_terms(tree).select("id", *TERM_KEYS)),
    )
    schemas = {TERM_COUNTS: _TERM_COUNTS_SCHEMA, PATIENT_BITMAPS: bitmaps.schema}
    state = [workspace.table_or_empty(name, schema) for name, schema in schemas.items()]
    if new_facts is None:
        log.info(
            "The store holds no counts that these facts only add to; counting all of them"
        )
        state = [df.limit(0) for df in state]
    term_counts = save(
        update_term_counts(
            nodes.rows,
            partial(pairs_below, *hierarchy),
            *state,
            workspace.store.read(bitmaps),
        )
    )
    node_counts = (
        nodes.rows.join(term_counts.lookup, TERM_KEYS, "left")
        .drop(*TERM_KEYS)
        .fillna(0)
    )
    count_tables = {TERM_COUNTS: term_counts.rows, NODE_COUNTS: node_counts}
    staged_tables = workspace.write(
        {
            name: df.drop("new_facts", "new_patients")
            for name, df in count_tables.items()
        }
    )
    workspace.commit(
        staged_tables | {PATIENT_BITMAPS: bitmaps},
        append=[] if new_facts is None else [PATIENT_BITMAPS],
    )
    return node_counts


def _new_facts(
    workspace: Workspace, facts: DataFrame, vocabulary: list[DataFrame]
) -> DataFrame | None:
    """Return the facts not yet counted, or None on the first run or after any input change besides new fact files."""
    incoming_df = read_new_rows(workspace, PATIENT_BITMAPS, facts, *vocabulary)
    if incoming_df is None:
        return None
    return find_new_facts(
        incoming_df.select(*COLUMNS[FACTS]),
        read_processed_rows(workspace, PATIENT_BITMAPS, facts),
    ).rows
