"""Incrementally update counts and cohorts from a stream of facts.

Facts can arrive arbitrarily late, so these streams use no watermark. State is kept in the published
tables instead of the streaming state store. The hierarchy is read once at job startup.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.operators.ancestry import ANCESTOR, DESCENDANT, condensed_pairs
from termgrove.operators.patients import FACT_ID
from termgrove.operators.structure import Condensation, condense
from termgrove.operators.vocabulary import concepts_under_roots
from termgrove.plans.vocabulary import load_hierarchy
from termgrove.sources.schemas import CONCEPT, FACTS, IMPORT_REQUEST, RELATIONSHIP
from termgrove.sources.scratch import Checkpoint, save
from termgrove.sources.workspace import Workspace
from termgrove.streaming.runner import KeyedTable, run_stream

MONTHLY_COUNTS = KeyedTable("monthly_fact_counts", ["concept_id", "start_month"])
COHORT_ENTRIES = KeyedTable("cohort_entries", ["root_concept_id", "person_id"])
# Name prefix for the monthly tables of already counted fact ids. The suffix is the first day of the month.
COUNTED_FACTS = "counted_facts"


def stream_monthly_fact_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain rolled-up fact counts per concept and month in ``monthly_fact_counts``.

    Late facts are counted in their event month, and redelivered facts are counted only once.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    concept, hierarchy = load_hierarchy(workspace)
    condensed = condense(hierarchy)
    process_batch = partial(
        _update_monthly_counts, condensed, save(condensed_pairs(concept, condensed))
    )
    month = "trunc(to_date(condition_start_datetime), 'month') AS start_month"
    facts = workspace.stream(FACTS, files_per_batch).selectExpr(
        FACT_ID, f"condition_concept_id AS {DESCENDANT}", month
    )
    workspace = run_stream(
        workspace, "monthly-counts", facts.dropna(), process_batch, interval
    )
    return MONTHLY_COUNTS.read(workspace)


def _update_monthly_counts(
    condensed: Condensation,
    ancestors: Checkpoint,
    workspace: Workspace,
    facts: DataFrame,
) -> None:
    """Roll up the micro-batch's new facts through the hierarchy and upsert the affected counts."""
    facts = _filter_uncounted_facts(workspace, facts)
    ids_by_month = facts.select(FACT_ID, "start_month").hint("rebalance", "start_month")
    staged_ids = workspace.store.write(
        COUNTED_FACTS, ids_by_month, partition_by="start_month"
    )
    staged_ids = {
        f"{COUNTED_FACTS}_{month}": table
        for month, table in workspace.store.partitions(staged_ids).items()
    }

    total = F.sum("facts").alias("facts")
    direct_counts = facts.groupBy(DESCENDANT, "start_month").agg(
        F.count("*").alias("facts")
    )
    ancestor_counts = direct_counts.join(
        ancestors.lookup, DESCENDANT
    ).withColumnRenamed(ANCESTOR, "concept_id")
    counts = condensed.for_each_member(
        ancestor_counts.groupBy(*MONTHLY_COUNTS.keys).agg(total), "concept_id"
    )
    if workspace.is_stored(MONTHLY_COUNTS.name):
        batch_counts = save(counts)
        existing_counts = MONTHLY_COUNTS.read(workspace, among=batch_counts.lookup)
        counts = (
            batch_counts.rows.unionByName(existing_counts)
            .groupBy(*MONTHLY_COUNTS.keys)
            .agg(total)
        )
    workspace.commit(
        MONTHLY_COUNTS.upsert(workspace, counts) | staged_ids, append=staged_ids
    )


def _filter_uncounted_facts(workspace: Workspace, facts: DataFrame) -> DataFrame:
    """Drop duplicate and already counted facts. Duplicates share a month, so only this batch's months are scanned."""
    batch = save(
        facts.distinct(), months=F.collect_set(F.col("start_month").cast("string"))
    )
    table_names = filter(
        workspace.is_stored,
        (f"{COUNTED_FACTS}_{month}" for month in batch.metrics["months"]),
    )
    if id_tables := [workspace.version.tables[name] for name in table_names]:
        batch = save(
            batch.rows.join(
                workspace.store.read(sum(id_tables[1:], id_tables[0])),
                FACT_ID,
                "left_anti",
            )
        )
    return batch.rows


def stream_cohort_entry(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the earliest fact per patient and requested root in ``cohort_entries``.

    A late fact with an earlier event time replaces the entry. Ties are broken by the lowest fact id.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    members = save(
        concepts_under_roots(
            *workspace.tables(IMPORT_REQUEST, CONCEPT, RELATIONSHIP)
        ).drop("depth")
    )
    facts = workspace.stream(FACTS, files_per_batch).selectExpr(
        "condition_concept_id AS concept_id",
        "person_id",
        "condition_start_datetime AS entered_at",
        FACT_ID,
    )
    workspace = run_stream(
        workspace,
        "cohort-entries",
        facts.dropna(),
        partial(_update_cohort_entries, members),
        interval,
    )
    return COHORT_ENTRIES.read(workspace)


def _update_cohort_entries(
    members: Checkpoint, workspace: Workspace, facts: DataFrame
) -> None:
    """Upsert the earliest cohort entries. The join runs inside the micro-batch so AQE can split skewed concepts."""

    def select_earliest(df: DataFrame) -> DataFrame:
        earliest = df.groupBy(*COHORT_ENTRIES.keys).agg(
            F.min(F.struct("entered_at", FACT_ID)).alias("first")
        )
        return earliest.select(*COHORT_ENTRIES.keys, "first.*")

    entries = select_earliest(facts.join(members.lookup, "concept_id"))
    if workspace.is_stored(COHORT_ENTRIES.name):
        batch = save(entries)
        entries = select_earliest(
            batch.rows.unionByName(COHORT_ENTRIES.read(workspace, among=batch.lookup))
        )
    workspace.commit(COHORT_ENTRIES.upsert(workspace, entries))
