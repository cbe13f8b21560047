"""Tests that jobs do not shuffle unaffected rows, even when no input is small enough to broadcast."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from termgrove.operators import cascade, frames
from termgrove.operators.parent_model import suggest_parents
from termgrove.operators.repairs import find_detached_nodes
from termgrove.operators.sketches import estimate_patients
from termgrove.operators.vocabulary import CHILD, PARENT, Hierarchy
from termgrove.sources.schemas import TREE, WORD_INDEX
from termgrove.sources.scratch import save
from termgrove.sources.workspace import Workspace
from tests.support import bag

NODES, LABEL_BYTES = 20_000, 128


def measure_shuffle_bytes(spark, action: Callable[[], Any]) -> tuple[Any, int]:
    """Run ``action`` and return its result and the total shuffle write bytes of its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    return result, sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in tracked_stages
    )


def build_labelled_tree(spark):
    columns = (
        "md5(string(id)) AS id",
        "md5(string(id div 2)) AS parent_id",
        "sha2(string(id), 512) AS ui_display_name",
    )
    return spark.range(NODES).selectExpr(*columns)


def sample_every_hundredth_id(spark):
    return save(spark.range(0, NODES, 100).selectExpr("md5(string(id)) AS id"))


def test_select_node_rows_does_not_shuffle_unmatched_rows(shuffling_spark):
    selected = cascade.select_node_rows(
        {TREE: build_labelled_tree(shuffling_spark)},
        sample_every_hundredth_id(shuffling_spark),
    )
    saved, shuffle_bytes = measure_shuffle_bytes(
        shuffling_spark, lambda: save(selected[TREE])
    )
    assert saved.count == NODES // 100 and 0 < shuffle_bytes < NODES * LABEL_BYTES / 10


def test_count_removals_aggregates_skewed_root_references_before_shuffle(
    shuffling_spark, empty_dir
):
    words_df = shuffling_spark.range(NODES).selectExpr(
        "md5(string(id)) AS concept_id", "'root' AS root_id"
    )
    catalog = Workspace(shuffling_spark, empty_dir).catalog() | {WORD_INDEX: words_df}
    requests_df = shuffling_spark.range(1).selectExpr(
        "id AS request_id", "'top' AS node_id"
    )
    descendants = save(
        requests_df.selectExpr(
            "node_id", "explode(array('root', md5('7'))) AS id", "1 AS depth"
        )
    )
    report_df = cascade.count_removals(
        catalog,
        requests_df,
        cascade.Subtrees(descendants, save(descendants.rows.limit(0))),
    )
    rows, shuffle_bytes = measure_shuffle_bytes(
        shuffling_spark, report_df.filter("rows_removed > 0").collect
    )
    assert bag(rows) == bag(
        [
            (0, WORD_INDEX, "concept_id", False, 1),
            (0, WORD_INDEX, "root_id", False, NODES - 1),
        ]
    )
    assert 0 < shuffle_bytes < NODES


def test_prune_lookup_finds_roots_without_shuffling_all_ids(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    ids = save(build_labelled_tree(session).select("id"))
    roots_df = session.range(NODES).selectExpr("md5(string(id % 3))")
    pruned, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: frames.prune_lookup(ids, "id", roots_df)
    )
    assert pruned.count == 3 and 0 < shuffle_bytes < NODES


def test_remove_nodes_does_not_shuffle_retained_rows(shuffling_spark):
    remaining = cascade.remove_nodes(
        {TREE: build_labelled_tree(shuffling_spark)},
        sample_every_hundredth_id(shuffling_spark),
    )
    saved, shuffle_bytes = measure_shuffle_bytes(
        shuffling_spark, lambda: save(remaining[TREE])
    )
    assert (
        saved.count == NODES - NODES // 100
        and 0 < shuffle_bytes < NODES * LABEL_BYTES / 10
    )


def test_sketch_is_shuffled_once_per_ancestor(spark):
    levels = 14
    patient_count = 2000
    bytes_per_patient = 8
    chain = Hierarchy.of(
        spark.range(levels).selectExpr(f"id AS {PARENT}", f"id + 1 AS {CHILD}")
    )
    concepts_df = spark.range(levels + 1).toDF("concept_id")
    facts_df = spark.range(patient_count).selectExpr(
        "id AS person_id", f"{levels}L AS condition_concept_id"
    )
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: estimate_patients(concepts_df, chain, facts_df).collect()
    )
    assert bag(rows) == bag(
        (concept_id, patient_count) for concept_id in range(levels + 1)
    )
    assert shuffle_bytes < 1.5 * levels * patient_count * bytes_per_patient


def test_suggest_parents_avoids_shuffle_fan_out_on_frequent_tokens(shuffling_spark):
    count = 8000
    token_exprs = "id % 20, id div 20 % 20, id div 400 % 20"
    concepts_df = shuffling_spark.range(2 * count).selectExpr(
        "id AS concept_id",
        f"format_string(if(id < {count}, 'a%d b%d c%d', 'c%3$d b%2$d a%1$d'), {token_exprs}) AS concept_name",
        *(
            f"string(NULL) AS {name}"
            for name in ("vocabulary_id", "domain_id", "concept_class_id")
        ),
    )
    links = save(
        shuffling_spark.range(count).selectExpr(
            f"id AS {PARENT}", f"id + {count} AS {CHILD}"
        )
    )
    saved, shuffle_bytes = measure_shuffle_bytes(
        shuffling_spark, lambda: save(suggest_parents(concepts_df, links))
    )
    assert (
        saved.rows.filter("is_link AND place = 1").count() == count
        and 0 < shuffle_bytes < 3000 * count
    )


def test_deep_chain_does_not_reshuffle_shallow_chains_on_every_iteration(
    shuffling_spark,
):
    parent_expr = "CASE WHEN id < 60 OR id % 2 = 1 THEN sha2(string(id - 1), 512) END AS parent_id"
    columns = (
        "sha2(string(id), 512) AS id",
        parent_expr,
        "string(NULL) AS external_parent_id",
    )
    tree_df = save(shuffling_spark.range(NODES).selectExpr(*columns)).rows
    rows, shuffle_bytes = measure_shuffle_bytes(
        shuffling_spark, lambda: find_detached_nodes(tree_df).collect()
    )
    assert [row.cause for row in rows] == [
        "missing_parent"
    ] * 60 and 0 < shuffle_bytes < 8 * NODES * LABEL_BYTES


def test_cascade_to_small_table_does_not_shuffle_all_deleted_ids(shuffling_spark):
    filters_df = shuffling_spark.range(0, 2 * NODES, 200).selectExpr(
        "md5(string(id)) AS concept_id"
    )
    remaining = cascade.remove_nodes(
        {"panel_filter": filters_df},
        save(build_labelled_tree(shuffling_spark).select("id")),
    )
    saved, shuffle_bytes = measure_shuffle_bytes(
        shuffling_spark, lambda: save(remaining["panel_filter"])
    )
    assert saved.count == NODES // 200 and 0 < shuffle_bytes < 5 * NODES
