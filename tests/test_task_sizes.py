"""Task count scales with input size while the number of rows per task stays bounded."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import Any

import pytest
from pyspark.sql import functions as F

from termgrove.operators import frames
from termgrove.operators.domain_model import predict_domains
from termgrove.operators.ranges import FIRST, LAST, merge_ranges
from termgrove.operators.shelving import count_in_ranges, partition_facts
from termgrove.plans.indexes import adapt_fact_index, index_facts_by_hierarchy
from termgrove.sources.scratch import save
from tests.support import bag, concept, link, write_tables

ROWS_PER_TASK = 1000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def tasks_by(capsys):
    """Return a function that finds a plan's largest hash partition count for a given column."""

    def get_max_partition_count(df, column: str) -> int:
        df.explain()
        return max(
            map(
                int,
                re.findall(
                    rf"hashpartitioning\({column}#\w+, (\d+)\)", capsys.readouterr().out
                ),
            )
        )

    return get_max_partition_count


def get_max_partition_rows(df) -> int:
    return (
        save(df)
        .rows.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def measure_max_shuffle_read(spark, action: Callable[[], Any]) -> tuple[Any, int]:
    """Run ``action`` and return its result and the maximum number of shuffle records read by any task."""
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
    task_lists = (
        status_store.taskList(stage, 0, 10_000)
        for stage in filter(tracker.getStageInfo, stages)
    )
    task_metrics = (
        tasks.apply(index).taskMetrics()
        for tasks in task_lists
        for index in range(tasks.size())
    )
    return result, max(
        option.get().shuffleReadMetrics().recordsRead()
        for option in task_metrics
        if option.isDefined()
    )


def build_one_fact_per_patient(spark, num_patients: int):
    """Build one fact with concept ID 0 per patient, with each patient in a separate block of 64 IDs."""
    return spark.range(num_patients).selectExpr(
        "id AS condition_occurrence_id",
        "id * 64 AS person_id",
        "0L AS condition_concept_id",
        "CAST(NULL AS long) AS condition_source_concept_id",
        "timestamp_ntz'2020-01-01' AS condition_start_datetime",
    )


def test_partition_facts_bounds_task_size(spark, small_tasks):
    positions = save(
        spark.range(1).selectExpr("id AS concept_id", "id + 1 AS position")
    )
    partitioned = save(
        partition_facts(
            build_one_fact_per_patient(spark, 30_000),
            "condition_concept_id",
            positions,
            100,
        )
    )
    assert (
        partitioned.count == 30_000
        and get_max_partition_rows(partitioned.rows) < 1.5 * ROWS_PER_TASK
    )


def test_predict_domains_scales_task_count_with_label_count(
    shuffling_spark, small_tasks, tasks_by
):
    concepts_df = shuffling_spark.range(1200).selectExpr(
        "id AS concept_id",
        "concat('word', id % 20) AS concept_name",
        "concat('domain', id % 20) AS domain_id",
        "'class' AS concept_class_id",
        "'vocabulary' AS vocabulary_id",
    )
    predictions_df = predict_domains(concepts_df)
    assert tasks_by(predictions_df, "concept_id") >= 1200 * 20 / ROWS_PER_TASK
    assert predictions_df.filter("predicted = label").count() == 1200


def test_adapt_fact_index_avoids_materializing_all_ancestor_pairs(
    spark, tmp_path, store_dir
):
    depth, count = 10, 3000
    concepts = [concept(concept_id) for concept_id in range(count)]
    links = [link(min(child, depth) - 1, child) for child in range(1, count)]
    old_dir = write_tables(
        tmp_path / "earlier",
        concept=concepts[:100] + concepts[101:],
        concept_relationship=links,
    )
    data_dir = write_tables(
        tmp_path / "later", concept=concepts, concept_relationship=links
    )
    index_facts_by_hierarchy(spark, data_dir, store_dir, vocabulary_dir=old_dir)
    adapted_df, max_read = measure_max_shuffle_read(
        spark, lambda: adapt_fact_index(spark, data_dir, store_dir)
    )
    assert (
        bag(adapted_df) == bag((concept_id, 0, 1) for concept_id in range(count))
        and max_read < depth * count / 2
    )


def test_merge_ranges_bounds_task_size(spark, small_tasks):
    covered_df = spark.range(30_000).filter("id % 3 > 0")
    unit_ranges_df = save(
        covered_df.selectExpr("0 AS key", f"id AS {FIRST}", f"id AS {LAST}")
    ).rows
    rows, max_read = measure_max_shuffle_read(
        spark, lambda: merge_ranges(unit_ranges_df, "key", 20_000).collect()
    )
    assert (
        bag(rows) == bag((0, first, first + 1) for first in range(1, 30_000, 3))
        and max_read < 2 * ROWS_PER_TASK
    )


def test_position_join_avoids_skew_for_hot_null_and_unmatched_keys(spark, small_tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    positions = save(
        session.range(1).selectExpr("id AS concept_id", "id + 1 AS position")
    )
    skewed_concept_id = F.expr(
        "if(condition_occurrence_id % 3 = 0, NULL, condition_occurrence_id % 3 - 1)"
    )
    facts_df = build_one_fact_per_patient(session, 30_000).withColumn(
        "condition_concept_id", skewed_concept_id
    )
    saved, max_read = measure_max_shuffle_read(
        session,
        lambda: save(partition_facts(facts_df, "condition_concept_id", positions, 9)),
    )
    counts_df = saved.rows.groupBy("condition_concept_id", "concept_position").count()
    assert (
        bag(counts_df) == bag([(None, None, 10_000), (0, 1, 10_000), (1, None, 10_000)])
        and max_read < 2 * ROWS_PER_TASK
    )


def test_count_in_ranges_bounds_task_size(spark, small_tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    positions = save(session.range(1, 30_001).toDF("position"))
    ranges_df = positions.rows.selectExpr(
        f"position AS {FIRST}", f"least(position + 1, 30000) AS {LAST}"
    )
    facts_df = positions.rows.toDF("concept_position").filter(
        "concept_position % 100 = 0"
    )
    saved, max_read = measure_max_shuffle_read(
        session, lambda: save(count_in_ranges(facts_df, positions, ranges_df))
    )
    assert (
        bag(saved.rows.groupBy("facts").count()) == bag([(0, 29_400), (1, 600)])
        and max_read < 2 * ROWS_PER_TASK
    )
