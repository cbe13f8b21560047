"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from termgrove.operators.cascade import remove_nodes
from termgrove.operators.numbering import number_rows
from termgrove.operators.patients import count_by_year
from termgrove.operators.vocabulary import CHILD, PARENT, downward, subsumes_pairs
from termgrove.sources.schemas import RELATIONSHIP
from termgrove.sources.scratch import save
from termgrove.sources.workspace import Workspace
from tests.support import create_df, guid


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = [
        row["count"]
        for row in save(df).rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_relationship_filter_is_pushed_down_to_scan(spark, odd_dir, plan_of):
    plan = plan_of(subsumes_pairs(Workspace(spark, odd_dir).table(RELATIONSHIP)))
    assert re.search(r"PushedFilters: .*StringStartsWith\(relationship_id", plan)
    assert (
        "ReadSchema: struct<concept_id_1:bigint,concept_id_2:bigint,relationship_id:string>"
        in plan
    )


def test_small_delete_avoids_shuffle(spark, odd_dir, plan_of):
    ids = save(create_df(spark, [(guid(5),)], id="string"))
    for df in remove_nodes(Workspace(spark, odd_dir).catalog(), ids).values():
        assert "hashpartitioning" not in plan_of(df)


@pytest.fixture
def scaled_down_spark(spark):
    """Return a session with lowered size thresholds, so kilobytes of test data behave like megabytes on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256k"
    )
    return session


def test_skewed_parent_key_is_split_across_partitions(scaled_down_spark):
    ids_df = scaled_down_spark.range(0, 300_000, numPartitions=16)
    links = save(
        ids_df.selectExpr(f"if(id % 3 = 0, 0, id) AS {PARENT}", f"id AS {CHILD}")
    )
    frontier_df = ids_df.selectExpr("id AS node").distinct()
    assert get_max_partition_share(downward(links)(frontier_df)) < 0.1


def test_number_rows_splits_skewed_group_across_partitions(scaled_down_spark):
    df = scaled_down_spark.range(0, 300_000, numPartitions=16).selectExpr(
        "id", "id div 290000 AS request_id"
    )
    assert (
        get_max_partition_share(
            number_rows(df, "position", [F.desc("id")], by=["request_id"])
        )
        < 0.1
    )
