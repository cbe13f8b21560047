"""Tests for per-source mixing targets and the rounding of copy counts to meet them."""

from __future__ import annotations

from collections import Counter

import pytest

from termgrove.llm import queries
from termgrove.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.llm.support import table, with_clashing_columns
from tests.support import bag

WEIGHT_SCHEMA = "source string, weight double"


def assert_near_targets(plan: list) -> None:
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1
            for row in source_rows
            if row.size
        )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    documents = table(
        spark, [(0, "", source) for source in (None, "é", "b", "B", "a10", "a2", "b")]
    )
    expected = {"B": 3, "a10": 1, "a2": 2, "b": 3, "é": 1, None: 2}
    assert dict(assign_round_robin_weights(documents, (3, 1, 2)).collect()) == expected


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 400, "c": 170, None: 420}
    documents = table(
        spark,
        [
            (i, "w " * 10, source)
            for source, size in sizes.items()
            for i in range(size // 10)
        ],
    )
    plan = plan_mix(
        documents, assign_round_robin_weights(documents, (3, 1, 2)), budget=1.5
    ).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        {"a": 20, "b": 300, "c": 340, None: 840}
    )
    assert_near_targets(plan)


def test_deep_tree_meets_targets_regardless_of_partitioning(spark, shuffling_spark):
    rows = [
        (i, "w " * (1 + i * 7 % 40), "hot" if i % 3 else f"s{i % 4}")
        for i in range(900)
    ]
    plans = []
    for session, num_partitions in ((spark, 1), (shuffling_spark, 5)):
        documents = table(session, rows).repartition(num_partitions)
        plans.append(
            plan_mix(
                documents,
                assign_round_robin_weights(documents, (3, 1, 2)),
                budget=0.9,
                fan_in=6,
            ).collect()
        )
    assert bag(plans[0]) == bag(plans[1])
    assert_near_targets(plans[0])


def test_sampling_probability_is_independent_of_document_length(spark):
    documents = table(
        spark, [(i, "w " * (30 if i % 2 else 2), "s") for i in range(6000)]
    )
    plan = plan_mix(
        documents, table(spark, [("s", 1.0)], WEIGHT_SCHEMA), budget=0.3
    ).collect()
    sampled_by_size = Counter(row.size for row in plan if row.copies)
    assert [sampled_by_size[2] / 3000, sampled_by_size[30] / 3000] == pytest.approx(
        [0.3, 0.3], abs=0.03
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "x\u00a0y", "a"),
    ]
    rows += [
        (4, "w " * 300_000, None),
        (5, "", "hollow"),
        (6, "z", "unweighted"),
        (7, "z", "negative"),
    ]
    documents = with_clashing_columns(table(spark, rows))
    weights = table(
        spark,
        [("a", 1.0), (None, 1.0), ("hollow", 1.0), ("negative", -1.0), ("a", None)],
        WEIGHT_SCHEMA,
    )
    plan = plan_mix(documents, weights, budget=9).select("doc_id", "size", "copies")
    sampled_rows = [(3, 2, 2), (None, 1, 2), (4, 300_000, 2)]
    assert bag(plan) == bag(
        [(1, 0, 0), (2, 0, 0), (5, 0, 0), (6, 1, 0), (7, 1, 0), *sampled_rows]
    )
    mixed = mix_sources(documents, weights, budget=9).select("doc_id", "copy", "size")
    assert bag(mixed) == bag(
        (doc_id, copy, "own size") for doc_id in (3, None, 4) for copy in (1, 2)
    )


def test_handles_empty_table(spark):
    documents = table(spark, [])
    assert (
        plan_mix(documents, assign_round_robin_weights(documents, (1,))).collect() == []
    )


def test_stored_documents_meet_mix_targets(spark, data_dirs):
    plan = queries.source_mix(spark, data_dirs["medium"]).collect()
    assert_near_targets(plan)
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan)
    )
    assert all(row.taken <= 2 * row.size for row in plan)
