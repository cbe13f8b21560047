"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from termgrove.llm import queries
from termgrove.llm.pigeonhole import (
    allocate_thresholds,
    link_similar_fingerprints,
    fit_probe_plan,
    choose_partition_count,
)
from termgrove.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from termgrove.sources.scratch import Checkpoint, save
from tests.llm.support import (
    generate_text,
    find_connected_components,
    table,
    with_clashing_columns,
)
from tests.support import bag


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    similar_pairs = (
        p
        for p in combinations(fingerprints, 2)
        if ((fingerprints[p[0]] ^ fingerprints[p[1]]) % 2**64).bit_count()
        <= max_distance
    )
    return find_connected_components(fingerprints, similar_pairs)


def generate_clustered_fingerprints() -> list[int]:
    """Generate fingerprints by random walks flipping a few bits per step. Half start with the same low 40 bits."""
    rng, fingerprints = random.Random(2), set()
    for walk in range(120):
        value = rng.getrandbits(64) if walk % 2 else rng.getrandbits(24) << 40
        for _ in range(6):
            fingerprints.add(value - 2**63)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
    return sorted(fingerprints)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "one TWO",
        "a b c",
        "A\x0bB\x0cc\rd",
        "É é\u00a0x y z",
        "a a a a b",
        generate_text(0, 100_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "assumed_count"),
    [(3, 700), (3, 10**7), (3, 10**11), (5, 700), (0, 700)],
)
def test_search_matches_brute_force_across_partitionings_and_split_buckets(
    shuffling_spark, max_distance, assumed_count
):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = table(
        shuffling_spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_similar_fingerprints(
        Checkpoint(fingerprints_df, assumed_count, 0), max_distance, bucket_size=32
    ).collect()
    assert find_connected_components(fingerprints, edges) == reference_components(
        dict(zip(fingerprints, fingerprints)), max_distance
    )


def test_partition_count_decreases_with_corpus_size():
    assert [choose_partition_count(count, 3) for count in (700, 10**7, 10**11)] == [
        4,
        3,
        2,
    ]


def test_groups_correlated_bits_into_one_unprobed_partition(spark):
    rng = random.Random(3)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    fingerprints = {
        rng.getrandbits(63) & ~correlated_mask | correlated_mask * rng.randint(0, 1)
        for _ in range(4000)
    }
    checkpoint = save(
        table(spark, [(value,) for value in fingerprints], "fingerprint long")
    )
    plan = fit_probe_plan(checkpoint.rows, checkpoint.count, 3)
    thresholds = allocate_thresholds(plan.costs(np.array(list(fingerprints))))
    assert sorted(plan.partitions[0]) == list(range(0, 64, 4))
    assert (thresholds[:, 0] == -1).all() and (thresholds.sum(axis=1) == 0).all()


def test_threshold_allocation_has_minimum_cost():
    costs = np.random.default_rng(4).random((50, 3, 6)).cumsum(axis=2)
    for row_costs, thresholds in zip(costs, allocate_thresholds(costs)):
        candidates = (
            allocation
            for allocation in product(range(6), repeat=3)
            if sum(allocation) == 5
        )
        assert tuple(thresholds + 1) == min(
            candidates, key=lambda allocation: row_costs[range(3), allocation].sum()
        )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = {
        i: f"{generate_text(i % 8, 300)} {generate_text(i, i % 23)}" for i in range(240)
    }
    expected = reference_components(
        {i: reference_simhash(text) for i, text in texts.items()}
    )
    documents = table(spark, texts.items())
    assert 8 < len(set(expected.values())) < 200
    assert {
        row.doc_id: row.component_id
        for row in near_duplicate_groups(documents).collect()
    } == expected
    assert sorted(
        row.doc_id for row in drop_near_duplicates(documents).collect()
    ) == sorted(set(expected.values()))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b c"),
        (4, "a b c"),
        (None, "A  b c"),
        (None, "alone"),
        (4, "else"),
    ]
    documents = with_clashing_columns(table(spark, rows))
    groups = near_duplicate_groups(documents).select("doc_id", "component_id")
    assert bag(groups) == bag(
        [(1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (None, 4), (None, None), (4, 4)]
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert bag(deduplicated.select("doc_id", "text")) == bag(
        [(1, None), (4, "a b c"), (None, "alone"), (4, "else")]
    )


def test_handles_empty_table(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_stored_documents_match_reference_groups(spark, data_dirs):
    documents = queries.read_table(spark, data_dirs["small"], "documents").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in documents}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints).items()
    ]
    assert bag(queries.simhash_groups(spark, data_dirs["small"])) == bag(expected)
