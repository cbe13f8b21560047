"""Tests that row numbering across partitions matches numbering a single sorted list."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termgrove.operators.numbering import number_rows, explode_sequence, add_prefix_sum
from tests.support import bag, create_df


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_and_prefix_sums_with_skewed_group(shuffling_spark, by):
    rng = random.Random(3)
    rows = [
        (rng.choice([5] * 60 + list(range(10))), key, rng.randint(-3, 9))
        for key in rng.sample(range(9000), 700)
    ]
    counts = Counter()
    totals = Counter()
    expected_numbers = []
    expected_sums = []
    for team, key, weight in sorted(rows, key=lambda row: -row[1]):
        group = team if by else None
        counts[group] += 1
        expected_numbers.append((team, key, weight, counts[group]))
        expected_sums.append((team, key, weight, totals[group]))
        totals[group] += weight

    df = create_df(shuffling_spark, rows, team="int", key="int", weight="int")
    assert bag(number_rows(df, "n", [F.desc("key")], by)) == bag(expected_numbers)
    assert bag(add_prefix_sum(df, "n", "weight", [F.desc("key")], by)) == bag(
        expected_sums
    )


def test_explode_sequence_is_contiguous_across_blocks(spark):
    df = create_df(
        spark, [(-1,), (0,), (65_535,), (65_536,), (200_000,), (None,)], last="int"
    )
    grouped = explode_sequence(df, "n", F.col("last")).groupBy("last")
    stats_df = grouped.agg(F.min("n"), F.max("n"), F.count("n"), F.count_distinct("n"))
    assert bag(stats_df) == bag(
        (last, 0, last, last + 1, last + 1) for last in (0, 65_535, 65_536, 200_000)
    )
