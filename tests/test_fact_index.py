"""Tests for position ranges and range-based fact lookups."""

from __future__ import annotations

import random
from itertools import groupby, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from termgrove.errors import TermgroveError
from termgrove.operators.ranges import (
    FIRST,
    LAST,
    MAX_SPANS,
    RangeLookup,
    covering_spans,
    merge_ranges,
)
from termgrove.operators.shelving import POSITION
from termgrove.plans.facts import facts_under_concept
from termgrove.plans.indexes import (
    CONCEPT_POSITIONS,
    SHELVED_FACTS,
    facts_below,
    index_facts_by_hierarchy,
)
from termgrove.sources.schemas import FACTS
from termgrove.sources.workspace import Workspace
from tests.support import (
    bag,
    concept,
    create_df,
    import_request,
    link,
    query,
    runs,
    sum_scan_metric,
    write_rows,
    write_tables,
)

RANGE_COLUMNS = {"key": "bigint", FIRST: "bigint", LAST: "bigint"}
STORED_FACTS = SHELVED_FACTS["condition_concept_id"]
FACT_COUNT, HOT_CONCEPT = 90_000, 500


def make_fact(fact_id: int, concept_id: int | None) -> dict:
    return {
        "condition_occurrence_id": fact_id,
        "person_id": fact_id % 7,
        "condition_concept_id": concept_id,
    }


def generate_ranges(count: int, keys: int, span: int) -> list[tuple[int, int, int]]:
    rng = random.Random(count)
    starts = (rng.randrange(1, span) for _ in range(count))
    return [
        (rng.randrange(keys), start, start + rng.choice([0, 1, 4, 30]))
        for start in starts
    ]


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory) -> Workspace:
    """Index a 1,000-concept tree with a fan-out of 10, one cross edge, and a third of the facts on one leaf."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("wide"),
        concept=map(concept, range(1000)),
        concept_relationship=[
            *(link(child // 10, child) for child in range(1, 1000)),
            link(12, 987),
        ],
        condition_occurrence=(
            make_fact(i, i // 3 % 1000 if i % 3 else HOT_CONCEPT)
            for i in range(FACT_COUNT)
        ),
    )
    workspace = Workspace(spark, data_dir, str(tmp_path_factory.mktemp("index")))
    index_facts_by_hierarchy(
        spark,
        data_dir,
        workspace.store_dir,
        facts_per_shelf=6000,
        facts_per_row_group=500,
    )
    return workspace.reopened()


def test_merges_overlapping_and_adjacent_ranges(shuffling_spark):
    ranges = generate_ranges(300, keys=5, span=900)
    expected = []
    for key in range(5):
        positions = sorted(
            {
                pos
                for range_key, start, end in ranges
                if range_key == key
                for pos in range(start, end + 1)
            }
        )
        for _, group in groupby(enumerate(positions), lambda pair: pair[1] - pair[0]):
            consecutive_positions = [position for _, position in group]
            expected.append((key, consecutive_positions[0], consecutive_positions[-1]))
    assert bag(
        merge_ranges(create_df(shuffling_spark, ranges, **RANGE_COLUMNS), "key")
    ) == bag(expected)


def test_covering_spans_split_at_largest_gaps():
    ranges = [(50, 60), (1, 5), (3, 4), (6, 7), (10, 12), (90, 90)]
    assert covering_spans(ranges, 9) == [(1, 7), (10, 12), (50, 60), (90, 90)]
    assert covering_spans(ranges, 2) == [(1, 12), (50, 90)]
    assert covering_spans([], 2) == []


def test_range_join_is_exact_when_ranges_exceed_max_spans(shuffling_spark):
    ranges = [*generate_ranges(400, keys=400, span=50_000), (-1, 100, 9000)]
    lookup = RangeLookup.of(create_df(shuffling_spark, ranges, **RANGE_COLUMNS))
    expected = [
        (pos, key)
        for key, start, end in ranges
        for pos in range(start, end + 1)
        if pos % 2
    ]
    assert len(lookup.spans) == MAX_SPANS
    assert bag(lookup.join(shuffling_spark.range(1, 60_000, 2), "id")) == bag(expected)


def test_index_assigns_expected_positions_and_ranges(spark, tmp_path):
    edges = [(1, 30), (1, 4), (4, 9), (30, 9), (30, 2), (7, 2), (5, 6), (6, 5), (6, 9)]
    data_dir = write_tables(
        tmp_path,
        concept=map(concept, [1, 2, 4, 5, 6, 7, 9, 30]),
        concept_relationship=[link(*edge) for edge in edges],
        condition_occurrence=[
            make_fact(1, 9),
            make_fact(1, 9),
            make_fact(2, 2),
            make_fact(3, None),
            make_fact(4, 404),
        ],
    )
    # Paths in preorder: 1, 1/4, 1/4/9, 1/30, 5, 6, 7, 7/2.
    assert sorted(map(tuple, index_facts_by_hierarchy(spark, data_dir).collect())) == [
        *((1, 1, 1, 4, 1), (1, 1, 8, 8, 1), (2, 8, 8, 8, 1), (4, 2, 2, 3, 1)),
        *((5, 5, 3, 3, 1), (5, 5, 5, 6, 0), (6, 6, 3, 3, 1), (6, 6, 5, 6, 0)),
        *((7, 7, 7, 8, 1), (9, 3, 3, 3, 1), (30, 4, 3, 4, 1), (30, 4, 8, 8, 1)),
    ]


@runs(index_facts_by_hierarchy, "odd")
def test_facts_are_deduplicated_and_stored_with_concept_position(run):
    positions = dict(run.published.table(CONCEPT_POSITIONS).collect())
    facts = query(
        run.data_dir, "SELECT DISTINCT * FROM condition_occurrence"
    ).fetchall()
    assert bag(run.published.table(STORED_FACTS)) == bag(
        (*row, positions.get(row[2])) for row in facts
    )


def test_selective_lookup_prunes_most_partitions_and_row_groups(indexed):
    session = indexed.spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    result_df = facts_below(session, "nowhere", indexed.store_dir, concept_id=98)
    assert {row.condition_concept_id for row in result_df.collect()} == {
        98,
        *range(980, 990),
    }
    assert (
        sum_scan_metric(result_df, "numFiles") == 2
        and len(indexed.table(STORED_FACTS).inputFiles()) > 10
    )
    assert sum_scan_metric(result_df, "numOutputRows") <= FACT_COUNT / 30


def test_files_are_sorted_and_hot_concept_has_dedicated_partition(indexed):
    hot_position = dict(indexed.table(CONCEPT_POSITIONS).collect())[HOT_CONCEPT]
    files = Path(indexed.store_dir, "data", STORED_FACTS).rglob("*.parquet")
    positions_per_file = [
        pq.ParquetFile(file).read([POSITION])[POSITION].to_pylist() for file in files
    ]
    assert all(
        previous <= current
        for positions in positions_per_file
        for previous, current in pairwise(positions)
    )
    assert {
        pos
        for positions in positions_per_file
        if hot_position in positions
        for pos in positions
    } == {hot_position}


def test_index_is_used_only_when_inputs_are_unchanged(spark, tmp_path, store_dir):
    tables = {
        "concept": [concept(1)],
        "import_request": [import_request(1, None, 1)],
        FACTS: [make_fact(1, 1)],
    }
    data_dir = write_tables(tmp_path / "odd name, 100%", **tables)
    with pytest.raises(TermgroveError, match="index_facts_by_hierarchy"):
        facts_below(spark, data_dir, store_dir, concept_id=1)
    index_facts_by_hierarchy(spark, data_dir, store_dir, source_concepts=True)
    result_df = facts_under_concept(spark, data_dir, store_dir)
    assert result_df.count() == 1 and all(
        store_dir in file for file in result_df.inputFiles()
    )

    write_rows(
        Path(data_dir, f"{FACTS}.parquet", "first.parquet"),
        FACTS,
        [make_fact(1, 1), make_fact(2, 1)],
    )
    assert facts_under_concept(spark, data_dir, store_dir).count() == 2
