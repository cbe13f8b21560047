"""Tests for traversing hierarchy links that are bucketed by parent."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from termgrove.operators.vocabulary import downward
from termgrove.plans.imports import (
    expand_import_requests,
    import_hierarchy,
    import_report,
)
from termgrove.plans.indexes import (
    BUCKETED_LINKS,
    bucket_hierarchy_links,
    load_stored_hierarchy,
)
from termgrove.sources.buckets import BucketedTable
from termgrove.sources.schemas import CONCEPT, RELATIONSHIP
from termgrove.sources.workspace import Workspace
from tests.support import (
    bag,
    concept,
    import_request,
    link,
    node,
    write_rows,
    write_tables,
)


def get_operators_above_link_scans(plan: str) -> list[list[str]]:
    """Return the operators from each link table scan up to, but excluding, its join in the ``explain`` output."""
    operators = [re.sub(r"^[ :+-]*", "", line) for line in plan.splitlines()]
    depths = [len(line) - len(op) for line, op in zip(plan.splitlines(), operators)]
    chains = []
    for index in (
        index
        for index, op in enumerate(operators)
        if "FileScan" in op and "child_concept_id" in op
    ):
        chains.append([])
        while "Join" not in operators[index]:
            chains[-1].append(operators[index].split()[0])
            index = max(i for i in range(index) if depths[i] < depths[index])
    return chains


@pytest.mark.parametrize("hot_parent", [False, True])
def test_traversal_does_not_shuffle_bucketed_links_when_broadcast_is_disabled(
    spark, shuffling_spark, tmp_path, store_dir, capsys, hot_parent
):
    parents = {
        child: 0 if hot_parent and child % 3 == 0 else child // 4
        for child in range(1, 6000)
    }
    links = [link(parent, child) for child, parent in parents.items()]
    data_dir = write_tables(
        tmp_path, concept=map(concept, range(6000)), concept_relationship=links
    )
    bucket_hierarchy_links(spark, data_dir, store_dir, buckets=16)

    workspace = Workspace(shuffling_spark, data_dir, store_dir)
    get_children = downward(
        load_stored_hierarchy(workspace, *workspace.tables(CONCEPT, RELATIONSHIP)).links
    )
    grandchildren_df = get_children(get_children(shuffling_spark.range(1).toDF("node")))
    grandchildren_df.explain()
    chains = get_operators_above_link_scans(capsys.readouterr().out)
    assert len(chains) == 2 and not any(
        "Exchange" in op for chain in chains for op in chain
    )
    assert bag(grandchildren_df) == bag(
        (child,) for child, parent in parents.items() if parents.get(parent) == 0
    )

    rows_per_file_df = (
        workspace.table(BUCKETED_LINKS).groupBy("_metadata.file_path").count()
    )
    assert (
        rows_per_file_df.count() == 16
        and rows_per_file_df.agg(F.max("count")).first()[0] < len(links) / 6
    )
    assert not shuffling_spark.catalog.listTables(pattern="termgrove_*")


def test_import_from_bucketed_links_matches_import_from_source(
    spark, shuffling_spark, odd_dir, store_dir
):
    import_kwargs = {"seed": "same", "run_time": datetime(2025, 1, 1)}
    bucket_hierarchy_links(spark, odd_dir, store_dir, buckets=3)
    actual = bag(import_hierarchy(shuffling_spark, odd_dir, store_dir, **import_kwargs))
    assert actual and actual == bag(import_hierarchy(spark, odd_dir, **import_kwargs))


def test_ignores_stale_bucketed_links_after_vocabulary_change(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path,
        concept=map(concept, [1, 2, 3]),
        concept_relationship=[link(1, 2)],
        concept_tree=[node("T")],
        import_request=[import_request(1, "T", 1)],
    )
    bucket_hierarchy_links(spark, data_dir, store_dir)
    assert isinstance(
        expand_import_requests(Workspace(spark, data_dir, store_dir)).hierarchy.links,
        BucketedTable,
    )
    write_rows(
        Path(data_dir, f"{RELATIONSHIP}.parquet", "second.parquet"),
        RELATIONSHIP,
        [link(2, 3)],
    )
    assert import_report(spark, data_dir, store_dir).first()["nodes"] == 2
