"""Tests for interrupting and resuming imports and deletes."""

from __future__ import annotations

import pytest

from termgrove.errors import VersionConflictError
from termgrove.operators.cascade import list_rows
from termgrove.plans.maintenance import repair_parent_flags
from termgrove.plans.recovery import (
    delete_table_by_table,
    import_in_waves,
    resume_import,
)
from termgrove.sources.schemas import TREE
from termgrove.sources.workspace import Workspace
from termgrove.statements import build_job_sql
from tests.support import (
    assert_linked_below_targets,
    bag,
    index_by_key,
    concept,
    simulate_commit_crash,
    query_expected_rows,
    guid,
    import_request,
    link,
    node,
    query,
    get_request_targets,
    runs,
    write_tables,
)


@runs(resume_import, "odd")
def test_resumed_import_creates_each_node_exactly_once(run):
    df = run.result.drop("id", "parent_id")
    assert bag(df) == bag(
        query_expected_rows(
            run.data_dir, "new_nodes", f"SELECT {', '.join(df.columns)} FROM new_nodes"
        )
    )
    assert_linked_below_targets(run.rows, get_request_targets(run.data_dir))


@runs(resume_import, "empty")
def test_resumed_empty_import_returns_no_rows(run):
    assert run.rows == []


def test_import_recovers_from_interruption_and_commit_crash(spark, tmp_path, store_dir):
    data_dir = write_tables(
        tmp_path,
        concept=map(concept, [1, 2, 3]),
        concept_relationship=[link(1, 2), link(2, 3)],
        concept_tree=[node("T")],
        import_request=[import_request(1, "T", 1)],
    )
    assert import_in_waves(
        spark, data_dir, store_dir, run_id="r", stop_after=0
    ).isEmpty()
    partial_rows = bag(
        import_in_waves(spark, data_dir, store_dir, run_id="r", stop_after=1)
    )
    assert (
        len(partial_rows) == 1
        and Workspace(spark, data_dir, store_dir).table(TREE).count() == 1
    )

    with simulate_commit_crash(store_dir), pytest.raises(OSError):
        import_in_waves(spark, data_dir, store_dir, run_id="r")

    final_df = import_in_waves(spark, data_dir, store_dir, run_id="r")
    assert (
        partial_rows < bag(final_df)
        and final_df.select("add_datetime").distinct().count() == 1
    )
    assert bag(import_in_waves(spark, data_dir, store_dir, run_id="r")) == bag(final_df)
    published = Workspace(spark, data_dir, store_dir)
    nodes_by_id = index_by_key(published.table(TREE))
    assert (
        published.version.number == 1
        and len(nodes_by_id) == 3
        and nodes_by_id[guid("T")].external_id == "OMOP:1:C"
    )


def test_delete_commits_atomically_and_exactly_once(spark, odd_dir, store_dir):
    for _ in range(2):
        delete_table_by_table(spark, odd_dir, store_dir, run_id="r", stop_after=3)
        assert Workspace(spark, odd_dir, store_dir).version.number == 0
    for _ in range(2):
        delete_table_by_table(spark, odd_dir, store_dir, run_id="r", stop_after=3)
        assert Workspace(spark, odd_dir, store_dir).version.number == 1
    remaining_df = list_rows(Workspace(spark, odd_dir, store_dir).catalog()).select(
        "table_name", "row_id"
    )
    assert bag(remaining_df) == bag(
        query(odd_dir, build_job_sql("delete_descendants")).fetchall()
    )


def test_resumed_run_does_not_overwrite_concurrent_commit(spark, odd_dir, store_dir):
    delete_table_by_table(spark, odd_dir, store_dir, run_id="r", stop_after=1)
    repair_parent_flags(spark, odd_dir, store_dir)
    with pytest.raises(VersionConflictError):
        delete_table_by_table(spark, odd_dir, store_dir, run_id="r")
    assert repair_parent_flags(spark, odd_dir, store_dir).isEmpty()
