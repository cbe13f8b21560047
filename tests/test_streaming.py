"""Streaming results are independent of input batching, duplicate delivery and restarts."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from termgrove.operators.cascade import list_rows
from termgrove.sources.schemas import (
    CATALOG_TABLES,
    DELETE_REQUEST,
    FACTS,
    IMPORT_REQUEST,
    RELATIONSHIP,
    TREE,
)
from termgrove.sources.store import MAX_FOLDERS, Store
from termgrove.sources.workspace import Workspace
from termgrove.statements import build_job_sql
from termgrove.streaming import facts, hierarchy, requests, runner
from tests.support import (
    bag,
    delete_request,
    create_df,
    guid,
    import_request,
    node,
    query,
    write_rows,
    write_tables,
)
from tests.worked_tables import build_example_tables

STREAMS = {
    requests.stream_import_requests: IMPORT_REQUEST,
    requests.stream_delete_requests: DELETE_REQUEST,
    hierarchy.stream_link_parents: TREE,
    hierarchy.stream_reachable_concepts: RELATIONSHIP,
    facts.stream_monthly_fact_counts: FACTS,
    facts.stream_cohort_entry: FACTS,
}


def run_job_sql(data_dir, job):
    return bag(query(data_dir, build_job_sql(job)).fetchall())


def test_running_stream_links_child_to_late_arriving_parent(spark, tmp_path, store_dir):
    session = spark.newSession()
    data_dir = write_tables(
        tmp_path / "data", concept_tree=[node("child", external_parent_id="OMOP:1:C")]
    )

    def wait_for_links(version: int):
        deadline = time.monotonic() + 300
        while Workspace(spark, data_dir, store_dir).version.number < version:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)
        return bag(
            hierarchy.PARENT_LINKS.read(
                Workspace(spark, data_dir, store_dir, version=version)
            )
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            hierarchy.stream_link_parents,
            session,
            data_dir,
            store_dir,
            interval="1 second",
        )
        try:
            assert wait_for_links(1) == bag([(guid("child"), None)])
            write_rows(
                tmp_path / "late.parquet",
                TREE,
                [node("parent", external_id="OMOP:1:C")],
            )
            (tmp_path / "late.parquet").rename(
                f"{data_dir}/{TREE}.parquet/late.parquet"
            )
            assert wait_for_links(2) == bag([(guid("child"), guid("parent"))])
        finally:
            for stream in session.streams.active:
                stream.processAllAvailable()
                stream.stop()
    assert bag(future.result()) == bag([(guid("child"), guid("parent"))])


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / f"{TREE}.parquet").mkdir()
    result = hierarchy.stream_link_parents(spark, str(tmp_path))
    assert result.columns == ["id", "parent_id"] and result.isEmpty()


def test_upserts_are_compacted(spark, empty_dir, store_dir, monkeypatch):
    monkeypatch.setattr(runner, "MAX_INCREMENTS", 2)
    table = runner.KeyedTable("values", ["key"])
    workspace = Workspace(spark, empty_dir, store_dir)
    expected = {}
    for step, expected_folder_count in enumerate([1, 2, 1, 2]):
        changes = {0: step, step + 1: None}
        expected |= changes
        workspace.commit(
            table.upsert(
                workspace, create_df(spark, changes.items(), key="int", value="int")
            )
        )
        assert bag(table.read(workspace)) == bag(expected.items())
        assert len(workspace.version.tables["values"].folders) == expected_folder_count


def write_stream_inputs(folder, source: str, rows: list[dict], **tables) -> str:
    """Write the input tables, with one file per ``source`` row and increasing modification times."""
    data_dir = write_tables(folder, **{**tables, source: rows[:1]})
    for index, row in enumerate(rows[1:], 1):
        write_rows(
            path := folder / f"{source}.parquet" / f"{index}.parquet", source, [row]
        )
        os.utime(path, (time.time() + index,) * 2)
    return data_dir


def folders(spark, store_dir: str, version: int, table_name: str) -> set[str]:
    return set(Store(spark, store_dir).version(version).tables[table_name].folders)


def test_import_batches_share_one_hierarchy_and_cannot_target_each_others_nodes(
    spark, tmp_path, store_dir
):
    import_requests = [import_request(request_id, "T", 4) for request_id in (1, 2, 3)]
    data_dir = write_stream_inputs(
        tmp_path / "data", IMPORT_REQUEST, import_requests, **build_example_tables()
    )
    with mock.patch.object(
        requests, "expand_requests", wraps=requests.expand_requests
    ) as spy:
        session = spark.newSession()
        requests.stream_import_requests(session, data_dir, store_dir, files_per_batch=1)
    object_ids = [
        id(call.kwargs["hierarchy"])
        for call in spy.call_args_list
        if call.args[1].sparkSession is session
    ]
    assert len(object_ids) == 3 and len(set(object_ids)) == 1
    assert folders(spark, store_dir, 1, TREE) < folders(spark, store_dir, 3, TREE)

    imported_node_id = (
        Workspace(spark, data_dir, store_dir).table(requests.SERVED_NODES).first().id
    )
    late_requests = [import_request(4, None, 4, target_id=imported_node_id)]
    write_rows(
        tmp_path / "data" / f"{IMPORT_REQUEST}.parquet" / "late.parquet",
        IMPORT_REQUEST,
        late_requests,
    )
    assert (4, "bad_target", 0, 0, 0) in bag(
        requests.stream_import_requests(spark, data_dir, store_dir)
    )


def test_delete_batch_rewrites_only_affected_tables(spark, tmp_path, store_dir):
    delete_requests = [delete_request(1, "beta"), delete_request(2, "T")]
    data_dir = write_stream_inputs(
        tmp_path / "data", DELETE_REQUEST, delete_requests, **build_example_tables()
    )
    requests.stream_delete_requests(spark, data_dir, store_dir, files_per_batch=1)
    before, after = (
        Store(spark, store_dir).version(version).tables for version in (1, 2)
    )
    changed_tables = {name for name in CATALOG_TABLES if before[name] != after[name]}
    assert changed_tables == {TREE, "query_concept_dependency", "concept_forward_index"}


def test_fact_batch_uses_no_state_store_and_prunes_month_partitions(
    spark, tmp_path, store_dir
):
    tables = build_example_tables()
    december_fact, _, january_fact, *_ = tables[FACTS]
    data_dir = write_stream_inputs(
        tmp_path / "data", FACTS, [december_fact, january_fact, january_fact], **tables
    )
    with mock.patch.object(Store, "read", autospec=True, side_effect=Store.read) as spy:
        counts_df = facts.stream_monthly_fact_counts(
            spark, data_dir, store_dir, files_per_batch=1
        )
    read_args = (call.args for call in spy.call_args_list)
    read_folders = {
        folder
        for store, table in read_args
        if str(store.root) == store_dir
        for folder in table.folders
    }
    assert [
        folder[-10:] for folder in read_folders if facts.COUNTED_FACTS in folder
    ] == ["2021-01-01"]
    assert {row.facts for row in counts_df.collect()} == {1}
    assert not (tmp_path / "store" / "streams" / "monthly-counts" / "state").exists()


def test_appends_are_compacted_without_rewriting_the_large_folder(
    spark, empty_dir, store_dir
):
    workspace = Workspace(spark, empty_dir, store_dir)
    workspace.publish({"numbers": spark.range(-50_000, 0, numPartitions=1)})
    for index in range(MAX_FOLDERS):
        workspace.publish(
            append={"numbers": spark.range(index, index + 1, numPartitions=1)}
        )
    assert len(workspace.version.tables["numbers"].folders) == 3
    assert folders(spark, store_dir, 1, "numbers") < set(
        workspace.version.tables["numbers"].folders
    )
    assert sorted(row.id for row in workspace.table("numbers").collect()) == list(
        range(-50_000, MAX_FOLDERS)
    )
