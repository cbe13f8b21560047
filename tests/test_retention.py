"""Tests for expiring versions and identifying folders that are safe to delete."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from termgrove.errors import VersionExpiredError
from termgrove.plans.retention import expire_catalog_versions, expire_versions
from termgrove.sources.parts import select_partitions, write_partitions
from termgrove.sources.store import PART
from termgrove.sources.workspace import Workspace
from termgrove.statements import build_job_sql
from tests.support import bag, query


def list_reclaimable_folders(workspace: Workspace, **options: int) -> set[str]:
    rows = expire_versions(
        workspace.spark, "nowhere", workspace.store_dir, **options
    ).collect()
    assert all(row.bytes > 0 and f"/{row.table_name}/" in row.folder for row in rows)
    return {os.path.relpath(row.folder, workspace.store_dir) for row in rows}


def test_only_folders_unused_by_retained_versions_and_resumable_runs_are_reclaimable(
    spark, store_dir
):
    workspace = Workspace(spark, "nowhere", store_dir)
    df = spark.range(6)
    store = workspace.store
    all_partitions = write_partitions(
        store, "numbers", df.selectExpr("id", f"id % 3 AS {PART}")
    )
    stale_journal = workspace.journal("outdated")
    stale_journal.publish({"staged": df}, notes={"base_version": 0})
    workspace.commit({"numbers": all_partitions})
    workspace.commit(
        {"numbers": select_partitions(all_partitions, lambda partition: partition > 0)}
    )
    workspace.commit(
        {"numbers": select_partitions(all_partitions, lambda partition: partition > 1)}
    )
    resumable_journal = workspace.journal("stopped")
    resumable_journal.publish({"staged": df}, notes={"base_version": 3})
    uncommitted = store.write("numbers", df)

    assert list_reclaimable_folders(workspace, keep=9) == set(uncommitted.folders)
    expired = select_partitions(all_partitions, lambda partition: partition == 0)
    reclaimable = list_reclaimable_folders(workspace, keep=2)
    assert reclaimable == {
        *uncommitted.folders,
        *expired.folders,
        *stale_journal.version.tables["staged"].folders,
    }
    with pytest.raises(VersionExpiredError):
        Workspace(spark, "nowhere", store_dir, version=1)

    for folder in reclaimable:
        shutil.rmtree(Path(store_dir, folder))
    assert list_reclaimable_folders(workspace, keep=2) == set()
    assert bag(
        Workspace(spark, "nowhere", store_dir, version=2).table("numbers")
    ) == bag([(1,), (2,), (4,), (5,)])
    assert resumable_journal.table("staged").count() == 6


def test_expiry_respects_grace_period_and_must_retain_one_version(spark, store_dir):
    workspace = Workspace(spark, "nowhere", store_dir)
    (old_folder,), _ = (
        workspace.store.write("numbers", spark.range(1)).folders for _ in range(2)
    )
    os.utime(Path(store_dir, old_folder), (0, 0))
    assert list_reclaimable_folders(workspace, keep=1, grace_minutes=60) == {old_folder}
    with pytest.raises(ValueError, match="at least one"):
        list_reclaimable_folders(workspace, keep=0)


def test_expire_catalog_versions_reclaims_own_storage_and_completes(spark, data_dirs):
    result_df = expire_catalog_versions(spark, data_dirs["small"])
    assert bag(result_df) == bag(
        query(data_dirs["small"], build_job_sql("expire_catalog_versions")).fetchall()
    )
    store_path = Path(result_df.inputFiles()[0].removeprefix("file:")).parents[3]
    first_manifest = (
        store_path / "versions" / "0000000001" / "manifest.json"
    ).read_text()
    assert not [
        folder
        for folder in (store_path / "data" / "concept_tree").iterdir()
        if folder.name in first_manifest
    ]
