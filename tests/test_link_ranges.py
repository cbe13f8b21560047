"""Tests for importing from links that are stored in hierarchy order."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from termgrove.errors import RequestRejectedError
from termgrove.operators.vocabulary import CHILD, PARENT
from termgrove.plans import indexes
from termgrove.plans.imports import expand_import_requests, import_branch
from termgrove.sources.buckets import BucketedTable
from termgrove.sources.schemas import CONCEPT, RELATIONSHIP
from termgrove.sources.workspace import Workspace
from tests.support import (
    bag,
    concept,
    guid,
    import_request,
    link,
    node,
    sum_scan_metric,
    write_tables,
)

CONCEPT_COUNT = 10_000


@pytest.fixture(scope="module")
def ordered(spark, tmp_path_factory) -> Workspace:
    """Store a 10-ary tree both in hierarchy order and bucketed, with one cross-link out of the requested branch."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("wide"),
        concept=map(concept, range(CONCEPT_COUNT)),
        concept_relationship=[
            *(link(child // 10, child) for child in range(1, CONCEPT_COUNT)),
            link(123, 987),
        ],
        concept_tree=[node("T")],
        import_request=[import_request(1, "T", 123)],
    )
    workspace_args = (spark, data_dir, str(tmp_path_factory.mktemp("links")))
    indexes.order_links_by_hierarchy(*workspace_args, links_per_row_group=100)
    indexes.bucket_hierarchy_links(*workspace_args)
    return Workspace(*workspace_args)


def below(workspace: Workspace, root_id: int):
    roots_df = workspace.spark.range(root_id, root_id + 1)
    return indexes.load_vocabulary_subset(
        workspace, roots_df, *workspace.tables(CONCEPT, RELATIONSHIP)
    )[1]


def test_small_import_prunes_link_row_groups(spark, ordered, monkeypatch):
    session = spark.newSession()
    saved_dfs = []
    real_save = indexes.save_with_subset
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(
        indexes,
        "save_with_subset",
        lambda df, flag: saved_dfs.append(df) or real_save(df, flag),
    )
    expanded = expand_import_requests(
        Workspace(session, ordered.data_dir, ordered.store_dir)
    )
    links = [
        (123, 987),
        *(
            (parent, 10 * parent + digit)
            for parent in (123, 987)
            for digit in range(10)
        ),
    ]
    assert bag(expanded.links_of(expanded.accepted).rows.select(PARENT, CHILD)) == bag(
        links
    )
    assert (
        len(saved_dfs[0].collect()) == len(links)
        and sum_scan_metric(saved_dfs[0], "numOutputRows") <= CONCEPT_COUNT / 25
    )


def test_small_import_prunes_concept_name_row_groups(spark, ordered, monkeypatch):
    session = spark.newSession()
    saved_dfs = []
    real_save = indexes.save
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(
        indexes,
        "save",
        lambda df, **metrics: saved_dfs.append(df) or real_save(df, **metrics),
    )
    below(Workspace(session, ordered.data_dir, ordered.store_dir), 123)
    (names_df,) = (df for df in saved_dfs if "concept_name" in df.columns)
    assert sorted(row.concept_id for row in names_df.collect()) == [
        123,
        987,
        *range(1230, 1240),
        *range(9870, 9880),
    ]
    assert sum_scan_metric(names_df, "numOutputRows") <= CONCEPT_COUNT / 25


def test_range_import_does_not_read_source_vocabulary_rows(spark, tmp_path, store_dir):
    data_dir = write_tables(
        tmp_path / "tables",
        concept=[
            concept(number, f"Term {number}", f"C{number}") for number in range(1, 6)
        ],
        concept_relationship=[link(1, 2), link(2, 3), link(4, 3)],
        concept_tree=[node("T")],
    )
    indexes.order_links_by_hierarchy(spark, data_dir, store_dir)
    for name in (CONCEPT, RELATIONSHIP):
        # Corrupt the row data so that reading it fails, preserving the Parquet footer, file size and timestamps.
        path = Path(data_dir, f"{name}.parquet", "first.parquet")
        content = path.read_bytes()
        file_stat = path.stat()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
        )
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    import_kwargs = {
        "target_id": guid("T"),
        "display_prefix": "Had ",
        "concept_id_column": "condition_concept_id",
    }
    nodes_df = import_branch(
        spark, data_dir, store_dir, root_concept_id=1, **import_kwargs
    )
    assert bag(
        nodes_df.select("external_parent_id", "external_id", "ui_display_text")
    ) == bag(
        [
            ("OMOP:1:C1", "OMOP:2:C2", "Had Term 2"),
            ("OMOP:2:C2", "OMOP:3:C3", "Had Term 3"),
        ]
    )
    with pytest.raises(RequestRejectedError, match="unknown_root"):
        import_branch(spark, data_dir, store_dir, root_concept_id=6, **import_kwargs)


def test_falls_back_to_bucketed_links_for_large_subtree_or_full_scan(ordered):
    assert isinstance(below(ordered, 0).links, BucketedTable)
    assert (
        expand_import_requests(ordered, all_links=True).hierarchy.links.count
        == CONCEPT_COUNT
    )


def test_ignores_range_index_for_different_vocabulary(spark, ordered, tmp_path):
    other_dir = shutil.copytree(ordered.data_dir, tmp_path / "other")
    assert below(Workspace(spark, other_dir, ordered.store_dir), 123) is None
