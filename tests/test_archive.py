"""Tests for restoring deleted rows from the archive."""

from __future__ import annotations

from datetime import datetime

import pytest

from termgrove.errors import TermgroveError
from termgrove.plans.archive import delete_to_archive, undo_deletes
from termgrove.plans.deletes import delete_below
from termgrove.sources.workspace import Workspace
from tests.support import bag, delete_request, guid, write_tables
from tests.worked_tables import build_example_tables


def test_undo_reverts_only_deletes_since_cutoff(spark, tmp_path, store_dir, empty_dir):
    requests = [
        delete_request(1, "beta", day=1),
        delete_request(3, "T", day=2),
        delete_request(2, "T", day=3),
    ]
    data_dir = write_tables(
        tmp_path / "data", **build_example_tables() | {"delete_request": requests}
    )

    def read_catalog(store_path: str | None) -> dict:
        return {
            name: bag(df)
            for name, df in Workspace(spark, data_dir, store_path).catalog().items()
        }

    assert delete_to_archive(spark, data_dir, store_dir).count() == 14
    restored_df = undo_deletes(spark, empty_dir, store_dir, since=datetime(2025, 1, 2))
    counts = {
        "concept_tree": 3,
        "query_concept_dependency": 3,
        "concept_forward_index": 1,
    }
    assert bag(restored_df.select("table_name", "request_id")) == {
        (name, 2): count for name, count in counts.items()
    }
    delete_below(spark, data_dir, str(tmp_path / "standing"), node_id=guid("beta"))
    assert read_catalog(store_dir) == read_catalog(str(tmp_path / "standing"))

    assert undo_deletes(
        spark, empty_dir, store_dir, since=datetime(2025, 1, 2)
    ).isEmpty()
    assert Workspace(spark, data_dir, store_dir).version.number == 2
    undo_deletes(spark, empty_dir, store_dir, since=datetime(2025, 1, 1))
    assert read_catalog(store_dir) == read_catalog(None)


def test_undo_requires_archive(spark, empty_dir):
    with pytest.raises(TermgroveError, match="archive"):
        undo_deletes(spark, empty_dir, since=datetime(2025, 1, 1))
