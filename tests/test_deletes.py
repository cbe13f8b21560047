"""Tests for cascading deletes of a node's descendants across all seven catalog tables."""

from __future__ import annotations

import pytest

from termgrove.errors import RequestRejectedError
from termgrove.plans.deletes import REFUSED_DELETES, delete_below, delete_descendants
from termgrove.sources.schemas import CATALOG_TABLES, OWNER_REFERENCES, TREE, WORD_INDEX
from termgrove.sources.workspace import Workspace
from tests.support import bag, index_by_key, delete_request, guid, node, write_tables

PARENTS = {
    "T": None,
    "A": "T",
    "B": "T",
    "A1": "A",
    "A2": "A",
    "A11": "A1",
    "unlinked": None,
    "loop": "loop",
}
WORDS = [("A1", "T"), ("B", "A1"), ("B", "A"), ("A", "T")]


@pytest.fixture
def data_dir(tmp_path):
    owners = list(enumerate(["A", "A1", "A11", "B", None]))
    tables = {
        table: [{"row_key": key, column: guid(name)} for key, name in owners]
        for table, column in OWNER_REFERENCES
    }
    tables[WORD_INDEX] = [
        {
            "row_key": key,
            "concept_id": guid(name),
            "root_id": guid(root),
            "word": "fever",
        }
        for key, (name, root) in enumerate(WORDS)
    ]
    tree = [
        node(name, parent, is_parent=True, external_id=name)
        for name, parent in PARENTS.items()
    ]
    return write_tables(tmp_path / "data", concept_tree=tree, **tables)


def test_deletes_descendants_and_dependent_rows_but_keeps_target(
    spark, data_dir, store_dir
):
    delete_below(spark, data_dir, store_dir, node_id=guid("A").upper())
    original = Workspace(spark, data_dir)
    published = Workspace(spark, data_dir, store_dir)
    assert published.version.number == 1 and published.version.notes["last delete"] == {
        "nodes": 3
    }
    assert index_by_key(published.table(TREE)).keys() == set(
        map(guid, ["T", "A", "B", "unlinked", "loop"])
    )
    for table, _ in OWNER_REFERENCES:
        assert index_by_key(published.table(table), "row_key").keys() == (
            {2, 3} if table == WORD_INDEX else {0, 3, 4}
        )
    for table in CATALOG_TABLES:
        assert bag(published.table(table)) < bag(original.table(table))


@pytest.mark.parametrize("name", ["B", "nowhere", None])
def test_delete_without_descendants_keeps_all_rows(spark, data_dir, name):
    row_count = sum(df.count() for df in Workspace(spark, data_dir).catalog().values())
    assert delete_below(spark, data_dir, node_id=guid(name)).count() == row_count


def test_delete_on_cycle_raises_and_publishes_nothing(spark, data_dir, store_dir):
    with pytest.raises(RequestRejectedError, match="cycle"):
        delete_below(spark, data_dir, store_dir, node_id=guid("loop"))
    assert Workspace(spark, data_dir, store_dir).version.number == 0


def test_request_over_depth_limit_is_rejected_without_blocking_others(
    spark, tmp_path, store_dir
):
    chain = [node(0), *(node(level, level - 1) for level in range(1, 103))]
    data_dir = write_tables(
        tmp_path,
        concept_tree=[*chain, node("stray", "missing"), node("a", "b"), node("b", "a")],
        delete_request=[
            delete_request(request_id, name)
            for request_id, name in enumerate([0, 1, "missing", "a"])
        ],
    )
    remaining_df = delete_descendants(spark, data_dir, store_dir)
    assert {row.row_id for row in remaining_df.collect()} == set(
        map(guid, [0, 1, "a", "b"])
    )
    rejected_df = Workspace(spark, data_dir, store_dir).table(REFUSED_DELETES)
    assert bag(rejected_df) == bag([(0, guid(0), "too_deep"), (3, guid("a"), "cycle")])
