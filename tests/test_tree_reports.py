"""Test tree reports on a tree too deep and wide for level-by-level or per-task traversal."""

from __future__ import annotations

from termgrove.plans import tree_reports
from tests.extreme_tables import DEPTH, WIDTH
from tests.support import index_by_key, guid, runs


@runs(tree_reports.node_outline_order, "deep")
def test_outline_order(run):
    outline = index_by_key(run.rows)
    assert outline[guid(0)][2:] == (1, 1 + DEPTH + WIDTH)
    assert all(
        outline[guid(level)][2:] == (level + 1, DEPTH + 1)
        for level in range(1, DEPTH + 1)
    )
    assert all(
        outline[guid(f"fan {index}")].position == DEPTH + 2 + index
        for index in range(WIDTH)
    )


@runs(tree_reports.subtree_sizes, "deep")
def test_subtree_sizes(run):
    sizes = index_by_key(run.rows)
    assert sizes[guid(0)][1:] == (WIDTH + 1, DEPTH + WIDTH, DEPTH, 1)
    assert sizes[guid(4000)][1:] == (1, DEPTH - 4000, DEPTH - 4000, 0)


@runs(tree_reports.inherited_constraints, "deep")
def test_inherited_constraints(run):
    constraints = index_by_key(run.rows)
    assert constraints[guid(3999)][3:] == (guid(0), 3999)
    assert constraints[guid(DEPTH)][3:] == (guid(4000), DEPTH - 4000)
