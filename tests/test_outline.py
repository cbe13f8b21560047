"""Tests for finding descendants with a range join on the stored outline."""

from __future__ import annotations

import random

import pytest
from termgrove.operators.cascade import find_subtrees
from termgrove.operators.forest import find_cycle_nodes
from termgrove.plans.deletes import find_descendants
from termgrove.plans.imports import import_hierarchy
from tests.support import concept, create_df, node


def generate_parent_map(seed: int) -> dict[str, str | None]:
    """Generate random chains and subtrees that lead to a root, a missing parent, or a cycle of 1, 2 or 40 nodes."""
    rng = random.Random(seed)
    parents = {
        "top": None,
        "self": "self",
        "a": "b",
        "b": "a",
        **{f"c{n}": f"c{(n + 1) % 40}" for n in range(40)},
    }
    for number in range(400):
        candidates = (
            list(parents)[-3:]
            if rng.random() < 0.8
            else [*parents, *["top", "missing"] * 50]
        )
        parents[f"n{number}"] = rng.choice(candidates)
    return parents


def test_find_cycle_nodes_returns_only_cycle_members(spark):
    df = create_df(
        spark, generate_parent_map(1).items(), id="string", parent_id="string"
    )
    assert {row.id for row in find_cycle_nodes(df).rows.collect()} == {
        "self",
        "a",
        "b",
        *(f"c{n}" for n in range(40)),
    }
