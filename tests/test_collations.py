"""Tests for linking and sorting with Spark collations, using keys that differ only in case or accents."""

from __future__ import annotations

import pytest
from termgrove.plans.maintenance import link_pending_nodes, link_top_n
from tests.support import index_by_key, guid, node, write_tables

CODES = ["Pa", "pA", "Pá"]


@pytest.fixture
def coded_dir(tmp_path) -> str:
    parent_nodes = [node(code, external_id=f"{code} ") for code in CODES]
    pending_nodes = [
        node(f"under {code}", external_parent_id=code) for code in [*CODES, "PA"]
    ]
    return write_tables(tmp_path, concept_tree=[*parent_nodes, *pending_nodes])


@pytest.mark.parametrize(
    ("collation", "candidates"),
    [
        (None, [2, 2, 1, 2]),
        ("UTF8_LCASE", [2, 2, 1, 2]),
        ("UTF8_BINARY", [1, 1, 1, 0]),
        ("UNICODE_CI_AI", [3] * 4),
    ],
)
@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_external_id_matching_respects_collation(
    request, coded_dir, session, collation, candidates
):
    links = index_by_key(
        link_pending_nodes(
            request.getfixturevalue(session), coded_dir, collation=collation
        )
    )
    rows = [links[guid(f"under {code}")] for code in [*CODES, "PA"]]
    assert [row.candidates for row in rows] == candidates
    assert [row.parent_id is not None for row in rows] == [
        count > 0 for count in candidates
    ]


def test_binary_collation_links_only_exact_matches(spark, coded_dir):
    links = link_top_n(spark, coded_dir, collation="UTF8_BINARY").collect()
    assert {row.id: row.parent_id for row in links} == {
        guid(f"under {code}"): guid(code) for code in CODES
    }
