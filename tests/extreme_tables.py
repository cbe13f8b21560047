"""Stress-test tables with extreme depth, fan-out or cardinality. All data is synthetic."""

from __future__ import annotations

from itertools import pairwise

from tests.support import concept, delete_request, guid, import_request, link, node

DEPTH = 5000
WIDTH = 5000


def build_deep_tables() -> dict:
    """Build a root with one very long chain, many leaf children, and the same constraint at two levels of the chain."""
    chain = (
        node(level, level - 1, ui_display_name="A") for level in range(1, DEPTH + 1)
    )
    leaves = (
        node(f"fan {number}", 0, ui_display_name=f"b{number:05d}")
        for number in range(WIDTH)
    )
    constraints = [
        {
            "row_key": level,
            "concept_id": guid(level),
            "constraint_type": "group",
            "constraint_value": "staff",
        }
        for level in (0, 4000)
    ]
    return {
        "concept_tree": [node(0), *chain, *leaves],
        "concept_constraint": constraints,
    }


def build_deep_script_tables() -> dict:
    """Build requests on a chain that is too deep to delete in one request but can be deleted bottom-up."""
    deletes = [(0, 1), (60, 2), (120, 3), (0, 3), (60, 4), (0, 6), (0, 8)]
    imports = [(169, 1, 1), (60, 1, 5), (60, 1, 6), (0, 2, 9), (0, 1, 7)]
    return {
        "concept": map(concept, [1, 2, 3]),
        "concept_relationship": [link(1, 2), link(2, 3)],
        "concept_tree": [node(0), *(node(level, level - 1) for level in range(1, 170))],
        "delete_request": [
            delete_request(request_id, *args) for request_id, args in enumerate(deletes)
        ],
        "import_request": [
            import_request(request_id, *args) for request_id, args in enumerate(imports)
        ],
    }


def build_high_cardinality_tables() -> dict:
    """Build sets too large for a sketch to represent exactly, under a concept chain that ends in a cycle."""
    edges = [
        *pairwise(range(8)),
        (7, 5),
        *((child % 8, child) for child in range(8, 60_000)),
    ]
    return {
        "concept": map(concept, range(60_000)),
        "concept_relationship": (link(*edge) for edge in edges),
        "import_request": (import_request(root, None, root) for root in (0, 3, 6, 9)),
        "condition_occurrence": (
            {
                "condition_occurrence_id": i,
                "person_id": i % 90_001,
                "condition_concept_id": i % 12,
            }
            for i in range(150_000)
        ),
    }
