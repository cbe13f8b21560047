"""Example tables small enough to calculate expected results by hand. All patient data is synthetic.

1 Root -> 2 beta -> 4 Shared -> 5 ---         8 Other -> 9 (no name)
1 Root -> 3 Alpha -> 4 Shared                 10 is replaced by 11, and 11 by 4
1 Root -> 4 Shared
          3 Alpha -> 6 Gate (a drug) -> 7 Behind
"""

from __future__ import annotations

from datetime import date, datetime

from termgrove.functions.concepts import PREDICATE_FORMAT
from termgrove.sources.schemas import COLUMNS, FACT_CONCEPT_COLUMNS, FACTS
from tests.support import concept, delete_request, guid, import_request, link, node

CODED, SOURCE = FACT_CONCEPT_COLUMNS
IMPORTED_AT = datetime(2024, 1, 1)


def imported(
    name: str,
    parent_name: str,
    parent_concept_id: int,
    concept_id: int,
    column: str | None = CODED,
) -> dict:
    return node(
        name,
        parent_name,
        external_parent_id=f"OMOP:{parent_concept_id}:C",
        external_id=f"OMOP:{concept_id}:C",
        sql_set_where=column and PREDICATE_FORMAT % (column, concept_id),
        ui_display_name=name,
        ui_display_text=f"Had {name}",
        add_datetime=IMPORTED_AT,
    )


def build_example_tables() -> dict[str, list[dict]]:
    concept_names = [
        "Root",
        "beta",
        "Alpha",
        "Shared",
        "---",
        "Gate",
        "Behind",
        "Other",
        None,
        "Older",
        "Old",
    ]
    bidirectional_links = [
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 4),
        (2, 4),
        (3, 4),
        (4, 5),
        (3, 6),
        (8, 9),
    ]
    dec_31 = datetime(2020, 12, 31)
    jan_1 = datetime(2021, 1, 1)
    # Person IDs 63 and 64 straddle a bitmap block boundary, and -1 falls below block 0.
    diagnoses = [
        (1, 63, 2, 4, dec_31),
        (2, 64, 3, None, dec_31),
        (3, 63, 7, None, jan_1),
        *[(4, -1, 5, 9, jan_1)] * 2,
    ]
    diagnoses += [
        (5, None, 4, 5, jan_1),
        (6, 0, 99, None, None),
        (7, 0, 11, 10, None),
        (8, 0, None, 10, None),
    ]
    query_deps = [
        (1, "beta"),
        (1, "alpha"),
        (2, "shared"),
        (2, "shared"),
        (2, "unknown"),
        (3, "old"),
    ]
    forward_index_entries = [
        ("shared", "T"),
        ("shared", "stray"),
        ("alpha", "stray"),
        ("alpha", "T"),
    ]
    return {
        "concept": [
            concept(
                n,
                name,
                domain_id="Drug" if n == 6 else "Condition",
                invalid_reason="U" if n >= 10 else None,
            )
            for n, name in enumerate(concept_names, 1)
        ],
        "concept_relationship": [
            *(link(*pair) for pair in bidirectional_links),
            *(
                link(child, parent, "Is a")
                for parent, child in [*bidirectional_links, (1, 99)]
            ),
            link(6, 7, "SUBSUMES ", valid_end_date=date(2023, 12, 31)),
            *(link(*pair, "Concept replaced by") for pair in [(10, 11), (11, 4)]),
            *(link(10, standard_id, "Maps to") for standard_id in (3, 2, 11)),
        ],
        "concept_tree": [
            node("T", external_id="OMOP:1:C"),
            imported("beta", "T", 1, 2),
            imported("alpha", "T", 1, 3),
            imported("old", "T", 1, 10, column=None),
            imported("shared", "beta", 2, 4),
            imported("stray", "beta", 3, 4, column=SOURCE),
            node("loop", "loop"),
        ],
        "query_concept_dependency": [
            {"row_key": key, "query_id": query, "depends_on": guid(name)}
            for key, (query, name) in enumerate(query_deps)
        ],
        "concept_forward_index": [
            {
                "row_key": key,
                "concept_id": guid(name),
                "root_id": guid(root),
                "word": name,
            }
            for key, (name, root) in enumerate(forward_index_entries)
        ],
        "condition_occurrence": [
            dict(zip(COLUMNS[FACTS], (*fact, jan_1))) for fact in diagnoses
        ],
        "import_request": [
            import_request(1, "T", 1, domains="Condition", batch_size=2),
            import_request(2, "T", 8, concept_id_column=SOURCE),
        ],
        "delete_request": [delete_request(1, "beta"), delete_request(2, "loop")],
    }
