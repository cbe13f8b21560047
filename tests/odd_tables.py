"""Random tables that cover every data quality issue the schemas allow. All data is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime

from termgrove.functions.concepts import PREDICATE_FORMAT
from termgrove.sources.schemas import FACT_CONCEPT_COLUMNS
from tests.support import concept, delete_request, guid, import_request, link, node

_CONCEPT_COUNT = 48
_NODE_COUNT = 110
_READABLE_NAMES = [
    "Alpha",
    "alpha  ",
    " Alpha",
    "Beta\t",
    "Élan",
    "élan",
    "zeta",
    "n" * 255,
]
_NAMES = [*_READABLE_NAMES, "", " ", '""', "---", "痛", "😀", "ｚ"]
_DOMAINS = ["Condition"] * 5 + [
    "CONDITION  ",
    " Condition",
    "Drug",
    "Drug",
    "Drug,Condition",
    "",
    None,
]
_CLASSES = ["Finding"] * 4 + ["finding ", "Billing", "", None]
_TIMES = [
    datetime(2023, 1, 1),
    datetime(2023, 6, 1, 8, 30, 0, 5),
    datetime(2024, 2, 29),
    None,
]
_DAYS = [
    None,
    date(2020, 1, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 12, 31),
    date(2099, 12, 31),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ids = [0, -3, 2**40, 2**63 - 1, *rng.sample(range(1, 900), _CONCEPT_COUNT - 4)]
    rng.shuffle(ids)
    edges = [
        (rng.choice(ids[max(0, index - 9) : index]), ids[index])
        for index in range(1, 42)
        for _ in range(rng.choice([1, 1, 2]))
    ]
    return {
        "concept": _generate_concepts(rng, ids),
        "concept_relationship": _generate_relationships(rng, ids, edges),
        "concept_tree": _generate_tree(rng, edges),
        **_generate_dependent_tables(rng),
        "condition_occurrence": _generate_facts(rng, ids),
        "import_request": _generate_import_requests(rng, ids),
        "delete_request": [
            {
                **delete_request(index, name, rng.randint(1, 9)),
                "node_id": _random_case_guid(rng, name),
            }
            for index, name in enumerate(
                [
                    *rng.choices(range(8, _NODE_COUNT), k=7),
                    30,
                    30,
                    None,
                    "nowhere",
                    "lost",
                    "c1",
                ]
            )
        ],
    }


def _random_case_guid(rng: random.Random, name: object) -> str | None:
    return None if name is None else rng.choice([str.lower, str.upper])(guid(name))


def _generate_concepts(rng: random.Random, ids: list[int]) -> list[dict]:
    rows = [
        concept(
            concept_id,
            rng.choice(_NAMES),
            rng.choice(["C"] * 6 + ["", "c ", "c" * 50]),
            domain_id=rng.choice(_DOMAINS),
            concept_class_id=rng.choice(_CLASSES),
            vocabulary_id=rng.choice(["V", "W", None]),
            invalid_reason=rng.choice([None, None, "D", "U"]),
        )
        for concept_id in ids
    ]
    rows[42] |= {"concept_name": None, "concept_code": "c" * 51}
    rows[43] |= {"concept_name": "n" * 255 + " ", "concept_code": None}
    return rows


def _generate_relationships(
    rng: random.Random, ids: list[int], edges: list[tuple[int, int]]
) -> list[dict]:
    invalid_concept_edges = [(ids[42], ids[43]), (ids[43], ids[38])]
    cycle_edges = [
        (ids[0], ids[44]),
        (ids[44], ids[45]),
        (ids[45], ids[44]),
        (ids[45], ids[46]),
        (ids[46], ids[46]),
    ]
    extra_edges = [
        (ids[46], ids[35]),
        (ids[3], 999),
        (999, ids[4]),
        *rng.sample(edges, 6),
    ]
    rows = [link(ids[30], ids[2], " Subsumes"), link(ids[5], ids[47], "Maps to")]
    for parent, child in [*edges, *invalid_concept_edges, *cycle_edges, *extra_edges]:
        validity = {
            "valid_start_date": rng.choice(_DAYS),
            "valid_end_date": rng.choice(_DAYS),
        }
        relationship_id = rng.choice(["Subsumes", "SUBSUMES", "subsumes  "])
        rows.append(
            link(
                parent,
                child,
                relationship_id,
                **(validity if rng.random() < 0.25 else {}),
            )
        )
        if rng.random() < 0.8:
            rows.append(
                link(
                    child,
                    rng.choice([parent] * 9 + [ids[1]]),
                    rng.choice(["Is a", "IS A "]),
                )
            )
    rows += [
        link(*rng.choices([*ids, 999], k=2), "Concept replaced by") for _ in range(60)
    ]
    rng.shuffle(rows)
    return rows


def _generate_tree(rng: random.Random, edges: list[tuple[int, int]]) -> list[dict]:
    parents = {
        index: rng.randrange(max(0, index - 25), index)
        for index in range(2, _NODE_COUNT)
    }
    parents |= dict.fromkeys(rng.sample(range(60, _NODE_COUNT), 10))
    parents |= {
        "c1": "c2",
        "c2": "c3",
        "c3": "c1",
        "below": "c2",
        56: "below",
        "self": "self",
    }
    parents |= {"stray": "lost", 55: "stray"}
    rows = [node(0, root=0), node(1, root=None, ui_display_name="Top")]
    for name, parent in parents.items():
        parent_concept_id, concept_id = rng.choice(edges[::3])
        display_name = rng.choice([*_NAMES, None])
        column = rng.choice([*FACT_CONCEPT_COLUMNS * 3, "drug_concept_id"])
        predicate = PREDICATE_FORMAT % (
            column,
            rng.choice([concept_id] * 5 + [999, 10**30]),
        )
        malformed_ids = [
            f"omop:{concept_id}:c ",
            f"OMOP:0{concept_id}:C",
            f"OMOP:{concept_id}",
            " ",
            None,
        ]
        row = {
            "id": _random_case_guid(rng, name),
            "parent_id": _random_case_guid(rng, parent),
            "root_id": _random_case_guid(
                rng, rng.choice([0, 0, 0, 0, 1, 1, 5, "nowhere", None])
            ),
            "external_id": rng.choice([f"OMOP:{concept_id}:C"] * 7 + malformed_ids),
            "external_parent_id": rng.choice(
                [f"OMOP:{parent_concept_id}:C"] * 6 + [f"OMOP:{concept_id}:C", "", None]
            ),
            "is_parent": rng.choice([True, False, None]),
            "sql_set_id": rng.choice([1, 2, None]),
            "sql_set_where": rng.choice(
                [predicate] * 8 + [predicate + "\n", "@.code = 1", None]
            ),
            "ui_display_name": display_name,
            "ui_display_text": rng.choice(
                [f"Had {display_name}"] * 3 + ["Edited", None]
            ),
            "add_datetime": rng.choice(_TIMES),
            "content_last_update_datetime": rng.choice(_TIMES),
        }
        rows.append(row)
    return rows


def _generate_dependent_tables(rng: random.Random) -> dict[str, list[dict]]:
    def random_node_id() -> str | None:
        return _random_case_guid(
            rng,
            rng.choice(
                [
                    *range(_NODE_COUNT),
                    *["c1", "c3", "self", "lost", "nowhere", None] * 2,
                ]
            ),
        )

    def generate_rows(count: int, **specs) -> list[dict]:
        def sample(spec):
            return spec() if callable(spec) else rng.choice(spec)

        return [
            {"row_key": key, **{name: sample(spec) for name, spec in specs.items()}}
            for key in range(count)
        ]

    return {
        "panel_filter": generate_rows(30, concept_id=random_node_id),
        "query_concept_dependency": generate_rows(
            70, query_id=[*range(25), None], depends_on=random_node_id
        ),
        "concept_constraint": generate_rows(
            50,
            concept_id=random_node_id,
            constraint_type=["user", "USER ", "group", None],
            constraint_value=["a", "A ", "", None],
        ),
        "concept_specialization_group": generate_rows(30, concept_id=random_node_id),
        "concept_tokenized_index": generate_rows(
            120, concept_id=random_node_id, updated_at=_TIMES
        ),
        "concept_forward_index": generate_rows(
            250, concept_id=random_node_id, root_id=random_node_id
        ),
    }


def _generate_facts(rng: random.Random, ids: list[int]) -> list[dict]:
    fact_concept_ids = [*rng.sample(ids, 20), 999, None]
    start_times = [
        *_TIMES,
        datetime(2019, 12, 31, 23, 59),
        datetime(2021, 3, 28, 2, 30),
    ]
    rows = [
        {
            "condition_occurrence_id": fact_id,
            "person_id": rng.choice(
                [None, -65, -1, 0, 1, 2, 62, 63, 64, 127, 128, 2**40, 2**63 - 1]
            ),
            "condition_concept_id": rng.choice(fact_concept_ids),
            "condition_source_concept_id": rng.choice(fact_concept_ids[-6:]),
            "condition_start_datetime": rng.choice(start_times),
            "loaded_at": datetime(2025, 1, 1),
        }
        for fact_id in range(150)
    ]
    return [*rows, *rng.choices(rows, k=30)]


def _generate_import_requests(rng: random.Random, ids: list[int]) -> list[dict]:
    overrides = [
        {
            "root_concept_id": rng.choice(ids[1:25]),
            "display_prefix": rng.choice(["Had ", "Had ", "", None]),
            "concept_id_column": rng.choice([*FACT_CONCEPT_COLUMNS, "_other"]),
            "batch_size": rng.choice([None, 3, 7, 2**31 - 1]),
            "domains": rng.choice(
                [
                    None,
                    "* ",
                    " *",
                    "condition",
                    "Condition , DRUG",
                    "Condition,",
                    "Condition,*",
                ]
            ),
            "classes": rng.choice([None, "", "%", "Finding", "Finding,Billing"]),
        }
        for _ in range(16)
    ]
    overrides += [
        {"root_concept_id": root}
        for root in (ids[0], ids[42], ids[46], ids[47], 999, None)
    ]
    overrides += [
        {"batch_size": 0},
        {"concept_id_column": None},
        {"concept_id_column": "x\n"},
        {"concept_id_column": "1x"},
    ]
    overrides += [
        {"target_id": guid(name)} for name in (None, "nowhere", 1, "c1", 30, 30)
    ]
    rng.shuffle(overrides)
    return [
        import_request(request_id, None, ids[20], rng.randint(1, 9))
        | {"target_id": _random_case_guid(rng, rng.randrange(2, 60)), **override}
        for request_id, override in enumerate(overrides)
    ]
