"""Tests for benchmark contamination detection. All questions are synthetic."""

from __future__ import annotations

import random
import subprocess
import sys
from itertools import product
from pathlib import Path

import pytest

from termgrove.llm import decontamination, queries
from termgrove.llm.decontamination import drop_contaminated, find_contamination
from termgrove.llm.templates import build_templates
from tests.llm.support import generate_text, table, with_clashing_columns
from tests.support import bag, index_by_key

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} gives {1} {2} of rice and then {3} gives {4} some beans while {5} thanks {6} warmly."
QUESTION = QUESTION_TEMPLATE.format(
    "Anna", "Ben", "12 kg", "Ben", "Anna", "Anna", "Ben"
)
SHORT_QUESTION = "What is the capital of Peru?"
BENCHMARK = [
    (7, QUESTION),
    (8, SHORT_QUESTION),
    (9, "1 2 3 4 5 6 7 8 9 10 11 12"),
    (10, None),
    (11, ""),
    (12, QUESTION),
]


def test_templates_have_typed_placeholders(spark):
    text = "If Mary Ann pays $1,250.50 for three Litres, THE rest (2 km) is José's."
    [row] = build_templates(table(spark, [(text,)], "text string")).collect()
    expected = "if <name> pays <unit> <number> for <number> <name> the rest <number> <unit> is <name> s"
    assert " ".join(row.template) == expected
    assert row.words[1] == "mary ann" and row.words[4] == "1,250.50"


def test_detects_copies_with_consistent_slot_substitutions(shuffling_spark):
    passages = {
        1: QUESTION,
        2: QUESTION.lower().replace(" and", ",\n and"),
        3: QUESTION.upper(),
        4: QUESTION_TEMPLATE.format(
            "Carla Diaz",
            "Omar",
            "3.5 pounds",
            "Omar",
            "Carla Diaz",
            "Carla Diaz",
            "Omar",
        ),
        5: SHORT_QUESTION.replace("Peru", "Sri Lanka"),
        6: QUESTION_TEMPLATE.format(
            "Carla", "Omar", "3 pounds", "Pia", "Quinn", "Rosa", "Sven"
        ),
        7: QUESTION_TEMPLATE.format(
            "Omar", "Omar", "3 pounds", "Omar", "Omar", "Omar", "Omar"
        ),
        8: "Anna gives Ben 12 kg of rice and",
        9: "1 2 3 4 5 6 7 8 9 10 11 12",
        10: "1 2 3 4 5 6 27 28 29 30 31 32",
    }
    documents = table(
        shuffling_spark,
        [
            (i, f"{generate_text(i)}. {text} {generate_text(-i)}")
            for i, text in passages.items()
        ],
    )
    result = index_by_key(
        find_contamination(documents, table(shuffling_spark, BENCHMARK, ITEM_SCHEMA)),
        "doc_id",
    )
    contaminated = {
        i: (row.item_id, row.reparameterised)
        for i, row in result.items()
        if row.contaminated
    }
    assert contaminated == {
        1: (7, False),
        2: (7, False),
        3: (7, False),
        4: (7, True),
        5: (8, True),
        9: (9, False),
    }
    assert (
        result.keys() == passages.keys()
        and result[1].matched_windows == len(QUESTION.split()) - 9
    )


def test_detects_items_with_few_literal_words(spark):
    items = [
        "What is 15% of 240 km?",
        "Who wrote Pride and Prejudice?",
        "Tom has 3 kg, Ann has 5 kg, Bob has 7 kg. Total?",
        "Tom has 13 g, Ann has 15 g, Bob has 17 g. What remains?",
        "Define entropy.",
    ]
    variants = {
        "What is 20% of 75 km?": (0, True),
        "Sue has 4 kg, Joe has 6 kg, Kim has 9 kg. Total?": (2, True),
        "Sue has 4 lb, Joe has 6 lb, Kim has 9 lb. What remains?": (3, True),
        "Sue has 4 lb, Sue has 4 lb, Sue has 4 lb. What remains?": (None, None),
        "Sue has 4 lb, Joe has 6 lb, Kim has 9 lb.": (None, None),
        "Who wrote Romeo and Juliet?": (None, None),
        "Shannon entropy.": (None, None),
    }
    passages = {text: (i, False) for i, text in enumerate(items)} | variants
    documents = table(
        spark,
        [
            (i, f"{generate_text(i)}. {text} {generate_text(-i)}")
            for i, text in enumerate(passages)
        ],
    )
    result = sorted(
        find_contamination(
            documents, table(spark, enumerate(items), ITEM_SCHEMA)
        ).collect()
    )
    assert [(row.item_id, row.reparameterised) for row in result] == list(
        passages.values()
    )


def test_prefix_shared_by_all_items_does_not_duplicate_matches(spark):
    prefix = "choose the one answer that best completes the following short passage"
    benchmark = table(
        spark,
        [(i, f"{prefix} {generate_text(i, 20)}") for i in range(300)],
        ITEM_SCHEMA,
    )
    documents = table(spark, [(1, prefix), (2, f"{prefix} {generate_text(77, 20)}")])
    result = find_contamination(documents, benchmark).select("doc_id", "item_id")
    assert bag(result) == bag([(1, 0), (2, 77)])


def test_adding_item_with_same_template_preserves_existing_match(spark):
    template = (
        "{} buys {} apples at the market and {} pears at the shop and {} sells {} plums at the fair and {} figs at the"
        " gate so {} counts them"
    )
    documents = table(
        spark, [(1, template.format("Pia", 21, 22, "Omar", 23, 24, "Sven"))]
    )
    distinct_names_item = template.format("Anna", 2, 3, "Ben", 4, 5, "Carl")
    repeated_name_item = template.format("Anna", 6, 7, "Anna", 8, 9, "Anna")
    for items in (
        [(2, distinct_names_item)],
        [(1, repeated_name_item), (2, distinct_names_item)],
    ):
        assert find_contamination(documents, table(spark, items, ITEM_SCHEMA)).first()[
            1:3
        ] == (True, 2)


def test_ignores_page_numbers_and_incidental_words_but_detects_title_case(spark):
    items = [
        "Add the numbers 1, 2, 3, 4, 5, 6, 7, 8, 9, 10 and say what comes out",
        "Why?",
        "Stop. Go!",
        QUESTION,
    ]
    passages = {
        "Search results. Page 1 2 3 4 5 6 7 8 9 10 next": None,
        "so take 4, 5, 6, 7, 8, 9, 10 and say what comes out": 0,
        "we did not know why the bus was late": None,
        "The bus was late. Why? Nobody knew.": 1,
        "first line\nwhy\nlast line": 1,
        "they stop and go, stop go stop": None,
        'She cried: "Stop. Go!"': 2,
        QUESTION.title(): 3,
    }
    result = find_contamination(
        table(spark, enumerate(passages)), table(spark, enumerate(items), ITEM_SCHEMA)
    )
    assert [row.item_id for row in sorted(result.collect())] == list(passages.values())


def contains_benchmark_item(document: str, item: str, mask_names: bool) -> bool:
    """Check by brute force if the item matches at any offset. Inputs must contain only words, names and numbers."""

    def to_template(text: str) -> list[str]:
        return [
            "#" if w.isdigit() else "@" if mask_names and w.istitle() else w.lower()
            for w in text.split()
        ]

    item_words = item.lower().split()
    doc_words = document.lower().split()
    item_template = to_template(item)
    doc_template = to_template(document)
    windows = []
    for start in range(len(item_words) - 9):
        ends = (
            end
            for end in range(start + 10, len(item_words) + 1)
            if sum(map(str.isalpha, item_template[start:end])) >= 5
        )
        windows += [range(start, end) for end in ends][:1]
    for offset in range(-len(item_words), len(doc_words)):
        in_bounds = (
            window
            for window in windows
            if window[0] + offset >= 0 and window[-1] + offset < len(doc_words)
        )
        matched_windows = [
            window
            for window in in_bounds
            if all(item_template[i] == doc_template[i + offset] for i in window)
        ]
        if any(
            all(item_words[i] == doc_words[i + offset] for i in window)
            for window in matched_windows
        ):
            return True
        slot_pairs = {
            (item_words[i], doc_words[i + offset])
            for window in matched_windows
            for i in window
            if item_template[i] in "#@"
        }
        if slot_pairs and min(len(set(side)) for side in zip(*slot_pairs)) >= 0.8 * len(
            slot_pairs
        ):
            return True
    return False


def test_random_templates_match_brute_force_search(shuffling_spark):
    rng = random.Random(3)
    slot_values = {"#": "1 2 3".split(), "@": "Ann Bob Cem".split()}
    clauses = [
        [
            word
            for literal in generate_text(n, 4).split()
            for word in (rng.choice("#@"), literal)
        ]
        for n in range(5)
    ]
    templates = [sum(rng.choices(clauses, k=3), []) for _ in range(6)]

    def fill_template(template: list[str]) -> str:
        return " ".join(rng.choice(slot_values.get(word, [word])) for word in template)

    items = [fill_template(rng.choice(templates)) for _ in range(25)]
    texts = [
        f"{generate_text(n, 3)} {fill_template(rng.choice(templates)[rng.randrange(16) :])}"
        for n in range(200)
    ]
    expected = [
        any(
            contains_benchmark_item(text, *case)
            for case in product(items, (True, False))
        )
        for text in texts
    ]
    documents = table(shuffling_spark, enumerate(texts))
    benchmark = table(shuffling_spark, enumerate(items), ITEM_SCHEMA)
    assert [
        row.contaminated
        for row in sorted(find_contamination(documents, benchmark).collect())
    ] == expected
    assert 20 < sum(expected) < 180


def test_handles_edge_case_rows(spark):
    clean_rows = [(1, None), (2, ""), (3, "other words"), (None, "more words")]
    contaminated_rows = [
        (3, QUESTION),
        (3, QUESTION),
        (None, SHORT_QUESTION),
        (4, f"{generate_text(0, 200_000)} {QUESTION}"),
        (5, generate_text(5, 12)),
    ]
    documents = with_clashing_columns(table(spark, clean_rows + contaminated_rows))
    benchmark = with_clashing_columns(
        table(spark, [*BENCHMARK, (None, generate_text(5, 12))], ITEM_SCHEMA)
    )
    result = find_contamination(documents, benchmark).select("doc_id", "contaminated")
    assert bag(result) == bag(
        [(row[0], False) for row in clean_rows]
        + [(row[0], True) for row in contaminated_rows]
    )
    decontaminated = drop_contaminated(documents, benchmark)
    assert decontaminated.columns == documents.columns and bag(
        decontaminated.select("doc_id", "text")
    ) == bag(clean_rows)


def test_long_text_with_repeated_item_fits_in_memory(spark):
    item = generate_text("item", 60)
    text = " ".join(f"{generate_text(n, 200)} {item}" for n in range(400))
    result = find_contamination(
        table(spark, [(1, text)]), table(spark, [(7, item)], ITEM_SCHEMA)
    )
    assert bag(result) == bag([(1, True, 7, 51, False)])


def test_drops_fully_contaminated_text_with_small_heap(tmp_path, monkeypatch):
    script = """
import sys
from termgrove.llm.decontamination import drop_contaminated
from termgrove.session import build_session

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
item = " ".join(first * 20 + second * 20 for first in "abcdefgh" for second in "abcdefgh")
benchmark = spark.range(1).selectExpr("id AS item_id", f"'{item}' AS text")
spark.range(2).selectExpr("id AS doc_id", f"repeat('{item} ', int(id) * 380) AS text").write.parquet(sys.argv[1])
documents = spark.read.parquet(sys.argv[1])
print(*(row.doc_id for row in drop_contaminated(documents, benchmark).collect()))
"""
    monkeypatch.setenv("PYSPARK_SUBMIT_ARGS", "--driver-memory 600m pyspark-shell")
    command = [sys.executable, "-c", script, str(tmp_path / "documents")]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[2],
        capture_output=True,
        text=True,
        check=False,
    )
    assert process.stdout.split() == ["0"], process.stderr


def test_match_is_independent_of_position_in_text(spark):
    numeric_item = "add up " + " ".join(map(str, range(30))) + " and say what comes out"
    reparameterised = QUESTION_TEMPLATE.format(
        "Carla Diaz", "Omar", "3.5 pounds", "Omar", "Carla Diaz", "Carla Diaz", "Omar"
    )
    passages = [QUESTION, reparameterised, numeric_item]
    offsets = [0, *range(210, 260), *range(495, 515)]
    documents = table(
        spark,
        [
            (i, "so " * offset + text)
            for i, text in enumerate(passages)
            for offset in offsets
        ],
    )
    result = bag(
        find_contamination(
            documents, table(spark, [(7, QUESTION), (8, numeric_item)], ITEM_SCHEMA)
        )
    )
    assert list(result.values()) == [len(offsets)] * len(passages)
    assert [(row[2], row[4]) for row in sorted(result)] == [
        (7, False),
        (7, True),
        (8, False),
    ]


@pytest.mark.parametrize("more_items", [[], [(13, "Stop. Go!")]])
def test_chunking_does_not_change_matches(spark, monkeypatch, more_items):
    rng = random.Random(5)
    reparameterised = QUESTION_TEMPLATE.format(
        "Carla\nDiaz",
        "Omar",
        "3.5 pounds",
        "Omar",
        "Carla\nDiaz",
        "Carla\nDiaz",
        "Omar",
    )
    passages = [
        QUESTION,
        QUESTION.upper(),
        reparameterised,
        SHORT_QUESTION,
        "\nStop. Go!",
        "Mary \n Ann. ... ; ; ; ; ; ;",
    ]
    texts = [
        f"{generate_text(n, rng.randrange(230, 260))} {passages[n % 6]} {generate_text(-n, 9)}"
        for n in range(60)
    ]
    documents = table(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[1]), (70, " " * 50)]
    )
    benchmark = table(spark, BENCHMARK + more_items, ITEM_SCHEMA)
    unchunked_result = bag(find_contamination(documents, benchmark))
    monkeypatch.setattr(decontamination, "_LONG_TEXT_BYTES", 20)
    monkeypatch.setattr(decontamination, "_PIECE_CHARACTERS", 9)
    assert bag(find_contamination(documents, benchmark)) == unchunked_result
    assert sum(row[1] for row in unchunked_result) == (51 if more_items else 41)


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, BENCHMARK, ITEM_SCHEMA)
        ).collect()
        == []
    )
    result = find_contamination(
        table(spark, [(1, QUESTION)]), table(spark, [], ITEM_SCHEMA)
    )
    assert bag(result) == bag([(1, False, None, 0, None)])


def test_stored_documents_match_substring_search(spark, data_dirs):
    items, documents = (
        queries.read_table(spark, data_dirs["medium"], name).collect()
        for name in ("benchmark", "documents")
    )
    expected = {
        row.doc_id for row in documents if any(item.text in row.text for item in items)
    }
    actual = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_dirs["medium"]).collect()
        if row.contaminated
    }
    assert expected and actual == expected
