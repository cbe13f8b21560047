"""Tests for formatting chat records. All turns, tools and results are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from termgrove.llm.canonical_json import canonicalize_json
from termgrove.llm.chat import format_conversations
from termgrove.llm.json_schema import schema_violations
from tests.llm.support import table, with_clashing_columns
from tests.support import index_by_key

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string, call_id string, tool string, depends_on array<string>"
TOOLS = {
    "find": {
        "type": "object",
        "properties": {"q": {"type": "string"}},
        "required": ["q"],
    },
    "any": {},
}


def call(
    conv_id: int | None,
    call_id: str | None,
    *depends_on: str,
    turn: int = 1,
    tool="any",
    text="{}",
) -> tuple:
    return (conv_id, turn, "tool_call", text, call_id, tool, list(depends_on))


def result(
    conv_id: int | None, call_id: str | None, text: str | None = "done", turn: int = 9
) -> tuple:
    return (conv_id, turn, "tool_result", text, call_id)


def summarize_messages(record) -> list[str]:
    messages = json.loads(record.json)["messages"]
    return [
        (
            message["tool_calls"][0]["id"]
            if "tool_calls" in message
            else message["content"]
        )
        for message in messages
    ]


def test_formats_record_as_canonical_json(spark):
    arguments = '{ "z": [1.50, {"b": null, "a": true}],\n "q": "caf\\u00e9" }'
    rows = [
        (1, 2, "assistant", "Found."),
        result(1, "c", 'a "b"'),
        call(1, "c", tool="find", text=arguments),
    ]
    [record] = format_conversations(
        table(spark, [*rows, (1, 0, "user", "Hi\n")], MESSAGE_SCHEMA), TOOLS
    ).collect()
    tool_call = {"id": "c", "name": "find", "arguments": json.loads(arguments)}
    expected = [
        {"role": "user", "content": "Hi\n"},
        {"role": "assistant", "tool_calls": [tool_call]},
        {"role": "tool", "tool_call_id": "c", "name": "find", "content": 'a "b"'},
        {"role": "assistant", "content": "Found."},
    ]
    assert record.json == json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert record[:5] == (1, 0, 4, 1, [])


def test_orders_tool_calls_after_their_dependencies(shuffling_spark):
    dependencies = {"a": "bd", "b": "c", "c": "d", "d": "", "e": "d"}
    rows = [
        call(1, call_id, *depends_on) for call_id, depends_on in dependencies.items()
    ] + [call(1, "0", "a", turn=2)]
    rows += [result(1, call_id, call_id.upper()) for call_id in "abcde0"] + [
        (1, 1, "assistant", "~")
    ]
    [record] = format_conversations(
        table(shuffling_spark, rows, MESSAGE_SCHEMA), TOOLS
    ).collect()
    assert (
        "".join(summarize_messages(record)) == "~dDcCeEbBaA00" and record.problems == []
    )


def test_reports_validation_problems_without_dropping_messages(spark):
    cases = {
        1: ([call(1, "a")], ["missing_result"]),
        2: ([result(2, "a")], ["orphan_result"]),
        3: ([call(3, "a"), call(3, "a", turn=2), result(3, "a")], ["duplicate_call"]),
        4: (
            [call(4, "a"), result(4, "a"), result(4, "a", "again")],
            ["duplicate_result"],
        ),
        5: (
            [call(5, "a", "b"), call(5, "b", "a"), result(5, "a"), result(5, "b")],
            ["cyclic_dependency"],
        ),
        6: (
            [call(6, "a", "b"), call(6, "b", turn=2), result(6, "a"), result(6, "b")],
            ["forward_dependency"],
        ),
        7: ([call(7, "a", "gone", None), result(7, "a")], ["unknown_dependency"]),
        8: (
            [call(8, "a", tool=None, text="{oops"), result(8, "a")],
            ["invalid_json", "unknown_tool"],
        ),
        9: (
            [call(9, "a", tool="find", text='{"q": 1}'), result(9, "a")],
            ["invalid_argument $.q:type"],
        ),
        10: ([call(10, None), result(10, None)], ["missing_call_id", "orphan_result"]),
        11: (
            [call(11, "a", text=None), result(11, "a", None)],
            ["invalid_json", "missing_text"],
        ),
        12: (
            [(12, None, None, None), (12, 1, "robot", "")],
            ["missing_text", "missing_turn", "unknown_role"],
        ),
        None: ([call(None, "a"), result(None, "a", "x" * 2_000_000)], []),
    }
    rows = [row for messages, _ in cases.values() for row in messages]
    records = index_by_key(
        format_conversations(
            with_clashing_columns(table(spark, rows * 2, MESSAGE_SCHEMA)), TOOLS
        ),
        "conv_id",
    )
    for conv_id, (messages, expected_problems) in cases.items():
        assert records[conv_id].problems == expected_problems
        assert (
            records[conv_id].messages
            == len(summarize_messages(records[conv_id]))
            == len(messages)
        )


def test_links_duplicate_calls_deterministically_regardless_of_row_order(spark):
    rows = [call(1, "a"), call(1, "a", None), call(2, "a", None), call(2, "a")]
    rows += [call(3, "a", turn=turn) for turn in range(200)] + [
        result(3, "a", str(turn), turn) for turn in range(50)
    ]
    first, second, skewed = sorted(
        format_conversations(
            table(spark, rows, MESSAGE_SCHEMA).coalesce(1), TOOLS
        ).collect()
    )
    assert first[1:] == second[1:] and "duplicate_call" in first.problems
    assert skewed[:5] == (3, 0, 250, 200, ["duplicate_call", "duplicate_result"])


def test_splits_long_conversation_into_fragments_that_concatenate_to_one_record(
    shuffling_spark,
):
    rows = [(1, i // 40, "user", f"{i:03}") for i in range(100)] + [
        (2, 0, "user", "b"),
        (2, 0, "system", "c"),
    ]
    messages_df = table(
        shuffling_spark, rows[::-1], "conv_id long, turn long, role string, text string"
    )
    records = sorted(format_conversations(messages_df, {}, max_steps=30).collect())
    assert [record[:3] for record in records] == [
        (1, 0, 30),
        (1, 1, 30),
        (1, 2, 30),
        (1, 3, 10),
        (2, 0, 2),
    ]
    assert [record.parts for record in records] == [4, 4, 4, 4, 1]
    long_conv, short_conv = sorted(format_conversations(messages_df, {}).collect())
    assert (
        "".join(record.json for record in records[:4]) == long_conv.json
        and records[4] == short_conv
    )
    assert summarize_messages(long_conv) + summarize_messages(short_conv) == [
        *(f"{i:03}" for i in range(100)),
        "c",
        "b",
    ]
    for fragment in records[:4]:
        with pytest.raises(ValueError):
            json.loads(fragment.json)


def test_malformed_json_arguments_are_flagged_and_preserved(spark):
    texts = [
        '{"n":1} DROP THIS',
        '{"n":1}{"n":999}',
        '{"n":1}] x',
        '{"n":1},"x"]',
        "1,2",
        '{"n":1,"n":2}',
        "",
        "01",
    ]
    rows = [
        row
        for key, text in enumerate(texts)
        for row in (call(key, "a", text=text), result(key, "a"))
    ]
    records = sorted(
        format_conversations(table(spark, rows, MESSAGE_SCHEMA), TOOLS).collect()
    )
    assert [
        json.loads(record.json)["messages"][0]["tool_calls"][0]["arguments"]
        for record in records
    ] == texts
    assert all(record.problems == ["invalid_json"] for record in records)


def test_canonicalizes_equal_numbers_without_precision_loss(spark):
    digits = "1234567890" * 4 + "12345"
    equivalent_forms = {
        "1": "1 1.0 1e0 10E-1 0.001e+03",
        "100": "100 1e2 100.00",
        "0": "0 -0 0.0e9",
        "-1.5": "-1.50 -15e-1",
        "0.000001": "1e-6",
        "1.25e-7": "0.000000125",
        "1e21": f"1e21 1{'0' * 21}",
        "1e999": "10e998",
        digits: f"{digits} {digits}.0 0.{digits}e45",
        f"0.{digits}": f"{digits}e-45",
    }
    expected = {
        raw: canonical
        for canonical, variants in equivalent_forms.items()
        for raw in variants.split()
    }
    assert all(
        Decimal(raw) == Decimal(canonical) for raw, canonical in expected.items()
    )
    expected[r'{"s": "n1.0 \"n2\" \\", "n": [1e1, true, "", null]}'] = (
        r'{"n":[10,true,"",null],"s":"n1.0 \"n2\" \\"}'
    )
    expected[json.dumps("a\n" * 100_000)] = json.dumps("a\n" * 100_000)
    texts_df = table(spark, zip(expected), "text string")
    assert (
        dict(texts_df.select("text", canonicalize_json(F.col("text"))).collect())
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, [], MESSAGE_SCHEMA), TOOLS).collect() == []


def test_schema_violations(spark):
    properties = {
        "n": {"type": "integer", "minimum": 1, "maximum": 5},
        "s": {
            "type": ["string", "null"],
            "minLength": 2,
            "maxLength": 3,
            "pattern": "^a",
        },
        "e": {"enum": ["é", 2, None]},
        "l": {
            "items": {"required": ["k"], "additionalProperties": {"type": "boolean"}},
            "minItems": 1,
            "maxItems": 2,
        },
    }
    schema = {"type": "object", "properties": properties, "additionalProperties": False}
    expected = {
        '{"n": 2.0, "s": null, "e": "é", "l": [{"k": true}]}': [],
        '{"e": null, "l": "no list"}': [],
        "[]": ["$:type"],
        '{"x": 1, "n": "2", "e": "2"}': [
            "$:additionalProperties",
            "$.n:type",
            "$.e:enum",
        ],
        '{"n": 0.5, "s": "b", "l": []}': [
            "$.n:type",
            "$.n:minimum",
            "$.s:minLength",
            "$.s:pattern",
            "$.l:minItems",
        ],
        '{"n": 6, "s": "abcd", "l": [1, 2, 3]}': [
            "$.n:maximum",
            "$.s:maxLength",
            "$.l:maxItems",
        ],
        '{"l": [{}, {"k": 0}]}': ["$.l[].k:required", "$.l[].*:type"],
    }
    texts_df = table(spark, [(text,) for text in expected], "text string")
    assert (
        dict(
            texts_df.select(
                "text", schema_violations(schema, F.parse_json("text"))
            ).collect()
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations({"oneOf": []}, F.parse_json("text"))
