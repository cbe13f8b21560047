"""Tests for column expressions, evaluated on literal values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termgrove.functions import concepts
from termgrove.functions.allow_lists import parse_allow_list, is_allowed
from termgrove.functions.text import match_key, words


def text(value):
    return F.lit(value).cast("string")


@pytest.fixture
def value_of(spark):
    return (
        lambda expression: spark.range(0, 1, numPartitions=1)
        .select(expression)
        .first()[0]
    )


@pytest.mark.parametrize(
    ("allow_list", "domain", "allowed"),
    [
        (None, None, True),
        ("", "Drug", True),
        ("  ", "Drug", True),
        ("%", None, True),
        ("* ", "Drug", True),
        (" *", "Drug", False),
        ("Condition,*", "Drug", False),
        ("Condition,*", "*", True),
        ("Cond%", "Condition", False),
        ("Condition , Drug", "DRUG  ", True),
        ("Condition , Drug", " Drug", False),
        ("Condition,Drug", "Condition,Drug", False),
        ("Condition", None, False),
        ("Condition,", "", True),
        ("Condition,", None, False),
        (",", " ", True),
        ("Drug\t", "Drug", False),
    ],
)
def test_allow_list_matching(value_of, allow_list, domain, allowed):
    assert (
        value_of(
            is_allowed(parse_allow_list(text(allow_list)), match_key(text(domain)))
        )
        is allowed
    )


@pytest.mark.parametrize(
    ("name", "label"),
    [
        (" Fever ", " Fever "),
        ("7", "7"),
        *((name, "X5") for name in ("", "  ", '""', "---", "é痛", None)),
    ],
)
def test_display_name_falls_back_to_code(value_of, name, label):
    assert value_of(concepts.display_name(text(name), text("X5"))) == label


@pytest.mark.parametrize(
    ("prefix", "shown"), [("Had ", "Had fever"), ("", "fever"), (None, None)]
)
def test_display_text(value_of, prefix, shown):
    assert value_of(concepts.display_text(text(prefix), text("fever"))) == shown


@pytest.mark.parametrize(
    ("external_id", "concept_id"),
    [
        ("OMOP:12:A:B", 12),
        ("omop:-4:", -4),
        ("OMOP:0:x", 0),
        ("OMOP:012:A", None),
        ("OMOP:12", None),
        (" OMOP:12:A", None),
        ("OMOP:99999999999999999999:A", None),
        (None, None),
    ],
)
def test_extracts_concept_id_from_external_id(value_of, external_id, concept_id):
    assert (
        value_of(concepts.extract_external_concept_id(text(external_id))) == concept_id
    )


def test_predicate_round_trip(value_of):
    predicate = concepts.membership_predicate(text("drug_id"), F.lit(2**40))
    assert value_of(predicate) == (
        "EXISTS (SELECT 1 FROM concept_ancestor ca "
        "WHERE ca.descendant_concept_id = @.drug_id AND ca.ancestor_concept_id = 1099511627776)"
    )
    assert value_of(concepts.extract_predicate_column(predicate)) == "drug_id"
    assert value_of(concepts.extract_predicate_concept_id(predicate)) == 2**40
    assert (
        value_of(
            concepts.extract_predicate_concept_id(F.concat(text("NOT "), predicate))
        )
        is None
    )
    assert (
        value_of(concepts.extract_predicate_concept_id(F.concat(predicate, text("\n"))))
        is None
    )


@pytest.mark.parametrize(
    ("column", "valid"),
    [
        ("_a1", True),
        ("1a", False),
        ("a b", False),
        ("a\n", False),
        ("", False),
        (None, False),
    ],
)
def test_identifier_validation(value_of, column, valid):
    assert value_of(concepts.is_identifier(text(column))) is valid


@pytest.mark.parametrize(
    ("name", "code", "problems"),
    [
        ("😀" * 255, "c" * 50, []),
        ("", "", []),
        ("n" * 255 + " ", None, ["name_too_long", "code_null"]),
        (None, "c" * 51, ["name_null", "code_too_long"]),
    ],
    ids=["longest", "empty", "long name", "long code"],
)
def test_concept_validation_errors(value_of, name, code, problems):
    assert (
        value_of(concepts.concept_validation_errors(text(name), text(code))) == problems
    )
    assert value_of(concepts.is_invalid_concept(text(name), text(code))) is bool(
        problems
    )


def test_words_tokenizes_entire_text(value_of):
    assert value_of(words(text(' Étude\t"late form", 57.5'))) == [
        "étude",
        "late",
        "form",
        "57",
        "5",
    ]
    assert value_of(words(text("x " * 5000 + "end")))[-1] == "end"
    assert value_of(words(text(None))) == []
