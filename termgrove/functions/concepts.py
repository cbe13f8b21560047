"""Concept validation rules, and expressions for node external ids, labels and predicates."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum concept name and code lengths, in characters, that an import accepts.
MAX_NAME_LENGTH = 255
MAX_CODE_LENGTH = 50

# Downstream consumers of the tree depend on these formats. In a predicate, "@" is a placeholder for the fact table.
EXTERNAL_ID_PREFIX = "OMOP:"
PREDICATE_FORMAT = (
    "EXISTS (SELECT 1 FROM concept_ancestor ca "
    "WHERE ca.descendant_concept_id = @.%s AND ca.ancestor_concept_id = %s)"
)
IDENTIFIER_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"
READABLE_NAME_PATTERN = "[0-9A-Za-z]"

_PREDICATE_PATTERN = rf"\A{re.escape(PREDICATE_FORMAT)}\z" % (
    f"({IDENTIFIER_PATTERN})",
    "(-?[0-9]+)",
)
_EXTERNAL_ID_PATTERN = rf"(?i)\A{EXTERNAL_ID_PREFIX}(0|-?[1-9][0-9]*):"


def concept_validation_errors(name: Column | str, code: Column | str) -> Column:
    """Return an array of the validation errors that block a concept's import; empty if it is valid."""
    return F.array_compact(
        F.array(
            _field_validation_error(name, "name", MAX_NAME_LENGTH),
            _field_validation_error(code, "code", MAX_CODE_LENGTH),
        )
    )


def is_invalid_concept(name: Column | str, code: Column | str) -> Column:
    """Check whether a concept's name or code is null or too long."""
    first_error = F.coalesce(
        _field_validation_error(name, "name", MAX_NAME_LENGTH),
        _field_validation_error(code, "code", MAX_CODE_LENGTH),
    )
    return first_error.isNotNull()


def _field_validation_error(text: Column | str, field: str, max_length: int) -> Column:
    return F.when(F.isnull(text), f"{field}_null").when(
        F.length(text) > max_length, f"{field}_too_long"
    )


def is_identifier(text: Column | str) -> Column:
    """Check whether ``text`` is safe to interpolate into a predicate as a column name."""
    return F.coalesce(text, F.lit("")).rlike(rf"\A{IDENTIFIER_PATTERN}\z")


def external_id(concept_id: Column, code: Column) -> Column:
    """Build ``OMOP:<concept id>:<code>``, the natural key that nodes use to reference their concept."""
    return F.concat(
        F.lit(EXTERNAL_ID_PREFIX), concept_id.cast("string"), F.lit(":"), code
    )


def extract_external_concept_id(external_id_column: Column | str) -> Column:
    """Extract the concept id from an external id; null if the format does not match."""
    return F.regexp_extract(external_id_column, _EXTERNAL_ID_PATTERN, 1).try_cast(
        "bigint"
    )


def extract_external_code(external_id_column: Column | str) -> Column:
    """Extract the concept code from an external id; empty if the format does not match."""
    return F.regexp_extract(external_id_column, f"(?s){_EXTERNAL_ID_PATTERN}(.*)", 2)


def is_readable(name: Column | str) -> Column:
    """Check whether a name contains an ASCII letter or digit, which excludes placeholders such as ``---``."""
    return F.coalesce(name, F.lit("")).rlike(READABLE_NAME_PATTERN)


def display_name(name: Column, code: Column) -> Column:
    """Return a node's label: the concept's untrimmed name if it is readable, otherwise its code."""
    return F.when(is_readable(name), name).otherwise(code)


def display_text(prefix: Column, label: Column) -> Column:
    """Concatenate the prefix and label without a separator; null if the prefix is null."""
    return F.concat(prefix, label)


def membership_predicate(fact_column: Column, concept_id: Column) -> Column:
    """Build the SQL predicate that selects facts whose ``fact_column`` is a descendant of the concept."""
    prefix, middle, suffix = (
        F.lit(fragment) for fragment in PREDICATE_FORMAT.split("%s")
    )
    return F.concat(prefix, fact_column, middle, concept_id.cast("string"), suffix)


def extract_predicate_column(predicate: Column | str) -> Column:
    """Extract the fact column name from a membership predicate; empty for hand-written SQL."""
    return F.regexp_extract(predicate, _PREDICATE_PATTERN, 1)


def extract_predicate_concept_id(predicate: Column | str) -> Column:
    """Extract the concept id from a membership predicate; null if there is no valid concept id."""
    return F.regexp_extract(predicate, _PREDICATE_PATTERN, 2).try_cast("bigint")
