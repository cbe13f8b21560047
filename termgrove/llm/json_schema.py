"""JSON Schema validation implemented as column expressions over variant values."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECKED_KEYWORDS = frozenset(
    "type enum properties required additionalProperties items minItems maxItems "
    "minimum maximum minLength maxLength pattern".split()
)
_ANNOTATIONS = frozenset("$schema title description default examples format".split())
# The characters that the JSON text of each type can start with.
_FIRST_CHARACTERS = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}


def schema_violations(
    schema: Mapping[str, Any], value: Column, path: str = "$"
) -> Column:
    """Return a variant's ``schema`` violations as an array of ``path:keyword`` strings. A missing value has none.

    Raises ``ValueError`` if the schema contains an unsupported keyword.
    """
    if unsupported := schema.keys() - CHECKED_KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    json_text = F.to_json(value)

    def as_type(json_type: str, sql_type: str) -> Column:
        return F.when(is_type(json_type), F.try_variant_get(value, "$", sql_type))

    def is_type(json_type: str) -> Column:
        if json_type == "integer":
            return is_type("number") & (
                F.try_variant_get(value, "$", "double") % 1 == 0
            )
        return F.substring(json_text, 1, 1).isin(*_FIRST_CHARACTERS[json_type])

    fields = as_type("object", "map<string, variant>")
    items = as_type("array", "array<variant>")
    number = as_type("number", "double")
    string = as_type("string", "string")
    properties = schema.get("properties", {})
    additional_values = F.map_values(
        F.map_filter(fields, lambda name, _: ~name.isin(list(properties)))
    )
    violation_checks = {
        "type": lambda names: ~reduce(
            or_, map(is_type, [names] if isinstance(names, str) else names)
        ),
        "enum": lambda options: ~json_text.isin(
            [F.to_json(F.parse_json(F.lit(json.dumps(option)))) for option in options]
        ),
        "additionalProperties": lambda allowed: F.lit(allowed is False)
        & (F.size(additional_values) > 0),
        "minItems": lambda minimum: F.array_size(items) < minimum,
        "maxItems": lambda maximum: F.array_size(items) > maximum,
        "minimum": lambda minimum: number < minimum,
        "maximum": lambda maximum: number > maximum,
        "minLength": lambda minimum: F.length(string) < minimum,
        "maxLength": lambda maximum: F.length(string) > maximum,
        "pattern": lambda pattern: ~string.rlike(pattern),
    }
    direct_violations = [
        F.when(violation_checks[keyword](rule), f"{path}:{keyword}")
        for keyword, rule in schema.items()
        if keyword in violation_checks
    ]
    direct_violations += [
        F.when(~F.map_contains_key(fields, name), f"{path}.{name}:required")
        for name in schema.get("required", ())
    ]
    violations = [F.array_compact(F.array(*direct_violations).cast("array<string>"))]
    violations += [
        schema_violations(subschema, fields[name], f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    for keyword, values, path_suffix in (
        ("items", items, "[]"),
        ("additionalProperties", additional_values, ".*"),
    ):
        if isinstance(schema.get(keyword), Mapping):
            violations.append(
                _element_violations(schema[keyword], values, path + path_suffix)
            )
    return F.concat(*violations)


def _element_violations(schema: Mapping[str, Any], values: Column, path: str) -> Column:
    violations = F.flatten(
        F.transform(values, lambda value: schema_violations(schema, value, path))
    )
    return F.coalesce(F.array_distinct(violations), F.array())
