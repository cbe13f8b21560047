"""Column expressions for canonical JSON: sorted keys, no whitespace, and lossless number normalization."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_TOKEN = rf'"{_STRING_REST}|-?[0-9][-+.0-9eE]*+|[^"0-9-]++'
# Capture groups: sign, integer part, fraction and exponent.
_NUMBER = r"^(-?)([0-9]+)\.?([0-9]*)(?:[eE]([-+]?0*[0-9]{1,15}))?$"
# Numbers that would need more trailing or leading zeros than this use scientific notation.
_MAX_TRAILING_ZEROS, _MAX_LEADING_ZEROS = 20, 5


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` as a variant; null unless it is exactly one JSON value with no duplicate keys.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in an array
    with its own digest, which it cannot contain, and that digest must be parsed as the second element.
    """
    digest = F.sha2(text, 256)

    def extract_verified_value(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "string") == digest,
            F.try_variant_get(pair, "$[0]", "variant"),
        )

    return _bind_once(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))),
        extract_verified_value,
    )


def canonicalize_json(valid_json: Column) -> Column:
    """Return the canonical form of a valid JSON string.

    A round trip through a variant sorts keys and normalizes escapes, but would round long numbers. Numbers are
    therefore encoded as strings, with a one-letter type prefix on both numbers and strings to distinguish them.
    """
    tagged_json = F.array_join(
        F.transform(F.regexp_extract_all(valid_json, F.lit(_TOKEN), 0), _tag_token), ""
    )
    return F.regexp_replace(
        F.to_json(F.try_parse_json(tagged_json)),
        f'"n([^"]*+)"|(")s({_STRING_REST})',
        "$1$2$3",
    )


def _tag_token(token: Column) -> Column:
    tagged_string = F.concat(F.lit('"s'), F.substr(token, F.lit(2)))
    number = F.when(
        token.rlike("^[1-9][0-9]{0,20}$") | ~token.rlike(_NUMBER), token
    ).otherwise(_normalize_number(token))
    tagged_number = F.concat(F.lit('"n'), number, F.lit('"'))
    return (
        F.when(token.startswith('"'), tagged_string)
        .when(token.rlike("^[-0-9]"), tagged_number)
        .otherwise(token)
    )


def _normalize_number(number: Column) -> Column:
    """Normalize a number as text to avoid precision loss. ``point`` is the decimal point's offset in the digits."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, _NUMBER, group) for group in range(1, 5)
    )
    significant_digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    point_offset = (
        F.coalesce(exponent.try_cast("long"), F.lit(0))
        + F.length(significant_digits)
        - F.length(fraction)
    )

    def format_number(parts: Column) -> Column:
        digits, point = parts["digits"], parts["point"]
        num_digits, zero = F.length(digits), F.lit("0")
        mantissa = F.rtrim(F.overlay(digits, F.lit("."), 2, 0), F.lit("."))
        unsigned = (
            F.when(
                point.between(num_digits, num_digits + _MAX_TRAILING_ZEROS),
                F.rpad(digits, point.cast("int"), zero),
            )
            .when(
                point.between(1, num_digits),
                F.overlay(digits, F.lit("."), point.cast("int") + 1, 0),
            )
            .when(
                point.between(-_MAX_LEADING_ZEROS, 0),
                F.concat(F.lit("0."), F.repeat(zero, -point), digits),
            )
            .otherwise(F.concat(mantissa, F.lit("e"), (point - 1).cast("string")))
        )
        return F.when(num_digits == 0, zero).otherwise(F.concat(sign, unsigned))

    return _bind_once(
        F.struct(
            F.rtrim(significant_digits, F.lit("0")).alias("digits"),
            point_offset.alias("point"),
        ),
        format_number,
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
