"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` accepts single quotes and trailing text, parses fractional numbers as doubles
and cannot distinguish the string ``"true"`` from the boolean ``true``. Any of these could corrupt a key or a
payout. These helpers handle those cases with built-in expressions, and only incur a second parse on
the rare inputs that need one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"-?+(?:0|[1-9]\d*+)"
NUMBER_PATTERN = rf"{INTEGER_PATTERN}(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Prefix of a number that may lose precision as a double: more than 15 digits, or an exponent.
_LOSSY_NUMBER_PATTERN = r"-?+(?:[\d.]{17}|[\d.]++[eE])"
# Prefix of a number that has been round-tripped through a double.
_FLOAT_PATTERN = r'^(?:-?\d++\.|"-?Infinity)'
_SUB_CENT_PATTERN = r"^-?\d++\.(?:\d{3}|\d++E)"
# A Unicode noncharacter. It is reserved for internal use, so it should not appear in source data.
_NUMBER_SENTINEL = "\ufdd0"


def parse_json_fields(
    text: Column, field_names: Sequence[str], amounts: Collection[str] = ()
) -> Column:
    """Parse top-level fields into a struct of strings, or return null if ``text`` is not a JSON object.

    Strings are unquoted and other values are returned as JSON text. Missing fields and JSON nulls
    become null. For duplicate keys, the last value wins. Numbers keep full precision, except that fields
    in ``amounts`` only need to round to the same cents, which avoids a second parse for most inputs.
    """
    schema = _build_string_schema(field_names)
    quoted = F.regexp_replace(
        text, rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({NUMBER_PATTERN})', '$1"$2"'
    )

    def restore_precision(parsed: Column) -> Column:
        lossy = {
            name: parsed[name].rlike(
                _SUB_CENT_PATTERN if name in amounts else _FLOAT_PATTERN
            )
            for name in field_names
        }

        def merge_exact_values(exact: Column) -> Column:
            return F.struct(
                *(
                    F.when(lossy[name], exact[name]).otherwise(parsed[name]).alias(name)
                    for name in field_names
                )
            )

        reparsed = _evaluate_once(
            _parse_strict(quoted, schema, field_names[0]), merge_exact_values
        )
        return F.when(reduce(or_, lossy.values()), reparsed).otherwise(parsed)

    return _evaluate_once(
        _parse_strict(text, schema, field_names[0]), restore_precision
    )


def parse_key_fields(valid_json: Column, field_names: Sequence[str]) -> Column:
    """Parse fields of known-valid JSON. Faster than :func:`parse_json_fields`, but exact only for strings and integers."""
    return F.when(
        valid_json.startswith("{"),
        F.from_json(valid_json, _build_string_schema(field_names)),
    )


def is_string_field(valid_json: Column, field_name: str) -> Column:
    """Return whether the field ``field_name`` of a JSON object is a string."""
    padded_name = " " + field_name.replace('"', '" ')
    return parse_key_fields(_pad_strings(valid_json), [padded_name])[
        padded_name
    ].startswith(" ")


def shape(text: Column) -> Column:
    """Return a JSON object's keys (``names``) and each value's first character (``initials``); null for other input.

    Payloads have few distinct shapes, so it is cheaper to group by shape before calling :func:`get_field_types`.
    """

    def build_shape(padded: Column) -> Column:
        first_chars = F.transform(
            F.map_values(padded), lambda value: F.substring(value, 1, 1)
        )
        return F.when(
            padded.isNotNull(),
            F.struct(
                F.json_object_keys(text).alias("names"), first_chars.alias("initials")
            ),
        )

    return _evaluate_once(
        _parse_strict(_pad_strings(text), "map<string, string>", "seal"), build_shape
    )


def get_field_types(object_shape: Column) -> Column:
    """Convert a :func:`shape` to an array of ``(field_name, json_type)``. Duplicate keys take the last value's type."""
    field_names = object_shape["names"]

    def build_field(name: Column, first_char: Column) -> Column:
        return F.struct(
            name.alias("field_name"), _infer_json_type(first_char).alias("json_type")
        )

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(field_names, index + 2, F.size(field_names)), field["field_name"]
        )

    return F.filter(
        F.zip_with(field_names, object_shape["initials"], build_field),
        is_last_occurrence,
    )


def array_length(text: Column) -> Column:
    """Return the length of a JSON array, or null if ``text`` is not a JSON array."""
    return F.array_size(_parse_strict(text, "array<string>"))


def elements(text: Column) -> Column:
    """Split a JSON array into the JSON text of each element, or return null if ``text`` is not a JSON array."""

    def serialize_elements(values: Column) -> Column:
        # Spark strips the quotes from string elements, so a string could be mistaken for an object.
        ambiguous = text.contains('"{') | text.contains('"\\u007')
        only_objects = ~ambiguous & F.forall(
            values,
            lambda value: value.startswith("{") & ~value.contains(_NUMBER_SENTINEL),
        )
        padded = _parse_strict(_pad_strings(text), "array<string>")
        return F.when(only_objects, values).otherwise(
            F.zip_with(values, padded, _element_to_text)
        )

    return _evaluate_once(
        _parse_strict(_quote_lossy_numbers(text), "array<string>"), serialize_elements
    )


def _build_string_schema(field_names: Sequence[str]) -> str:
    fields = (f"`{name.replace('`', '``')}`: string" for name in field_names)
    return f"struct<{', '.join(fields)}>"


def _parse_strict(
    text: Column, data_type: str, guard_field: str | None = None
) -> Column:
    """Parse all of ``text`` as one ``data_type`` value, or return null. For objects, pass any field as ``guard_field``.

    The parser stops after the first value, so the input is wrapped in an array between two guards: values of the same
    type that contain the input's hash. The input cannot forge a guard to close the array or open another, so only a
    single complete value preserves that structure. The hash is never used as a key because the parser caches field names.
    """
    schema = f"items array<{data_type}>, broken string"
    prefix, suffix, hash_key = (
        ("[", "]", 0)
        if guard_field is None
        else (f"{{{json.dumps(guard_field)}:", "}", guard_field)
    )

    def parse_with_guards(payload: Column) -> Column:
        checksum = F.xxhash64(payload).cast("string")
        guard = F.concat(F.lit(f'{prefix}"'), checksum, F.lit(f'"{suffix}'))
        envelope = F.concat(
            F.lit('{"items":['),
            guard,
            F.lit(","),
            payload,
            F.lit(","),
            guard,
            F.lit("]}"),
        )

        def unwrap_value(parsed: Column) -> Column:
            first, value, last = (F.get(parsed["items"], index) for index in range(3))
            guards_match = (
                (F.size(parsed["items"]) == 3)
                & (first[hash_key] == last[hash_key])
                & (last[hash_key] == checksum)
            )
            return F.when(parsed["broken"].isNull() & guards_match, value)

        return _evaluate_once(
            F.from_json(envelope, schema, _PARSER_OPTIONS), unwrap_value
        )

    return _evaluate_once(text, parse_with_guards)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _quote_lossy_numbers(text: Column) -> Column:
    """Encode numbers that may lose precision as sentinel-prefixed strings, which :func:`_element_to_text` decodes."""
    skip_pattern = rf'(?:[^"\d-]++|{_STRING_PATTERN}|(?!{_LOSSY_NUMBER_PATTERN}){NUMBER_PATTERN})*+'
    quoted = F.regexp_replace(
        text,
        rf"\G({skip_pattern})({NUMBER_PATTERN})(?!\s*+:)",
        f'$1"{_NUMBER_SENTINEL}$2"',
    )
    return F.when(text.rlike(rf"[:,\[]\s*+{_LOSSY_NUMBER_PATTERN}"), quoted).otherwise(
        text
    )


def _pad_strings(text: Column) -> Column:
    """Prefix every JSON string with a space to distinguish it from other value types after parsing.

    The space added after a closing quote is insignificant whitespace, so the structure is unchanged.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def _infer_json_type(first_char: Column) -> Column:
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _element_to_text(value: Column, padded: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(padded.startswith(" "), F.to_json(value.cast("variant")))
        .otherwise(
            F.regexp_replace(
                value, f'(?:^|"){_NUMBER_SENTINEL}({NUMBER_PATTERN})(?:"|$)', "$1"
            )
        )
    )
