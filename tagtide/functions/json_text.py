"""Strict JSON parsing that accepts only a single well-formed document matching the schema.

By default, from_json accepts single quotes, NaN and trailing content, and returns partial results
on a type mismatch. To reject such input, the text is parsed inside an envelope whose final
sentinel field is reached only if exactly one complete value precedes it.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

# Randomised so that the input cannot forge the end of the envelope.
_SENTINEL = secrets.randbits(48)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Matches a JSON string. An unterminated one consumes the remaining input, keeping the scan linear.
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"


def _parse_strict_json(text: Column, data_type: str) -> Column:
    """Return a one-element array with the parsed value, or an empty array or null if invalid."""
    envelope = from_json(
        concat(lit('{"body":['), text, lit(f'],"seal":{_SENTINEL}}}')),
        f"body array<{data_type}>, seal bigint, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_body(parsed: Column) -> Column:
        is_complete = (parsed["seal"] == _SENTINEL) & (size(parsed["body"]) == 1)
        return when(is_complete & parsed["corrupt"].isNull(), parsed["body"])

    # Bind the envelope to a lambda variable so it is parsed once instead of once per field.
    return transform(array(envelope), extract_valid_body)[0]


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct with `schema`; null if malformed or on a type mismatch."""
    return get(_parse_strict_json(text, f"struct<{schema}>"), 0)


def is_valid_json(text: Column) -> Column:
    """Check whether the text is a single well-formed JSON value of any type."""
    return _parse_strict_json(text, "string").isNotNull()


def infer_field_types(text: Column, expected_fields: Sequence[str] = ()) -> Column:
    """Infer the type (`kind`) of each top-level `field` of a JSON object; null for non-objects.

    The types are null, boolean, integer (64-bit, with no fraction or exponent), number, string,
    array and object. Missing `expected_fields` are reported as absent. For duplicate keys, the
    last occurrence is used.

    Spark can return any value as text but strips the quotes from strings. Every string is therefore
    prefixed with a marker before parsing, to distinguish "1" from 1.
    """
    marked_json = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    entries = map_entries(get(_parse_strict_json(marked_json, "map<string,string>"), 0))

    def build_field_info(field: Column, rank: Column, json_type: Column) -> Column:
        return struct(field.alias("field"), rank.alias("age"), json_type.alias("kind"))

    def describe_entry(entry: Column, index: Column) -> Column:
        return build_field_info(
            substr(entry["key"], lit(2)), -index, _infer_json_type(entry["value"])
        )

    def deduplicate_fields(sorted_fields: Column) -> Column:
        def is_run_start(info: Column, index: Column) -> Column:
            return ~info["field"].eqNullSafe(get(sorted_fields, index - 1)["field"])

        return transform(
            F.filter(sorted_fields, is_run_start), lambda info: info.dropFields("age")
        )

    expected_names = lit(list(expected_fields)).cast("array<string>")
    defaults = transform(
        expected_names, lambda name: build_field_info(name, lit(1), lit("absent"))
    )
    sorted_fields = sort_array(concat(transform(entries, describe_entry), defaults))
    return transform(array(sorted_fields), deduplicate_fields)[0]


def _infer_json_type(value: Column) -> Column:
    """Infer a JSON value's type from its text, where strings are prefixed with the marker."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(
            value.rlike(r"\A-?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
            "integer",
        )
        .otherwise("number")
    )
