"""Strict JSON object parsing that preserves the type of each member.

Spark's JSON parser is lenient in ways that hide bad input: it coerces the number 12 to the string "12", and it
ignores trailing content after the first value. Two small rewrites of the input make it strict without leaving the JVM.
Every string is prefixed with a marker, so that a value's first character identifies its type. The input is also
wrapped in an array and followed by a sentinel, which only parses as two elements if the input was exactly one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    expr,
    from_json,
    get,
    least,
    lit,
    map_from_arrays,
    map_keys,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType

from stratamart.schemas import LONG, TEXT, TIME

_STRING_MARKER = "s"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_BRACKET_OR_REST = r'[\[\]{}]|(?:"(?:[^"\\]++|\\.)*+"?|[^\[\]{}"]++)++'
_ENVELOPE_SCHEMA = "whole array<struct<end: string>>, sealed array<map<string, string>>, unreadable string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
    **dict.fromkeys(["maxNestingDepth", "maxStringLen"], str(2**31 - 1)),
}
# The parser cannot stringify values with over 1,000 digits or nesting levels. Inputs below this byte size have none.
_PLAIN_BYTES = 1000
# More digits than any 64-bit integer has.
_MAX_DIGITS = 20

_INTEGER_PATTERN = r"\A-?\d+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def with_json_members(df: DataFrame, json_column: str, output_column: str) -> DataFrame:
    """Add `output_column` with the top-level members of `json_column`, or null unless it is exactly one valid object.

    The result is a map whose keys and string values carry the marker prefix. Read it with this module's other functions.
    """
    marked_json = regexp_replace(json_column, _STRING_TOKEN, f'"{_STRING_MARKER}$1')
    # For long inputs, the full document is only validated. Members are read from a copy with nested content stripped.
    is_long = octet_length(json_column) >= _PLAIN_BYTES
    full_json = when(is_long, _truncate_long_numbers(marked_json))
    shallow_json = _strip_nested_content(_truncate_long_numbers(marked_json))
    # The sentinel is the only member name without the marker prefix, so the input cannot spoof it.
    envelope = concat(
        *(lit('{"whole":['), full_json.otherwise("{}"), lit(',{"end":""}],')),
        *(
            lit('"sealed":['),
            when(is_long, shallow_json).otherwise(marked_json),
            lit(',{"end":""}]}'),
        ),
    )
    is_single_object = expr(
        "_parsed.unreadable IS NULL AND size(_parsed.whole) = 2 AND get(_parsed.whole, 1).end IS NOT NULL "
        "AND size(_parsed.sealed) = 2 AND map_contains_key(get(_parsed.sealed, 1), 'end')"
    )
    return (
        df.withColumn(
            "_parsed", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn(output_column, when(is_single_object, get("_parsed.sealed", 0)))
        .drop("_parsed")
    )


def get_member(members_column: str, name: str) -> Column:
    """Return the marker-encoded value of the member with exactly this name, or null if it is missing or JSON null."""
    return try_element_at(members_column, lit(_STRING_MARKER + name))


def deduplicate_members(members_column: str) -> Column:
    """Deduplicate members by name, keeping the first value, consistent with `get_member`."""
    names = array_distinct(map_keys(members_column))
    first_values = transform(names, lambda name: try_element_at(members_column, name))
    return when(
        size(names) < size(members_column), map_from_arrays(names, first_values)
    ).otherwise(col(members_column))


def json_type(value: Column) -> Column:
    """Return the value's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def as_text(value: Column) -> Column:
    """Strip the marker prefix from a member name or string value. Returns null for values of other types."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def as_type(value: Column, data_type: DataType) -> Column:
    """Parse the value as a string, 64-bit integer or timestamp without coercion. Returns null on a type mismatch."""
    if data_type == TEXT:
        return as_text(value)
    if data_type == LONG:
        return when(value.rlike(_INTEGER_PATTERN), value.try_cast(LONG))
    if data_type == TIME:
        return when(
            as_text(value).rlike(_TIMESTAMP_PATTERN), as_text(value).try_cast(TIME)
        )
    raise ValueError(f"Cannot read JSON values as {data_type.simpleString()}")


def _truncate_long_numbers(json_text: Column) -> Column:
    """Truncate long digit sequences outside strings. Numbers stay well formed, and out-of-range ones still overflow."""
    return regexp_replace(
        json_text, rf"({_STRING_TOKEN})|(\d{{{_MAX_DIGITS}}})\d++", "$1$3"
    )


def _strip_nested_content(json_text: Column) -> Column:
    """Remove the contents of nested arrays and objects, keeping only the top-level structure."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)
        output = when(
            least(acc["depth"], depth) <= 1, concat(acc["kept"], token)
        ).otherwise(acc["kept"])
        return struct(depth.alias("depth"), output.alias("kept"))

    tokens = regexp_extract_all(json_text, lit(_BRACKET_OR_REST), 0)
    return aggregate(
        tokens, expr("named_struct('depth', 0, 'kept', '')"), consume_token
    )["kept"]
