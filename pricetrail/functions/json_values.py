"""Strict JSON parsing: a fast parse with an explicit schema, or a full parse into a variant.

Spark's parsers ignore trailing content after the first value. Both parsers here wrap the text in
an array that ends with a sentinel, which forces Spark to consume the entire input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    schema_of_variant,
    sha2,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# The sentinel is random, so input cannot forge it to close the array early and still appear valid.
_NUMBER_MARKER = uuid.uuid4().hex[-12:]

_NUMBER_PATTERN = r"(-?)(0|[1-9]\d*+)(?:\.(\d++))?+(?:[eE]([+-]?\d++))?+"
_NON_NUMBER_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)'


def decode(text: Column | str, fields: str) -> Column:
    """Parse only the given `name: type` fields, for `decoded_value` and `is_well_formed`."""
    wrapped = concat(lit('{"values":['), text, lit(f',{{"{_NUMBER_MARKER}":true}}]}}'))
    schema = f"values array<struct<{fields}, `{_NUMBER_MARKER}`: boolean>>, flaw string"
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def decoded_value(decoded: Column) -> Column:
    """Return the decoded fields, which are reliable only if `is_well_formed` is true."""
    return get(decoded["values"], 0).dropFields(f"`{_NUMBER_MARKER}`")


def is_well_formed(decoded: Column) -> Column:
    """Return false if the JSON is malformed or any value does not match the schema."""
    return (
        decoded["flaw"].isNull() & get(decoded["values"], 1)[_NUMBER_MARKER].isNotNull()
    )


def parse_strictly(text: Column | str) -> Column:
    """Parse the text into a variant, returning null unless it is exactly one JSON value."""
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_NUMBER_MARKER}"]')))
    return when(
        get_variant_field(wrapped, "$[1]", "string") == _NUMBER_MARKER,
        get_variant_field(wrapped, "$[0]"),
    )


def quote_numbers(text: Column | str) -> Column:
    """Quote each numeric literal in the JSON so that parsers cannot round or reformat it."""
    # Each match is anchored to the end of the previous one, so none can start inside a string.
    return regexp_replace(
        text,
        rf"\G({_NON_NUMBER_PATTERN}*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])",
        '$1"$2"',
    )


def canonical_json_hash(text: Column | str) -> Column:
    """Return a hash that matches only for equivalent JSON values, or null for invalid JSON.

    Key order, whitespace and escaping are ignored, duplicate keys take their last value, and
    numbers are compared by exact value.
    """

    def canonicalize(token: Column) -> Column:
        return when(
            token.rlike(rf"\A{_NUMBER_PATTERN}\z"), _canonical_number(token)
        ).otherwise(token)

    # A number that is used as a key keeps its colon, so that the text stays invalid.
    pattern = rf"(?s){_NON_NUMBER_PATTERN}++|[\d-][\d.eE+-]*+(?:\s*+:)?|.+"
    tokens = regexp_extract_all(text, lit(pattern), 0)
    normalized = array_join(transform(tokens, canonicalize), "")
    # Passing the normalized text as a lambda argument evaluates it once, however often it is used.
    return unhex(sha2(to_json(transform(array(normalized), parse_strictly)[0]), 256))


def _canonical_number(number: Column) -> Column:
    """Encode sign, significant digits and magnitude, prefixed to avoid matching a real string."""
    sign, integer, fraction, exponent = (
        regexp_extract(number, _NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer, fraction), lit("0"))
    power = when(exponent == "", "0").otherwise(exponent).try_cast("decimal(37,0)")
    magnitude = (power + length(digits) - length(fraction)).cast("string")
    encoded = coalesce(
        concat(sign, rtrim(digits, lit("0")), lit("@"), magnitude), number
    )
    return concat(
        lit(f'"{_NUMBER_MARKER}'), when(digits == "", "0").otherwise(encoded), lit('"')
    )


def get_variant_field(
    value: Column | str, path: str, target_type: str = "variant"
) -> Column:
    """Return the value at `path`, or null. A JSON null extracted as a variant is not SQL NULL."""
    return try_variant_get(value, path, target_type)


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    sql_type = regexp_extract(schema_of_variant(value), "[A-Z]+", 0)
    type_mapping = expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'ARRAY', 'array', "
        "'OBJECT', 'object', 'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number')"
    )
    return type_mapping[sql_type]


def is_container(value: Column) -> Column:
    """Return whether a variant is an object or an array."""
    return substring(schema_of_variant(value), 1, 6).isin("OBJECT", "ARRAY<")
