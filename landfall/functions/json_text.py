"""Strict parsing of JSON stored in string columns.

Spark's variant parser rejects objects with duplicate keys, and `from_json` does not report whether
a value was a string. Every string is therefore prefixed with a sentinel before `from_json` runs. A
*tagged value* is either the sentinel plus a string's content, or the tagged JSON of any other type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
    xxhash64,
)

# Valid JSON never starts with this character.
_SENTINEL = "s"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json(text: Column) -> Column:
    """Parse text into a tagged value, or return null unless it is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    parsed as the first element of an array and accepted only if the second is an appended checksum.
    """
    tagged = regexp_replace(text, r'"((?:[^"\\]++|\\.)*+"?)', f'"{_SENTINEL}$1')
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit("["), tagged, lit(","), checksum, lit("]"))

    def unwrap_if_valid(pair: Column) -> Column:
        return when(get(pair, 1) == checksum, get(pair, 0))

    # Passing the result through a lambda lets it be used twice without being parsed twice.
    return transform(array(elements(wrapped)), unwrap_if_valid)[0]


def extract_members(value: Column, *keys: str) -> Column:
    """Extract keys as a struct of tagged values, with nulls for missing keys or non-objects.

    If a key is duplicated, its last occurrence is used.
    """
    tagged_schema = ", ".join(f"`{_SENTINEL}{key}` string" for key in keys)
    output_fields = ", ".join(f"`{key}`: string" for key in keys)
    return from_json(value, tagged_schema, _STRICT_JSON_OPTIONS).cast(
        f"struct<{output_fields}>"
    )


def elements(value: Column) -> Column:
    """Return the tagged values in a JSON array, or null if the value is not an array."""
    return from_json(value, "array<string>", _STRICT_JSON_OPTIONS)


def as_string(value: Column) -> Column:
    """Return a JSON string's content. Other types return null instead of being coerced."""
    return when(value.startswith(_SENTINEL), substr(value, lit(len(_SENTINEL) + 1)))


def extract_strings(value: Column) -> Column:
    """Return the string elements of a JSON array, or null if the value is not an array."""
    return array_compact(transform(elements(value), as_string))
