"""Validate and split CSV records stored in string columns.

A valid field either contains no separators or double quotes, or is fully double-quoted with inner
quotes doubled. Spark's `from_csv` accepts records that break this rule, so it cannot detect
malformed ones. The patterns use possessive quantifiers, so they run in linear time and constant
stack space on fields of any length.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    when,
)

BYTE_ORDER_MARK = "\ufeff"
QUOTED_FIELD = '(?:"[^"]*+")++'


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def has_field_count(record: Column, count: int, separator: str = ",") -> Column:
    """Check whether the record has valid quoting and exactly `count` fields."""
    return record.rlike(record_pattern(count, separator))


def record_pattern(count: int | None, separator: str = ",") -> str:
    """Build a regex for correctly quoted records with `count` fields, or any number if None."""
    field = _field_pattern(separator)
    quantifier = "*" if count is None else f"{{{count - 1}}}"
    return rf"\A{field}(?:{re.escape(separator)}{field}){quantifier}+\z"


def field_count(record: Column, separator: str = ",") -> Column:
    """Return the field count, or null if the quoting is invalid. `has_field_count` is cheaper."""
    is_valid = record.rlike(record_pattern(None, separator))
    return when(is_valid, size(split_raw_fields(record, separator)))


def split_raw_fields(record: Column, separator: str = ",") -> Column:
    """Split a correctly quoted record into raw fields, leaving quotes for `unquoted` to remove."""
    escaped_sep = re.escape(separator)
    pattern = lit(f"{escaped_sep}({_field_pattern(separator)})")
    raw_fields = regexp_extract_all(concat(lit(separator), record), pattern)
    return when(record.contains('"'), raw_fields).otherwise(split(record, escaped_sep))


def split_fields(record: Column, separator: str = ",") -> Column:
    """Split a correctly quoted record into an array of unquoted values, without trimming.

    Unquoting in one loop rather than once per column keeps the generated code small enough for the
    JVM to compile.
    """
    return transform(split_raw_fields(record, separator), unquoted)


def unquoted(field: Column) -> Column:
    """Unquote a field. An empty field becomes null, while a quoted empty string stays empty."""
    inner = field.substr(lit(2), length(field) - 2)
    unescaped = replace(inner, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def has_odd_quotes(line: Column) -> Column:
    """Check for unbalanced quotes, meaning a quoted field starts or ends outside this line."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def header_names(line: Column) -> Column:
    """Parse column names from a header, stripping the BOM, line ending, spaces and quotes."""
    header = regexp_replace(strip_carriage_return(line), rf"\A{BYTE_ORDER_MARK}", "")
    return transform(split(header, ","), lambda name: btrim(name, lit(' "')))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only; `lower` would also convert homoglyphs such as the Kelvin sign."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _field_pattern(separator: str) -> str:
    return f'(?:{QUOTED_FIELD}|[^{re.escape(separator)}"]*+)'
