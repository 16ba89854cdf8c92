"""Parse typed values from raw strings.

Surrounding spaces are ignored. Input that does not match the documented format returns null instead
of raising, so one malformed value cannot fail a job. No result depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    ltrim,
    nullif,
    replace,
    rlike,
    sha2,
    substr,
    substring,
    substring_index,
    trim,
    unhex,
    when,
    xxhash64,
)

# Value formats used by the feeds.
ID = "[0-9]{1,18}"
INTEGER_PATTERN = "-?[0-9]{1,18}"
DECIMAL_PATTERN = INTEGER_PATTERN + r"\.[0-9]{1,18}"
AMOUNT_PATTERN = "-?[0-9]{1,15}(?:[.,][0-9]{1,3})?"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
NULL_TEXT = "NULL"
OPEN_END_TIMESTAMP = "9999-12-31 23:59:59"


def is_missing(text: Column | str) -> Column:
    """Check whether the value is null, empty, all spaces or the literal string NULL."""
    return coalesce(trim(text).isin("", NULL_TEXT), lit(True))


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the pattern, ignoring surrounding spaces."""
    return rlike(text, lit(rf"\A *+{pattern} *+\z"))


def as_id(text: Column | str) -> Column:
    """Parse 1 to 18 digits as a bigint, so ' 07' and '7' are the same ID."""
    return _trim_if_matches(text, ID).try_cast("bigint")


def as_integer(text: Column | str) -> Column:
    """Parse 1 to 18 digits with an optional minus sign as a bigint."""
    return _trim_if_matches(text, INTEGER_PATTERN).try_cast("bigint")


def as_amount(text: Column | str) -> Column:
    """Parse an exact amount with up to three digits after a decimal point or decimal comma."""
    return replace(_trim_if_matches(text, AMOUNT_PATTERN), lit(","), lit(".")).try_cast(
        "decimal(18,3)"
    )


def as_date(text: Column | str) -> Column:
    """Parse a YYYY-MM-DD date. Invalid dates such as '2013-02-30' return null."""
    return _trim_if_matches(text, DATE_PATTERN).try_cast("date")


def as_time(text: Column | str) -> Column:
    """Parse a valid YYYY-MM-DD HH:MM:SS string as a timestamp without time zone."""
    return _trim_if_matches(text, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def kind_of(text: Column) -> Column:
    """Infer the type as 'integer', 'decimal', 'date', 'time' or 'text', or null if missing.

    Cheap checks run first, so most values need only one regex match and plain words need none.
    """
    return (
        when(is_missing(text), None)
        .when(~substring(ltrim(text), 1, 1).between("-", "9"), "text")
        .when(text.contains(":") & as_time(text).isNotNull(), "time")
        .when(text.contains(".") & matches_pattern(text, DECIMAL_PATTERN), "decimal")
        .when(matches_pattern(text, INTEGER_PATTERN), "integer")
        .when(as_date(text).isNotNull(), "date")
        .otherwise("text")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds, including fractions, between two timestamps without time zone."""
    return (end - start).cast("decimal(18,6)")


def row_hash(columns: Iterable[Column | str]) -> Column:
    """Compute a fast 64-bit row hash. Unlike plain `xxhash64`, it is sensitive to null position."""
    return xxhash64(*(xxhash64(column) for column in columns))


def checksum(columns: Iterable[Column | str]) -> Column:
    """Aggregate rows into an order-independent checksum that is sensitive to duplicates."""
    return F.sum(row_hash(columns).cast("decimal(38,0)"))


def row_digest(columns: Sequence[str]) -> Column:
    """Hash string columns to a 16-byte SHA-256 prefix that replaces a wide row in a shuffle.

    The delimiter and null marker are bytes that never occur in UTF-8, so distinct rows serialize
    differently. Across a trillion rows, the probability of any collision is about 1e-15.
    """
    null_safe_exprs = ", ".join(
        f"ifnull(`{column}`, string(X'FE'))" for column in columns
    )
    serialized = expr(f"concat_ws(string(X'FF'), {null_safe_exprs})")
    return unhex(substring(sha2(serialized, 256), 1, 32))


def pack_columns(columns: Sequence[str]) -> Column:
    """Pack string columns into one string that sorts like their struct but is smaller to shuffle.

    Values are NUL-delimited. Null is encoded as an empty string; other values are prefixed with
    U+0001 and use order-preserving escapes for both control characters.
    """

    def encode_column(column: str) -> Column:
        escaped = _replace_literal(
            _replace_literal(col(column), "\1", "\1\2"), "\0", "\1\1"
        )
        return coalesce(concat(lit("\1"), escaped), lit(""))

    return concat_ws("\0", *map(encode_column, columns))


def unpack_column(text: Column | str, index: int) -> Column:
    """Decode the value at the zero-based `index` of a `pack_columns` string."""
    encoded = substring_index(substring_index(text, "\0", index + 1), "\0", -1)
    escaped = substr(nullif(encoded, lit("")), lit(2))
    return _replace_literal(_replace_literal(escaped, "\1\1", "\0"), "\1\2", "\1")


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _trim_if_matches(text: Column | str, pattern: str) -> Column:
    return when(matches_pattern(text, pattern), trim(text))
