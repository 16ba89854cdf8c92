"""Parse the numbered lines of landed files into records and fields.

Lines have ``file_path``, ``line_no`` (1-based) and ``line_text``. No operator here needs a whole
file in one partition, so one huge file is distributed across the cluster like many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    get,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    when,
)

from landfall.feeds import Feed
from landfall.functions import csv_text, paths
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import BLOCK_POSITIONS, with_exclusive_running_total

LINE_KEY_COLUMNS = ("file_path", "line_no")


def filter_month_csv_lines(
    lines: DataFrame, feeds: Sequence[Feed], all_years: bool = False
) -> DataFrame:
    """Keep the lines of ``.csv`` files located directly in the feeds' month folders."""
    return lines.filter(paths.is_month_csv(col("file_path"), feeds, all_years))


def get_body_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header line and add ``record``, the text without its line ending."""
    body = lines.filter(col("line_no") > 1)
    return body.withColumn("record", csv_text.strip_carriage_return(col("line_text")))


def get_records(lines: DataFrame) -> DataFrame:
    """Return the non-empty body lines."""
    return get_body_lines(lines.filter(is_record()))


def is_record() -> Column:
    """Return whether a line is a record, meaning it is neither the header nor empty."""
    return (col("line_no") > 1) & ~col("line_text").isin("", "\r")


def is_valid_record(feeds: Sequence[Feed]) -> Column:
    """Return whether a line has valid quoting and as many fields as its feed declares."""
    record = csv_text.strip_carriage_return(col("line_text"))
    return paths.feed_value_for_path(
        col("file_path"),
        feeds,
        lambda feed: csv_text.has_field_count(record, len(feed.fields)),
    )


def bind_fields(
    split_records: DataFrame, feed: Feed, indexes_col: str | None = None
) -> DataFrame:
    """Expand the ``fields`` array into the feed's columns, with file, line and partition year and month.

    Fields bind by position, unless `indexes_col` names an array of each field's 0-based index.
    """
    fields = (
        get("fields", get(indexes_col, index) if indexes_col else index).alias(field)
        for index, field in enumerate(feed.fields)
    )
    return split_records.select(*LINE_KEY_COLUMNS, *fields).withColumns(
        paths.extract_partition_columns(col("file_path"))
    )


def parse_records(
    records: DataFrame, feed: Feed, indexes_col: str | None = None
) -> DataFrame:
    """Split correctly quoted records into fields and bind them with `bind_fields`."""
    split_records = records.withColumn("fields", csv_text.split_fields(col("record")))
    return bind_fields(split_records, feed, indexes_col)


def parse_valid_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse the records that match the feed's field count, binding fields by position."""
    return parse_records(
        records.filter(csv_text.has_field_count(col("record"), len(feed.fields))), feed
    )


def get_malformed_records(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the records that `parse_valid_records` rejects, with ``reason`` and ``field_count``."""
    expected_count = paths.feed_value_for_path(
        col("file_path"), feeds, lambda feed: len(feed.fields)
    )
    return describe_malformed_records(
        records.filter(~is_valid_record(feeds)), expected_count
    )


def describe_malformed_records(
    malformed: DataFrame, expected_count: Column | int
) -> DataFrame:
    """Return the location, text, rejection reason and field count of each malformed record."""
    with_counts = malformed.withColumn(
        "field_count", csv_text.field_count(col("record"))
    )
    return with_counts.select(
        *LINE_KEY_COLUMNS,
        "line_text",
        rejection_reason(expected_count).alias("reason"),
        "field_count",
    )


def rejection_reason(expected_count: Column | int) -> Column:
    """Return the rejection reason for a record's ``field_count``, or null if it is valid."""
    actual_count = col("field_count")
    return (
        when(actual_count.isNull(), "bad_quoting")
        .when(actual_count < expected_count, "too_few_fields")
        .when(actual_count > expected_count, "too_many_fields")
    )


def mark_multiline_spans(
    lines: DataFrame, block_lines: int = BLOCK_POSITIONS
) -> DataFrame:
    """Mark the body lines that belong to a multiline record.

    Lines with an odd number of quotes alternately open and close such records, so their running
    count gives each record a ``span`` id within the file. It is null for single-line records.
    ``starts_quoted`` and ``ends_quoted`` flag lines that start or end inside a quoted field.
    """
    body = lines.filter(col("line_no") > 1).select(*LINE_KEY_COLUMNS, "line_text")
    has_odd_quotes = csv_text.has_odd_quotes(col("line_text"))
    with_counts = with_exclusive_running_total(
        body, *LINE_KEY_COLUMNS, has_odd_quotes, "odd_lines", block_lines
    )
    starts_quoted = col("odd_lines") % 2 == 1
    return with_counts.select(
        *body.columns,
        when(starts_quoted | has_odd_quotes, expr("odd_lines div 2")).alias("span"),
        starts_quoted.alias("starts_quoted"),
        (starts_quoted != has_odd_quotes).alias("ends_quoted"),
    )


def with_span_field_counts(marked_lines: DataFrame) -> DataFrame:
    """Return span lines from `mark_multiline_spans` with their record's ``first_line`` and ``field_count``.

    One unmatched quote extends a span to the end of its file, so spans are validated without
    concatenating their text: each line is padded with balancing quotes and validated on its own,
    and the results are aggregated per span.
    """
    span_lines = get_body_lines(marked_lines.filter(col("span").isNotNull()))
    balanced_line = concat_ws(
        "", when(col("starts_quoted"), '"'), "record", when(col("ends_quoted"), '"')
    )
    has_valid_quoting = (count("commas") == count("*")) & ~bool_and("ends_quoted")
    span_stats = (
        span_lines.withColumn("commas", csv_text.field_count(balanced_line) - 1)
        .groupBy("file_path", "span")
        .agg(
            F.min("line_no").alias("first_line"),
            when(has_valid_quoting, F.sum("commas") + 1)
            .try_cast("int")
            .alias("field_count"),
        )
    )
    return lookup_join(
        span_lines, span_stats, ["file_path", "span"], spread_by="line_no"
    )


def assemble_multiline_records(span_lines: DataFrame) -> DataFrame:
    """Concatenate the lines of validated spans into records.

    Pass only spans that should each be collected into one row. Lines missing from a span are
    treated as empty.
    """

    def prepend_newlines(line: Column, index: Column) -> Column:
        prev_line_no = coalesce(get("pieces", index - 1)["line_no"], line["line_no"])
        newlines = repeat(lit("\n"), (line["line_no"] - prev_line_no).cast("int"))
        return concat(newlines, line["record"])

    record = array_join(transform("pieces", prepend_newlines), "")
    return (
        span_lines.groupBy("file_path", "first_line")
        .agg(sort_array(collect_list(struct("line_no", "record"))).alias("pieces"))
        .select("file_path", col("first_line").alias("line_no"), record.alias("record"))
    )
