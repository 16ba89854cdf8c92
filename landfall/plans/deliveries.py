"""Load unvalidated deliveries from numbered lines, so errors can be traced to a file and line.

Strict loads reject an entire feed if any record is malformed. The other loads overwrite
``raw_<feed>`` with the valid records, each with its file and line, and ``quarantine_<feed>`` with
the rest. The quarantine table is written first, so loaded rows are never visible before the
corresponding rejected records.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    bool_and,
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    transform,
    when,
)

from landfall.feeds import FEEDS, Feed
from landfall.functions import csv_text, paths
from landfall.operators import records
from landfall.operators.bags import create_literal_df
from landfall.operators.joins import lookup_join
from landfall.operators.records import LINE_KEY_COLUMNS
from landfall.sources import files
from landfall.sources.tables import Database, StoredTable

log = logging.getLogger(__name__)


class BadRecord(Exception):
    """Raised when a strict load encounters a record that it cannot parse."""


def load_strictly(database: Database, lines: DataFrame, feed: Feed) -> StoredTable:
    """Overwrite the raw table with the feed's records, then append a second copy of them.

    Every record is validated before anything is written. Raises `BadRecord` if any
    record is malformed.
    """
    records_df = records.get_records(records.filter_month_csv_lines(lines, [feed]))
    if malformed := records.get_malformed_records(records_df, [feed]).first():
        raise BadRecord(
            f"{malformed.file_path}, line {malformed.line_no}: {malformed.reason}"
        )
    return _overwrite_and_append(database, records_df, feed)


def load_all_strictly(
    database: Database, lines: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Load every feed that passes validation, and report the status of all feeds.

    A feed reads the same files as its external table would: all non-hidden files under the month
    folders of its configured years. All feeds are validated in a single pass over the lines.
    Returns ``feed``, ``file_count``, ``status`` ('no_files', 'bad_path', 'bad_record' or
    'loaded') and, if loaded, ``raw_rows``.
    """
    path = col("file_path")
    file_status_df = (
        lines.filter(paths.is_in_external_table(path, feeds))
        .groupBy("file_path")
        .agg(
            bool_or(records.is_record() & ~records.is_valid_record(feeds)).alias(
                "has_bad_record"
            )
        )
    )
    feed_status_df = file_status_df.groupBy(
        paths.feed_value_for_path(path, feeds, lambda feed: feed.name)
    ).agg(
        F.count("*"),
        when(
            ~bool_and(paths.feed_value_for_path(path, feeds, _is_in_month_folder)),
            "bad_path",
        )
        .when(bool_or("has_bad_record"), "bad_record")
        .otherwise("loaded"),
    )
    validation_results = {
        name: (file_count, status)
        for name, file_count, status in feed_status_df.collect()
    }

    report_rows = []
    for feed in feeds:
        file_count, status = validation_results.get(feed.name, (0, "no_files"))
        raw_row_count = None
        if status == "loaded":
            records_df = records.get_records(
                lines.filter(paths.is_in_external_table(path, [feed]))
            )
            raw_row_count = (
                _overwrite_and_append(database, records_df, feed).read().count()
            )
        report_rows.append((feed.name, file_count, status, raw_row_count))
    schema = "feed string, file_count bigint, status string, raw_rows bigint"
    return create_literal_df(database.spark, report_rows, schema)


def load_tolerantly(
    database: Database, lines: DataFrame, feed: Feed, all_years: bool = False
) -> StoredTable:
    """Load valid records by column position and quarantine malformed ones, without a shuffle."""
    records_df = records.get_records(
        records.filter_month_csv_lines(lines, [feed], all_years)
    )
    valid_df = records.parse_valid_records(records_df, feed)
    malformed_df = records.get_malformed_records(records_df, [feed])
    return _write_raw_and_quarantine(database, feed, valid_df, malformed_df)


def load_by_header(database: Database, lines: DataFrame, feed: Feed) -> StoredTable:
    """Load files with reordered or extra columns, mapping fields by header name.

    A file whose header does not contain every declared field exactly once is skipped, and listed
    in ``skipped_files_<feed>`` with the offending fields. Undeclared columns are dropped.
    """
    lines = records.filter_month_csv_lines(lines, [feed])
    declared_fields = lit(list(feed.fields))
    headers_df = (
        lines.filter(col("line_no") == 1)
        .withColumn(
            "names", csv_text.header_names(csv_text.ascii_lower(col("line_text")))
        )
        .select(
            "file_path",
            size("names").alias("width"),
            transform(declared_fields, _index_in_header).alias("indexes"),
            F.filter(declared_fields, lambda field: _count_in_header(field) != 1).alias(
                "unclear_fields"
            ),
        )
    )
    has_valid_header = size("unclear_fields") == 0
    with files.scratch_folder(database.spark, "headers") as folder:
        # Materialize the headers so they are computed once and Spark can tell whether they are
        # small enough to broadcast.
        headers_df = files.materialize(headers_df, folder)
        skipped_df = headers_df.filter(~has_valid_header).select(
            "file_path", "unclear_fields"
        )
        _quarantine_rows(database.table(f"skipped_files_{feed.name}"), skipped_df)

        layouts_df = headers_df.filter(has_valid_header).drop("unclear_fields")
        joined_df = lookup_join(
            records.get_records(lines),
            layouts_df,
            ["file_path"],
            "line_no",
            how="inner",
            counted_in=lines,
        )
        record = col("record")
        header_width = col("width")
        declared_width = len(feed.fields)
        is_valid = when(
            header_width == declared_width,
            csv_text.has_field_count(record, declared_width),
        ).otherwise(csv_text.field_count(record).eqNullSafe(header_width))
        valid_df = records.parse_records(joined_df.filter(is_valid), feed, "indexes")
        return _write_raw_and_quarantine(
            database,
            feed,
            valid_df,
            records.describe_malformed_records(
                joined_df.filter(~is_valid), header_width
            ),
        )


def load_multiline(database: Database, lines: DataFrame, feed: Feed) -> StoredTable:
    """Load files whose quoted fields may span multiple lines.

    Unlike Spark's ``multiLine`` mode, this is not limited to one task per file. A record takes the
    number of its first line. Malformed records are quarantined line by line, with ``first_line``
    identifying the lines that belong to the same record.
    """
    field_count = len(feed.fields)
    with files.scratch_folder(database.spark, "spans") as folder:
        marked_df = files.materialize(
            records.mark_multiline_spans(records.filter_month_csv_lines(lines, [feed])),
            folder,
        )
        single_line_df = records.get_records(marked_df.filter(isnull("span")))
        fragments_df = records.with_span_field_counts(marked_df).withColumn(
            "reason", records.rejection_reason(field_count)
        )

        multiline_df = records.assemble_multiline_records(
            fragments_df.filter(isnull("reason"))
        )
        valid_df = records.parse_valid_records(
            single_line_df.select(*multiline_df.columns).unionByName(multiline_df), feed
        )
        malformed_lines_df = records.get_malformed_records(
            single_line_df, [feed]
        ).withColumn("first_line", col("line_no"))
        malformed_fragments_df = fragments_df.filter(isnotnull("reason")).select(
            *malformed_lines_df.columns
        )
        return _write_raw_and_quarantine(
            database,
            feed,
            valid_df,
            malformed_lines_df.unionByName(malformed_fragments_df),
        )


def get_quarantine_table(database: Database, feed: Feed) -> StoredTable:
    """Return ``quarantine_<feed>``, with each rejected record's location, text and reason."""
    return database.table(f"quarantine_{feed.name}")


def _is_in_month_folder(feed: Feed) -> Column:
    return col("file_path").rlike(
        rf"\A{re.escape(feed.folder)}/year=[^/]*/month=[^/]*/[^/]+\z"
    )


def _index_in_header(field: Column) -> Column:
    return array_position("names", lower(field)).cast("int") - 1


def _count_in_header(field: Column) -> Column:
    return size("names") - size(array_remove("names", lower(field)))


def _overwrite_and_append(
    database: Database, records_df: DataFrame, feed: Feed
) -> StoredTable:
    raw_table = database.table(feed.raw_name).replace(
        records.parse_records(records_df, feed).drop(*LINE_KEY_COLUMNS)
    )
    # The lines are an immutable snapshot, so the second copy does not need to be parsed again.
    return raw_table.append(raw_table.read())


def _write_raw_and_quarantine(
    database: Database, feed: Feed, valid_df: DataFrame, malformed_df: DataFrame
) -> StoredTable:
    _quarantine_rows(get_quarantine_table(database, feed), malformed_df)
    return database.table(feed.raw_name).replace(valid_df)


def _quarantine_rows(table: StoredTable, df: DataFrame) -> None:
    if count := table.replace(df).read().count():
        log.warning("%d set aside in %s", count, table.name)
