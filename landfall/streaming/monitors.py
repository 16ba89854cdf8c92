"""Streaming delivery monitors. Results are correct after every micro-batch, even with late data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from landfall.feeds import Feed
from landfall.functions.values import as_id, as_time, seconds_between
from landfall.operators.bags import cached, union_all
from landfall.operators.merge import by_id_range, merge, rewrite
from landfall.sources.tables import Database, IdempotencyKey
from landfall.streaming.runner import force_evaluation, start

LATE_AFTER_SECONDS = 168 * 3600
HEADER_DUE_SECONDS = 72 * 3600

_LANDING_YEAR_PARTITION_EXPR = "year(landed_day)"
_FILE_KEY = ("feed", "landed_day", "file_id")
_COUNT_COLUMNS = ("row_count", "late_rows", "untimed_rows")


def monitor_landings(
    database: Database, feeds: Mapping[Feed, DataFrame], every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_landings``: row, file, late and missing-timestamp counts per feed and day.

    A file's rows may span micro-batches, so distinct file counts are not additive. ``landed_files``
    stores per-file counts, and the affected year partitions are re-aggregated from it.
    """
    counts_df = union_all(
        _row_counts(feed, stream_df) for feed, stream_df in feeds.items()
    )
    database.table("landed_files").create_if_missing(
        counts_df.schema, _LANDING_YEAR_PARTITION_EXPR
    )
    database.table("daily_landings").create_if_missing(
        _aggregate_daily_counts(counts_df).schema, _LANDING_YEAR_PARTITION_EXPR
    )

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        landed_files = database.table("landed_files")
        with cached(batch_df):
            affected_years = merge(
                landed_files, batch_df, _merge_file_counts, idempotency_key
            )
        daily_counts_df = _aggregate_daily_counts(landed_files.read(affected_years))
        rewrite(
            database.table("daily_landings"),
            affected_years,
            daily_counts_df,
            idempotency_key,
        )

    return start(database, "daily_landings", counts_df, write_batch, every)


def flag_missing_invoices(
    database: Database,
    lines_df: DataFrame,
    invoices_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``overdue_invoices``: invoices that have lines but a late or missing header.

    A stream-stream join would keep every line in state and require a watermark. Aggregating the
    union of both streams keeps only three values per invoice. If a header turns out to have landed
    on time, its invoice is removed from the table.
    """
    invoice_id = as_id("InvoiceID").alias("invoice_id")
    arrivals_df = union_all(
        [
            lines_df.select(invoice_id, col("landed_at").alias("line_at")),
            invoices_df.select(invoice_id, col("landed_at").alias("invoice_at")),
        ]
    )
    invoice_state_df = (
        arrivals_df.filter(isnotnull("invoice_id"))
        .groupBy("invoice_id")
        .agg(
            F.min("line_at").alias("first_line_at"),
            F.min("invoice_at").alias("invoice_at"),
            count("line_at").alias("line_rows"),
        )
    )
    database.table("overdue_invoices").create_if_missing(
        invoice_state_df.schema, by_id_range("invoice_id")
    )

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(batch_df):
            force_evaluation(batch_df)
            merge(
                database.table("overdue_invoices"),
                batch_df,
                _refresh_overdue_invoices,
                idempotency_key,
                "invoice_id",
            )

    return start(database, "overdue_invoices", invoice_state_df, write_batch, every)


def _row_counts(feed: Feed, df: DataFrame) -> DataFrame:
    delay = seconds_between(as_time(feed.version_time), col("landed_at"))
    return df.withColumn("is_late", delay > LATE_AFTER_SECONDS).select(
        lit(feed.name).alias("feed"),
        to_date("landed_at").alias("landed_day"),
        "file_id",
        lit(1).cast("bigint").alias("row_count"),
        col("is_late").eqNullSafe(True).cast("bigint").alias("late_rows"),
        isnull("is_late").cast("bigint").alias("untimed_rows"),
    )


def _merge_file_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy(*_FILE_KEY)
        .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
    )


def _aggregate_daily_counts(file_counts_df: DataFrame) -> DataFrame:
    return file_counts_df.groupBy("feed", "landed_day").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("file_count"),
        F.sum("late_rows").alias("late_rows"),
        F.sum("untimed_rows").alias("untimed_rows"),
    )


def _refresh_overdue_invoices(flagged: DataFrame, changed: DataFrame) -> DataFrame:
    delay = seconds_between(col("first_line_at"), col("invoice_at"))
    is_overdue = (col("line_rows") > 0) & (
        delay.isNull() | (delay > HEADER_DUE_SECONDS)
    )
    unchanged_df = flagged.join(changed.select("invoice_id"), "invoice_id", "left_anti")
    return unchanged_df.unionByName(changed.filter(is_overdue))
