"""Audits of landed data: duplicate ids, orphaned foreign keys, gaps and misplaced rows.

Every audit aggregates by key before comparing, so a skewed key reaches a join as a single row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    sequence,
    split,
    when,
    zeroifnull,
)

from landfall import feeds as known
from landfall.feeds import PARTITION_COLUMNS, Feed
from landfall.functions.values import as_date, as_id, row_digest
from landfall.operators.bags import compare_row_counts, union_all
from landfall.sources import files
from landfall.sources.tables import Database


class ForeignKey(NamedTuple):
    """A field that references the id of a row in the `parent` feed."""

    feed: Feed
    field: str
    parent: Feed


FOREIGN_KEYS = (
    ForeignKey(known.INVOICE_LINE, "InvoiceID", known.INVOICE),
    ForeignKey(known.INVOICE_LINE, "StockItemID", known.STOCK_ITEM),
    ForeignKey(known.INVOICE, "CustomerID", known.CUSTOMER),
    ForeignKey(known.INVOICE, "BillToCustomerID", known.CUSTOMER),
    ForeignKey(known.CUSTOMER, "CustomerCategoryID", known.CUSTOMER_CATEGORY),
    ForeignKey(known.STOCK_ITEM_GROUP, "StockItemID", known.STOCK_ITEM),
    ForeignKey(known.STOCK_ITEM_GROUP, "StockGroupID", known.STOCK_GROUP),
)


def compute_control_totals(database: Database, feeds: Sequence[Feed]) -> DataFrame:
    """Compute a load's control totals: row, null and character counts per raw table partition."""

    def compute_row_metrics(feed: Feed) -> DataFrame:
        null_count_sql = " + ".join(f"int(`{field}` IS NULL)" for field in feed.fields)
        raw_df = database.table(feed.raw_name).read()
        return raw_df.select(
            lit(feed.raw_name).alias("raw_table"),
            *PARTITION_COLUMNS,
            expr(null_count_sql).alias("null_values"),
            length(concat_ws("", *feed.fields)).alias("characters"),
        )

    return (
        union_all(map(compute_row_metrics, feeds))
        .groupBy("raw_table", *PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.sum("null_values").alias("null_values"),
            F.sum("characters").alias("characters"),
        )
    )


def reconcile(landed_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Compare a raw table with the landed data row by row, and sum the differences per partition.

    Only each row's partition columns and digest are shuffled.
    """
    fields = [column for column in raw_df.columns if column not in PARTITION_COLUMNS]
    projection = (*PARTITION_COLUMNS, row_digest(fields).alias("digest"))
    count_diff = col("right_copies") - col("left_copies")
    return (
        compare_row_counts(landed_df.select(*projection), raw_df.select(*projection))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("left_copies").alias("landed_rows"),
            F.sum("right_copies").alias("raw_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("surplus_rows"),
        )
    )


def find_duplicate_ids(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find ids with more than one row. A ``version_count`` of 1 means exact duplicates."""
    keyed_df = union_all(
        df.select(
            lit(feed.name).alias("feed"),
            as_id(feed.id_field).alias("key_id"),
            row_digest(feed.fields).alias("version"),
            "file_id",
        )
        for feed, df in feed_dfs.items()
    )
    # Grouping sets shuffle each row twice; two distinct counts plus a plain count would shuffle
    # it three times.
    key_columns = ("feed", "key_id")
    return (
        keyed_df.filter(isnotnull("key_id"))
        .groupingSets(
            [(*key_columns, "version"), (*key_columns, "file_id")],
            *key_columns,
            "version",
            "file_id",
        )
        .count()
        .groupBy(*key_columns)
        .agg(
            F.sum(when(isnotnull("version"), col("count"))).alias("row_count"),
            count("version").alias("version_count"),
            count("file_id").alias("file_count"),
        )
        .filter(col("row_count") > 1)
    )


def find_orphaned_keys(
    feed_dfs: Mapping[Feed, DataFrame],
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Find foreign key values in loaded rows that have no loaded parent row.

    ``in_other_year`` indicates whether the parent row exists in a year that is not loaded.
    """
    child_keys_df = union_all(
        feed_dfs[feed]
        .filter(_is_loaded_year(feed))
        .select(
            lit(feed.name).alias("feed"),
            lit(field).alias("field"),
            lit(parent.name).alias("parent"),
            as_id(field).alias("id"),
        )
        for feed, field, parent in foreign_keys
    )
    parent_keys_df = union_all(
        feed_dfs[parent].select(
            lit(parent.name).alias("parent"),
            as_id(parent.id_field).alias("id"),
            _is_loaded_year(parent).alias("is_loaded"),
        )
        for parent in dict.fromkeys(key.parent for key in foreign_keys)
    )
    parents_df = parent_keys_df.groupBy("parent", "id").agg(
        bool_or("is_loaded").alias("is_loaded")
    )
    return (
        child_keys_df.filter(isnotnull("id"))
        .groupBy("feed", "field", "parent", "id")
        .agg(count("*").alias("row_count"))
        .join(parents_df, ["parent", "id"], "left")
        .filter(~col("is_loaded").eqNullSafe(True))
        .select(
            "feed",
            "field",
            col("id").alias("missing_id"),
            "row_count",
            isnotnull("is_loaded").alias("in_other_year"),
        )
    )


def count_misplaced_invoices(invoices_df: DataFrame) -> DataFrame:
    """Count invoices whose date is unparseable or falls outside their partition's month."""
    invoice_month = left(as_date("InvoiceDate").cast("string"), lit(len("YYYY-MM")))
    with_month_df = invoices_df.withColumn(
        "invoice_month", coalesce(invoice_month, lit("unreadable"))
    )
    year_month = split("invoice_month", "-").try_cast("array<bigint>")
    matches_partition = year_month == array(*PARTITION_COLUMNS).try_cast(
        "array<bigint>"
    )
    return (
        with_month_df.filter(~matches_partition)
        .groupBy(*PARTITION_COLUMNS, "invoice_month")
        .agg(
            count("*").alias("row_count"), count_distinct("file_id").alias("file_count")
        )
    )


def find_incomplete_invoices(
    invoices_df: DataFrame, invoice_lines_df: DataFrame
) -> DataFrame:
    """Find invoices whose distinct line count does not match the total in their header.

    Headers and lines are unioned and aggregated together to avoid an outer join.
    """
    headers_df = invoices_df.select(
        as_id("InvoiceID").alias("invoice_id"),
        (as_id("TotalDryItems") + as_id("TotalChillerItems")).alias("stated"),
        lit(True).alias("is_header"),
    )
    details_df = invoice_lines_df.select(
        as_id("InvoiceID").alias("invoice_id"), as_id("InvoiceLineID").alias("line_id")
    )
    expected = F.max("stated")
    actual = count_distinct("line_id")
    return (
        union_all([headers_df, details_df])
        .filter(isnotnull("invoice_id"))
        .groupBy("invoice_id")
        .agg(
            expected.alias("expected_lines"),
            actual.alias("found_lines"),
            when(count("is_header") == 0, "no_invoice")
            .when(expected.isNull(), "unknown_total")
            .when(actual < expected, "missing_lines")
            .when(actual > expected, "extra_lines")
            .alias("status"),
        )
        .filter(isnotnull("status"))
    )


def compute_monthly_coverage(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Summarize landed data per feed and calendar month, including empty months in the range.

    ``status`` is 'empty', 'loaded', or 'not_loaded' for a year that the feed's load does not read.
    """
    month_no = col("year").try_cast("int") * 12 + col("month").try_cast("int") - 1
    is_valid_month = col("year").rlike(r"\A[0-9]{4}\z") & col("month").rlike(
        r"\A(0?[1-9]|1[0-2])\z"
    )
    monthly_df = (
        union_all(
            df.filter(is_valid_month).select(
                lit(feed.name).alias("feed"),
                month_no.alias("month_no"),
                when(_is_loaded_year(feed), "loaded")
                .otherwise("not_loaded")
                .alias("status"),
                "file_id",
                "landed_at",
            )
            for feed, df in feed_dfs.items()
        )
        .groupBy("feed", "month_no", "status")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_id").alias("file_count"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    # The monthly totals are small and used twice; materialize them to avoid rescanning all feeds.
    monthly_df = files.materialize(
        monthly_df, files.new_work_folder(monthly_df.sparkSession, "coverage")
    )
    calendar_df = (
        monthly_df.agg(sequence(F.min("month_no"), F.max("month_no")).alias("months"))
        .select(explode("months").alias("month_no"))
        .withColumn("feed", explode(lit([feed.name for feed in feed_dfs])))
    )
    return calendar_df.join(monthly_df, ["feed", "month_no"], "left").select(
        "feed",
        expr(
            "format_string('%04d-%02d', month_no div 12, month_no % 12 + 1) AS folder_month"
        ),
        zeroifnull("row_count").alias("row_count"),
        zeroifnull("file_count").alias("file_count"),
        "last_landed_at",
        coalesce("status", lit("empty")).alias("status"),
    )


def _is_loaded_year(feed: Feed) -> Column:
    return col("year").isin(*feed.years)
