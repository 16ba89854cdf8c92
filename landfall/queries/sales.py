"""Queries that turn the exported feeds into typed, current and historical sales tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall import feeds
from landfall.functions.values import as_id
from landfall.operators.bags import compare_row_counts
from landfall.operators.versions import current_rows
from landfall.plans import current, sales, sample, typed
from landfall.sources.exports import landed_before, read_feed, read_feeds
from landfall.sources.tables import Database


def invoice_line_typed(
    spark: SparkSession, export_dir: str, database: Database | None = None
) -> DataFrame:
    """Write typed invoice lines, listing the fields that failed to parse in each row."""
    database = database or Database.scratch(spark)
    invoice_lines_df = read_feed(spark, export_dir, feeds.INVOICE_LINE)
    table = typed.write_typed_table(
        database, invoice_lines_df, feeds.INVOICE_LINE, typed.INVOICE_LINE_PARSERS
    )
    return table.read().drop("as_sent")


def invoice_delivery_events(spark: SparkSession, export_dir: str) -> DataFrame:
    """Explode each invoice's embedded JSON into one row per delivery event."""
    return typed.explode_delivery_events(read_feed(spark, export_dir, feeds.INVOICE))


def invoice_upsert(
    spark: SparkSession,
    export_dir: str,
    database: Database | None = None,
    cut_off: date = date(2016, 6, 15),
) -> DataFrame:
    """Upsert invoices landed before `cut_off`, then the rest, into one current row per invoice."""
    database = database or Database.scratch(spark)
    invoices_df = read_feed(spark, export_dir, feeds.INVOICE)
    before_cut_off = landed_before(cut_off)
    current.upsert(
        database, feeds.INVOICE, "invoice_id", invoices_df.filter(before_cut_off)
    )
    return current.upsert(
        database, feeds.INVOICE, "invoice_id", invoices_df.filter(~before_cut_off)
    ).read()


def customer_history(
    spark: SparkSession,
    export_dir: str,
    database: Database | None = None,
    cut_off: date = date(2014, 1, 1),
) -> DataFrame:
    """Write gapless SCD2 customer history from versions landed before `cut_off`; merge the rest."""
    database = database or Database.scratch(spark)
    customers_df = read_feed(spark, export_dir, feeds.CUSTOMER)
    before_cut_off = landed_before(cut_off)
    current.merge_customer_history(database, customers_df.filter(before_cut_off))
    return current.merge_customer_history(
        database, customers_df.filter(~before_cut_off)
    ).read()


def customer_reload_changes(
    spark: SparkSession, export_dir: str, cut_off: date = date(2014, 1, 1)
) -> DataFrame:
    """Report which customers and fields a reload would change from the snapshot at `cut_off`."""
    customers_df = read_feed(spark, export_dir, feeds.CUSTOMER)
    return current.find_changed_fields(
        customers_df, feeds.CUSTOMER, "customer_id", landed_before(cut_off)
    )


def customer_dimension(
    spark: SparkSession, export_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the customer dimension: one current row per customer, with its category name."""
    database = database or Database.scratch(spark)
    dimension_df = sales.customer_dimension(
        read_feed(spark, export_dir, feeds.CUSTOMER),
        read_feed(spark, export_dir, feeds.CUSTOMER_CATEGORY),
    )
    return database.table("customer_dimension").replace(dimension_df).read()


def customer_bill_to_roots(spark: SparkSession, export_dir: str) -> DataFrame:
    """Resolve each customer's root bill-to account, flagging cycles and dangling references."""
    return sales.resolve_bill_to_roots(read_feed(spark, export_dir, feeds.CUSTOMER))


def stock_item_dimension(
    spark: SparkSession, export_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the stock item dimension: one current row per item, with its stock group names."""
    database = database or Database.scratch(spark)
    dimension_df = sales.stock_item_dimension(
        read_feed(spark, export_dir, feeds.STOCK_ITEM),
        read_feed(spark, export_dir, feeds.STOCK_ITEM_GROUP),
        read_feed(spark, export_dir, feeds.STOCK_GROUP),
    )
    return database.table("stock_item_dimension").replace(dimension_df).read()


def stock_item_attributes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Parse the origin and tags from each current stock item's JSON fields."""
    items_df = read_feed(spark, export_dir, feeds.STOCK_ITEM)
    return typed.parse_item_attributes(
        current_rows(
            items_df, feeds.STOCK_ITEM, "stock_item_id", typed.ITEM_JSON_FIELDS
        )
    )


def sales_fact(
    spark: SparkSession, export_dir: str, database: Database | None = None
) -> DataFrame:
    """Write one fact row per current invoice line, with its current invoice's customer and date."""
    database = database or Database.scratch(spark)
    fact_df = sales.sales_fact(
        read_feed(spark, export_dir, feeds.INVOICE_LINE),
        read_feed(spark, export_dir, feeds.INVOICE),
    )
    return database.table("sales_fact").replace(fact_df).read()


def monthly_sales_by_stock_group(spark: SparkSession, export_dir: str) -> DataFrame:
    """Aggregate sales by month and stock group, counting duplicate or corrected lines once."""
    return sales.aggregate_monthly_sales_by_stock_group(
        read_feed(spark, export_dir, feeds.INVOICE_LINE),
        read_feed(spark, export_dir, feeds.STOCK_ITEM_GROUP),
    )


def invoice_sample(
    spark: SparkSession,
    export_dir: str,
    database: Database | None = None,
    share: float = 0.1,
) -> DataFrame:
    """Write all rows and lines of a deterministic invoice sample, and return counts per invoice."""
    database = database or Database.scratch(spark)
    feed_dfs = read_feeds(spark, export_dir, (feeds.INVOICE, feeds.INVOICE_LINE))
    invoice_ids_df, line_invoice_ids_df = (
        table.read().select(as_id("InvoiceID").alias("invoice_id"))
        for table in sample.sample_by_id(
            database, feed_dfs, "InvoiceID", share
        ).values()
    )
    counts_df = compare_row_counts(invoice_ids_df, line_invoice_ids_df)
    return counts_df.toDF("invoice_id", "invoice_rows", "line_rows")
