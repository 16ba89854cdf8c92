"""Current-state dimensions, facts and aggregates, built from exported feeds.

Each feed is deduplicated to one row per ID before any join, so duplicates and corrections never
cause join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    sort_array,
    struct,
    zeroifnull,
)

from landfall.feeds import (
    CUSTOMER,
    CUSTOMER_CATEGORY,
    INVOICE,
    INVOICE_LINE,
    STOCK_ITEM,
)
from landfall.functions.values import as_amount, as_date, as_id
from landfall.operators.hierarchy import resolve_roots
from landfall.operators.joins import lookup_join
from landfall.operators.versions import current_rows, greatest_rows

NO_STOCK_GROUP = -1


def customer_dimension(customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each customer's current record with its current category name."""
    columns = ["CustomerName", "BillToCustomerID", "CustomerCategoryID"]
    category_id = as_id("CustomerCategoryID").alias("category_id")
    current_customers = current_rows(
        customers, CUSTOMER, "customer_id", columns
    ).select(
        "customer_id",
        col("CustomerName").alias("customer_name"),
        as_id("BillToCustomerID").alias("bill_to_id"),
        category_id,
    )
    category_names = current_rows(
        categories, CUSTOMER_CATEGORY, "category_id", ["CustomerCategoryName"]
    )
    joined_df = lookup_join(
        current_customers,
        category_names,
        ["category_id"],
        "customer_id",
        counted_in=customers.select(category_id),
    )
    return joined_df.select(
        *current_customers.columns, col("CustomerCategoryName").alias("category_name")
    )


def resolve_bill_to_roots(customers: DataFrame) -> DataFrame:
    """Resolve each customer's root bill-to account, flagging cycles and dangling references."""
    current_customers = current_rows(customers, CUSTOMER, "node", ["BillToCustomerID"])
    parent = nullif(as_id("BillToCustomerID"), col("node"))
    return resolve_roots(
        current_customers.select("node", parent.alias("parent"))
    ).select(
        col("node").alias("customer_id"),
        "status",
        col("root").alias("root_id"),
        col("hops").cast("int"),
    )


def get_item_group_pairs(links: DataFrame) -> DataFrame:
    """Return the distinct, non-null pairs of ``stock_item_id`` and ``stock_group_id``."""
    pairs = links.select(
        as_id("StockItemID").alias("stock_item_id"),
        as_id("StockGroupID").alias("stock_group_id"),
    )
    return pairs.dropna().distinct()


def collect_group_names_by_item(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Collect sorted ``group_names`` per linked item, using each group's latest landed name."""
    latest_names = greatest_rows(
        groups.withColumn("stock_group_id", as_id("StockGroupID")),
        ["stock_group_id"],
        struct("landed_at", "StockGroupName"),
        ["StockGroupName"],
    )
    linked_group_ids = links.select(as_id("StockGroupID").alias("stock_group_id"))
    joined_df = lookup_join(
        get_item_group_pairs(links),
        latest_names,
        ["stock_group_id"],
        "stock_item_id",
        counted_in=linked_group_ids,
    )
    return joined_df.groupBy("stock_item_id").agg(
        sort_array(collect_set("StockGroupName")).alias("group_names")
    )


def stock_item_dimension(
    items: DataFrame, links: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return each item's current name and brand, with the names of all its stock groups."""
    current_items = current_rows(
        items, STOCK_ITEM, "stock_item_id", ["StockItemName", "Brand"]
    )
    return current_items.join(
        collect_group_names_by_item(links, groups), "stock_item_id", "left"
    ).select(
        "stock_item_id",
        col("StockItemName").alias("item_name"),
        col("Brand").alias("brand"),
        coalesce("group_names", array()).alias("group_names"),
    )


def sales_fact(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return current invoice lines with their current invoice's customer and date, if available."""
    return join_lines_to_headers(lines, get_invoice_headers(invoices))


def join_lines_to_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Left join current invoice lines to `headers`, which must be unique on ``invoice_id``."""
    columns = ["InvoiceID", "StockItemID", "ExtendedPrice", "LineProfit"]
    invoice_id = as_id("InvoiceID").alias("invoice_id")
    current_lines = current_rows(
        lines, INVOICE_LINE, "invoice_line_id", columns
    ).select(
        "invoice_line_id",
        invoice_id,
        as_id("StockItemID").alias("stock_item_id"),
        as_amount("ExtendedPrice").alias("extended_price"),
        as_amount("LineProfit").alias("line_profit"),
    )
    facts = lookup_join(
        current_lines,
        headers,
        ["invoice_id"],
        "invoice_line_id",
        counted_in=lines.select(invoice_id),
    )
    return facts.select(*current_lines.columns, *headers.drop("invoice_id").columns)


def get_invoice_headers(invoices: DataFrame) -> DataFrame:
    """Return the ``invoice_id``, ``customer_id`` and ``invoice_date`` of each current invoice."""
    return current_rows(
        invoices, INVOICE, "invoice_id", ["CustomerID", "InvoiceDate"]
    ).select(
        "invoice_id",
        as_id("CustomerID").alias("customer_id"),
        as_date("InvoiceDate").alias("invoice_date"),
    )


def aggregate_monthly_sales_by_stock_group(
    lines: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate the count and revenue of current lines by partition month and stock group.

    A line counts toward each of its item's groups, or `NO_STOCK_GROUP` if there are none. Lines
    are pre-aggregated by item and month so that best-selling items do not skew the join.
    """
    columns = ["StockItemID", "ExtendedPrice", "year", "month"]
    padded_month = lpad("month", greatest(length("month"), lit(2)), "0")
    item_totals = (
        current_rows(lines, INVOICE_LINE, "invoice_line_id", columns)
        .groupBy(
            concat_ws("-", "year", padded_month).alias("folder_month"),
            as_id("StockItemID").alias("stock_item_id"),
        )
        .agg(
            count("*").alias("line_count"),
            F.sum(as_amount("ExtendedPrice")).alias("revenue"),
        )
    )
    return (
        item_totals.join(get_item_group_pairs(links), "stock_item_id", "left")
        .fillna({"stock_group_id": NO_STOCK_GROUP})
        .groupBy("folder_month", "stock_group_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            zeroifnull(F.sum("revenue")).cast("decimal(28,3)").alias("revenue"),
        )
    )
