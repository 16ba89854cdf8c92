"""End-to-end pipeline from landed files to a typed sales mart.

``mart_sales`` has one row per current invoice line. Its customer, category and item are joined as
of the end of the invoice date, so later dimension changes do not alter historical sales.
A line is kept, with nulls, if its invoice has not landed or no version was valid on that day yet.
Stock groups are not versioned, so a known item gets its groups regardless of the date.
``mart_monthly_sales`` aggregates the sales by month and customer category.

Raw tables have no landing timestamp. Ties between versions with the same timestamp are broken here
by the later month partition, whereas queries on exports use the later landing time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, expr, to_date, trunc

from landfall import feeds
from landfall.feeds import FEEDS, Feed
from landfall.functions.values import as_amount, as_id, as_time
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import get_versions_as_of_day
from landfall.plans import sales
from landfall.plans.load import DEFINE, REPLACE, load_all
from landfall.sources import files
from landfall.sources.landing import list_landed_years
from landfall.sources.tables import Database, StoredTable

COLUMNS = """
    invoice_line_id invoice_id invoice_date customer_id customer_name category_id category_name
    stock_item_id item_name brand list_price group_names extended_price line_profit
""".split()
# Safe as a sentinel: no parseable date or timestamp falls in year 0.
_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0000-01-01'"


def load_and_build(database: Database, landing_root: str) -> StoredTable:
    """Overwrite the seven raw tables with one copy of every landed year, then build the mart.

    The standard loads cover too few years: a 2016 sale needs the customer versions from 2015.
    """
    full_history_feeds = [
        feed.over(list_landed_years(database.spark, landing_root, feed) or feed.years)
        for feed in FEEDS
    ]
    if failures := load_all(
        database, landing_root, full_history_feeds, steps=(DEFINE, REPLACE)
    ):
        raise ExceptionGroup("the mart was not built", list(failures.values()))
    return build(database)


def build(database: Database) -> StoredTable:
    """Rebuild the mart tables from the raw tables. Duplicate raw rows do not affect the result."""
    raw_dfs = {feed: _read_raw(database, feed) for feed in FEEDS}
    customers = _select_versions(
        raw_dfs[feeds.CUSTOMER],
        customer_id=as_id("CustomerID"),
        customer_name=col("CustomerName"),
        category_id=as_id("CustomerCategoryID"),
    )
    categories = _select_versions(
        raw_dfs[feeds.CUSTOMER_CATEGORY],
        category_id=as_id("CustomerCategoryID"),
        category_name=col("CustomerCategoryName"),
    )
    items = _select_versions(
        raw_dfs[feeds.STOCK_ITEM],
        stock_item_id=as_id("StockItemID"),
        item_name=col("StockItemName"),
        brand=col("Brand"),
        list_price=as_amount("UnitPrice"),
    )
    item_groups = sales.stock_item_dimension(
        raw_dfs[feeds.STOCK_ITEM],
        raw_dfs[feeds.STOCK_ITEM_GROUP],
        raw_dfs[feeds.STOCK_GROUP],
    ).select("stock_item_id", "group_names")

    with files.scratch_folder(database.spark, "mart") as temp_dir:
        # Look up customers at invoice grain, before joining the much larger invoice lines table.
        headers = files.materialize(
            sales.get_invoice_headers(raw_dfs[feeds.INVOICE]), temp_dir
        )
        customers_as_of = files.materialize(
            _join_as_of_invoice_date(headers, customers, "customer_id"), temp_dir
        )
        categories_as_of = _join_as_of_invoice_date(
            customers_as_of, categories, "category_id"
        )
        customers_as_of = lookup_join(
            customers_as_of,
            categories_as_of,
            ["category_id", "invoice_date"],
            "customer_id",
        )
        headers = lookup_join(
            headers, customers_as_of, ["customer_id", "invoice_date"], "invoice_id"
        )

        facts = files.materialize(
            sales.join_lines_to_headers(raw_dfs[feeds.INVOICE_LINE], headers), temp_dir
        )
        facts = facts.withColumn(
            "day", coalesce("invoice_date", to_date(expr(_MIN_TIMESTAMP_SQL)))
        )
        # Join groups to the item versions to avoid another shuffle of the enriched lines.
        items = _add_stock_groups(items, files.materialize(item_groups, temp_dir))
        items_as_of = get_versions_as_of_day(facts, items, "stock_item_id", "day").drop(
            "landed_at"
        )
        enriched_facts = lookup_join(
            facts, items_as_of, ["stock_item_id", "day"], "invoice_line_id"
        )
        mart_table = database.table("mart_sales").replace(
            enriched_facts.select(*COLUMNS)
        )

    database.table("mart_monthly_sales").replace(
        _aggregate_monthly_totals(mart_table.read())
    )
    return mart_table


def _read_raw(database: Database, feed: Feed) -> DataFrame:
    """Read a raw table, using the partition month as a proxy for the missing ``landed_at``."""
    partition_month = concat_ws("-", "year", "month").try_cast("date")
    return database.table(feed.raw_name).read().withColumn("landed_at", partition_month)


def _select_versions(raw_df: DataFrame, **columns: Column) -> DataFrame:
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return raw_df.select(
        as_time("ValidFrom").alias("valid_from"), "landed_at", *aliased_columns
    )


def _add_stock_groups(items: DataFrame, item_groups: DataFrame) -> DataFrame:
    """Join stock groups to item versions and add an initial placeholder version for each item.

    The placeholder holds only the groups. It matches lines that have no date or predate the item.
    """
    items_with_groups = lookup_join(items, item_groups, ["stock_item_id"], "valid_from")
    placeholders = item_groups.withColumn("valid_from", expr(_MIN_TIMESTAMP_SQL))
    return items_with_groups.unionByName(placeholders, allowMissingColumns=True)


def _join_as_of_invoice_date(
    df: DataFrame, versions: DataFrame, join_key: str
) -> DataFrame:
    return get_versions_as_of_day(df, versions, join_key, "invoice_date").drop(
        "landed_at"
    )


def _aggregate_monthly_totals(mart_df: DataFrame) -> DataFrame:
    month = trunc("invoice_date", "month").alias("invoice_month")
    return mart_df.groupBy(month, "category_id", "category_name").agg(
        count("*").alias("line_count"),
        F.sum("extended_price").alias("revenue"),
        F.sum("line_profit").alias("profit"),
    )
