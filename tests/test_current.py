"""Merged tables must be independent of batching and must retain rejected rows."""

from datetime import datetime

from pyspark.sql.functions import col

from landfall.feeds import CUSTOMER, INVOICE, INVOICE_LINE, STOCK_ITEM
from landfall.plans import current, typed
from landfall.queries import read_query_sql
from landfall.sources.exports import read_feed
from landfall.sources.tables import IdempotencyKey
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_export_df,
    fixture_data_dir,
    read_stored_table,
)


def shuffled_batches(df):
    """Split the rows into out-of-order batches and replay the first batch at the end."""
    return [df.filter(col("file_id") % 3 == remainder) for remainder in (2, 0, 1, 2)]


def test_invoice_upsert_is_independent_of_batch_order(spark, database, export_dirs):
    for batch_df in shuffled_batches(read_feed(spark, export_dirs["odd"], INVOICE)):
        table = current.upsert(database, INVOICE, "invoice_id", batch_df)
    assert_matches_sql(
        table.read(), export_dirs["odd"], read_query_sql("invoice_upsert")
    )


def test_customer_history_is_independent_of_batch_order(spark, database, export_dirs):
    for batch_df in shuffled_batches(read_feed(spark, export_dirs["odd"], CUSTOMER)):
        table = current.merge_customer_history(database, batch_df)
    assert_matches_sql(
        table.read(), export_dirs["odd"], read_query_sql("customer_history")
    )


def test_late_arriving_version_restores_collapsed_version(spark, database):
    def make_version(year, name):
        return {
            "CustomerID": "1",
            "CustomerName": name,
            "ValidFrom": f"{year}-01-01 00:00:00",
        }

    on_time = [make_version(2013, "A"), make_version(2015, "A")]
    late = [make_version(2014, "B"), make_version("?", "C")]
    for batch in (on_time, late):
        history = current.merge_customer_history(
            database, make_export_df(spark, CUSTOMER, batch)
        )
    assert_rows(
        history.read().select("CustomerName", "valid_to"),
        [("A", datetime(2014, 1, 1)), ("B", datetime(2015, 1, 1)), ("A", None)],
    )
    assert_rows(
        read_stored_table(database, "rejected_customer_versions", "CustomerName"),
        [("C",)],
    )


def test_rows_without_valid_id_are_rejected_once_per_batch(spark, database):
    batch_df = make_export_df(
        spark, INVOICE, [{"InvoiceID": text} for text in ("1", "?", "?", None)]
    )
    for _ in range(2):
        current.upsert(
            database, INVOICE, "invoice_id", batch_df, IdempotencyKey("test")
        )
    rejected_df = database.table("rejected_sales_invoice").read()
    assert_rows(rejected_df.select("InvoiceID"), [("?",), ("?",), (None,)])


def test_rows_with_unparseable_values_are_also_stored_as_text(spark, database):
    rows = [
        {"Quantity": " 1e3", "InvoiceID": "-1"},
        {"Quantity": "NULL", "InvoiceID": " 7"},
    ]
    lines_df = make_export_df(spark, INVOICE_LINE, rows)
    table = typed.write_typed_table(
        database, lines_df, INVOICE_LINE, typed.INVOICE_LINE_PARSERS
    )
    columns = ("InvoiceID", "Quantity", "bad_fields")
    bad_fields = ("InvoiceID", "Quantity")
    assert_rows(
        table.read().select(*columns), [(None, None, bad_fields), (7, None, ())]
    )
    invalid_df = database.table("faulty_sales_invoice_line").read()
    assert_rows(invalid_df.select(*columns), [("-1", " 1e3", bad_fields)])


def test_small_upsert_rewrites_few_table_folders(spark, database):
    items_df = read_feed(spark, fixture_data_dir("sf0.1"), STOCK_ITEM)
    before = set(current.upsert(database, STOCK_ITEM, "id", items_df).folders)
    batch_df = make_export_df(
        spark, STOCK_ITEM, [{"StockItemID": key} for key in ("7", "8", "2000")]
    )
    after = set(current.upsert(database, STOCK_ITEM, "id", batch_df).folders)
    assert len(before) >= 12 and len(before - after) <= 2


def test_upsert_evaluates_batch_once(spark, database):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = make_export_df(spark, INVOICE, [{"InvoiceID": "1"}, {"InvoiceID": "?"}])
    current.upsert(
        database, INVOICE, "invoice_id", df.mapInArrow(count_rows, df.schema)
    )
    assert rows_read.value == 2


def test_parses_json_with_duplicate_keys(spark):
    events = (
        '{"n":1,"n":2,"Events":[{"Status":"ok"},{"x":1,"x":2,"Driver":"Kim"},"{}"]}'
    )
    invoices_df = make_export_df(spark, INVOICE, [{"ReturnedDeliveryData": events}])
    assert_rows(
        typed.explode_delivery_events(invoices_df).select(
            "event_no", "status", "driver"
        ),
        [(1, "ok", None), (2, None, "Kim"), (3, None, None)],
    )
    custom_fields = '{"n":1,"n":2,"Origin":"Peru","Tags":["b",{"x":1,"x":2},"a"]}'
    items_df = make_export_df(spark, STOCK_ITEM, [{"CustomFields": custom_fields}])
    assert_rows(
        typed.parse_item_attributes(items_df).select("origin", "tags"),
        [("Peru", ("a", "b"))],
    )
