"""End-to-end tests from landed files to the data mart, using a small synthetic sales dataset."""

import re
from datetime import date

import pytest

from landfall import feeds
from landfall.plans import mart
from landfall.sources.tables import StoredTable
from tests.support import assert_rows, fail_on_call, land_files, physical_plan

BUSINESS_DATA = {
    feeds.CUSTOMER: (
        "CustomerID,CustomerName,CustomerCategoryID,ValidFrom",
        {
            "2013/01": ["1,Old name,5,2013-01-01 00:00:00", "1,No start,5,?"],
            "2015/03": [
                " 01,New name,6,2015-03-01 12:00:00",
                "2,Late joiner,9,2015-03-02 00:00:00",
            ],
        },
    ),
    feeds.CUSTOMER_CATEGORY: (
        "CustomerCategoryID,CustomerCategoryName,ValidFrom",
        {
            "2013/01": ["5,Kiosk,2013-01-01 00:00:00", "6,Shop,2013-01-01 00:00:00"],
            "2014/01": ["5,Stall,2014-01-01 00:00:00", "6,Store,2014-01-01 00:00:00"],
        },
    ),
    feeds.INVOICE: (
        "InvoiceID,CustomerID,InvoiceDate",
        {
            "2013/02": ["10,1,2013-02-01"] * 2,
            "2015/03": ["11,1,2015-03-01", "12,2,2015-03-01"],
        },
    ),
    feeds.INVOICE_LINE: (
        "InvoiceLineID,InvoiceID,StockItemID,ExtendedPrice,LastEditedWhen",
        {
            "2013/02": ["100,10,7,2.00,2013-02-02 00:00:00", "?,10,7,9.00,"],
            "2015/3": [
                "100,10,7,1.00,2013-02-01 00:00:00",
                "101,11,7,3.00,",
                "102,12,8,n/a,",
            ],
            "2016/01": ["103,99,7,5.00,", "101,11,7,4.00,"],
        },
    ),
    feeds.STOCK_GROUP: (
        "StockGroupID,StockGroupName",
        {"2013/9": ["3,Toys"], "2013/10": ["3,Games"]},
    ),
    feeds.STOCK_ITEM: (
        "StockItemID,StockItemName,UnitPrice,ValidFrom",
        {
            "2013/01": [
                "7,Kite,1.00,2013-01-01 00:00:00",
                "7,Big kite,1.50,2014-06-01 00:00:00",
            ],
            "2016/01": ["8,Listed late,2.00,2016-01-01 00:00:00"],
        },
    ),
    feeds.STOCK_ITEM_GROUP: (
        "StockItemID,StockGroupID",
        {"2013/01": ["7,3", "7,3", "7,4"]},
    ),
}


def land_business_data(root):
    for feed, (header, partitions) in BUSINESS_DATA.items():
        for partition, rows in partitions.items():
            records = (dict(zip(header.split(","), row.split(","))) for row in rows)
            body = "\n".join(
                ",".join(row.get(field, "") for field in feed.fields) for row in records
            )
            land_files(
                root,
                feed,
                {f"year={partition.replace('/', '/month=')}/a.csv": f"header\n{body}"},
            )
    return str(root)


def test_sales_join_customers_and_items_as_of_invoice_date(database, tmp_path):
    sales_df = mart.load_and_build(database, land_business_data(tmp_path)).read()
    assert_rows(
        sales_df.select(
            "invoice_line_id",
            "customer_name",
            "category_name",
            "item_name",
            "list_price",
        ),
        [
            (100, "Old name", "Kiosk", "Kite", 1),
            (101, "New name", "Store", "Big kite", 1.5),
            (102, None, None, None, None),
            (103, None, None, None, None),
        ],
    )
    expected_groups = [
        (100, ("Games",)),
        (101, ("Games",)),
        (102, ()),
        (103, ("Games",)),
    ]
    assert_rows(sales_df.select("invoice_line_id", "group_names"), expected_groups)
    assert_rows(
        database.table("mart_monthly_sales").read().drop("category_id", "profit"),
        [
            (date(2013, 2, 1), "Kiosk", 1, 2),
            (date(2015, 3, 1), "Store", 1, 4),
            (date(2015, 3, 1), None, 1, None),
            (None, None, 1, 5),
        ],
    )


def test_invoice_lines_join_items_and_groups_in_one_shuffle(
    database, tmp_path, no_broadcasts, monkeypatch
):
    replace_calls = fail_on_call(monkeypatch, StoredTable, "replace", set(), OSError)
    sales_table = mart.load_and_build(database, land_business_data(tmp_path))
    [plan] = [
        physical_plan(df) for table, df, *_ in replace_calls if table is sales_table
    ]
    assert len(re.findall(r"\) Exchange\nInput.*invoice_line_id", plan)) == 1
    expected_groups = [
        (100, ("Games",)),
        (101, ("Games",)),
        (102, ()),
        (103, ("Games",)),
    ]
    assert_rows(
        sales_table.read().select("invoice_line_id", "group_names"), expected_groups
    )


def test_mart_is_not_built_when_feed_load_fails(database, tmp_path):
    land_files(tmp_path, feeds.INVOICE, {"year=2014/month=01/short.csv": "header\n1,2"})
    with pytest.raises(ExceptionGroup) as exc_info:
        mart.load_and_build(database, land_business_data(tmp_path))
    assert "short.csv" in str(exc_info.value.exceptions[0])
    assert not database.table("mart_sales").exists
