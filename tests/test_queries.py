"""Compare the built-in queries with their reference SQL."""

from importlib import resources

import pytest

from landfall import queries
from landfall.cli import QUERIES
from landfall.operators import joins
from tests.support import assert_matches_sql, physical_plan

QUERIES_WITH_SQL = sorted(
    entry.name.removesuffix(".sql")
    for entry in resources.files(queries).iterdir()
    if entry.name.endswith(".sql")
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, export_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, export_dir), export_dir, queries.read_query_sql(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "csv_load_by_header",
        "csv_multiline_load",
        "customer_bill_to_roots",
        "customer_dimension",
        "landing_duplicate_files",
        "sales_fact",
        "stock_item_dimension",
    ],
)
def test_salted_joins_match_reference_sql(
    spark, export_dirs, no_broadcasts, monkeypatch, name
):
    monkeypatch.setattr(joins, "LEAST_SLICE_ROWS", 1)
    data_dir = export_dirs["odd"]
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, queries.read_query_sql(name)
    )


@pytest.mark.parametrize("name", ["csv_header_drift", "invoice_delivery_events"])
def test_row_level_queries_do_not_shuffle(spark, export_dirs, name):
    assert "Exchange" not in physical_plan(
        QUERIES[name](spark, export_dirs["ordinary"])
    )


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("landing_path_audit", "line_text"),
        ("invoice_line_completeness", "Description"),
        ("raw_reference_audit", "ReturnedDeliveryData"),
    ],
)
def test_unused_wide_columns_are_pruned(spark, export_dirs, name, unneeded):
    assert unneeded not in physical_plan(QUERIES[name](spark, export_dirs["ordinary"]))


def test_header_filters_are_pushed_down_to_scan(spark, export_dirs):
    plan = physical_plan(QUERIES["csv_header_drift"](spark, export_dirs["ordinary"]))
    assert "EqualTo(line_no,1)" in plan
    assert "StringStartsWith(file_path" in plan
