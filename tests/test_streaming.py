"""Tests for streams restarted between and during micro-batches. All input is synthetic."""

import os
from datetime import date, datetime, timedelta

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from landfall.feeds import INVOICE, INVOICE_LINE, STOCK_ITEM
from landfall.queries import read_query_sql
from landfall.sources import files
from landfall.sources.exports import LINES_EXPORT_NAME, stream_feed, stream_lines
from landfall.sources.tables import StoredTable
from landfall.streaming import loads, monitors
from tests.support import (
    TOY_FEED,
    assert_rows,
    make_export_df,
    fail_on_call,
    land_files,
    land_ids,
    read_raw_ids,
    read_stored_table,
    make_toy_lines,
)

NOON = datetime(2013, 3, 8, 12)
TICK = timedelta(microseconds=1)


def deliver(df, folder):
    """Append Parquet files, backdating all but the first write to 1970 to mimic restored files."""
    existing_files = set(folder.glob("*.parquet"))
    df.write.mode("append").parquet(str(folder))
    for path in (
        set(folder.glob("*.parquet")) - existing_files if existing_files else ()
    ):
        os.utime(path, (1, 1))


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that appends rows to a feed's export under ``tmp_path``."""

    def append_rows(feed, *rows):
        deliver(make_export_df(spark, feed, rows), tmp_path / f"{feed.name}.parquet")

    return append_rows


@pytest.fixture(params=["before", "after"])
def run_with_crash(request, monkeypatch):
    """Return a function that crashes a stream before or after a table commit, then restarts it."""
    crash_point = (
        (files, "write_new_text")
        if request.param == "before"
        else (StoredTable, "register")
    )

    def crash_and_restart(start_query, at_write=1):
        fail_on_call(monkeypatch, *crash_point, {at_write}, OSError)
        with pytest.raises(StreamingQueryException):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return crash_and_restart


def test_loads_files_exactly_once_including_late_arrivals(
    database, tmp_path, run_with_crash
):
    def start_query():
        return loads.load_files(database, str(tmp_path), TOY_FEED, batch_bytes=1)

    start_query().awaitTermination()
    land_ids(tmp_path, {"2013/01/a": "11", "2014/01/a": "9"})
    start_query().awaitTermination()
    land_ids(tmp_path, {"2013/01/old": "2", "2013/2/a": "3"})
    os.utime(tmp_path / TOY_FEED.folder / "year=2013/month=01/old.csv", (1, 1))
    run_with_crash(start_query)
    loaded_df = database.table("raw_toy").read().select("A", "month")
    assert_rows(loaded_df, [("1", "01"), ("1", "01"), ("2", "01"), ("3", "2")])


def test_stream_started_on_empty_source_reads_partition_columns(database, tmp_path):
    query = loads.load_files(
        database, str(tmp_path / "root"), TOY_FEED, every="100 milliseconds"
    )
    try:
        land_ids(tmp_path / "draft", {"2013/01/a": "1"})
        (tmp_path / "draft").rename(tmp_path / "root")
        while not read_raw_ids(database):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(database.table("raw_toy").read(), [("1", None, "", "2013", "01")])


@pytest.mark.parametrize("record", ["4,5", '4,5,"6\n7,8,9"'])
def test_malformed_record_fails_stream_until_file_is_fixed(database, tmp_path, record):
    root = land_files(
        tmp_path, TOY_FEED, {"year=2013/month=01/bad.csv": f"A,B,C\n1,2,3\n{record}\n"}
    )
    with pytest.raises(StreamingQueryException, match="bad.csv"):
        loads.load_files(database, root, TOY_FEED).awaitTermination()
    assert read_raw_ids(database) == ""

    land_ids(tmp_path, {"2013/01/bad": "14"})
    loads.load_files(database, root, TOY_FEED).awaitTermination()
    assert read_raw_ids(database) == "14"


def test_deduplicates_across_restarts(spark, database, tmp_path, send, run_with_crash):
    def start_query():
        return loads.deduplicate(
            database, stream_feed(spark, str(tmp_path), TOY_FEED), TOY_FEED
        )

    send(TOY_FEED, {"A": "1"}, {"A": "1", "file_id": 2}, {})
    start_query().awaitTermination()
    send(TOY_FEED, {"A": "1", "year": "2016"}, {"B": "1"}, {"B": "1"}, {"A": ""})
    run_with_crash(start_query)
    send(TOY_FEED, {}, {"B": "1"}, {"A": "1 "})
    start_query().awaitTermination()
    assert_rows(
        database.table("distinct_toy").read().select("A", "B"),
        [("1", None), (None, None), (None, "1"), ("", None), ("1 ", None)],
    )


def test_upsert_keeps_entire_latest_record(
    spark, database, tmp_path, send, run_with_crash
):
    def start_query():
        items_df = stream_feed(spark, str(tmp_path), STOCK_ITEM)
        return loads.upsert(database, items_df, STOCK_ITEM, "id")

    def make_item(item_id, year, brand):
        return {
            "StockItemID": item_id,
            "ValidFrom": f"{year}-01-01 00:00:00",
            "Brand": brand,
        }

    send(STOCK_ITEM, make_item("1", 2014, "newer"), make_item("2", 2013, "older"))
    start_query().awaitTermination()
    send(
        STOCK_ITEM,
        make_item("01", 2013, "late"),
        make_item("2", 2014, None),
        make_item("?", 2014, "no id"),
    )
    run_with_crash(start_query, at_write=2)
    assert_rows(
        database.table("current_warehouse_stock_item").read().select("id", "Brand"),
        [(1, "newer"), (2, None)],
    )
    assert_rows(
        read_stored_table(database, "rejected_warehouse_stock_item", "Brand"),
        [("no id",)],
    )


def test_file_split_across_batches_is_counted_once(
    spark, database, tmp_path, run_with_crash
):
    def start_query():
        return loads.validate_lines(
            database, stream_lines(spark, str(tmp_path)), TOY_FEED
        )

    lines_df = make_toy_lines(
        spark, a=["A,B,C", "1,2", "1,2,3", "", '1,",3', "4,5,6"], bare=["A,B,C"]
    )
    deliver(lines_df.filter("line_no > 3"), tmp_path / f"{LINES_EXPORT_NAME}.parquet")
    start_query().awaitTermination()
    deliver(lines_df.filter("line_no <= 3"), tmp_path / f"{LINES_EXPORT_NAME}.parquet")
    run_with_crash(start_query, at_write=3)
    counts_df = database.table("file_counts_toy").read()
    assert_rows(counts_df.drop("file_path"), [(2, 2, 2), (0, 0, None)])
    assert_rows(database.table("quarantine_toy").read().select("line_no"), [(2,), (5,)])
    assert read_raw_ids(database) == "14"


def test_daily_counts_are_exact(spark, database, tmp_path, send, run_with_crash):
    def start_query():
        return monitors.monitor_landings(
            database, {INVOICE: stream_feed(spark, str(tmp_path), INVOICE)}
        )

    on_time_row = {
        "LastEditedWhen": str(NOON),
        "landed_at": NOON + timedelta(hours=168),
    }
    send(INVOICE, on_time_row, {})
    start_query().awaitTermination()
    late_row = on_time_row | {
        "landed_at": on_time_row["landed_at"] + TICK,
        "file_id": 2,
    }
    send(INVOICE, on_time_row, late_row)
    run_with_crash(start_query)
    assert_rows(
        database.table("daily_landings").read().drop("feed"),
        [(date(2013, 3, 15), 3, 2, 1, 0), (date(2013, 2, 1), 1, 1, 0, 1)],
    )


def test_invoice_stays_flagged_unless_header_landed_by_deadline(
    spark, database, tmp_path, send, run_with_crash
):
    def start_query():
        streams = (
            stream_feed(spark, str(tmp_path), feed) for feed in (INVOICE_LINE, INVOICE)
        )
        return monitors.flag_missing_invoices(database, *streams)

    def make_row(invoice_id, landed_at):
        return {"InvoiceID": invoice_id, "landed_at": landed_at}

    deadline = NOON + timedelta(hours=72)
    send(
        INVOICE_LINE, *(make_row(key, NOON) for key in "1223?"), make_row("4", deadline)
    )
    send(INVOICE, make_row("4", deadline + TICK), make_row("5", deadline))
    start_query().awaitTermination()
    assert_rows(
        database.table("overdue_invoices").read().select("invoice_id"),
        [(1,), (2,), (3,)],
    )

    send(INVOICE_LINE, make_row("4", NOON))
    send(INVOICE, make_row("1", deadline), make_row("2", deadline + TICK))
    run_with_crash(start_query)
    assert_rows(
        database.table("overdue_invoices").read(),
        [
            (2, NOON, deadline + TICK, 2),
            (3, NOON, None, 1),
            (4, NOON, deadline + TICK, 2),
        ],
    )
