"""Tests for line-level loads, quarantine and repair. The corrupted records are synthetic."""

import pytest
from pyspark.sql.functions import col, concat_ws, regexp_replace

from landfall.feeds import INVOICE, INVOICE_LINE
from landfall.functions import csv_text
from landfall.operators import records
from landfall.plans import deliveries, repair
from landfall.queries.deliveries import csv_quarantine, csv_record_repair
from landfall.sources.exports import read_lines
from landfall.sources.tables import StoredTable
from tests.support import (
    TOY_FEED,
    SimulatedCrash,
    assert_rows,
    row_multiset,
    fail_on_call,
    fixture_data_dir,
    read_stored_table,
    make_toy_lines,
)


def test_strict_load_reports_malformed_line_and_preserves_table(spark, database):
    deliveries.load_strictly(
        database, make_toy_lines(spark, a=["A,B,C\r", '1,"",\r', ""]), TOY_FEED
    )
    with pytest.raises(deliveries.BadRecord, match="b.csv, line 3: too_few_fields"):
        deliveries.load_strictly(
            database, make_toy_lines(spark, b=["A,B,C", "1,2,3", "1,2"]), TOY_FEED
        )
    assert_rows(
        read_stored_table(database, "raw_toy", "*"), [("1", "", None, "2013", "01")] * 2
    )


def test_tables_are_created_only_for_loaded_feeds(spark, database, export_dirs):
    lines_df = read_lines(spark, export_dirs["odd"])
    outcomes = deliveries.load_all_strictly(database, lines_df).collect()
    assert {row.status for row in outcomes} == {
        "no_files",
        "bad_path",
        "bad_record",
        "loaded",
    }
    for row in outcomes:
        assert database.table(f"raw_{row.feed}").exists == (row.status == "loaded")


def test_tolerant_load_routes_each_record_to_exactly_one_table(spark, database):
    lines_df = make_toy_lines(
        spark, a=["0,0,0", '1,"open,3', "4,5,6", "", "7,8", "A,B,C", "1,2,3,\r"]
    )
    deliveries.load_tolerantly(database, lines_df, TOY_FEED)
    assert_rows(
        read_stored_table(database, "raw_toy", "line_no", "A"), [(3, "4"), (6, "A")]
    )
    assert_rows(
        read_stored_table(database, "quarantine_toy", "line_no", "line_text", "reason"),
        [
            (2, '1,"open,3', "bad_quoting"),
            (5, "7,8", "too_few_fields"),
            (7, "1,2,3,\r", "too_many_fields"),
        ],
    )


def test_load_by_header_reports_skipped_files_and_malformed_records(spark, database):
    lines_df = make_toy_lines(
        spark, swapped=['c,"X", a,B', "3,x,1,2", "3,1,2"], twice=["A,A,B", "1,2,3"]
    )
    deliveries.load_by_header(database, lines_df, TOY_FEED)
    assert_rows(
        read_stored_table(database, "raw_toy", *TOY_FEED.fields), [("1", "2", "3")]
    )
    assert_rows(
        read_stored_table(database, "quarantine_toy", "line_no", "reason"),
        [(3, "too_few_fields")],
    )
    assert_rows(
        read_stored_table(database, "skipped_files_toy", "unclear_fields"),
        [(("A", "C"),)],
    )


def test_multiline_load_assembles_valid_records_and_quarantines_malformed_lines(
    spark, database
):
    body = [
        '1,"a\r',
        "",
        'b ""c"" d","e',
        'f"',
        '2,"too',
        'short"',
        "3,,",
        '4,5" stray,6',
        "7,8,9",
    ]
    deliveries.load_multiline(
        database, make_toy_lines(spark, a=['"A,B,C', *body]), TOY_FEED
    )
    assert_rows(
        read_stored_table(database, "raw_toy", "line_no", *TOY_FEED.fields),
        [(2, "1", 'a\n\nb "c" d', "e\nf"), (8, "3", None, None)],
    )
    assert_rows(
        read_stored_table(
            database, "quarantine_toy", "first_line", "line_no", "field_count"
        ),
        [(6, 6, 2), (6, 7, 2), (9, 9, None), (9, 10, None)],
    )


def test_multiline_records_are_detected_across_block_boundaries(spark, export_dirs):
    lines_df = records.filter_month_csv_lines(
        read_lines(spark, export_dirs["odd"]), [INVOICE]
    )
    assert row_multiset(
        records.mark_multiline_spans(lines_df, block_lines=2)
    ) == row_multiset(records.mark_multiline_spans(lines_df))


@pytest.fixture
def damaged(spark, database):
    valid = [f"{n},some text,{n}.50" for n in range(20)]
    malformed = [
        '1;"a;b, c";2.50',
        '2,"open,2.50',
        '3,5" nail,2.50',
        "4,x,2.50,,",
        "5,x",
        "6,a,b,2.50",
    ]
    malformed += ["7,2.50", "8", "9,cut of"]
    deliveries.load_tolerantly(
        database, make_toy_lines(spark, a=["A,B,C", *valid, *malformed]), TOY_FEED
    )
    return database


def test_repair_requires_evidence_of_column_alignment(damaged):
    assert_rows(
        repair.repair_and_replay(damaged, TOY_FEED).read().select("repair", "fields"),
        [
            ("wrong_separator", ("1", "a;b, c", "2.50")),
            ("stray_quote", ("2", "open", "2.50")),
            ("stray_quote", ("3", '5" nail', "2.50")),
            ("surplus_fields", ("4", "x", "2.50")),
            ("missing_fields", ("5", "x", None)),
        ],
    )
    unrepaired = [("6,a,b,2.50",), ("7,2.50",), ("8",), ("9,cut of",)]
    assert_rows(read_stored_table(damaged, "quarantine_toy", "line_text"), unrepaired)


def test_quoted_value_truncated_at_eof_is_not_replayed(spark, database):
    lines_df = make_toy_lines(spark, a=["A,B,C", '1,x,"12.50', '2,x,"12.'])
    deliveries.load_tolerantly(database, lines_df, TOY_FEED)
    repair.repair_and_replay(database, TOY_FEED)
    assert_rows(read_stored_table(database, "raw_toy", "A", "C"), [("1", "12.50")])
    assert_rows(read_stored_table(database, "quarantine_toy", "line_no"), [(3,)])


def test_multiline_records_are_rejoined_and_replayed_once(spark, database):
    body = ['5" 1,x,2', '2,"two', 'lines",3', '3,"a\r', "", 'b ""c""\r', 'd",4']
    body += ['4,"far,,', "5,x,6", 'off",7']
    deliveries.load_tolerantly(
        database, make_toy_lines(spark, a=["A,B,C", *body]), TOY_FEED
    )
    for _ in range(2):
        log_df = repair.repair_and_replay(database, TOY_FEED).read()
    assert_rows(
        log_df.select("line_no", "repair"), [(n, "rejoined") for n in (3, 4, 5, 7, 8)]
    )
    assert_rows(
        read_stored_table(database, "raw_toy", "line_no", "B"),
        [(3, "two\nlines"), (5, 'a\n\nb "c"\nd'), (10, "x")],
    )
    assert_rows(
        read_stored_table(database, "quarantine_toy", "line_no"), [(2,), (9,), (11,)]
    )


def test_repair_accounts_for_every_quarantined_line_of_every_feed(spark, database):
    export_dir = fixture_data_dir("sf0.01")
    columns = ("file_path", "line_no", "line_text", "reason")
    outcomes_df = csv_record_repair(spark, export_dir, database)
    assert row_multiset(outcomes_df.select(*columns)) == row_multiset(
        csv_quarantine(spark, export_dir).select(*columns)
    )
    repair_counts = row_multiset(
        outcomes_df.filter(col("feed") == INVOICE.name).select("repair")
    )
    assert repair_counts[("rejoined",)] > repair_counts.total() / 2
    for feed in (INVOICE, INVOICE_LINE):
        typed_fields = [
            field
            for field in feed.fields
            if field.endswith(("ID", "When", "Price", "Date"))
        ]
        replayed_df = (
            database.table(feed.raw_name)
            .read()
            .join(outcomes_df, list(records.LINE_KEY_COLUMNS), "left_semi")
        )
        assert replayed_df.filter(concat_ws("", *typed_fields).contains('"')).isEmpty()


def test_repair_retried_after_crash_replays_each_record_once(damaged, monkeypatch):
    fail_on_call(monkeypatch, StoredTable, "replace", {1}, SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        repair.repair_and_replay(damaged, TOY_FEED)
    for _ in range(2):
        assert repair.repair_and_replay(damaged, TOY_FEED).read().count() == 5
    assert_rows(
        read_stored_table(damaged, "raw_toy", "line_no"), [(n,) for n in range(2, 27)]
    )


@pytest.mark.parametrize(
    ("pattern", "replacement", "lost_fields"),
    [
        pytest.param(',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)', ";", 0, id="semicolons"),
        pytest.param("^([0-9]+),(?=[0-9]+,[0-9])", '$1,"', 0, id="stray quote"),
        pytest.param("$", ",checked", 0, id="extra field"),
        pytest.param(",[^,]*,[^,]*$", "", 2, id="two fields missing"),
    ],
)
def test_repair_restores_corrupted_invoice_lines(
    spark, pattern, replacement, lost_fields
):
    lines_df = read_lines(spark, fixture_data_dir("sf0.01"))
    matching_headers_df = lines_df.filter(
        col("line_text") == ",".join(INVOICE_LINE.fields)
    )
    valid_df = records.get_records(
        lines_df.join(matching_headers_df, "file_path", "left_semi")
    )
    valid_df = valid_df.filter(csv_text.has_field_count(col("record"), 13))
    corrupted_df = (
        valid_df.filter(col("line_no") % 2 == 0)
        .withColumn("original", csv_text.split_fields(col("record")))
        .withColumn("line_text", regexp_replace("record", pattern, replacement))
        .filter(col("line_text") != col("record"))
        .withColumn("field_count", csv_text.field_count(col("line_text")))
        .withColumn("line_no", col("line_no") - 1)
        .drop("record")
    )
    parsed_df = records.parse_valid_records(valid_df, INVOICE_LINE)
    attempts = repair.attempt_repairs(corrupted_df, parsed_df, INVOICE_LINE).collect()
    recovered = [row for row in attempts if row.repair]
    assert len(recovered) > 0.9 * len(attempts) > 1000
    num_intact = 13 - lost_fields
    assert all(
        row.fields == row.original[:num_intact] + [None] * lost_fields
        for row in recovered
    )
