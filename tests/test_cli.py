"""CLI tests using synthetic input files."""

import dataclasses
import json

import pytest

from landfall.cli import STREAMING_JOBS, main
from landfall.feeds import INVOICE, INVOICE_LINE, STOCK_ITEM
from tests.support import TOY_FEED, assert_rows, land_files, land_ids, read_raw_ids


@pytest.fixture
def run(database):
    """Return a function that runs a CLI command against the test database."""

    def run_command(*args):
        return main([*map(str, args), "--database", database.name])

    return run_command


@pytest.fixture
def toy(tmp_path):
    """Write the toy feed's settings file and return the CLI options that select it."""
    settings_path = tmp_path / "feeds.json"
    settings_path.write_text(json.dumps([dataclasses.asdict(TOY_FEED)]))
    return "--settings", settings_path, "--feed", "toy"


def test_raw_table_lifecycle(database, run, toy, tmp_path):
    options = (
        *toy,
        "--landing-root",
        land_ids(tmp_path, {"2013/01/a": "1", "2014/01/a": "2"}),
    )
    for command, expected in [
        (("load", *options, "--year", "2014", "--step", "define", "replace"), "2"),
        (("load", *options), "11"),
        (("undo-doubling", *toy, "--run-id", "r"), "1"),
        (("backfill", *options), "12"),
        (("compact", *toy, "--file-mb", 64), "12"),
        (("load", *options, "--step", "append"), "112"),
        (("reload-month", *options, "--year", 2013, "--month", 1), "12"),
    ]:
        assert run(*command) == 0
        assert read_raw_ids(database) == expected


@pytest.mark.parametrize("command", ["load-new-files", "stream"])
def test_incremental_load_is_idempotent(database, run, toy, tmp_path, command):
    root = land_ids(tmp_path, {"2013/01/a": "1"})
    for _ in range(2):
        assert run(command, *toy, "--landing-root", root) == 0
    assert read_raw_ids(database) == "1"


def test_reconcile_fails_when_landed_row_is_not_loaded(run, toy, tmp_path, capsys):
    options = (
        *toy,
        "--landing-root",
        land_ids(tmp_path, {"2013/01/a": "1", "2014/01/a": "2"}),
    )
    assert run("load", *options) == run("reconcile", *options) == 0
    land_ids(tmp_path, {"2013/01/b": "3"})
    assert run("reconcile", *options) == 1
    assert capsys.readouterr().out.endswith(
        "raw_rows=2 missing_rows=1 surplus_rows=1\n"
    )


def test_malformed_file_is_recovered_from_lines_export(database, run, toy, tmp_path):
    root = land_files(
        tmp_path / "in",
        TOY_FEED,
        {"year=2013/month=01/a.csv": "A,B,C\n1,x,y\n2;x;y\n3\n"},
    )
    export_args = ("--export-dir", str(tmp_path / "exports"))
    assert main(["export", "--landing-root", root, *map(str, toy), *export_args]) == 1
    assert main(["export", "--lines-only", "--landing-root", root, *export_args]) == 0
    assert run("load-lines", "--mode", "strict", *toy, *export_args) == 1
    assert run("load-lines", "--mode", "tolerant", *toy, *export_args) == 0
    assert read_raw_ids(database) == "1"
    assert run("repair", *toy) == 0
    assert read_raw_ids(database) == "12"


def test_tables_are_listed_and_registered_in_new_catalog(spark, database, capsys):
    table = database.table("t").replace(spark.range(5))
    [old_dir] = table.folders
    table.replace(spark.range(1))
    assert (
        main(["tables", "--database", "new_catalog", "--location", database.location])
        == 0
    )
    assert (
        capsys.readouterr().out
        == f"new_catalog.t: version 2, 1 folders\n  unused: {old_dir}\n"
    )
    assert_rows(spark.table("new_catalog.t"), [(0,)])


def test_failed_load_returns_nonzero_exit_code(run, toy, tmp_path, capsys):
    root = land_files(tmp_path, TOY_FEED, {"year=2013/month=01/bad.csv": "A,B,C\n1"})
    assert run("load", *toy, "--landing-root", root) == 1
    assert "bad.csv" in capsys.readouterr().out


def test_unknown_feed_is_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("compact", "--feed", "sales_typo")
    assert "sales_typo" in capsys.readouterr().err


def test_queries_and_streaming_jobs_run_on_exports(spark, database, run, tmp_path):
    root = tmp_path / "landing"
    export_args = ("--export-dir", str(tmp_path / "exports"))
    feeds = (INVOICE, INVOICE_LINE, STOCK_ITEM)
    for index, feed in enumerate(feeds):
        record = ",".join([str(index)] * len(feed.fields))
        land_files(root, feed, {"year=2014/month=01/a.csv": f"header\n{record}"})
    assert main(["export", "--landing-root", str(root), *export_args]) == 0

    assert (
        run("query", "invoice_line_completeness", *export_args, "--into", "gaps") == 0
    )
    assert_rows(database.table("gaps").read(), [(1, None, 1, "no_invoice")])
    assert run("query", "sales_fact", *export_args) == 0
    for name in STREAMING_JOBS:
        assert run("watch", name, *export_args) == 0
    tables = [
        "sales_fact",
        "distinct_sales_invoice_line",
        "current_warehouse_stock_item",
    ]
    tables += ["file_counts_sales_invoice_line", "overdue_invoices", "daily_landings"]
    tables += ["sales_summary"]
    assert [database.table(name).read().count() for name in tables] == [
        1,
        1,
        1,
        1,
        1,
        2,
        1,
    ]
