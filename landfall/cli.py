"""Run landfall jobs manually or from a scheduler. A failed job exits with status 1."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from landfall import feeds as known
from landfall.feeds import FEEDS, Feed, feeds_from_json
from landfall.plans import audits, deliveries, load, mart, repair, upkeep
from landfall.queries import deliveries as delivery_queries
from landfall.queries import quality, sales
from landfall.sources import exports, files, landing
from landfall.sources.tables import Database, TableError
from landfall.streaming import loads, monitors, summary

QUERIES = {
    name: query
    for module in (delivery_queries, quality, sales)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
}
STREAMING_JOBS = (
    "distinct-lines",
    "current-items",
    "validate-lines",
    "daily-landings",
    "overdue-invoices",
    "sales-summary",
)
LINE_LOADERS = {
    "strict": deliveries.load_strictly,
    "tolerant": deliveries.load_tolerantly,
    "by-header": deliveries.load_by_header,
    "multiline": deliveries.load_multiline,
}
MEGABYTE = 1024 * 1024


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in the active or a new Spark session, and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "feed" in args:
        try:
            args.feeds = _select_feeds(args.settings, args.feed)
        except (OSError, KeyError, ValueError) as error:
            parser.error(f"cannot choose the feeds: {error!r}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)

    args.spark = SparkSession.builder.appName(f"landfall {args.command}").getOrCreate()
    if "database" in args:
        args.database = Database(args.spark, args.database, args.location)
    try:
        return args.run(args) or 0
    except (deliveries.BadRecord, landing.LayoutError, TableError) as error:
        print(f"{args.command} failed: {error}")
        return 1


def _load(args: Namespace) -> int:
    """Create each feed's external table, overwrite the raw table from it, then append it again."""
    feeds = [feed.over(args.year or feed.years) for feed in args.feeds]
    steps = args.step or load.STEPS
    failures = load.load_all(
        args.database, args.landing_root, feeds, steps, args.run_id
    )
    for feed in feeds:
        print(failures.get(feed.name, f"{feed.name}: done"))
    return 1 if failures else 0


def _load_new_files(args: Namespace) -> None:
    """Incrementally append files that previous runs of this command have not loaded."""
    for feed in args.feeds:
        file_count = upkeep.load_new_files(args.database, args.landing_root, feed)
        print(f"{feed.name}: {file_count} new files")


def _stream(args: Namespace) -> None:
    """Stream arriving files into the raw tables, appending each exactly once."""
    batch_bytes = args.batch_mb and args.batch_mb * MEGABYTE
    streams = [
        loads.load_files(
            args.database, args.landing_root, feed, args.every, batch_bytes
        )
        for feed in args.feeds
    ]
    if args.every:
        args.spark.streams.awaitAnyTermination()
    for stream in streams:
        stream.awaitTermination()


def _backfill(args: Namespace) -> None:
    """Backfill years that are in the landing zone but missing from a raw table."""
    for feed in args.feeds:
        years = upkeep.backfill_years(args.database, args.landing_root, feed)
        print(f"{feed.name}: added {', '.join(years) or 'nothing'}")


def _reload_month(args: Namespace) -> None:
    """Overwrite one month of a raw table from the landing zone."""
    for feed in args.feeds:
        upkeep.reload_month(
            args.database,
            args.landing_root,
            feed,
            args.year,
            args.month,
            args.allow_missing,
        )


def _undo_doubling(args: Namespace) -> None:
    """Remove the duplicate copy of the data that a full load appends to a raw table."""
    for feed in args.feeds:
        upkeep.undo_double_load(args.database.table(feed.raw_name), args.run_id)


def _compact(args: Namespace) -> None:
    """Compact a raw table into fewer files, partitioned by month."""
    for feed in args.feeds:
        upkeep.compact(args.database.table(feed.raw_name), args.file_mb * MEGABYTE)


def _reconcile(args: Namespace) -> int:
    """Reconcile raw tables row by row with the selected years' files. Fail if rows are missing."""
    missing_rows = 0
    for feed in args.feeds:
        years = args.year or feed.years
        paths = landing.list_month_folders(
            args.spark, args.landing_root, feed, files.glob_any_of(years)
        )
        source_df = landing.read_paths(args.spark, args.landing_root, feed, paths)
        raw_df = args.database.table(feed.raw_name).read().select(*feed.columns)
        report_df = audits.reconcile(
            source_df, raw_df.filter(raw_df["year"].isin(*years))
        )
        for row in report_df.orderBy("year", "month").collect():
            print(
                feed.name, *(f"{name}={value}" for name, value in row.asDict().items())
            )
            missing_rows += row.missing_rows
    return 1 if missing_rows else 0


def _tables(args: Namespace) -> None:
    """Register the stored tables and list them with their unreferenced directories."""
    for table in args.database.tables():
        table.register()
        print(f"{table.name}: version {table.version}, {len(table.folders)} folders")
        for folder in table.unused_folders():
            print(f"  unused: {folder}")


def _mart(args: Namespace) -> None:
    """Load every available year of the seven feeds once, and build the sales mart."""
    mart.load_and_build(args.database, args.landing_root)


def _export(args: Namespace) -> int:
    """Export new landing files to the directory that `query` and `watch` read."""
    exports.export_lines(args.spark, args.landing_root, args.export_dir)
    exit_code = 0
    for feed in [] if args.lines_only else args.feeds:
        try:
            exports.export_feed(args.spark, args.landing_root, feed, args.export_dir)
        except (PySparkException, landing.LayoutError) as error:
            print(
                f"{feed.name}: only its lines were exported: {load.summarize_error(error)}"
            )
            exit_code = 1
    return exit_code


def _load_lines(args: Namespace) -> None:
    """Overwrite raw tables from the exported lines of files the regular load cannot parse."""
    lines_df = exports.read_lines(args.spark, args.export_dir)
    for feed in args.feeds:
        LINE_LOADERS[args.mode](args.database, lines_df, feed)


def _repair(args: Namespace) -> None:
    """Move repairable records quarantined by a tolerant load into the raw table."""
    for feed in args.feeds:
        repair.repair_and_replay(args.database, feed)


def _query(args: Namespace) -> None:
    """Run a built-in query on an export directory, then show and optionally save the result."""
    query = QUERIES[args.name]
    needs_database = "database" in inspect.signature(query).parameters
    kwargs = {"database": args.database} if needs_database else {}
    result_df = query(args.spark, args.export_dir, **kwargs)
    if args.into:
        result_df = args.database.table(args.into).replace(result_df).read()
    result_df.show()


def _watch(args: Namespace) -> None:
    """Run a streaming job that updates a table from new data in an export directory."""
    database, interval = args.database, args.every

    def read_stream(feed: Feed) -> DataFrame:
        return exports.stream_feed(args.spark, args.export_dir, feed)

    invoice = known.INVOICE
    line = known.INVOICE_LINE
    item = known.STOCK_ITEM
    match args.name:
        case "distinct-lines":
            stream = loads.deduplicate(database, read_stream(line), line, interval)
        case "current-items":
            stream = loads.upsert(
                database, read_stream(item), item, "stock_item_id", interval
            )
        case "validate-lines":
            lines_df = exports.stream_lines(args.spark, args.export_dir)
            stream = loads.validate_lines(database, lines_df, line, interval)
        case "daily-landings":
            dfs_by_feed = {invoice: read_stream(invoice), line: read_stream(line)}
            stream = monitors.monitor_landings(database, dfs_by_feed, interval)
        case "overdue-invoices":
            stream = monitors.flag_missing_invoices(
                database, read_stream(line), read_stream(invoice), interval
            )
        case "sales-summary":
            stream = summary.summarize_sales(
                database, read_stream(line), read_stream(invoice), interval
            )
    stream.awaitTermination()


def _select_feeds(config_path: Path | None, names: Sequence[str] | None) -> list[Feed]:
    available = (
        feeds_from_json(config_path.read_text(encoding="utf-8"))
        if config_path
        else FEEDS
    )
    by_name = {feed.name: feed for feed in available}
    if unknown := sorted(set(names or ()) - set(by_name)):
        raise ValueError(f"no feed is called {unknown}; there are {sorted(by_name)}")
    return [by_name[name] for name in dict.fromkeys(names or by_name)]


def _build_parser() -> ArgumentParser:
    root_opts, db_opts, export_opts, year_opts = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    root_opts.add_argument(
        "--landing-root", required=True, help="folder of the feeds' folders"
    )
    db_opts.add_argument(
        "--database", required=True, help="catalog database of the tables"
    )
    db_opts.add_argument(
        "--location", help="its folder (default: the one the catalog names)"
    )
    export_opts.add_argument(
        "--export-dir", required=True, help="folder of the Parquet exports"
    )
    year_opts.add_argument(
        "--year", nargs="+", help="years to read in place of the feeds' own"
    )

    def feed_opts(required: bool = False) -> ArgumentParser:
        opts = ArgumentParser(add_help=False)
        feed_help = "feed names" if required else "feed names (default: all)"
        opts.add_argument("--feed", nargs="+", required=required, help=feed_help)
        opts.add_argument(
            "--settings", type=Path, help="JSON file that declares other feeds"
        )
        return opts

    parser = ArgumentParser(prog="landfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    interval_help = 'look for input this often, such as "1 minute" (default: work off what is there)'

    cmd = add_command("load", _load, root_opts, db_opts, feed_opts(), year_opts)
    cmd.add_argument("--step", nargs="+", choices=load.STEPS, help="default: all three")
    cmd.add_argument(
        "--run-id", help="name the run, so that starting it again resumes it"
    )
    add_command("load-new-files", _load_new_files, root_opts, db_opts, feed_opts())
    cmd = add_command("stream", _stream, root_opts, db_opts, feed_opts())
    cmd.add_argument("--every", help=interval_help)
    cmd.add_argument(
        "--batch-mb", type=int, help="work off a backlog in batches of this size"
    )
    add_command("backfill", _backfill, root_opts, db_opts, feed_opts())
    cmd = add_command(
        "reload-month", _reload_month, root_opts, db_opts, feed_opts(required=True)
    )
    cmd.add_argument("--year", type=int, required=True)
    cmd.add_argument("--month", type=int, required=True, choices=range(1, 13))
    cmd.add_argument(
        "--allow-missing", action="store_true", help="drop rows of lost folders"
    )
    cmd = add_command(
        "undo-doubling", _undo_doubling, db_opts, feed_opts(required=True)
    )
    cmd.add_argument(
        "--run-id", required=True, help="starting the same run again does nothing"
    )
    cmd = add_command("compact", _compact, db_opts, feed_opts())
    cmd.add_argument(
        "--file-mb", type=int, default=upkeep.TARGET_FILE_BYTES // MEGABYTE
    )
    add_command("reconcile", _reconcile, root_opts, db_opts, feed_opts(), year_opts)
    add_command("tables", _tables, db_opts)
    add_command("mart", _mart, root_opts, db_opts)
    cmd = add_command("export", _export, root_opts, export_opts, feed_opts())
    cmd.add_argument(
        "--lines-only", action="store_true", help="for files that would not load"
    )
    cmd = add_command(
        "load-lines", _load_lines, export_opts, db_opts, feed_opts(required=True)
    )
    cmd.add_argument("--mode", choices=LINE_LOADERS, required=True)
    add_command("repair", _repair, db_opts, feed_opts(required=True))
    cmd = add_command("query", _query, export_opts, db_opts)
    cmd.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    cmd.add_argument(
        "--into", help="replace this table of the database with the result"
    )
    cmd = add_command("watch", _watch, export_opts, db_opts)
    cmd.add_argument("name", choices=STREAMING_JOBS)
    cmd.add_argument("--every", help=interval_help)
    return parser
