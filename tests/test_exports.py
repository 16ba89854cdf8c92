"""Tests for landing area exports. All input files, including malformed ones, are synthetic."""

import os
from datetime import UTC, datetime

from landfall.sources import exports
from tests.support import TOY_FEED, assert_rows, land_files, land_ids, toy_path


def test_feed_export_includes_each_file_once_across_all_years(spark, tmp_path):
    root = tmp_path / "landing"
    export_dir = str(tmp_path / "exports")
    landed_at = datetime(2013, 3, 10, 2, 30)
    for files in ({"2013/01/a": "12"}, {"2013/01/b": "3", "2015/7/a": "4"}):
        land_ids(root, files)
        for path in root.rglob("*.csv"):
            os.utime(path, (0, landed_at.replace(tzinfo=UTC).timestamp()))
        exports.export_feed(spark, str(root), TOY_FEED, export_dir)
    df = exports.read_feed(spark, export_dir, TOY_FEED)
    assert_rows(
        df.groupBy("file_id", "year", "month", "landed_at").count().drop("file_id"),
        [
            ("2013", "01", landed_at, 2),
            ("2013", "01", landed_at, 1),
            ("2015", "7", landed_at, 1),
        ],
    )


def test_lines_are_exported_verbatim_and_numbered_across_splits(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", 500)
    root = tmp_path / "landing area"
    export_dir = str(tmp_path / "exports")
    long_file_lines = [f'{n},"é\r' if n % 7 else "" for n in range(1, 600)]
    expected = []
    for name, lines in {
        "a+b 50%": long_file_lines,
        "[c]": ["x\ry", "", "cut of"],
    }.items():
        land_files(root, TOY_FEED, {f"year=2013/month=01/{name}.csv": "\n".join(lines)})
        expected += [(toy_path(name), *line) for line in enumerate(lines, start=1)]
        for _ in range(2):
            exports.export_lines(spark, str(root), export_dir)
    assert_rows(exports.read_lines(spark, export_dir).drop("landed_at"), expected)
