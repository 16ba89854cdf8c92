"""Shared test helpers."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from landfall.feeds import FEEDS, Feed
from landfall.operators.bags import create_literal_df
from landfall.sources.exports import LINES_EXPORT_NAME, LINES_SCHEMA, feed_schema
from landfall.sources.tables import Database

TOY_FEED = Feed("toy", "csv/toy", ("2013",), ("A", "B", "C"))
DEFAULT_LANDED_AT = datetime(2013, 2, 1)


class SimulatedCrash(BaseException):
    """Simulates a process crash: the library neither catches nor retries it."""


def fail_on_call(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    call_numbers: set[int],
    error: type,
) -> list:
    """Patch a function to raise on the given 1-based call numbers and return its call log."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) in call_numbers:
            raise error("made to fail by the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def fixture_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def connect_duckdb(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each export registered as a view."""
    connection = duckdb.connect()
    for name in (*(feed.name for feed in FEEDS), LINES_EXPORT_NAME):
        connection.execute(f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'")
    return connection


def row_multiset(data: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row, keyed by its tuple of values."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = (
        [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return Counter(zip(*columns))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert row_multiset(df) == Counter(expected)


def assert_matches_sql(df: DataFrame, export_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match DuckDB's result for `sql`, ignoring row order."""
    with connect_duckdb(export_dir) as connection:
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert _types(actual) == _types(expected)
    actual = row_multiset(actual)
    expected = row_multiset(expected)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def land_files(root: Path, feed: Feed, files: dict[str, str]) -> str:
    """Write files under the feed's folder, byte for byte, and return the landing root."""
    for name, text in files.items():
        path = root / feed.folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(root)


def land_ids(root: Path, files: dict[str, str]) -> str:
    """Write toy feed files from a {"year/month/name": ids} mapping, one record per character."""
    content_by_path = {}
    for name, ids in files.items():
        year, month, stem = name.split("/")
        body = "".join(f'{key},,""\n' for key in ids)
        content_by_path[f"year={year}/month={month}/{stem}.csv"] = f"A,B,C\n{body}"
    return land_files(root, TOY_FEED, content_by_path)


def read_stored_table(database: Database, name: str, *columns: str) -> DataFrame:
    return database.table(name).read().select(*columns)


def read_raw_ids(database: Database) -> str:
    """Read the toy feed's raw table through the catalog and concatenate its sorted IDs."""
    rows = database.spark.table(f"{database.name}.{TOY_FEED.raw_name}").collect()
    return "".join(sorted(row.A for row in rows))


def make_export_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the feed's export schema. Omitted feed fields are null."""
    schema = feed_schema(feed)
    defaults = {
        "year": "2013",
        "month": "01",
        "file_id": 1,
        "landed_at": DEFAULT_LANDED_AT,
    }
    data = [[(defaults | row).get(column) for column in schema.names] for row in rows]
    return create_literal_df(spark, data, schema.toDDL())


def make_toy_lines(spark: SparkSession, **files: list[str]) -> DataFrame:
    """Build a lines DataFrame for ``<name>.csv`` files in one month partition of the toy feed."""
    rows = [
        (toy_path(name), line_no, text, DEFAULT_LANDED_AT)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return create_literal_df(spark, rows, LINES_SCHEMA)


def toy_path(name: str) -> str:
    return f"{TOY_FEED.folder}/year=2013/month=01/{name}.csv"


def _types(table: pa.Table) -> list:
    return [[t.value_type] if pa.types.is_list(t) else t for t in table.schema.types]
