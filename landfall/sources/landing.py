"""Read a feed's landed CSV files in place, with strict parsing and all columns as strings.

Spark's CSV reader accepts unclosed quotes and does not validate records that a filter excludes.
Files are therefore read as lines, and a single expression validates and parses each line. Batch
loads, streams and the external table share this expression, which needs no shuffle or second scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    inline,
    length,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BooleanType

from landfall.feeds import PARTITION_COLUMNS, Feed
from landfall.functions.csv_text import record_pattern
from landfall.operators.bags import create_literal_df
from landfall.sources import files
from landfall.sources.tables import Database, TableError, sql_text

_FIELD_OPTIONS = {
    # Quotes inside a quoted field are escaped by doubling; a backslash is an ordinary character.
    "escape": '"',
    # Use a null sentinel that never occurs in data, so an empty field is null and "" stays empty.
    "nullValue": "\uffff\n",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "mode": "FAILFAST",
}
_MULTI_LINE_OPTIONS = _FIELD_OPTIONS | {"header": "true", "multiLine": "true"}
# Disable quoting and use a Unicode noncharacter as the delimiter, so each data line is one value.
_WHOLE_LINE_OPTIONS = {
    "header": "true",
    "sep": "\uffff",
    "quote": "",
    "mode": "FAILFAST",
}
# Matches one record in a file's full text: everything up to the next unquoted line break.
_MULTI_LINE_RECORD = r'((?:[^"\r\n]++|"[^"]*+"?)*+)(?:\r\n?|\n|\z)'


class LayoutError(Exception):
    """Raised when the landing folders do not match the feed's declared partition layout."""


def get_feed_folder(spark: SparkSession, landing_root: str, feed: Feed) -> str:
    """Return the absolute path of the folder containing the feed's year partitions."""
    return files.qualify_path(spark, f"{landing_root}/{feed.folder}")


def list_month_folders(
    spark: SparkSession,
    landing_root: str,
    feed: Feed,
    year: str = "*",
    month: str = "*",
) -> list[str]:
    """List the feed's existing month folders. `year` and `month` may be glob patterns."""
    folder = files.literal(get_feed_folder(spark, landing_root, feed))
    return files.glob_paths(spark, f"{folder}/year={year}/month={month}")


def list_landed_years(spark: SparkSession, landing_root: str, feed: Feed) -> list[str]:
    """List the years that have a month folder, including years the feed does not load."""
    folders = list_month_folders(spark, landing_root, feed)
    return sorted({folder.split("/")[-2].removeprefix("year=") for folder in folders})


def define_external(database: Database, landing_root: str, feed: Feed) -> None:
    """Create or replace ``ext_<feed>`` over all months of the feed's years, in one statement.

    The table is a view over a glob pattern, so each query reads the files present at query time
    and no data is moved. A year with no month folders is rejected, because overwriting the raw
    table from such a view would silently drop that year.
    """
    spark = database.spark
    folder = get_feed_folder(spark, landing_root, feed)
    for year in feed.years:
        if not files.find_last_glob_match(
            spark, _month_folders_glob(folder, feed.over([year]))
        ):
            raise LayoutError(f"no folder matches {folder}/year={year}/month=*")
    name = external_name(database, feed)
    exists = spark.catalog.tableExists(name)
    if exists and _describe_table(spark, name)["type"] != "VIEW":
        raise TableError(f"{name} exists and is not an external table of this library")
    action = "ALTER" if exists else "CREATE"
    pattern = _month_folders_glob(folder, feed)
    try:
        spark.sql(f"{action} VIEW {name} AS {_external_query(pattern, feed)}")
    except AnalysisException:
        # Spark's view analysis error does not name the offending folder, but the batch reader does.
        _read(spark.read.option("basePath", folder), pattern, feed)
        raise


def external_name(database: Database, feed: Feed) -> str:
    """Return the external table's database-qualified name."""
    return f"{database.name}.{feed.external_name}"


def read_external(database: Database, feed: Feed) -> DataFrame:
    """Read the files that currently match the external table's glob pattern."""
    query = _describe_table(database.spark, external_name(database, feed))["view_text"]
    pattern = re.search("FROM [a-z]+[.]`((?:[^`]|``)*)`", query)[1].replace("``", "`")
    folder = files.unescape_glob(pattern.rsplit("/", len(PARTITION_COLUMNS))[0])
    return _read(database.spark.read.option("basePath", folder), pattern, feed)


def month_folder_names(month: int) -> list[str]:
    """Return the padded and unpadded partition values for a month, such as '06' and '6'."""
    return sorted({f"{month:02d}", str(month)})


def in_months(year: int, months: Iterable[int]) -> Column:
    """Build a filter on partition columns only, so Spark prunes all other months."""
    month_values = [value for month in months for value in month_folder_names(month)]
    return (col("year") == str(year)) & col("month").isin(month_values)


def count_rows_by_folder(rows: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each year/month partition."""
    return rows.groupBy(*PARTITION_COLUMNS).agg(count("*").alias("row_count"))


def measure_folder_volumes(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return each partition's ``row_count`` and total field ``characters``; nulls have length 0."""
    lengths = (zeroifnull(length(field)).cast("bigint") for field in feed.fields)
    return rows.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("row_count"), F.sum(sum(lengths)).alias("characters")
    )


def read_paths(
    spark: SparkSession, landing_root: str, feed: Feed, paths: Sequence[str]
) -> DataFrame:
    """Read only the given files or month folders of a feed."""
    if not paths:
        return create_literal_df(spark, [], feed.schema.toDDL())
    reader = spark.read.option("basePath", get_feed_folder(spark, landing_root, feed))
    return _read(reader, [files.literal(path) for path in paths], feed)


def read_stream(
    spark: SparkSession, landing_root: str, feed: Feed, batch_bytes: int | None = None
) -> DataFrame:
    """Read the feed's years as a stream, including month folders created after it starts."""
    folder = get_feed_folder(spark, landing_root, feed)
    # Spark requires an existing base path, but the feed's first file may not have landed yet.
    reader = files.create_stream_reader(spark).option(
        "basePath", files.find_nearest_existing_folder(spark, folder)
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return _read(reader, _month_folders_glob(folder, feed), feed)


def list_files(spark: SparkSession, landing_root: str, feed: Feed) -> DataFrame:
    """List the ``file_path`` of every non-empty file in the feed's years without opening it."""
    folders = list_month_folders(
        spark, landing_root, feed, files.glob_any_of(feed.years)
    )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([files.literal(path) for path in folders]).selectExpr(
        "path AS file_path"
    )


def _read(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], feed: Feed
) -> DataFrame:
    if feed.multi_line:
        df = reader.schema(feed.schema).options(**_MULTI_LINE_OPTIONS).csv(paths)
    else:
        df = reader.schema("line string, year string, month string").text(paths)
    if extra_columns := [
        column for column in df.columns if column not in ("line", *feed.columns)
    ]:
        raise LayoutError(
            f"{feed.folder} has folder levels below month: {', '.join(extra_columns)}"
        )
    if feed.multi_line:
        return df.select(inline(array(struct(*feed.fields))), *PARTITION_COLUMNS)
    data_lines_df = df.withColumn("line", when(~_is_first_line(), col("line")))
    return data_lines_df.selectExpr(_fields_sql(feed), *PARTITION_COLUMNS)


def _is_first_line() -> Column:
    """Flag each file's first line. The CSV reader would take the first non-blank line as header.

    The text source has no line numbers, but a task reads its file splits sequentially. Only a hash
    of the split is passed to the Python UDF, which compares it with the previous row's hash.
    """

    @arrow_udf(BooleanType())
    def is_split_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = None
        for batch in batches:
            hashes = batch.to_numpy()
            yield pa.array(
                np.append(hashes[0] != previous_hash, hashes[1:] != hashes[:-1])
            )
            previous_hash = hashes[-1]

    split_hash = expr("xxhash64(_metadata.file_path, _metadata.file_block_start)")
    return expr("_metadata.file_block_start = 0") & is_split_start(split_hash)


def _fields_sql(feed: Feed) -> str:
    """Build SQL to parse ``line``. As a generator, it runs regardless of projections or filters."""
    schema = sql_text(", ".join(f"`{field}` string" for field in feed.fields))
    options = ", ".join(
        sql_text(item) for option in _FIELD_OPTIONS.items() for item in option
    )
    error_sql = f"' has a record that is not {len(feed.fields)} soundly quoted fields on one line'"
    is_valid = f"line RLIKE {sql_text(record_pattern(len(feed.fields)))}"
    valid_line = (
        f"if({is_valid}, line, raise_error(_metadata.file_path || {error_sql}))"
    )
    return f"inline(if(line != '', array(from_csv({valid_line}, {schema}, map({options}))), NULL))"


def _external_query(pattern: str, feed: Feed) -> str:
    """Build the SQL equivalent of `_read`.

    A view cannot call Python UDFs, so the CSV reader skips the headers instead. Unlike a load, it
    also skips blank lines before a header and lines that contain only spaces.
    """
    path = f"`{pattern.replace('`', '``')}`"
    if feed.multi_line:
        records = f"regexp_extract_all(value, {sql_text(_MULTI_LINE_RECORD)})"
        line = f"explode(filter({records}, (record, place) -> place > 0))"
        source = f"text.{path} WITH ('wholetext' = 'true')"
    else:
        options = (
            " = ".join(map(sql_text, option)) for option in _WHOLE_LINE_OPTIONS.items()
        )
        line = "concat(*)"
        source = f"csv.{path} WITH ({', '.join(options)})"
    # Without an explicit schema, Spark would infer the partition value 06 as the integer 6.
    year, month = (
        f"split_part(_metadata.file_path, '/', {level})" for level in (-3, -2)
    )
    error_sql = "_metadata.file_path || ' has folder levels below month'"
    return f"""
        SELECT {_fields_sql(feed)}, substr({year}, 6) AS year, substr({month}, 7) AS month
        FROM (SELECT {line} AS line, _metadata FROM {source})
        WHERE if(startswith({month}, 'month='), true, raise_error({error_sql}))
    """


def _describe_table(spark: SparkSession, table: str) -> dict:
    [(description,)] = spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").collect()
    return json.loads(description)


def _month_folders_glob(folder: str, feed: Feed) -> str:
    return f"{files.literal(folder)}/year={files.glob_any_of(feed.years)}/month=*"
