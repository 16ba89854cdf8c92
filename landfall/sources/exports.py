"""Exports: Parquet copies of a landing area with each row's source file and landing time.

Raw tables contain only the feed's fields, year and month. Audits and merges also need the source
file and landing time, and checks on unloadable files need their raw text. An export folder has one
``<feed>.parquet`` per feed, with ``file_id`` and ``landed_at`` after the feed's columns, and
``landing_lines.parquet``, with one row per physical line.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    substr,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from landfall.feeds import FEEDS, Feed
from landfall.sources import files, landing

LINES_EXPORT_NAME = "landing_lines"
LINES_SCHEMA = (
    "file_path string, line_no bigint, line_text string, landed_at timestamp_ntz"
)


def feed_schema(feed: Feed) -> StructType:
    """Return the schema of a feed's export."""
    return feed.schema.add("file_id", LongType()).add("landed_at", TimestampNTZType())


def read_feed(spark: SparkSession, export_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's exported rows for all years."""
    return spark.read.schema(feed_schema(feed)).parquet(
        _export_path(export_dir, feed.name)
    )


def read_feeds(
    spark: SparkSession, export_dir: str, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Read each feed's export into a DataFrame, keyed by feed."""
    return {feed: read_feed(spark, export_dir, feed) for feed in feeds}


def read_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the numbered lines of all exported files."""
    return spark.read.schema(LINES_SCHEMA).parquet(
        _export_path(export_dir, LINES_EXPORT_NAME)
    )


def stream_feed(spark: SparkSession, export_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's export as a streaming DataFrame that picks up files as they are added."""
    reader = files.create_stream_reader(spark).schema(feed_schema(feed))
    return reader.parquet(_export_path(export_dir, feed.name))


def stream_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported lines as a streaming DataFrame."""
    return (
        files.create_stream_reader(spark)
        .schema(LINES_SCHEMA)
        .parquet(_export_path(export_dir, LINES_EXPORT_NAME))
    )


def landed_before(day: date) -> Column:
    """Return a predicate for rows that landed before the start of `day` in UTC."""
    return col("landed_at") < lit(day.isoformat()).cast("timestamp_ntz")


def export_feed(
    spark: SparkSession, landing_root: str, feed: Feed, export_dir: str
) -> None:
    """Export the feed's new files from all years. Like a load, fails on a malformed record."""
    all_years_feed = feed.over(
        landing.list_landed_years(spark, landing_root, feed) or feed.years
    )
    stream_df = landing.read_stream(spark, landing_root, all_years_feed).select(
        *feed.columns, xxhash64("_metadata.file_path").alias("file_id"), _landed_at()
    )
    writer = stream_df.writeStream.format("parquet").trigger(availableNow=True)
    checkpoint_dir = f"{export_dir}/_progress/{feed.name}"
    writer.start(
        _export_path(export_dir, feed.name), checkpointLocation=checkpoint_dir
    ).awaitTermination()


def export_lines(spark: SparkSession, landing_root: str, export_dir: str) -> None:
    """Export the numbered lines of all new files under the landing root, regardless of content.

    Spark ignores files whose names start with '_' or '.', so those are not exported.
    """
    root = files.qualify_path(spark, landing_root)
    landed_files_df = spark.read.format("binaryFile").load(
        files.literal(root), recursiveFileLookup=True
    )
    new_files_df = landed_files_df.select(
        _relative_path(root, col("path")).alias("file_path")
    )
    if files.glob_paths(
        spark, f"{files.literal(_export_path(export_dir, LINES_EXPORT_NAME))}/*.parquet"
    ):
        exported_files_df = read_lines(spark, export_dir).filter(col("line_no") == 1)
        new_files_df = new_files_df.join(exported_files_df, "file_path", "left_anti")
    for paths in files.iter_path_groups(new_files_df):
        lines_df = _read_numbered_lines(
            spark, root, [files.literal(f"{root}/{path}") for path in paths]
        )
        lines_df.write.mode("append").parquet(
            _export_path(export_dir, LINES_EXPORT_NAME)
        )


def _read_numbered_lines(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Number lines within each input split, then offset them by the line count of earlier splits.

    This avoids reading or sorting a large file in a single task.
    """
    decoded_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    lines_df = spark.read.text(paths, lineSep="\n").select(
        _relative_path(root, decoded_path).alias("file_path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
        _landed_at(),
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("split")
    offsets_df = (
        lines_df.groupBy("file_path", "split")
        .count()
        .withColumn(
            "lines_before", F.sum("count").over(cumulative_window) - col("count")
        )
    )
    split_window = Window.partitionBy("file_path", "split").orderBy("read_order")
    return (
        lines_df.withColumn("read_order", monotonically_increasing_id())
        .withColumn("place", row_number().over(split_window))
        .join(offsets_df, ["file_path", "split"])
        .selectExpr(
            "file_path", "lines_before + place AS line_no", "line_text", "landed_at"
        )
    )


def _export_path(export_dir: str, name: str) -> str:
    return f"{export_dir}/{name}.parquet"


def _relative_path(root: str, path: Column) -> Column:
    return substr(path, lit(len(f"{root}/") + 1))


def _landed_at() -> Column:
    """Return the file's modification time in UTC, regardless of the session time zone."""
    since_epoch = (
        "unix_micros(_metadata.file_modification_time) * INTERVAL '0.000001' SECOND"
    )
    return expr(f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch}").alias("landed_at")
