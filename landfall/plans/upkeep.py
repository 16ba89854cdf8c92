"""Raw table maintenance: backfill, reload, incremental load, repair and compaction."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    input_file_name,
    lit,
    pmod,
)
from pyspark.sql.types import IntegerType, StructType

from landfall.feeds import PARTITION_COLUMNS, Feed
from landfall.operators import bags
from landfall.plans.load import MONTH_PARTITION_EXPR
from landfall.sources import files, landing
from landfall.sources.tables import Database, IdempotencyKey, StoredTable, TableError

TARGET_FILE_BYTES = 256 * 1024 * 1024

_NEW_FILES = "new files"
_LEDGER_SCHEMA = "file_path string, load_run int, load_group bigint"
# File group IDs form a single sequence, in which each run reserves this many values.
_GROUPS_PER_RUN = 1_000_000


def backfill_years(database: Database, landing_root: str, feed: Feed) -> list[str]:
    """Append each landed year that has no rows in the raw table once, and return those years.

    Each year is appended atomically, so the job is safe to rerun after an interruption.
    """
    spark = database.spark
    raw_table = database.table(feed.raw_name)
    loaded_years = {
        year for (year,) in raw_table.read().select("year").distinct().collect()
    }
    missing_years = [
        year
        for year in landing.list_landed_years(spark, landing_root, feed)
        if year not in loaded_years
    ]
    for year in missing_years:
        folders = landing.list_month_folders(
            spark, landing_root, feed, files.literal(year)
        )
        raw_table.append(landing.read_paths(spark, landing_root, feed, folders))
    return missing_years


def reload_month(
    database: Database,
    landing_root: str,
    feed: Feed,
    year: int,
    month: int,
    allow_missing: bool = False,
) -> None:
    """Overwrite one month of the raw table with a single copy of its current landing data.

    Unpadded and zero-padded month values, such as '6' and '06', are replaced together. Rows whose
    source folder no longer exists are dropped only with `allow_missing`. If the table is
    partitioned by month, as it is after a regular load, no other month is read or written.
    Otherwise the whole table is rewritten with monthly partitions.
    """
    spark = database.spark
    raw_table = database.table(feed.raw_name)
    if not landing.list_month_folders(spark, landing_root, feed):
        raise landing.LayoutError(f"nothing has landed in {landing_root}/{feed.folder}")
    month_values = landing.month_folder_names(month)
    in_month = landing.in_months(year, [month])
    partitions = (
        [f"{year}-{value}" for value in month_values]
        if raw_table.split_by == MONTH_PARTITION_EXPR
        else None
    )
    folders = landing.list_month_folders(
        spark, landing_root, feed, str(year), files.glob_any_of(month_values)
    )
    folder_exists = col("month").isin([folder.rpartition("=")[2] for folder in folders])
    if not allow_missing and (
        orphaned_row := raw_table.read(partitions)
        .filter(in_month & ~folder_exists)
        .first()
    ):
        raise landing.LayoutError(
            f"year={year}/month={orphaned_row.month} is gone, but was loaded before"
        )

    landed_df = landing.read_paths(spark, landing_root, feed, folders)
    if partitions:
        raw_table.replace_parts(partitions, landed_df)
    else:
        other_months_df = raw_table.read().filter(~in_month.eqNullSafe(True))
        raw_table.replace(
            other_months_df.unionByName(landed_df), split_by=MONTH_PARTITION_EXPR
        )


def load_new_files(database: Database, landing_root: str, feed: Feed) -> int:
    """Incrementally append files that have not been loaded yet, and return the file count.

    Adds a ``load_run`` column to the raw table and tracks each run's files in the
    ``loaded_files_<feed>`` ledger. Files are loaded in groups of bounded size. Each group is
    written to the ledger first, but only counts as loaded once the raw table commits its rows
    together with its group ID, so a failure between the two neither loses nor duplicates rows.
    """
    spark = database.spark
    raw_table = database.table(feed.raw_name)
    raw_table.create_if_missing(feed.schema.add("load_run", IntegerType()))
    ledger = database.table(f"loaded_files_{feed.name}")
    ledger.create_if_missing(StructType.fromDDL(_LEDGER_SCHEMA))
    last_group_id = max(raw_table.last_sequence(_NEW_FILES), 0)
    is_loaded = col("load_group") <= last_group_id
    if not ledger.read().filter(~is_loaded).isEmpty():
        ledger.replace(ledger.read().filter(is_loaded))

    run_id = last_group_id // _GROUPS_PER_RUN + 1
    file_count = 0

    def append_group(paths: list[str], group_id: int) -> None:
        df = landing.read_paths(spark, landing_root, feed, paths)
        raw_table.append(
            df.withColumn("load_run", lit(run_id)), IdempotencyKey(_NEW_FILES, group_id)
        )
        raw_table.join_small_folders()

    landed_files_df = landing.list_files(spark, landing_root, feed)
    new_files_df = landed_files_df.join(ledger.read(), "file_path", "left_anti")
    for group_id, paths in enumerate(
        files.iter_path_groups(new_files_df), start=run_id * _GROUPS_PER_RUN
    ):
        entries_df = bags.create_literal_df(
            spark, [(path, run_id, group_id) for path in paths], _LEDGER_SCHEMA
        )
        ledger.append(entries_df.coalesce(1)).join_small_folders()
        append_group(paths, group_id)
        file_count += len(paths)
    if not file_count:
        append_group([], run_id * _GROUPS_PER_RUN)
    return file_count


def undo_double_load(raw_table: StoredTable, run_id: str | None = None) -> StoredTable:
    """Remove the duplicate copy that a full load adds, without rereading the source files.

    Each row's occurrence count is halved, which preserves duplicates present in the source.
    Halving twice would lose those duplicates: pass a `run_id` to make reruns idempotent.
    """
    idempotency_key = IdempotencyKey(f"undo doubling {run_id}") if run_id else None
    halved_df = bags.halve_duplicates(raw_table.read())
    if raw_table.split_by:
        halved_df = halved_df.hint("rebalance", *PARTITION_COLUMNS)
    return raw_table.replace(halved_df, idempotency_key, raw_table.split_by)


def compact(
    raw_table: StoredTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> StoredTable:
    """Compact a raw table into files of roughly the target size, each covering a single month.

    Each output file is written by its own task, so large months are written in parallel. The
    rewrite is committed only if every month's row count and checksum are unchanged.
    """
    spark = raw_table.spark
    raw_df = raw_table.read()
    month_stats = bags.compute_checksums(raw_df, PARTITION_COLUMNS).collect()
    if not month_stats:
        return raw_table.replace(raw_df, split_by=MONTH_PARTITION_EXPR)

    def validate_checksums(rewritten_df: DataFrame) -> None:
        if set(
            bags.compute_checksums(rewritten_df, PARTITION_COLUMNS).collect()
        ) != set(month_stats):
            raise TableError(
                f"the rewrite of {raw_table.name} does not hold the same rows"
            )

    table_bytes = sum(
        files.size_in_bytes(spark, folder) for folder in raw_table.folders
    )
    rows_per_file = max(
        target_file_bytes * sum(stats.row_count for stats in month_stats) / table_bytes,
        1,
    )
    file_counts = [math.ceil(stats.row_count / rows_per_file) for stats in month_stats]
    layout_df = bags.create_literal_df(
        spark,
        [
            (stats.year, stats.month, first_file, file_count)
            for stats, first_file, file_count in zip(
                month_stats, accumulate(file_counts, initial=0), file_counts
            )
        ],
        "of_year string, of_month string, first_file int, file_count int",
    )
    same_month = expr("year <=> of_year AND month <=> of_month")
    # Salt by source file and row index: this spreads even identical rows and is stable on retries.
    salt = F.hash("_metadata.file_path", "_metadata.row_index").alias("place")
    repartitioned_df = (
        raw_df.select("*", salt)
        .join(broadcast(layout_df), same_month)
        .repartitionById(
            sum(file_counts), col("first_file") + pmod("place", "file_count")
        )
        .select(*raw_df.columns)
    )
    return raw_table.replace(
        repartitioned_df,
        split_by=MONTH_PARTITION_EXPR,
        before_publishing=validate_checksums,
    )


def summarize_file_layout(raw_table: StoredTable) -> DataFrame:
    """Return the row count and data file count for each year and month."""
    return (
        raw_table.read()
        .withColumn("data_file", input_file_name())
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("data_file").alias("file_count"),
        )
    )
