"""Pre-load checks for landing area files that would fail a load or be loaded incorrectly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    bit_xor,
    col,
    concat,
    conv,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    sha2,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from landfall.feeds import FEEDS, Feed
from landfall.functions import csv_text, paths
from landfall.functions.values import checksum
from landfall.operators import records
from landfall.operators.bags import union_all
from landfall.operators.joins import lookup_join
from landfall.operators.ordered import with_exclusive_running_total
from landfall.operators.records import LINE_KEY_COLUMNS
from landfall.sources import files

# Number of words taken from a SHA-256 digest. Each has 15 hex digits so that it fits in a bigint.
_FINGERPRINT_WORDS = 4


def find_malformed_lines(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Find lines from any year that would fail a strict load, with their location and reason."""
    records_df = records.get_records(
        records.filter_month_csv_lines(lines, feeds, all_years=True)
    )
    return records.get_malformed_records(records_df, feeds)


def detect_header_drift(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Find the positions where a file's header differs from the declared fields, ignoring case.

    A positional load would silently put such a file's values into the wrong columns. ``kind`` is
    'missing', 'extra', 'moved' (another declared field is at that position) or 'unknown'.
    """
    first_lines_df = records.filter_month_csv_lines(
        lines, feeds, all_years=True
    ).filter("line_no = 1")
    headers_df = first_lines_df.select(
        "file_path",
        paths.feed_value_for_path(
            col("file_path"), feeds, lambda feed: list(feed.fields)
        ).alias("expected"),
        csv_text.header_names(col("line_text")).alias("found"),
    )
    field_pairs_df = headers_df.select(
        "file_path",
        transform("expected", lower).alias("declared"),
        posexplode(arrays_zip("expected", "found")).alias("index", "pair"),
    )
    expected = lower("pair.expected")
    actual = csv_text.ascii_lower(col("pair.found"))
    return field_pairs_df.filter(~expected.eqNullSafe(actual)).select(
        "file_path",
        (col("index") + 1).alias("field_no"),
        "pair.expected",
        "pair.found",
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .when(array_contains("declared", actual), "moved")
        .otherwise("unknown")
        .alias("kind"),
    )


def audit_paths(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Report whether each file would be loaded ('selected'), or the first reason it is excluded."""
    path = col("file_path")
    relative_path = substr(
        path, paths.feed_value_for_path(path, feeds, lambda feed: len(feed.folder) + 2)
    )
    partition_values = paths.extract_partition_columns(path)
    is_loaded_year = paths.feed_value_for_path(
        path, feeds, lambda feed: partition_values["year"].isin(*feed.years)
    )
    status = (
        when(isnull("feed"), "unknown_folder")
        .when(paths.is_hidden(path), "hidden")
        .when(~relative_path.rlike(r"\Ayear=[0-9]+/month=[0-9]+/[^/]+\z"), "bad_layout")
        .when(~is_loaded_year, "year_not_loaded")
        .otherwise("selected")
    )
    has_valid_layout = col("verdict").isin("year_not_loaded", "selected")
    return (
        lines.groupBy("file_path")
        .agg(count("*").alias("line_count"))
        .withColumn(
            "feed", paths.feed_value_for_path(path, feeds, lambda feed: feed.name)
        )
        .withColumn("verdict", status)
        .withColumns(
            {
                name: when(has_valid_layout, value)
                for name, value in partition_values.items()
            }
        )
        .select("file_path", "feed", "year", "month", "line_count", "verdict")
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find CSV files with the same records, in the same order, as a file that landed earlier.

    Headers, line endings and blank lines are ignored. A first pass shuffles one row per file and
    finds candidates by an order-independent checksum. Only the candidates' lines are then ranked.
    """
    lines = lines.filter(col("file_path").endswith(".csv"))
    checksums_df = (
        records.get_records(lines)
        .groupBy("file_path")
        .agg(
            F.min("landed_at").alias("landed_at"),
            checksum(["record"]).alias("checksum"),
        )
    )
    matches_df = _match_duplicates_to_originals(checksums_df, "file_path", ["checksum"])
    candidates_df = matches_df.select(
        explode(array("file_path", "original")).alias("file_path")
    )
    with files.scratch_folder(lines.sparkSession, "suspects") as folder:
        # Materialize the paths so Spark can tell whether they are small enough to broadcast.
        candidates_df = files.materialize(candidates_df.distinct(), folder)
        fingerprints_df = _fingerprint_files(
            lookup_join(lines, candidates_df, ["file_path"], "line_no", how="inner")
        )
        duplicates_df = _match_duplicates_to_originals(
            fingerprints_df, "file_path", ["record_count", "fingerprint"]
        )
    return duplicates_df.select(
        "file_path", col("original").alias("original_path"), "record_count"
    )


def find_resent_files(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find files in exported feeds that contain the same rows as a file that landed earlier.

    Exports do not preserve line order, so files are compared by row count and checksum. Each task
    pre-aggregates its rows to one such pair per file, and only those pairs are shuffled.
    """
    fingerprints_df = union_all(
        df.groupBy(lit(feed.name).alias("feed"), "file_id").agg(
            F.min("landed_at").alias("landed_at"),
            count("*").alias("row_count"),
            checksum(feed.fields).alias("checksum"),
        )
        for feed, df in feed_dfs.items()
    )
    duplicates_df = _match_duplicates_to_originals(
        fingerprints_df, "file_id", ["feed", "row_count", "checksum"]
    )
    return duplicates_df.selectExpr(
        "feed", "file_id", "original AS original_file_id", "row_count"
    )


def _match_duplicates_to_originals(
    fingerprints_df: DataFrame, file_column: str, content_columns: Sequence[str]
) -> DataFrame:
    """Return each duplicate file with its ``original``, the earliest file with the same content.

    Each file is matched only to its group's original, so output is linear in the duplicate count.
    """
    fingerprints_df = files.materialize(
        fingerprints_df,
        files.new_work_folder(fingerprints_df.sparkSession, "fingerprints"),
    )
    earliest = F.min(struct("landed_at", file_column))
    originals_df = (
        fingerprints_df.groupBy(*content_columns)
        .agg(earliest[file_column].alias("original"), count("*").alias("files"))
        .filter(col("files") > 1)
        .drop("files")
    )
    matched_df = lookup_join(
        fingerprints_df,
        originals_df,
        content_columns,
        spread_by=file_column,
        how="inner",
    )
    return matched_df.filter(col(file_column) != col("original"))


def _fingerprint_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with an order-sensitive 240-bit fingerprint of its records.

    Each record is hashed together with its rank, and the hashes are combined with XOR. XOR can be
    applied in any order, so no task needs to process a whole file.
    """
    record = csv_text.strip_carriage_return(col("line_text"))
    digest = when(records.is_record(), unhex(sha2(record, 256)))
    digests_df = lines.select(*LINE_KEY_COLUMNS, "landed_at", digest.alias("digest"))
    ranked_df = with_exclusive_running_total(
        digests_df, *LINE_KEY_COLUMNS, isnotnull("digest"), "rank"
    ).withColumn(
        "hash", sha2(concat("digest", col("rank").cast("string").cast("binary")), 256)
    )

    def xor_hash_word(index: int) -> Column:
        return bit_xor(
            conv(substring("hash", 15 * index + 1, 15), 16, 10).cast("bigint")
        )

    return ranked_df.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"),
        count("digest").alias("record_count"),
        array(*map(xor_hash_word, range(_FINGERPRINT_WORDS))).alias("fingerprint"),
    )
