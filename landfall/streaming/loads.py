"""Streaming jobs that load tables as files land.

None of them uses a watermark, because rows can arrive years late and must not be dropped. See
`landfall.streaming.runner.start` for restart behavior and the `every` argument.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from landfall.feeds import Feed
from landfall.functions.values import row_digest
from landfall.operators import records
from landfall.operators.bags import cached, deduplicate_within_batches
from landfall.operators.merge import merge
from landfall.plans import current
from landfall.plans.deliveries import get_quarantine_table
from landfall.sources import landing
from landfall.sources.tables import Database, IdempotencyKey
from landfall.streaming.runner import force_evaluation, start

_YEAR_PARTITION_EXPR = "regexp_extract(file_path, '/year=([0-9]+)/')"


def load_files(
    database: Database,
    landing_root: str,
    feed: Feed,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Append each file in the feed's years to ``raw_<feed>`` once, failing on malformed records."""
    stream_df = landing.read_stream(database.spark, landing_root, feed, batch_bytes)
    database.table(feed.raw_name).create_if_missing(feed.schema)

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        database.table(feed.raw_name).append(
            batch_df, idempotency_key
        ).join_small_folders()

    return start(database, f"load_{feed.name}", stream_df, write_batch, every)


def deduplicate(
    database: Database, stream_df: DataFrame, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Deduplicate on the feed's fields and append each first occurrence to ``distinct_<feed>``.

    The state store holds a 16-byte digest instead of each full row. Nearby duplicates are dropped
    before the shuffle, so a row sent millions of times does not cause skew.
    """
    table_name = f"distinct_{feed.name}"
    hashed_df = stream_df.select(
        *feed.fields, row_digest(feed.fields).alias("row_digest")
    )
    locally_deduped_df = deduplicate_within_batches(hashed_df, "row_digest")
    distinct_df = locally_deduped_df.dropDuplicates(["row_digest"]).select(*feed.fields)
    database.table(table_name).create_if_missing(distinct_df.schema)

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        table = database.table(table_name)
        if table.has(idempotency_key):
            force_evaluation(batch_df)
        table.append(batch_df, idempotency_key).join_small_folders()

    return start(database, table_name, distinct_df, write_batch, every)


def upsert(
    database: Database,
    stream_df: DataFrame,
    feed: Feed,
    key: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into ``current_<feed>`` using `landfall.plans.current.upsert`."""
    current.get_or_create_current_table(database, feed, key)
    write_batch = partial(current.upsert, database, feed, key)
    return start(database, f"current_{feed.name}", stream_df, write_batch, every)


def validate_lines(
    database: Database, lines_df: DataFrame, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Route incoming records from all years to ``raw_<feed>`` or ``quarantine_<feed>``.

    ``file_counts_<feed>`` tracks each file's valid and malformed record counts and its first
    malformed line. A file's lines may arrive out of order and across micro-batches.
    """
    lines_df = records.filter_month_csv_lines(lines_df, [feed], all_years=True)
    counts_table_name = f"file_counts_{feed.name}"

    def build_outputs(batch_df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        records_df = records.get_records(batch_df)
        valid_df = records.parse_valid_records(records_df, feed)
        malformed_df = records.get_malformed_records(records_df, [feed])
        return valid_df, malformed_df, _line_counts(batch_df, feed)

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        valid_df, malformed_df, counts_df = build_outputs(batch_df)
        with cached(batch_df):
            get_quarantine_table(database, feed).append(
                malformed_df, idempotency_key
            ).join_small_folders()
            database.table(feed.raw_name).append(
                valid_df, idempotency_key
            ).join_small_folders()
            merge(
                database.table(counts_table_name),
                counts_df,
                _merge_counts,
                idempotency_key,
            )

    valid_df, malformed_df, counts_df = build_outputs(lines_df)
    get_quarantine_table(database, feed).create_if_missing(malformed_df.schema)
    database.table(feed.raw_name).create_if_missing(valid_df.schema)
    database.table(counts_table_name).create_if_missing(
        counts_df.schema, _YEAR_PARTITION_EXPR
    )
    return start(database, f"validate_{feed.name}", lines_df, write_batch, every)


def _line_counts(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return per-line count increments. Headers contribute zeros so empty files still appear."""
    return lines_df.withColumn(
        "is_good", when(records.is_record(), records.is_valid_record([feed]))
    ).select(
        "file_path",
        col("is_good").eqNullSafe(True).cast("bigint").alias("good_records"),
        col("is_good").eqNullSafe(False).cast("bigint").alias("bad_records"),
        when(~col("is_good"), col("line_no")).alias("first_bad_line"),
    )


def _merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy("file_path")
        .agg(
            F.sum("good_records").alias("good_records"),
            F.sum("bad_records").alias("bad_records"),
            F.min("first_bad_line").alias("first_bad_line"),
        )
    )
