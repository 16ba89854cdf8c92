"""Start streaming queries that write each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.sources.tables import Database, IdempotencyKey

# RocksDB keeps state on executor disks and uploads only changelogs, so state can exceed memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the key count for progress metrics would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    database: Database,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, IdempotencyKey], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start the query, or resume it from the checkpoint stored under `name` in the database.

    After a restart, Spark replays the unfinished micro-batch. `write_batch` passes the idempotency
    key to each table it writes, so tables that have already committed the batch skip it.

    Args:
        every: The trigger interval, such as "1 minute". If omitted, the query processes all
            available input and then stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is checkpointed, so a fresh query does not inherit old idempotency keys.
        query_id = database.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(batch_df, IdempotencyKey(f"stream {name} {query_id}", batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_default_settings(database.spark, STATE_SETTINGS):
        return writer.start(checkpointLocation=f"{database.location}/_streams/{name}")


def force_evaluation(batch_df: DataFrame) -> None:
    """Fully evaluate a micro-batch without writing any output.

    A stateful query commits its state as the batch is computed, so the batch must be evaluated even
    if every table has already committed it.
    """
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the session has not set. A query copies them when it starts."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
