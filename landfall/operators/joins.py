"""A many-to-one join that handles key skew by salting."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from landfall.operators.bags import create_literal_df, get_shuffle_partitions

# Salt buckets are sized so that this many add up to one task's rows in a balanced shuffle.
SALT_BUCKETS_PER_TASK = 4
# Minimum target size of a salt bucket. Keys with at most this many rows are not worth salting.
LEAST_SLICE_ROWS = 10_000
# Number of top keys the sketch reports, enough to find any key with 0.1% of the rows.
SKETCH_KEYS = 1_000
# Per-task sketches are first merged into this many groups, so that no single task reads them all.
SKETCH_GROUPS = 256


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `lookup_df`, which must have at most one row per join key.

    A lookup table within the session's broadcast threshold is left for Spark to broadcast.
    Otherwise a frequent-items sketch detects skewed keys in one pass. Those keys are salted across
    tasks, and their lookup rows are replicated to each salt bucket. Adaptive query execution is
    not enough here: it does not split a skewed join that reads directly from an aggregation. The
    sketch only affects partitioning, never the join result.

    Args:
        spread_by: A column of `rows` that varies within a key and is hashed to derive the salt.
            Unlike a random salt, this is deterministic across task retries.
        how: "left" or "inner".
        counted_in: A DataFrame to use for skew detection that has about the same key distribution
            as `rows` and is cheaper to scan.
    """
    join_keys = list(join_keys)
    unsalted_join = rows.join(lookup_df, join_keys, how)
    if _is_broadcast_join(unsalted_join):
        return unsalted_join

    key_hash = xxhash64(*join_keys).alias("key_hash")
    key_hashes = (rows if counted_in is None else counted_in).select(key_hash)
    if not (skewed_keys := _find_skewed_keys(key_hashes)):
        return unsalted_join

    skewed_df = broadcast(
        create_literal_df(rows.sparkSession, skewed_keys, "key_hash long, salts long")
    )
    num_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(skewed_df, "key_hash", "left")
        return with_salt_counts.select(*df.columns, salt.alias("salt"))

    salted_rows = add_salt(rows, pmod(xxhash64(spread_by), num_salts))
    replicated_lookup = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")


def _find_skewed_keys(key_hashes: DataFrame) -> list[tuple[int, int]]:
    """Return (``key_hash``, bucket count) for the top keys that need more than one salt bucket."""
    max_tracked = 4 * SKETCH_KEYS
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {SKETCH_KEYS})"
    sketches = key_hashes.groupBy(spark_partition_id() % SKETCH_GROUPS).agg(
        expr("count(*) AS rows"),
        expr(f"approx_top_k_accumulate(key_hash, {max_tracked}) AS sketch"),
    )
    # Spark cannot combine zero sketches. Grouping by a constant returns no row for empty input.
    summary = sketches.groupBy(lit(True)).agg(F.sum("rows"), expr(top_k_expr)).first()
    _, total_rows, counts = summary or (True, 0, [])
    num_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(
        key_hashes.sparkSession
    )
    bucket_size = max(total_rows / num_buckets, LEAST_SLICE_ROWS)
    return [
        (key, math.ceil(count / bucket_size))
        for key, count in counts
        if count > bucket_size
    ]


def _is_broadcast_join(joined: DataFrame) -> bool:
    """Return whether Spark plans a broadcast join, based on its own size estimates."""
    [plan] = joined.sparkSession.sql(
        "EXPLAIN SELECT * FROM {joined}", joined=joined
    ).first()
    outermost_join = re.search(r"\w+Join\b", plan)
    return not outermost_join or outermost_join[0].startswith("Broadcast")
