"""Audit record versions for validity gaps, overlaps and out-of-order arrival.

Rows without a parseable ID or version timestamp are excluded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from landfall.feeds import Feed
from landfall.functions.values import OPEN_END_TIMESTAMP, as_id, as_time
from landfall.operators.bags import union_all
from landfall.operators.ordered import build_validity_periods
from landfall.operators.versions import greatest_rows


def find_validity_gaps_and_overlaps(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find superseded versions whose ``ValidTo`` differs from the start of the ID's next version.

    A join on the declared periods would drop rows in a 'gap', and duplicate them in an 'overlap'
    or after a 'never_closed' version. The fourth ``problem`` value is 'unreadable_end'. Rows with
    the same ID and start are deduplicated by latest landing time, then by latest end time.
    """
    declared_period = struct(
        as_time("ValidFrom").alias("start"), as_time("ValidTo").alias("end")
    )
    versions_df = _select_versions(
        feed_dfs, declared_period.alias("stated")
    ).withColumns({"key": struct("feed", "key_id"), "valid_from": col("version")})
    sort_key = struct("landed_at", "stated")
    latest_df = greatest_rows(versions_df, ["key", "valid_from"], sort_key, ["stated"])

    declared_end = col("stated.end")
    next_start = col("valid_to")
    problem = (
        when(declared_end.isNull(), "unreadable_end")
        .when(declared_end < next_start, "gap")
        .when(declared_end == as_time(lit(OPEN_END_TIMESTAMP)), "never_closed")
        .otherwise("overlap")
    )
    return (
        build_validity_periods(latest_df, "key", ["stated"])
        .filter(next_start.isNotNull() & ~declared_end.eqNullSafe(next_start))
        .select(
            "key.*",
            "valid_from",
            declared_end.alias("stated_end"),
            next_start.alias("next_start"),
            problem.alias("problem"),
        )
    )


def find_out_of_order_versions(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find IDs whose latest delivery contains only versions older than one already delivered.

    A last-write-wins load would keep a stale row for these IDs.
    """
    last_landed = F.max(struct("landed_at", "version"))
    return (
        _select_versions(feed_dfs)
        .groupBy("key_id", "feed")
        .agg(
            F.max("version").alias("newest_version"),
            last_landed["version"].alias("stale_version"),
            last_landed["landed_at"].alias("stale_landed_at"),
        )
        .filter(col("stale_version") < col("newest_version"))
        .select("feed", "key_id", "newest_version", "stale_version", "stale_landed_at")
    )


def _select_versions(
    feed_dfs: Mapping[Feed, DataFrame], *extra_columns: Column
) -> DataFrame:
    """Select ``feed``, ``key_id``, ``version``, ``landed_at`` and extra columns from all feeds."""
    versions_df = union_all(
        df.select(
            lit(feed.name).alias("feed"),
            as_id(feed.id_field).alias("key_id"),
            as_time(feed.version_time).alias("version"),
            "landed_at",
            *extra_columns,
        )
        for feed, df in feed_dfs.items()
    )
    return versions_df.dropna(subset=["key_id", "version"])
