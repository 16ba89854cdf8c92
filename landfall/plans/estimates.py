"""Approximate statistics from fixed-size sketches, so shuffle size does not grow with row count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from landfall.feeds import Feed
from landfall.functions.values import as_time, seconds_between
from landfall.operators.bags import create_literal_df, union_all

# 2**14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
SKETCH_LG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_ONE_IN = 200


def build_hll_sketches(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the non-null values per feed, field and year."""

    def build_field_sketch(field: str) -> Column:
        # Hash the values first because the sketch would otherwise ignore empty strings.
        hashed = when(isnotnull(field), xxhash64(field))
        return hll_sketch_agg(hashed, SKETCH_LG_K).alias(field)

    def build_feed_sketches(feed: Feed, df: DataFrame) -> DataFrame:
        per_year_df = df.groupBy("year").agg(*map(build_field_sketch, feed.fields))
        per_field_df = per_year_df.unpivot("year", None, "field", "sketch")
        return per_field_df.select(
            lit(feed.name).alias("feed"), "field", "year", "sketch"
        )

    return union_all(build_feed_sketches(feed, df) for feed, df in feed_dfs.items())


def estimate_distinct_counts(
    sketches_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Estimate distinct counts per feed, field and year, merging the sketches for year 'all'."""
    fields = [(feed.name, field) for feed in feeds for field in feed.fields]
    fields_df = create_literal_df(
        sketches_df.sparkSession, fields, "feed string, field string"
    )
    merged_df = sketches_df.groupBy("feed", "field").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    all_years_df = fields_df.join(merged_df, ["feed", "field"], "left").withColumn(
        "year", lit("all")
    )
    estimate = zeroifnull(hll_sketch_estimate("sketch")).alias("distinct_estimate")
    return sketches_df.unionByName(all_years_df).select(
        "feed", "field", "year", estimate
    )


def estimate_landing_delays(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Estimate quantiles of the delay in seconds from version time to landing, by feed and year."""
    delays_df = union_all(
        df.select(
            lit(feed.name).alias("feed"),
            "year",
            floor(seconds_between(as_time(feed.version_time), col("landed_at")))
            .cast("bigint")
            .alias("delay"),
        )
        for feed, df in feed_dfs.items()
    )
    quantiles = percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        delays_df.groupBy("feed", "year")
        .agg(
            count("delay").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
        .filter(col("row_count") > 0)
    )


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find values that account for at least ``1 / one_in`` of a field's non-null values.

    The first pass builds a Misra-Gries summary per field, which has no false negatives. The second
    pass counts those candidates exactly to remove false positives.
    """
    fields = list(fields)
    candidates = df.stat.freqItems(fields, support=1 / (2 * one_in)).first()
    candidates_df = create_literal_df(
        df.sparkSession,
        [
            (field, value, value)
            for field, values in zip(fields, candidates)
            for value in values
        ],
        "field string, value string, key_value string",
    )
    # Non-candidates are grouped under a null key_value, so they still count toward the total.
    counts_df = (
        df.unpivot([], fields, "field", "value")
        .filter(isnotnull("value"))
        .join(broadcast(candidates_df), ["field", "value"], "left")
        .groupBy("field", "key_value")
        .agg(count("*").alias("row_estimate"))
        .withColumn("total", F.sum("row_estimate").over(Window.partitionBy("field")))
    )
    is_heavy_hitter = isnotnull("key_value") & (
        col("row_estimate") * one_in >= col("total")
    )
    return counts_df.filter(is_heavy_hitter).drop("total")
