"""Exact column profiling for the untyped fields of multiple feeds. Each feed is scanned once."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    posexplode,
    trim,
    when,
)

from landfall.feeds import Feed
from landfall.functions import values
from landfall.operators.bags import create_literal_df, union_all

# A type is suggested if it matches at least this percentage of a field's non-missing values.
MIN_TYPE_MATCH_PERCENT = 95

# Candidate types, narrowest first, mapped to the value kinds compatible with each.
_COMPATIBLE_KINDS = {
    "integer": ["integer"],
    "decimal": ["integer", "decimal"],
    "date": ["date"],
    "time": ["time"],
}


def profile_columns(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each field's null, blank, null-text and distinct counts, maximum length and range.

    Values are pre-aggregated before the shuffle and all metrics are derived from the value counts,
    so even a heavily skewed value reduces to a single row.
    """
    value = col("value")
    value_counts = _unpivot_fields(feed_dfs).groupBy("field_no", "value").count()
    metrics = value_counts.groupBy("field_no").agg(
        F.sum("count").alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_count"),
        _count_rows_where(trim(value) == "").alias("blank_count"),
        _count_rows_where(value == values.NULL_TEXT).alias("null_text_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    return _join_field_names(feed_dfs, metrics)


def suggest_types(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each field's matches per type and suggest the narrowest type that meets the threshold.

    Each task pre-aggregates its rows to a few counts per field, so the shuffle is minimal.
    """
    type_counts = (
        _unpivot_fields(feed_dfs)
        .groupBy("field_no", values.kind_of(col("value")).alias("kind"))
        .count()
        .groupBy("field_no")
        .agg(
            _count_rows_where(isnotnull("kind")).alias("present_count"),
            *(
                _count_rows_where(col("kind").isin(kinds)).alias(f"{name}_count")
                for name, kinds in _COMPATIBLE_KINDS.items()
            ),
        )
    )
    present_count = col("present_count")
    candidates = (
        when(
            (present_count > 0)
            & (100 * col(f"{name}_count") >= MIN_TYPE_MATCH_PERCENT * present_count),
            name,
        )
        for name in _COMPATIBLE_KINDS
    )
    suggested_type = coalesce(*candidates, lit("text"))
    return _join_field_names(feed_dfs, type_counts).withColumn(
        "suggested_type", suggested_type
    )


def _unpivot_fields(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Unpivot to one row per ``value``, with ``field_no`` numbered across all feeds' fields."""
    offsets = accumulate((len(feed.fields) for feed in feed_dfs), initial=0)
    return union_all(
        df.select(posexplode(array(*feed.fields)).alias("index", "value")).select(
            (col("index") + offset).alias("field_no"), "value"
        )
        for (feed, df), offset in zip(feed_dfs.items(), offsets)
    )


def _join_field_names(
    feed_dfs: Mapping[Feed, DataFrame], metrics: DataFrame
) -> DataFrame:
    """Replace ``field_no`` with feed and field names. Fields with no values get counts of 0."""
    qualified_names = [(feed.name, field) for feed in feed_dfs for field in feed.fields]
    field_lookup = create_literal_df(
        metrics.sparkSession,
        [(field_no, *name) for field_no, name in enumerate(qualified_names)],
        "field_no int, feed string, field string",
    )
    count_columns = [column for column in metrics.columns if column.endswith("_count")]
    return (
        field_lookup.join(metrics, "field_no", "left")
        .drop("field_no")
        .fillna(0, count_columns)
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")))
