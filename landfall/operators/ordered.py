"""Order-dependent calculations on groups that are too large for one task.

A window partitioned by file or customer sorts each group in a single task. These operators split
each group into blocks of bounded size, and combine only a few rows per block across blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    floor,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
    zeroifnull,
)

BLOCK_POSITIONS = 20_000
BLOCK_SECONDS = 7 * 24 * 3600


def with_exclusive_running_total(
    df: DataFrame,
    group_col: str,
    position_col: str,
    value: Column,
    output_col: str,
    block_positions: int = BLOCK_POSITIONS,
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows in the group.

    `position_col` orders the rows and must be an integer unique within a group, such as a line number.
    """
    with_blocks = df.withColumns(
        {
            "block": expr(f"{position_col} div {block_positions}"),
            "step": value.cast("long"),
        }
    )
    preceding_blocks = _before(Window.partitionBy(group_col).orderBy("block"))
    block_offsets = (
        with_blocks.groupBy(group_col, "block")
        .agg(F.sum("step").alias("step"))
        .select(
            group_col, "block", F.sum("step").over(preceding_blocks).alias("carried")
        )
        .filter(col("carried") != 0)
    )
    preceding_rows = _before(
        Window.partitionBy(group_col, "block").orderBy(position_col)
    )
    return (
        with_blocks.withColumn("within", F.sum("step").over(preceding_rows))
        .join(block_offsets, [group_col, "block"], "left")
        .select(
            *df.columns,
            (zeroifnull("within") + zeroifnull("carried")).alias(output_col),
        )
    )


def build_validity_periods(
    versions: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Build contiguous SCD Type 2 periods from versions that are unique by key and ``valid_from``.

    A version that changes no tracked column is dropped. ``valid_to`` is the start of the key's
    next remaining version, and null for its latest.
    """
    seconds = (col("valid_from") - expr("TIMESTAMP_NTZ '0001-01-01'")).cast("long")
    state = struct(*tracked_cols)
    block_window = Window.partitionBy(key, "block").orderBy("valid_from")
    changes = (
        versions.withColumn("block", floor(seconds / block_seconds))
        .withColumn("repeats", state.eqNullSafe(lag(state).over(block_window)))
        .filter(~col("repeats"))
        .withColumn("place", row_number().over(block_window))
        .withColumn("valid_to", lead("valid_from").over(block_window))
    )

    # A block's first version may duplicate the previous block's last, which then stays valid until
    # the second. So only each block's first, second and last versions need a cross-block window.
    is_boundary = (col("place") <= 2) | col("valid_to").isNull()
    boundary_window = Window.partitionBy(key, "inner_block").orderBy("valid_from")
    return (
        changes.withColumn("inner_block", when(~is_boundary, col("block")))
        .withColumn(
            "repeats",
            (col("place") == 1) & state.eqNullSafe(lag(state).over(boundary_window)),
        )
        .filter(~col("repeats"))
        .withColumn(
            "valid_to", coalesce("valid_to", lead("valid_from").over(boundary_window))
        )
        .select(key, "valid_from", "valid_to", *tracked_cols)
    )


def get_versions_as_of_day(
    probes: DataFrame, versions: DataFrame, key: str, day_col: str
) -> DataFrame:
    """Return the version in effect at end of day for each distinct `key` and `day_col` in `probes`.

    `versions` holds the key, ``valid_from`` and attribute columns, which are returned and also
    break ties. Days before a key's first version are omitted. Both sides are first aggregated to
    one row per key and day, which bounds each window partition by the number of days and avoids
    joining probes to every version of their key.
    """
    attribute_cols = [
        column for column in versions.columns if column not in (key, "valid_from")
    ]
    version_starts = versions.select(
        key,
        to_date("valid_from").alias(day_col),
        struct("valid_from", *attribute_cols).alias("version"),
    )
    timeline = (
        probes.select(key, day_col, lit(True).alias("asked"))
        .unionByName(version_starts, allowMissingColumns=True)
        .dropna(subset=[key, day_col])
        .groupBy(key, day_col)
        .agg(bool_or("asked").alias("asked"), F.max("version").alias("version"))
    )
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(day_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "version", last("version", ignorenulls=True).over(as_of_window)
        )
        .filter(col("asked") & col("version").isNotNull())
        .select(key, day_col, *(f"version.{column}" for column in attribute_cols))
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
