"""Discover approximate keys: minimal field sets that almost uniquely identify a table's rows.

Thirteen fields yield 377 sets of up to three, and a separate distinct count for each would shuffle
the table 377 times. However, rows that match on a set also match on each of its fields. After one
shuffle by a single field (the anchor), every set containing that field can be counted exactly by
summing per-block distinct counts. For other sets the sum is an upper bound, which prunes most of
them. A few anchors are enough to resolve all candidates.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64, zeroifnull

from landfall.operators.bags import create_literal_df, get_shuffle_partitions
from landfall.sources import files

FieldSet = tuple[str, ...]

# Approximate number of rows a task holds in memory at a time.
BLOCK_ROWS = 100_000


def find_approximate_keys(
    df: DataFrame,
    min_percent: int = 99,
    max_fields: int = 3,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the minimal sets of string columns that are approximately unique.

    A set qualifies if its distinct count is at least `min_percent` percent of the distinct row
    count. Null is treated as a regular value. Returns ``field_set`` (comma-separated names),
    ``field_count``, the exact ``distinct_count`` and ``distinct_rows``.
    """
    fields = tuple(df.columns)
    sizes = range(1, max_fields + 1)
    candidates = [
        field_set for size in sizes for field_set in combinations(fields, size)
    ]
    key_counts: dict[FieldSet, int] = {}

    def is_minimal(field_set: FieldSet) -> bool:
        return not any(set(key) < set(field_set) for key in key_counts)

    with files.scratch_folder(df.sparkSession, "key-discovery") as folder:
        # The full field set contains any anchor, so the first shuffle counts distinct rows exactly.
        initial_bounds = bounds = _compute_cardinality_bounds(
            df, fields[0], [fields, *candidates], block_rows, folder
        )
        distinct_rows = initial_bounds.at_most[fields]
        threshold = max(Fraction(min_percent, 100) * distinct_rows, 1)
        while candidates:
            candidates = [s for s in candidates if bounds.at_most[s] >= threshold]
            anchored_sets = [s for s in candidates if bounds.anchor in s]
            # Check smaller sets first, since supersets of a key do not need to be counted.
            for size in sizes:
                counts = bounds.exactly(
                    [s for s in anchored_sets if len(s) == size and is_minimal(s)]
                )
                key_counts |= {
                    s: count for s, count in counts.items() if count >= threshold
                }

            # Use the highest-cardinality field as the next anchor, since it has the fewest hot keys.
            if candidates := [
                s for s in candidates if bounds.anchor not in s and is_minimal(s)
            ]:
                anchor = max(
                    _unique_fields(candidates),
                    key=lambda field: initial_bounds.at_most[(field,)],
                )
                bounds = _compute_cardinality_bounds(
                    df, anchor, candidates, block_rows, folder
                )

    return create_literal_df(
        df.sparkSession,
        [
            (",".join(key), len(key), key_counts[key], distinct_rows)
            for key in filter(is_minimal, key_counts)
        ],
        "field_set string, field_count int, distinct_count bigint, distinct_rows bigint",
    )


@dataclass(frozen=True)
class _CardinalityBounds:
    """Bounds on each field set's distinct count, computed from one shuffle by `anchor`.

    Attributes:
        at_most: Upper bound per set. Exact for a set containing all the shuffled fields.
        hot_rows: Rows whose anchor value is too frequent for one block, or None if there are none.
        in_other_rows: Distinct count in the remaining rows. Exact for sets containing the anchor.
    """

    anchor: str
    at_most: Counter[FieldSet]
    hot_rows: DataFrame | None
    in_other_rows: Counter[FieldSet]

    def exactly(self, field_sets: Sequence[FieldSet]) -> dict[FieldSet, int]:
        """Return exact distinct counts. All sets must contain the anchor and have the same size."""
        counts = {field_set: self.in_other_rows[field_set] for field_set in field_sets}
        if field_sets and self.hot_rows is not None:
            stack_args = ", ".join(
                f"{set_index}, `{'`, `'.join(s)}`"
                for set_index, s in enumerate(field_sets)
            )
            distinct_df = self.hot_rows.selectExpr(
                f"stack({len(field_sets)}, {stack_args})"
            ).distinct()
            for set_index, count in (
                distinct_df.groupBy(distinct_df.columns[0]).count().collect()
            ):
                counts[field_sets[set_index]] += count
        return counts


def _compute_cardinality_bounds(
    df: DataFrame,
    anchor: str,
    field_sets: Sequence[FieldSet],
    block_rows: int,
    folder: str,
) -> _CardinalityBounds:
    """Compute bounds by shuffling on `anchor`, isolating hot keys that would overflow a block."""
    df = df.select(*_unique_fields(field_sets))
    frequencies_df = df.groupBy(xxhash64(anchor).alias("hot_hash")).count()
    hot_keys_df = files.materialize(
        frequencies_df.filter(col("count") > block_rows), folder
    )
    hot_row_count = hot_keys_df.agg(zeroifnull(F.sum("count"))).first()[0]
    if not hot_row_count:
        counts = _sum_block_distinct_counts(
            df, [anchor], df.count() / block_rows, field_sets
        )
        return _CardinalityBounds(anchor, counts, None, counts)

    is_hot_key = xxhash64(df[anchor]) == hot_keys_df["hot_hash"]
    other_rows_df = df.join(hot_keys_df, is_hot_key, "left_anti")
    hot_rows_df = files.materialize(
        df.join(hot_keys_df, is_hot_key, "left_semi").distinct(), folder
    )
    other_row_count = df.count() - hot_row_count
    counts = _sum_block_distinct_counts(
        other_rows_df, [anchor], other_row_count / block_rows, field_sets
    )
    hot_bounds = _sum_block_distinct_counts(
        hot_rows_df, df.columns, hot_rows_df.count() / block_rows, field_sets
    )
    return _CardinalityBounds(anchor, counts + hot_bounds, hot_rows_df, counts)


def _sum_block_distinct_counts(
    df: DataFrame,
    partition_by: Sequence[str],
    num_blocks: float,
    field_sets: Sequence[FieldSet],
) -> Counter[FieldSet]:
    """Hash-partition rows into blocks and sum each field set's exact per-block distinct counts."""
    field_sets = list(dict.fromkeys(field_sets))

    def count_distinct_in_block(block: pa.Table) -> pa.Table:
        codes = {
            field: block[field]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
            for field in block.column_names
        }
        fields_by_cardinality = sorted(codes, key=lambda field: -codes[field].max())

        @cache
        def find_duplicate_groups(field_set: FieldSet) -> tuple[np.ndarray, np.ndarray]:
            """Return the indices and group ids of the rows that are not unique on `field_set`.

            A unique row stays unique as fields are added, so it does not need to be checked again.
            """
            if not field_set:
                return np.arange(len(block)), np.zeros(len(block), np.int64)
            row_indices, group_ids = refine_groups(field_set)
            group_ids = (
                pa.array(group_ids)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
            is_duplicate = np.bincount(group_ids)[group_ids] > 1
            return row_indices[is_duplicate], group_ids[is_duplicate]

        def refine_groups(field_set: FieldSet) -> tuple[np.ndarray, np.ndarray]:
            row_indices, group_ids = find_duplicate_groups(field_set[:-1])
            return (
                row_indices,
                group_ids * len(block) + codes[field_set[-1]][row_indices],
            )

        def count_distinct(field_set: FieldSet) -> int:
            _, group_ids = refine_groups(
                tuple(sorted(field_set, key=fields_by_cardinality.index))
            )
            return len(block) - np.count_nonzero(np.diff(np.sort(group_ids)) == 0)

        counts = [count_distinct(field_set) for field_set in field_sets]
        find_duplicate_groups.cache_clear()
        return pa.table({"number": range(len(field_sets)), "count": counts})

    num_blocks = max(math.ceil(num_blocks), 1)
    num_partitions = min(num_blocks, get_shuffle_partitions(df.sparkSession))
    totals_df = (
        df.withColumn("_block", pmod(F.hash(*partition_by), num_blocks))
        .repartitionById(num_partitions, "_block")
        .groupBy("_block")
        .applyInArrow(count_distinct_in_block, "number long, count long")
        .groupBy("number")
        .sum("count")
    )
    return Counter(
        {field_sets[set_index]: count for set_index, count in totals_df.collect()}
    )


def _unique_fields(field_sets: Sequence[FieldSet]) -> list[str]:
    return list(dict.fromkeys(field for field_set in field_sets for field in field_set))
