"""Compare operators with brute-force references, using small blocks to exercise block boundaries."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id

from landfall.operators import bags, joins, ordered
from landfall.operators.bags import create_literal_df
from landfall.operators.hierarchy import resolve_roots
from tests.support import assert_rows, row_multiset


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_salts_hot_keys_and_matches_plain_join(
    spark, settings, no_broadcasts, monkeypatch, how
):
    monkeypatch.setattr(joins, "LEAST_SLICE_ROWS", 100)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    key_expr = (
        "CASE WHEN id % 10 < 6 THEN 7 WHEN id % 10 < 9 THEN NULL ELSE id END AS key"
    )
    skewed_df = spark.range(10_000).selectExpr("id", key_expr)
    lookup_df = spark.range(5_000).selectExpr("id AS key", "-id AS found")
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], "id", how)
    assert row_multiset(joined_df) == row_multiset(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2_500


def test_exclusive_running_total_carries_across_blocks(spark):
    rng = random.Random(0)
    rows = [
        (group, pos, rng.randint(-1, 2))
        for group in "ab"
        for pos in rng.sample(range(200), 90)
    ]
    df = create_literal_df(spark, rows, "file string, at long, n int")
    totals_df = ordered.with_exclusive_running_total(
        df, "file", "at", col("n"), "total", block_positions=7
    )
    expected = [
        (*row, sum(n for g, pos, n in rows if g == row[0] and pos < row[1]))
        for row in rows
    ]
    assert_rows(totals_df, expected)


@pytest.mark.parametrize("block_seconds", [1, 3, 8, 10**9])
def test_validity_periods_are_independent_of_block_size(spark, block_seconds):
    rng = random.Random(0)
    versions, expected = [], []
    for key in range(60):
        seconds = sorted(rng.sample(range(60), rng.randint(1, 50)))
        starts = [datetime(2013, 1, 1, second=second) for second in seconds]
        key_versions = [
            (key, start, rng.choice(["a", "a", "", None])) for start in starts
        ]
        changes = [
            next(run) for _, run in groupby(key_versions, lambda version: version[2])
        ]
        ends = [start for _, start, _ in changes[1:]] + [None]
        versions += key_versions
        expected += [
            (key, start, end, state) for (_, start, state), end in zip(changes, ends)
        ]
    df = create_literal_df(
        spark, versions, "key int, valid_from timestamp_ntz, state string"
    )
    assert_rows(
        ordered.build_validity_periods(df, "key", ["state"], block_seconds), expected
    )


def test_as_of_day_returns_latest_version_at_end_of_day(spark):
    rng = random.Random(0)
    versions = [
        (
            rng.randrange(5),
            datetime(2013, 1, 5) + timedelta(hours=rng.randrange(0, 480, 12)),
            name,
        )
        for name in range(60)
    ]
    lookups = [
        (rng.randrange(6), date(2013, 1, rng.randint(1, 31))) for _ in range(300)
    ]
    expected = [
        (key, day, max(candidates)[2])
        for key, day in set(lookups)
        if (candidates := [v for v in versions if v[0] == key and v[1].date() <= day])
    ]
    result_df = ordered.get_versions_as_of_day(
        create_literal_df(
            spark, [*lookups, (None, date.max), (1, None)], "key int, day date"
        ),
        create_literal_df(
            spark,
            [*versions, (1, None, -1)],
            "key int, valid_from timestamp_ntz, name int",
        ),
        "key",
        "day",
    )
    assert_rows(result_df, expected)


def test_halve_duplicates_rounds_up_across_chunks(spark):
    counts = {None: 1, "": 2, "a": 3, "b": 7, "c": 8, "d": 9, "e": 101}
    df = create_literal_df(
        spark, [(text,) for text in Counter(counts).elements()], "text string"
    )
    expected = Counter({(text,): (count + 1) // 2 for text, count in counts.items()})
    assert row_multiset(bags.halve_duplicates(df, chunk_copies=4)) == expected


def test_deduplicate_within_batches_keeps_one_row_per_key_per_batch(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    df = spark.range(0, 1000, numPartitions=2).selectExpr(
        "if(id % 10 = 0, id, -1) AS key"
    )
    expected = [(key,) for key in range(0, 1000, 10)] + [(-1,)] * 10
    assert_rows(bags.deduplicate_within_batches(df, "key"), expected)


def walk_to_root(parents, start):
    node, seen = start, set()
    while node in parents and node not in seen:
        if parents[node] is None:
            return start, "resolved", node, len(seen)
        seen.add(node)
        node = parents[node]
    return start, "loop" if node in seen else "dead_end", None, None


def random_parents(seed):
    rng = random.Random(seed)
    return {
        node: None if rng.random() < 0.02 else rng.randrange(305) for node in range(300)
    }


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param(random_parents(0), id="random"),
        pytest.param(
            {0: None} | {node: node - 1 for node in range(1, 130)}, id="long chain"
        ),
        pytest.param({node: node - 1 for node in range(1, 20)}, id="no root"),
        pytest.param({1: 2, 2: 3, 3: 1, 4: 1, 5: 4, 6: 7, 7: 6}, id="only loops"),
    ],
)
def test_resolve_roots_matches_naive_traversal(spark, no_broadcasts, parents):
    edges_df = create_literal_df(spark, parents.items(), "node long, parent long")
    assert_rows(
        resolve_roots(edges_df), [walk_to_root(parents, node) for node in parents]
    )
