"""Check estimates, samples and discovered keys against exact counts computed in plain Python."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from landfall.feeds import INVOICE, INVOICE_LINE
from landfall.operators.bags import create_literal_df
from landfall.plans import estimates
from landfall.plans.key_discovery import find_approximate_keys
from landfall.plans.sample import sample_by_id
from landfall.queries import quality, sales
from landfall.sources.exports import read_feed
from tests.support import assert_rows, row_multiset, fixture_data_dir


@pytest.fixture(params=["large enough to estimate", "odd", "empty"])
def export_dir(request, export_dirs):
    return export_dirs.get(request.param) or fixture_data_dir("sf0.01")


def read_export_rows(export_dir, feed):
    return pq.read_table(f"{export_dir}/{feed.name}.parquet").to_pylist()


def parse_id(text):
    return int(text) if re.fullmatch(" *[0-9]{1,18} *", text or "") else None


def parse_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text.strip(" "))
    except (AttributeError, ValueError):
        return None
    return timestamp if timestamp.isoformat(" ") == text.strip(" ") else None


def test_distinct_estimates_are_within_five_percent(spark, export_dir):
    exact_counts = {}
    for feed in quality.LARGE_FEEDS:
        rows = read_export_rows(export_dir, feed)
        for year in {"all", *(row["year"] for row in rows)}:
            year_rows = [row for row in rows if year in ("all", row["year"])]
            for field in feed.fields:
                exact_counts[feed.name, field, year] = len(
                    {row[field] for row in year_rows} - {None}
                )
    actual = quality.approx_distinct_profile(spark, export_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(exact_counts)
    for row in actual:
        assert row.distinct_estimate == pytest.approx(exact_counts[row[:3]], rel=0.05)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, export_dir):
    delays = defaultdict(list)
    for feed in quality.LARGE_FEEDS:
        for row in read_export_rows(export_dir, feed):
            if edited_at := parse_timestamp(row["LastEditedWhen"]):
                delay = (row["landed_at"] - edited_at) // timedelta(seconds=1)
                delays[feed.name, row["year"]].append(delay)
    actual = quality.approx_landing_delay(spark, export_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(d)) for key, d in delays.items()
    )
    for row in actual:
        group = delays[row.feed, row.year]
        for name, quantile in estimates.DELAY_QUANTILES.items():
            assert row[name] in group
            assert sum(delay < row[name] for delay in group) <= (
                quantile + 0.002
            ) * len(group)
            assert sum(delay <= row[name] for delay in group) >= (
                quantile - 0.002
            ) * len(group)


def test_hot_keys_match_exact_counts_at_half_percent_threshold(spark, export_dir):
    expected = []
    for feed, fields in quality.JOIN_FIELDS.items():
        rows = read_export_rows(export_dir, feed)
        for field in fields:
            counts = Counter(row[field] for row in rows if row[field] is not None)
            threshold = counts.total() / 200
            expected += [
                (feed.name, field, key, n)
                for key, n in counts.items()
                if n >= threshold
            ]
    assert_rows(quality.approx_hot_keys(spark, export_dir), expected)


def test_heavy_hitter_at_threshold_is_found_among_nulls_across_partitions(spark):
    key_expr = (
        "CASE WHEN id % 2000 = 0 THEN 'hot' WHEN id % 10 = 0 THEN string(id) END AS key"
    )
    df = spark.range(0, 400_000, numPartitions=16).selectExpr(key_expr)
    assert_rows(estimates.find_heavy_hitters(df, ["key"]), [("key", "hot", 200)])


def reference_approximate_keys(fields, rows):
    distinct_rows, key_counts = set(rows), {}
    for size in (1, 2, 3):
        for candidate in combinations(range(len(fields)), size):
            if distinct_rows and not any(
                set(key) < set(candidate) for key in key_counts
            ):
                count = len({tuple(row[i] for i in candidate) for row in distinct_rows})
                if 100 * count >= 99 * len(distinct_rows):
                    key_counts[candidate] = count
    return [
        (",".join(fields[i] for i in key), len(key), count, len(distinct_rows))
        for key, count in key_counts.items()
    ]


def test_key_discovery_matches_brute_force(spark, export_dir):
    fields = INVOICE_LINE.fields
    rows = [
        tuple(row[field] for field in fields)
        for row in read_export_rows(export_dir, INVOICE_LINE)
    ]
    assert_rows(
        quality.raw_key_discovery(spark, export_dir),
        reference_approximate_keys(fields, rows),
    )


def test_key_discovery_finds_keys_at_threshold_and_keys_with_nulls(spark):
    rng = random.Random(0)
    digits = [None, "", *"abcdefgh"]
    rows = [
        (
            str(max(n, 10)),
            str(max(n, 11)),
            digits[n % 10],
            digits[n // 10 % 10],
            digits[n // 100],
        )
        for n in range(1000)
    ]
    rows += rng.choices(rows, k=500)
    fields = ["on_mark", "just_short", "x", "y", "z"]
    expected = reference_approximate_keys(fields, rows)
    assert {("on_mark", 1, 990, 1000), ("x,y,z", 3, 1000, 1000)} < set(expected)
    df = create_literal_df(
        spark, rows, ", ".join(f"{field} string" for field in fields)
    )
    assert_rows(find_approximate_keys(df), expected)


@pytest.mark.parametrize("block_rows", [40, 400])
def test_key_discovery_is_independent_of_block_size_and_skew(spark, block_rows):
    rng = random.Random(0)
    rows = []
    for n in range(900):
        nullable_key, fallback_key = (str(n), "same") if n % 3 else (None, str(n))
        rows.append(
            (nullable_key, str(n // 30), str(n % 30), rng.choice("ab"), fallback_key)
        )
    rows += [rows[0]] * 300 + rng.choices(rows, k=100)
    fields = ["often_null", "high", "low", "coin", "fills_in"]
    expected = reference_approximate_keys(fields, rows)
    assert {"often_null,fills_in", "high,low"} <= {names for names, *_ in expected}
    df = create_literal_df(
        spark, rows, ", ".join(f"{field} string" for field in fields)
    )
    assert_rows(find_approximate_keys(df, block_rows=block_rows), expected)


def test_sample_contains_ten_percent_of_invoices_with_all_their_rows(
    spark, database, export_dir
):
    rows = {
        feed: read_export_rows(export_dir, feed) for feed in (INVOICE, INVOICE_LINE)
    }
    header_counts, line_counts = (
        Counter(parse_id(row["InvoiceID"]) for row in r) for r in rows.values()
    )
    sample_df = sales.invoice_sample(spark, export_dir, database)
    sampled_ids = {row.invoice_id for row in sample_df.collect()}

    assert_rows(
        sample_df,
        [(key, header_counts[key], line_counts[key]) for key in sampled_ids - {None}],
    )
    population = len({*header_counts, *line_counts} - {None})
    assert abs(len(sampled_ids) - population / 10) <= 1.5 * math.sqrt(population) + 1
    for feed, feed_rows in rows.items():
        expected = [
            tuple(row.values())
            for row in feed_rows
            if parse_id(row["InvoiceID"]) in sampled_ids
        ]
        assert_rows(database.table(f"sample_{feed.name}").read(), expected)


def test_id_sampling_is_independent_of_other_rows(spark, database, export_dirs):
    def sample(df):
        return sample_by_id(database, {INVOICE: df}, "InvoiceID", 0.3)[INVOICE].read()

    invoices_df = read_feed(spark, export_dirs["ordinary"], INVOICE)
    is_2014 = col("year") == "2014"
    sample_2014_df = sample(invoices_df.filter(is_2014).repartition(5))
    assert row_multiset(sample_2014_df) == row_multiset(
        sample(invoices_df).filter(is_2014)
    )
