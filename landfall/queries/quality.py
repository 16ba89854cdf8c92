"""Queries that profile and audit the exported feeds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from landfall.feeds import FEEDS, INVOICE, INVOICE_LINE
from landfall.operators.bags import union_all
from landfall.plans import (
    audits,
    estimates,
    file_checks,
    forecast,
    key_discovery,
    profiles,
    version_checks,
)
from landfall.sources.exports import read_feed, read_feeds
from landfall.sources.tables import Database

LARGE_FEEDS = (INVOICE, INVOICE_LINE)
JOIN_FIELDS = {
    INVOICE: ("CustomerID", "BillToCustomerID"),
    INVOICE_LINE: ("StockItemID", "InvoiceID"),
}


def raw_column_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Profile every field of the seven feeds: missing and distinct values, length and range."""
    return profiles.profile_columns(read_feeds(spark, export_dir))


def raw_type_inference(spark: SparkSession, export_dir: str) -> DataFrame:
    """Infer a type for every field of the seven feeds, and count the values matching each type."""
    return profiles.suggest_types(read_feeds(spark, export_dir))


def raw_key_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find duplicate IDs, distinguishing exact duplicates from conflicting versions."""
    return audits.find_duplicate_ids(read_feeds(spark, export_dir))


def raw_reference_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find orphaned foreign keys: IDs referenced by loaded rows but missing from loaded tables."""
    return audits.find_orphaned_keys(read_feeds(spark, export_dir))


def raw_key_discovery(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find minimal approximate candidate keys of up to three fields for invoice lines."""
    invoice_lines_df = read_feed(spark, export_dir, INVOICE_LINE)
    return key_discovery.find_approximate_keys(
        invoice_lines_df.select(*INVOICE_LINE.fields)
    )


def feed_resent_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find resent files across the seven feeds, which cause duplicate rows in every load."""
    return file_checks.find_resent_files(read_feeds(spark, export_dir))


def version_period_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find gaps and overlaps in the validity periods of customers, categories and items."""
    temporal_feeds = [feed for feed in FEEDS if "ValidTo" in feed.fields]
    return version_checks.find_validity_gaps_and_overlaps(
        read_feeds(spark, export_dir, temporal_feeds)
    )


def version_order_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find IDs where an older version landed last, so last-write-wins would keep a stale row."""
    versioned_feeds = [feed for feed in FEEDS if feed.version_time]
    return version_checks.find_out_of_order_versions(
        read_feeds(spark, export_dir, versioned_feeds)
    )


def invoice_folder_mismatch(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count invoices whose month partition does not match their invoice date."""
    return audits.count_misplaced_invoices(read_feed(spark, export_dir, INVOICE))


def invoice_line_completeness(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find invoices with missing lines, extra lines or lines without an invoice header."""
    feed_dfs = read_feeds(spark, export_dir, LARGE_FEEDS)
    return audits.find_incomplete_invoices(feed_dfs[INVOICE], feed_dfs[INVOICE_LINE])


def landing_coverage(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report landed data per feed and month, flagging empty months and those no load reads."""
    return audits.compute_monthly_coverage(read_feeds(spark, export_dir))


def approx_distinct_profile(
    spark: SparkSession, export_dir: str, database: Database | None = None
) -> DataFrame:
    """Estimate cardinality per field and year for invoices and lines from stored HLL sketches."""
    database = database or Database.scratch(spark)
    sketches_df = estimates.build_hll_sketches(
        read_feeds(spark, export_dir, LARGE_FEEDS)
    )
    sketch_table = database.table("value_sketches").replace(sketches_df)
    return estimates.estimate_distinct_counts(sketch_table.read(), LARGE_FEEDS)


def approx_landing_delay(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate landing delays for invoices and lines, to size the reload lookback window."""
    return estimates.estimate_landing_delays(read_feeds(spark, export_dir, LARGE_FEEDS))


def approx_hot_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find hot join keys that account for at least 0.5% of a feed's rows and would cause skew."""
    return union_all(
        estimates.find_heavy_hitters(
            read_feed(spark, export_dir, feed), join_keys
        ).select(lit(feed.name).alias("feed"), "*")
        for feed, join_keys in JOIN_FIELDS.items()
    )


def landing_volume_forecast(
    spark: SparkSession,
    export_dir: str,
    database: Database | None = None,
    first_day: date = date(2016, 7, 1),
    last_day: date = date(2016, 12, 31),
) -> DataFrame:
    """Compare the daily volume of landed invoice lines with a forecast based on earlier days."""
    database = database or Database.scratch(spark)
    daily_counts_df = forecast.count_daily_rows(
        read_feed(spark, export_dir, INVOICE_LINE), first_day, last_day
    )
    model_df = forecast.train(daily_counts_df, first_day - timedelta(days=1))
    model_table = database.table("landing_volume_model").replace(model_df)
    return forecast.predict(
        model_table.read(), daily_counts_df.filter(col("landed_day") >= lit(first_day))
    )
