"""Queries over the raw text lines of an unvalidated landing area."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from landfall.feeds import CUSTOMER, FEEDS, INVOICE, INVOICE_LINE, Feed
from landfall.operators.bags import create_literal_df, union_all
from landfall.operators.records import filter_month_csv_lines
from landfall.plans import deliveries, file_checks, recognition, repair
from landfall.sources.exports import read_lines
from landfall.sources.tables import Database

log = logging.getLogger(__name__)


def customer_load_from_files(
    spark: SparkSession, export_dir: str, database: Database | None = None
) -> DataFrame:
    """Load customer files in strict mode; on a malformed record, log the error and load nothing."""
    database = database or Database.scratch(spark)
    try:
        return deliveries.load_strictly(
            database, read_lines(spark, export_dir), CUSTOMER
        ).read()
    except deliveries.BadRecord as error:
        log.error("the customer load failed: %s", error)
        return create_literal_df(spark, [], CUSTOMER.schema.toDDL())


def strict_load_outcomes(
    spark: SparkSession, export_dir: str, database: Database | None = None
) -> DataFrame:
    """Load all seven feeds in strict mode, and report each outcome with any failure reason."""
    database = database or Database.scratch(spark)
    return deliveries.load_all_strictly(database, read_lines(spark, export_dir))


def csv_tolerant_load(
    spark: SparkSession, export_dir: str, database: Database | None = None
) -> DataFrame:
    """Load valid invoice lines with their source file and line number, and quarantine the rest."""
    database = database or Database.scratch(spark)
    return deliveries.load_tolerantly(
        database, read_lines(spark, export_dir), INVOICE_LINE
    ).read()


def csv_load_by_header(
    spark: SparkSession, export_dir: str, database: Database | None = None
) -> DataFrame:
    """Load invoice line files by header name, allowing for reordered or added columns."""
    database = database or Database.scratch(spark)
    return deliveries.load_by_header(
        database, read_lines(spark, export_dir), INVOICE_LINE
    ).read()


def csv_multiline_load(
    spark: SparkSession, export_dir: str, database: Database | None = None
) -> DataFrame:
    """Load invoice files whose quoted comments span multiple lines."""
    database = database or Database.scratch(spark)
    return deliveries.load_multiline(
        database, read_lines(spark, export_dir), INVOICE
    ).read()


def csv_record_repair(
    spark: SparkSession, export_dir: str, database: Database | None = None
) -> DataFrame:
    """Load all years of all feeds in tolerant mode, then repair and replay quarantined records.

    Returns every line that was quarantined, with its ``feed``, the ``repair`` that recovered it and
    the ``fields`` that were replayed; the last two are null for a line that stays in quarantine.
    A multiline record's fields are reported on its first line.
    """
    database = database or Database.scratch(spark)
    lines_df = read_lines(spark, export_dir)

    @inheritable_thread_target(spark)
    def load_and_repair(feed: Feed) -> DataFrame:
        deliveries.load_tolerantly(database, lines_df, feed, all_years=True)
        repaired_df = repair.repair_and_replay(database, feed).read()
        unrepaired_df = (
            deliveries.get_quarantine_table(database, feed).read().drop("field_count")
        )
        return union_all([repaired_df, unrepaired_df]).select(
            lit(feed.name).alias("feed"), "*"
        )

    with ThreadPoolExecutor() as pool:
        return union_all(pool.map(load_and_repair, FEEDS))


def csv_quarantine(
    spark: SparkSession, export_dir: str, database: Database | None = None
) -> DataFrame:
    """Quarantine and return the lines of any feed that would fail a strict load, with reasons."""
    database = database or Database.scratch(spark)
    malformed_df = file_checks.find_malformed_lines(read_lines(spark, export_dir))
    return database.table("quarantine_landing_lines").replace(malformed_df).read()


def csv_header_drift(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find the column positions where a file's header differs from the declared schema."""
    return file_checks.detect_header_drift(read_lines(spark, export_dir))


def csv_column_recognition(
    spark: SparkSession,
    export_dir: str,
    database: Database | None = None,
    year: str = "2016",
) -> DataFrame:
    """Predict column names for one year's invoice line files, training on the other years."""
    database = database or Database.scratch(spark)
    lines_df = filter_month_csv_lines(
        read_lines(spark, export_dir), [INVOICE_LINE], all_years=True
    )
    in_year = col("file_path").startswith(f"{INVOICE_LINE.folder}/year={year}/")
    model_df = recognition.train(lines_df.filter(~in_year), INVOICE_LINE)
    model_table = database.table(f"column_model_{INVOICE_LINE.name}").replace(model_df)
    return recognition.predict(
        model_table.read(), lines_df.filter(in_year), INVOICE_LINE
    )


def landing_path_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report whether each landed file would be loaded, with the reason for any that is skipped."""
    return file_checks.audit_paths(read_lines(spark, export_dir))


def landing_duplicate_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find files that were redelivered under a different name and would be loaded twice."""
    return file_checks.find_duplicate_files(read_lines(spark, export_dir))
