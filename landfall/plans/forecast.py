"""Forecast daily landed row counts to help detect missing or duplicate deliveries.

The model has one row per weekday: ``(level + growth * year) * seasons[month]``. It is fitted on
the median count of each weekday in each month, which is robust to the outliers it should detect.
After the initial aggregation there is one row per calendar day, regardless of input volume.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    month,
    sequence,
    struct,
    to_date,
    try_divide,
    try_element_at,
    weekday,
    zeroifnull,
)

from landfall.sources import files

HOLDOUT_PERIOD = timedelta(weeks=26)


def count_daily_rows(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return ``row_count`` per ``landed_day`` through `last_day`, with 0 for days without rows.

    The date range starts at `first_day`, or at the first landing day if that is earlier.
    """
    counts_df = (
        df.groupBy(to_date("landed_at").alias("landed_day"))
        .agg(count("*").alias("row_count"))
        .filter(col("landed_day") <= lit(last_day))
    )
    counts_df = files.materialize(
        counts_df, files.new_work_folder(df.sparkSession, "daily-counts")
    )
    days = sequence(least(F.min("landed_day"), lit(first_day)), lit(last_day))
    calendar_df = counts_df.agg(days.alias("days")).select(
        explode("days").alias("landed_day")
    )
    return calendar_df.join(counts_df, "landed_day", "left").fillna({"row_count": 0})


def train(days: DataFrame, last_day: date) -> DataFrame:
    """Fit a model to the daily counts through `last_day`, ignoring later days.

    Trend and seasonality are used only if they give a lower mean absolute error than plain weekday
    means on a holdout of the last half year. Short or erratic histories fall back to the means.
    """
    history_df = days.filter(col("landed_day") <= lit(last_day))
    is_holdout = col("landed_day") > lit(last_day - HOLDOUT_PERIOD)
    train_df = history_df.filter(~is_holdout)
    holdout_df = history_df.filter(is_holdout)

    def compute_holdout_mae(fit: Callable[[DataFrame], DataFrame]) -> float:
        abs_error = F.abs(col("expected_rows") - col("row_count"))
        return (
            predict(fit(train_df), holdout_df)
            .agg(zeroifnull(avg(abs_error)))
            .first()[0]
        )

    return min(
        (_fit_weekday_means, _fit_trend_and_seasonality), key=compute_holdout_mae
    )(history_df)


def predict(model: DataFrame, days: DataFrame) -> DataFrame:
    """Add a non-negative ``expected_rows`` column, which is 0 for weekdays not seen in training."""
    trend = col("level") + col("growth") * F.year("landed_day")
    seasonal_factor = coalesce(try_element_at("seasons", month("landed_day")), lit(1.0))
    return days.join(model, weekday("landed_day") == col("weekday"), "left").select(
        *days.columns,
        bround(greatest(trend * seasonal_factor, lit(0.0)), 3).alias("expected_rows"),
    )


def _fit_weekday_means(days: DataFrame) -> DataFrame:
    return days.groupBy(weekday("landed_day").alias("weekday")).agg(
        avg("row_count").alias("level"),
        lit(0.0).alias("growth"),
        create_map().cast("map<int,double>").alias("seasons"),
    )


def _fit_trend_and_seasonality(days: DataFrame) -> DataFrame:
    medians_df = days.groupBy(
        F.year("landed_day").alias("year"),
        month("landed_day").alias("month"),
        weekday("landed_day").alias("weekday"),
    ).agg(median("row_count").alias("rows"))

    median_count, year = col("rows"), col("year")
    weekday_window = Window.partitionBy("weekday")
    month_window = Window.partitionBy("month")
    # Estimate growth year over year for the same month, so seasonality is not mistaken for trend.
    centered_year = year - avg(year).over(Window.partitionBy("weekday", "month"))
    slope = try_divide(
        F.sum(col("years_off") * median_count).over(weekday_window),
        F.sum(col("years_off") ** 2).over(weekday_window),
    )
    trend = greatest(col("level") + col("growth") * year, lit(0.0))
    return (
        medians_df.withColumn("years_off", centered_year)
        .withColumn("growth", zeroifnull(slope))
        .withColumn(
            "level", avg(median_count - col("growth") * year).over(weekday_window)
        )
        .withColumn(
            "season",
            try_divide(
                F.sum(median_count).over(month_window), F.sum(trend).over(month_window)
            ),
        )
        .groupBy("weekday", "level", "growth")
        .agg(map_from_entries(collect_set(struct("month", "season"))).alias("seasons"))
    )
