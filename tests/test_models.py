"""Tests for the volume forecast and column recognition models, evaluated on held-out data."""

from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from landfall.feeds import INVOICE_LINE
from landfall.operators.bags import create_literal_df
from landfall.plans import forecast, recognition
from landfall.queries.deliveries import csv_column_recognition
from landfall.queries.quality import landing_volume_forecast
from landfall.sources.exports import read_lines
from tests.support import (
    TOY_FEED,
    assert_rows,
    row_multiset,
    fixture_data_dir,
    make_toy_lines,
)

LAST_TRAINING_DAY = date(2016, 6, 30)


def days_between(first, last):
    return [first + timedelta(days=n) for n in range((last - first).days + 1)]


def train_and_predict(spark, counts):
    daily_df = create_literal_df(
        spark, counts.items(), "landed_day date, row_count long"
    )
    model = forecast.train(daily_df, LAST_TRAINING_DAY)
    return forecast.predict(
        model, daily_df.filter(col("landed_day") > LAST_TRAINING_DAY)
    )


def seasonal_count(day):
    weekday_counts = [0, 30, 30, 30, 30, 30, 10]
    return (
        (day.year - 2010) * weekday_counts[day.weekday()] * (2 if day.month > 9 else 1)
    )


def test_forecast_outperforms_weekday_mean_baseline(spark):
    data_dir = fixture_data_dir("sf0.01")
    timestamps = pq.read_table(f"{data_dir}/sales_invoice_line.parquet")[
        "landed_at"
    ].to_pylist()
    counts = Counter(timestamp.date() for timestamp in timestamps)
    training_days = days_between(min(counts), LAST_TRAINING_DAY)
    means = [
        fmean(counts[day] for day in training_days if day.weekday() == n)
        for n in range(7)
    ]

    predictions = sorted(landing_volume_forecast(spark, data_dir).collect())
    expected_days = days_between(date(2016, 7, 1), date(2016, 12, 31))
    assert [row[:2] for row in predictions] == [
        (day, counts[day]) for day in expected_days
    ]
    mae = fmean(abs(count - predicted) for _, count, predicted in predictions)
    assert mae < 0.9 * fmean(
        abs(count - means[day.weekday()]) for day, count, _ in predictions
    )


def test_forecast_is_unaffected_by_training_outlier_or_held_out_data(spark):
    counts = {
        day: seasonal_count(day)
        for day in days_between(date(2013, 1, 1), date(2016, 12, 31))
    }
    baseline_df = train_and_predict(spark, counts)
    for _, count, predicted in baseline_df.collect():
        assert predicted == pytest.approx(count, rel=0.15)
    perturbed_df = train_and_predict(
        spark, counts | {date(2015, 8, 5): 10**9, date(2016, 7, 1): 10**9}
    )
    assert row_multiset(perturbed_df.drop("row_count")) == row_multiset(
        baseline_df.drop("row_count")
    )


def test_forecast_falls_back_to_weekday_means_for_short_history(spark):
    counts = {date(2016, 6, 23): 10, date(2016, 6, 30): 20}
    counts |= {date(2016, 7, 6): 1, date(2016, 7, 7): 1}
    assert_rows(
        train_and_predict(spark, counts),
        [(date(2016, 7, 6), 1, 0), (date(2016, 7, 7), 1, 15)],
    )


def test_forecast_is_zero_without_training_data(spark, export_dirs):
    predictions_df = landing_volume_forecast(spark, export_dirs["empty"])
    assert_rows(predictions_df.drop("landed_day"), [(0, 0.0)] * 184)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recognition_is_accurate_on_held_out_year(spark, scale):
    lines_df = read_lines(spark, fixture_data_dir(scale))
    long_files_df = lines_df.filter(col("line_no") == 21)
    headers_df = lines_df.filter(col("line_no") == 1).join(
        long_files_df, "file_path", "left_semi"
    )
    columns_by_path = {
        row.file_path: row.line_text.split(",") for row in headers_df.collect()
    }

    predictions = csv_column_recognition(spark, fixture_data_dir(scale)).collect()
    assert set(Counter(row.file_path for row in predictions).values()) == {13}
    matches = [
        columns_by_path[path][field_no - 1] == predicted
        for path, field_no, predicted in predictions
        if sorted(columns_by_path.get(path, [])) == sorted(INVOICE_LINE.fields)
    ]
    assert len(matches) >= 100
    assert fmean(matches) >= 0.95


def test_recognition_uses_values_not_header_or_position(spark):
    def make_csv_rows(column_order, start_id):
        rows = (
            [str(n), f"item no. {n}", f"{n}.25"] for n in range(start_id, start_id + 25)
        )
        return [",".join(row[index] for index in column_order) for row in rows]

    training_files = {
        f"f{n}": ["A,B,C", *make_csv_rows([0, 1, 2], 30 * n)] for n in range(12)
    }
    model = recognition.train(make_toy_lines(spark, **training_files), TOY_FEED)
    reordered_df = make_toy_lines(
        spark, a=["A,B,C", *make_csv_rows([2, 0, 1], 100), ",,", "too,short"]
    )
    predictions_df = recognition.predict(model, reordered_df, TOY_FEED)
    assert_rows(predictions_df.drop("file_path"), [(1, "C"), (2, "A"), (3, "B")])


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_recognition_predicts_only_declared_fields(spark, export_dirs, kind):
    predictions = csv_column_recognition(spark, export_dirs[kind]).collect()
    assert {row.predicted_field for row in predictions} <= set(INVOICE_LINE.fields)
    assert bool(predictions) == (kind == "odd")
