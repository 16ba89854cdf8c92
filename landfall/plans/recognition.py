"""Classify a file's columns by their values to detect swaps when the header is missing or wrong.

Each column of each file is summarized as a feature vector describing the format, magnitude and
cardinality of its values. A naive Bayes model learns each field's feature distributions from files
whose header lists the declared fields. Column names and positions are not used as features.

The model is fitted in one aggregation and stored as one row per field. Each feature is modelled
with a Student's t distribution, whose heavy tails keep one outlier from dominating the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    instr,
    length,
    lit,
    log,
    log1p,
    log2,
    map_from_arrays,
    posexplode,
    sort_array,
    split,
    sqrt,
    stddev_pop,
    struct,
    substring,
    transform,
    translate,
    trim,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from landfall.feeds import Feed
from landfall.functions import csv_text, values
from landfall.operators import records

DEGREES_OF_FREEDOM = 3
# A feature may have zero variance within a field in the training data. To smooth it, this fraction
# of its between-field standard deviation is added to the within-field standard deviation.
MIN_SPREAD = 0.02

_COLUMN_KEY = ["file_path", "field_no"]


def train(lines: DataFrame, feed: Feed) -> DataFrame:
    """Fit the model: one row per ``field``, with each feature's mean and spread in ``usual``.

    Columns from short files are less informative and get a lower weight.
    """
    training_df = extract_column_features(lines, feed).join(
        extract_header_labels(lines, feed), _COLUMN_KEY
    )
    value = col("value")
    weight = log1p("record_count")
    mean, mean_square = (
        F.sum(weight * value**power) / F.sum(weight) for power in (1, 2)
    )
    within_field_stddev = sqrt(greatest(mean_square - mean**2, lit(0.0)))
    between_field_stddev = stddev_pop("mean").over(Window.partitionBy("feature"))
    return (
        training_df.select(
            "field", "record_count", posexplode("features").alias("feature", "value")
        )
        .groupBy("field", "feature")
        .agg(mean.alias("mean"), within_field_stddev.alias("spread"))
        .withColumn("spread", col("spread") + MIN_SPREAD * between_field_stddev + 1e-6)
        .groupBy("field")
        .agg(
            sort_array(collect_list(struct("feature", "mean", "spread"))).alias("usual")
        )
    )


def predict(model: DataFrame, lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the most likely ``predicted_field`` for each ``file_path`` and ``field_no``.

    A model trained without any labelled files falls back to the feed's first field.
    """

    def negative_log_likelihood(value: Column, stats: Column) -> Column:
        distance = ((value - stats["mean"]) / stats["spread"]) ** 2 / DEGREES_OF_FREEDOM
        return log(stats["spread"]) + (DEGREES_OF_FREEDOM + 1) / 2 * log1p(distance)

    def score_candidate(candidate: Column) -> Column:
        feature_nlls = zip_with("features", candidate["usual"], negative_log_likelihood)
        total_nll = aggregate(feature_nlls, lit(0.0), lambda acc, x: acc + x)
        return struct(total_nll.alias("surprise"), candidate["field"].alias("field"))

    candidates = model.agg(collect_list(struct("field", "usual"))).scalar()
    best_field = array_min(transform("candidates", score_candidate))["field"]
    return (
        extract_column_features(lines, feed)
        .withColumn("candidates", candidates)
        .select(
            *_COLUMN_KEY,
            coalesce(best_field, lit(feed.id_field)).alias("predicted_field"),
        )
    )


def extract_column_features(lines: DataFrame, feed: Feed) -> DataFrame:
    """Compute ``features`` and ``record_count`` for each ``file_path`` and ``field_no``.

    Only valid records are used. All features are averages or fixed-size sketches, so each task
    pre-aggregates its part of a file and only the partial aggregates are shuffled.
    """
    record = col("record")
    cells = (
        records.get_records(lines)
        .filter(csv_text.has_field_count(record, len(feed.fields)))
        .select(
            "file_path",
            posexplode(csv_text.split_raw_fields(record)).alias("index", "text"),
        )
        .withColumn("text", csv_text.unquoted(col("text")))
        .withColumn("text", when(~values.is_missing("text"), trim("text")))
        .withColumn("number", values.as_amount("text").cast("double"))
        # Bucket by powers of two to avoid overfitting to ID ranges, which grow over the years.
        .withColumn("magnitude", floor(log2(F.abs("number") + 0.125)))
        .withColumn("last_character", substring("text", -1, 1))
    )
    features = (
        zeroifnull(feature).cast("double") for feature in _build_feature_exprs()
    )
    return cells.groupBy("file_path", (col("index") + 1).alias("field_no")).agg(
        count("*").alias("record_count"), array(*features).alias("features")
    )


def extract_header_labels(lines: DataFrame, feed: Feed) -> DataFrame:
    """Label each ``file_path`` and ``field_no`` with the declared ``field`` named in the header.

    Only headers that contain exactly the declared field names, in any order, are used.
    """
    expected_names = lit([field.lower() for field in feed.fields])
    cleaned_header = translate("line_text", f' "\r{csv_text.BYTE_ORDER_MARK}', "")
    return (
        lines.filter(col("line_no") == 1)
        .withColumn("names", split(csv_text.ascii_lower(cleaned_header), ","))
        .filter(sort_array("names") == sort_array(expected_names))
        .select("file_path", posexplode("names").alias("index", "name"))
        .select(
            "file_path",
            (col("index") + 1).alias("field_no"),
            map_from_arrays(expected_names, lit(list(feed.fields)))[col("name")].alias(
                "field"
            ),
        )
    )


def _build_feature_exprs() -> list[Column]:
    text = col("text")
    number = col("number")
    magnitude = col("magnitude")
    decimal_places = when(
        number.isNotNull() & text.contains("."), length(text) - instr(text, ".")
    )
    distinct_count = approx_count_distinct(text)

    def fraction_where(condition: Column) -> Column:
        return avg(condition.cast("int"))

    return [
        fraction_where(when(text.isNotNull(), number.isNotNull())),
        fraction_where(
            number.isNull() & values.matches_pattern(text, values.TIMESTAMP_PATTERN)
        ),
        fraction_where(number < 0),
        fraction_where(col("last_character").isin("0", "5")),
        fraction_where(col("last_character").isin("0", "2", "4", "6", "8")),
        avg(length(text)),
        try_divide(F.sum(decimal_places), count(text)),
        avg(magnitude),
        F.min(magnitude),
        F.max(magnitude),
        stddev_pop(magnitude),
        try_divide(distinct_count, count(text)),
        try_divide(approx_count_distinct(floor(number / 10)), distinct_count),
        log1p(try_divide(F.max(number) - F.min(number), distinct_count)),
    ]
