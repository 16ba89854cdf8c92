"""Filter low-quality documents using robust outlier detection per language and source.

Text is scanned once with built-in Spark functions. Later steps use only per-document statistics.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from landfall.llm import robust
from landfall.llm.frames import (
    WORD_PATTERN,
    PassthroughColumns,
    bind_once,
    materialize,
    text_or_empty,
)
from landfall.sources import files

REPEAT_WINDOW = 3

# Maps each variance-stabilized feature expression to its minimum standard deviation.
FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.1,
    "asin(sqrt(n_non_letters / word_chars))": 0.1,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}
COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_capitals", "n_non_letters"),
)

# A document's cohort keys, from the most specific to the whole corpus.
_COHORT_KEY_EXPRS = ("to_json(array(lang, source))", "to_json(array(lang))", "'[]'")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules, which are applied first, and settings for outlier detection."""

    min_words: int = 50
    max_repeat_percent: int = 50
    """Maximum percentage of words covered by trigrams that repeat within the text."""
    support: float = 0.6
    """Fraction of a cohort used to fit its estimate. The rest can be outliers without affecting it."""
    false_alarms: float = 1e-4
    """False positive rate for normally distributed data."""
    min_cohort: int = 30
    """Minimum cohort size. Smaller cohorts fall back to their language, then to the whole corpus."""


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, `COUNT_COLUMNS`, ``base_failed``, ``cohort``, ``distance`` and ``kept``.

    Documents that pass the base rules are compared with the minimum covariance determinant estimate
    of `FEATURES` over passing documents with the same ``lang`` and ``source``. They are kept unless
    their Mahalanobis ``distance`` exceeds the outlier threshold. The distance is null if a document
    fails the base rules or the corpus is too small for an estimate; only the base rules apply then.

    Null text has no words, and text without words always fails. Length itself is not an outlier
    feature. A null language or source is treated as a regular value. Ids do not affect the result:
    duplicate rows are all counted and get the same outcome. Empty input produces empty output, and
    other columns are ignored.
    """
    results = _evaluate_documents(docs, rules)
    return results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "cohort", "distance", "kept"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass `assess_quality`, unchanged."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "lang", "source")
    rejected = (
        _evaluate_documents(docs, rules)
        .filter("NOT kept")
        .select("identity")
        .distinct()
    )
    rejected = materialize(
        rejected, files.new_work_folder(docs.sparkSession, "rejected")
    ).join_side
    rows = passthrough.rows.withColumn("identity", _row_fingerprint())
    return passthrough.restore(rows.join(rejected, "identity", "left_anti"))


def _evaluate_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    work_dir = files.new_work_folder(docs.sparkSession, "quality")
    too_short = col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    stats = materialize(
        _compute_text_stats(docs).withColumn("base_failed", too_short | too_repetitive),
        work_dir,
    ).rows
    feature_exprs = (
        f"if(base_failed, NULL, {sql}) AS x{i}" for i, sql in enumerate(FEATURES)
    )
    stats = stats.selectExpr("*", *feature_exprs)

    points = stats.filter("NOT base_failed").selectExpr(
        "*", f"explode(array({', '.join(_COHORT_KEY_EXPRS)})) AS cohort"
    )
    eligible_cohorts = (
        points.groupBy("cohort").count().filter(col("count") >= rules.min_cohort)
    )
    eligible_cohorts = materialize(
        eligible_cohorts.select("cohort"), work_dir
    ).join_side
    with files.scratch_folder(docs.sparkSession, "estimates") as scratch:
        min_stddevs = list(FEATURES.values())
        points = points.join(eligible_cohorts, "cohort")
        estimates = robust.fit_min_covariance(
            points, min_stddevs, rules.support, scratch
        )
        estimates = materialize(estimates, work_dir).join_side

    cohort_columns = [f"cohort{level}" for level in range(len(_COHORT_KEY_EXPRS))]
    for name, key_expr in zip(cohort_columns, _COHORT_KEY_EXPRS):
        cohort_key = when(~col("base_failed"), expr(key_expr))
        stats = stats.join(eligible_cohorts.toDF(name), cohort_key == col(name), "left")
    with_estimates = stats.withColumn("cohort", coalesce(*cohort_columns)).join(
        estimates, "cohort", "left"
    )
    threshold = robust.chi_squared_quantile(1 - rules.false_alarms, len(FEATURES))
    return robust.with_distance(with_estimates, len(FEATURES)).selectExpr(
        "*",
        "sqrt(squared_distance) AS distance",
        f"NOT base_failed AND coalesce(squared_distance <= {threshold}D, true) AS kept",
    )


def _row_fingerprint() -> Column:
    """Build a join key that distinguishes rows whose results may differ, even if they share an id."""
    labels = array(col("lang").cast("string"), col("source").cast("string"))
    return struct("doc_id", xxhash64("text", to_json(labels)).alias("content"))


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    def count_matches(pattern: str) -> Column:
        return regexp_count("characters", lit(pattern))

    text = make_valid_utf8(text_or_empty())
    tokenized = docs.select(
        "doc_id",
        col("lang").cast("string"),
        col("source").cast("string"),
        _row_fingerprint().alias("identity"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    ).withColumn("characters", array_join("words", ""))
    counts = {
        "n_words": size("words"),
        "word_chars": length("characters"),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^\p{L}\p{M}]"),
    }
    count_exprs = (counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
    return tokenized.select("doc_id", "lang", "source", "identity", *count_exprs)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting keeps this fast for long texts.

    Each n-gram's hash and start index are packed into a long, and these keys are sorted first. Only
    n-grams with a duplicate hash are then compared by content.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32) + start

    def decode_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("content"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    packed_keys = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), encode_ngram)
    candidates = _find_duplicate_elements(
        packed_keys, lambda packed_key: shiftright(packed_key, 32)
    )
    duplicates = _find_duplicate_elements(
        transform(candidates, decode_ngram), lambda ngram: ngram["content"]
    )
    starts = sort_array(duplicates["start"])
    return when(
        size(words) > REPEAT_WINDOW, bind_once(starts, count_covered_words)
    ).otherwise(0)


def _find_duplicate_elements(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements with a duplicate key. Keys must sort in the same order as values."""

    def select_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, index: Column) -> Column:
            return key(value).isin(
                *(key(get(sorted_values, index + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_values, has_duplicate_key)

    return bind_once(sort_array(values), select_duplicates)
