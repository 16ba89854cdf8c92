from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from landfall.llm import queries, robust
from landfall.llm.quality import drop_low_quality
from landfall.operators.bags import create_literal_df
from tests.llm.corpus import (
    make_documents,
    generate_text,
    add_colliding_columns,
    split_words,
)
from tests.support import assert_rows, row_multiset, fixture_data_dir, physical_plan


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    sizes = len(words), sum(map(len, words))
    return (
        *sizes,
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_brute_force(spark, rows, corpus_dir):
    report_df = queries.quality_outliers(spark, corpus_dir)
    assert "Python" not in physical_plan(report_df)
    assert_rows(
        report_df.drop("kept"),
        [(row[0], *compute_reference_counts(row[1])) for row in rows],
    )
    is_small_sample_outlier = lit(len(rows) < 30) & ~col("base_failed") & ~col("kept")
    assert report_df.filter(
        expr("kept IS NULL OR base_failed AND kept") | is_small_sample_outlier
    ).isEmpty()


def test_quality_filter_agrees_with_held_out_labels(spark):
    data_dir = fixture_data_dir("sf0.01")
    predictions_df = queries.quality_outliers(spark, data_dir).filter("NOT base_failed")
    labels_df = queries.read_table(spark, data_dir, "labels")
    confusion_matrix = row_multiset(
        predictions_df.join(labels_df, "doc_id").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_detects_outliers_per_language_and_source(spark):
    def generate_table_text(seed):
        return generate_text(seed, 80).replace(" ", " | ")

    inliers = [(n, generate_text(n, 60 + n), "en", "news") for n in range(60)]
    inliers += [(n, generate_table_text(n), "en", None) for n in range(32)]
    inliers += [
        (None, generate_text(0, 30_000), "en", "news"),
        (7, generate_text(99, 70), None, "rare"),
    ]
    outliers = [(n, generate_table_text(100 + n), "en", "news") for n in range(5)] + [
        (None, generate_table_text(0), "xx", "rare")
    ]
    filtered_df = drop_low_quality(
        add_colliding_columns(
            make_documents(spark, inliers + outliers), "kept", "n_words"
        )
    )
    assert row_multiset(filtered_df) == row_multiset(
        add_colliding_columns(make_documents(spark, inliers), "kept", "n_words")
    )


def test_estimate_is_robust_to_one_third_clustered_outliers(spark, tmp_path):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    inliers = rng.multivariate_normal([3, -2], covariance, 4_000).tolist()
    outliers = rng.normal([6, -6], 0.5, (2_000, 2)).tolist()
    rows = [("clean", *xy) for xy in inliers] + [
        ("mixed", *xy) for xy in inliers + outliers
    ]
    points_df = create_literal_df(spark, rows, "cohort string, x0 double, x1 double")
    estimates_df = robust.fit_min_covariance(
        points_df, [0.01, 0.01], 0.6, str(tmp_path)
    )
    for estimate in estimates_df.collect():
        assert (estimate.m0, estimate.m1) == pytest.approx((3, -2), abs=0.1)
        cholesky = np.array([[estimate.l0_0, 0], [estimate.l1_0, estimate.l1_1]])
        assert estimate.cohort == "mixed" or np.allclose(
            cholesky @ cholesky.T, covariance, atol=0.2
        )
    outliers_df = robust.with_distance(
        points_df.join(estimates_df, "cohort"), 2
    ).filter("squared_distance > 13.8")
    assert row_multiset(outliers_df.select("cohort"))[("mixed",)] == pytest.approx(
        2_000, abs=30
    )


def test_chi_squared_quantiles_match_reference_values():
    assert robust.chi_squared_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert robust.chi_squared_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)
