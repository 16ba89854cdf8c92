from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit, shiftrightunsigned, xxhash64

from landfall.llm import queries
from landfall.llm.mixing import mix, plan_mix
from landfall.operators.bags import create_literal_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    add_colliding_columns,
    split_words,
)
from tests.support import row_multiset, physical_plan


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            s: remaining_budget * w / sum(uncapped_weights.values())
            for s, w in uncapped_weights.items()
        }
        if not (
            over_cap := [
                source for source in targets if targets[source] > 2 * sizes[source]
            ]
        ):
            return capped_targets | targets
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def make_weights(spark, *pairs):
    return create_literal_df(spark, pairs, "source string, weight double")


def test_source_sizes_are_within_half_a_document_of_targets(spark, rows, corpus_dir):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_reference_targets(sizes)
    report_df = queries.source_mix(spark, corpus_dir)
    assert "Python" not in physical_plan(report_df)
    actual = report_df.collect()
    assert Counter((*row[:3], round(row.target, 4)) for row in actual) == Counter(
        (doc_id, len(split_words(text)), sizes[source], round(targets[source], 4))
        for doc_id, text, _, source in rows
    )
    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source_size, row.target].append(row)
    for (size, target), source_rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target // size
        assert all(
            row.taken in (epochs * row.size, min(epochs + 1, 2) * row.size)
            for row in source_rows
        )


def test_selects_top_rows_by_sampling_key_regardless_of_partitioning(spark):
    docs = make_documents(
        spark, [(n, generate_text(n, 10), None, "a") for n in range(2_000)]
    )
    sampling_key = shiftrightunsigned(xxhash64(lit(5), "doc_id", "text"), 12)
    for input_df in (docs, docs.repartition(7)):
        sampled_df = mix(
            input_df, make_weights(spark, ("a", 1)), 0.25, quality=lit(1), seed=5
        )
        assert row_multiset(sampled_df) == row_multiset(
            docs.orderBy(sampling_key.desc()).limit(500)
        )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = make_documents(spark, [(n, "w", None, "a") for n in range(30_000)])
    docs = docs.withColumn("size", expr("array(1, 4, NULL)[int(doc_id % 3)]"))
    sample_counts = row_multiset(
        mix(docs, make_weights(spark, ("a", 1)), 0.05, quality=col("size")).select(
            "size"
        )
    )
    assert sample_counts[(None,)] == 0
    assert sample_counts[(4,)] / sample_counts[(1,)] == pytest.approx(4, rel=0.2)


def test_allocates_full_epochs_first_and_breaks_ties_at_cutoff(spark):
    docs = make_documents(
        spark, [(1, "same row", None, None)] * 10 + [(2, "left out", None, "b")] * 10
    )
    docs = add_colliding_columns(docs, "copies")
    weights_df = make_weights(spark, (None, 1), ("b", 0), ("gone", 9))
    assert row_multiset(mix(docs, weights_df, 1.15)) == {tuple(docs.first()): 23}
    assert mix(docs, weights_df, 50, max_epochs=3).count() == 30
    assert_colliding_columns_preserved(plan_mix(docs, weights_df))


def test_plan_retains_rows_from_source_with_no_words(spark):
    docs = make_documents(
        spark, [(1, None, None, "a"), (2, " ", None, "a"), (3, "x y", None, "b")]
    )
    plan_df = plan_mix(docs, make_weights(spark, ("a", 1), ("b", 1)))
    assert row_multiset(plan_df.select("doc_id", "copies")) == {
        (1, 0): 1,
        (2, 0): 1,
        (3, 1): 1,
    }


def test_sampling_keys_shared_across_sources_do_not_duplicate_rows(spark):
    docs = make_documents(
        spark, [(n, generate_text(n, 10), None, s) for n in range(400) for s in "ab"]
    )
    docs = add_colliding_columns(docs, "draw", "drawn", "quota", "words", "epochs")
    plan_df = plan_mix(docs, make_weights(spark, ("a", 3), ("b", 1)), 0.5)
    expected = {("a", 1): 300, ("a", 0): 100, ("b", 1): 100, ("b", 0): 300}
    assert row_multiset(plan_df.select("source", "copies")) == expected
