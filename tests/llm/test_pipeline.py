from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    replace_words,
    odd_rows,
    generate_text,
    add_colliding_columns,
    write_corpus,
)
from tests.support import row_multiset


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 120), "en", "ab"[n % 2]) for n in range(80)]
    benchmark_text = generate_text(500, 12)
    rejected_rows = [
        (100, "too short", "en", "a"),
        (101, generate_text(101, 90).replace(" ", "### "), "en", "a"),
        (102, clean_rows[0][1], "en", "b"),
        (103, replace_words(clean_rows[1][1], [60], 0), "en", "a"),
        (
            104,
            f"{generate_text(104, 60)} {benchmark_text} {generate_text(105, 60)}",
            "en",
            "a",
        ),
    ]
    data_dir = write_corpus(
        tmp_path, documents=rejected_rows + clean_rows, benchmark=[(1, benchmark_text)]
    )
    corpus_pipeline.main([data_dir, f"{data_dir}/shards"])
    shards_df = spark.read.parquet(f"{data_dir}/shards")
    expected_counts = {
        (doc_id, text): 2 if source == "a" else 1
        for doc_id, text, _, source in clean_rows
    }
    assert row_multiset(shards_df.select("doc_id", "text")) == expected_counts
    assert set(row_multiset(shards_df.select("shard", "slot")).values()) == {1}
    assert len(row_multiset(shards_df.select("shard"))) == 8


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[], benchmark=[])
    ).isEmpty()


@pytest.mark.parametrize(
    "name, fewest, most",
    [
        ("quality", 7, 7),
        ("near_duplicates", 12, 12),
        ("decontamination", 14, 14),
        ("mixing", 12, 24),
        ("sharding", 16, 16),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, name, fewest, most
):
    docs = add_colliding_columns(
        make_documents(spark, odd_rows()), "kept", "spans", "copies", "target"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(
        spark, docs, write_corpus(tmp_path, benchmark=[(1, "one")])
    ).toArrow()
    assert name == "sharding" or result.column_names == docs.columns
    assert set(row_multiset(result.select(docs.columns))) <= set(row_multiset(docs))
    assert fewest <= len(result) <= most
