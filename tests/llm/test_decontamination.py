from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

from landfall.llm import queries
from landfall.llm.decontamination import drop_contaminated, mark_contamination
from landfall.operators.bags import create_literal_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    read_fixture_rows,
    ascii_lower,
    generate_text,
    add_colliding_columns,
    write_corpus,
)
from tests.support import assert_rows, row_multiset, physical_plan


def brute_force(rows, items, ngram_size=10):
    """Yield each document's ID, word count, matched word count and matching benchmark item IDs."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((row[0], tokenize(row[1])) for row in rows):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def test_overlap_report_matches_brute_force(spark, rows, corpus_dir, tmp_path):
    edge_case_items = [
        (900, "ONE!"),
        (1000, "one"),
        (900, "one"),
        (901, None),
        (902, "?"),
        (None, "a b"),
    ]
    items = [
        *read_fixture_rows("benchmark"),
        *edge_case_items,
        (903, generate_text(1, 25)),
        (904, "😀 İ"),
    ]
    write_corpus(tmp_path, benchmark=items)
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, ids in brute_force(rows, items)
    ]
    assert_rows(queries.benchmark_overlap(spark, corpus_dir), expected)


def test_small_shards_and_chunked_benchmark_produce_same_matches(spark):
    rows = [(n, generate_text(n, n, "ab", 3)) for n in range(70)]
    items = [(n, generate_text(100 + n, 2 + n % 6, "ab", 3)) for n in range(20)]
    docs_df = make_documents(spark, rows)
    benchmark_df = make_benchmark(spark, items)
    result_df = mark_contamination(
        docs_df, benchmark_df, 3, shard_bytes=500, benchmark_bytes=600
    )
    num_matched_sql = "aggregate(spans.n_words, 0L, (a, b) -> a + b)"
    assert_rows(
        result_df.selectExpr("doc_id", "n_words", num_matched_sql, "item_ids"),
        brute_force(rows, items, 3),
    )
    span_columns = ("doc_id", "spans.start", "spans.end", "clean_text")
    assert row_multiset(result_df.select(*span_columns)) == row_multiset(
        mark_contamination(docs_df, benchmark_df, 3).select(*span_columns)
    )


def test_merges_and_removes_spans_without_shuffle(spark):
    docs_df = make_documents(
        spark, enumerate(["Éh: one, TWO three; four. End", "x one", "two", None])
    )
    benchmark_df = make_benchmark(spark, [(1, "one two"), (2, "three four")])
    result_df = mark_contamination(
        add_colliding_columns(docs_df, "spans"), benchmark_df
    )
    assert "Exchange" not in physical_plan(result_df)
    assert_colliding_columns_preserved(result_df)
    assert_rows(
        result_df.select("spans.first_word", "clean_text"),
        [((1,), "Éh: . End"), ((), "x one"), ((), "two"), ((), None)],
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = add_colliding_columns(
        make_documents(spark, [(1, "a leak here"), (2, "clean"), (2, "clean")]), "spans"
    )
    benchmark_df = make_benchmark(spark, [(1, "leak")])
    assert row_multiset(drop_contaminated(docs_df, benchmark_df)) == row_multiset(
        docs_df.filter("doc_id = 2")
    )
    assert row_multiset(
        drop_contaminated(docs_df, make_benchmark(spark, []))
    ) == row_multiset(docs_df)
