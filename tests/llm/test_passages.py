from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from landfall.llm import queries
from landfall.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    replace_words,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_rows, physical_plan


def brute_force(rows, window=50):
    """Yield the document ID, original bytes, removed spans and remaining bytes for each row."""
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, data, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window=50, **kwargs):
    result_df = remove_repeated_passages(make_documents(spark, rows), window, **kwargs)
    expected = [
        (
            doc_id,
            tuple(start for start, _ in spans),
            tuple(end for _, end in spans),
            kept_bytes,
        )
        for doc_id, _, spans, kept_bytes in brute_force(rows, window)
    ]
    assert_rows(
        result_df.select("doc_id", "removed.start", "removed.end", "kept_bytes"),
        expected,
    )


def test_report_matches_brute_force(spark, rows, corpus_dir):
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, spans, kept_bytes in brute_force(rows)
    ]
    assert_rows(queries.repeated_passages(spark, corpus_dir), expected)


def test_deduplicates_common_passage_across_bins_and_blocks(spark):
    passage = generate_text(0, 40)
    variants = (replace_words(passage, [n % 40], n % 70) for n in range(300))
    texts = [
        f"{generate_text(n % 9, 12)} {variant} {generate_text(n, 9)}"
        for n, variant in enumerate(variants)
    ]
    rows = list(zip(random.Random(0).sample(range(300), 300), texts))
    assert_matches_brute_force(spark, rows, bin_bytes=1_500, block_bytes=8_000)


@pytest.mark.parametrize("window", [8, 33])
def test_custom_window_sizes_on_low_entropy_text(spark, window):
    assert_matches_brute_force(
        spark,
        [(n, generate_text(n, n, "aaaaaab", 4)) for n in range(80)],
        window,
        bin_bytes=900,
    )


def test_match_requires_full_window_in_single_earlier_document(spark):
    text = generate_text(5, 40)
    rows = enumerate(
        [text[:60], text[60:120], text[35:85], text[:49] + "!", text[:50]], start=1
    )
    result_df = remove_repeated_passages(
        make_documents(spark, [*rows, (0, generate_text(6, 20) * 3)])
    )
    assert_rows(
        result_df.filter("size(removed) > 0").select("doc_id", "kept_text"), [(5, "")]
    )


def test_preserves_other_columns_and_does_not_shuffle_text(spark):
    shared_prefix = generate_text(7, 20)
    docs = add_colliding_columns(
        make_documents(spark, [(1, shared_prefix + "é"), (2, shared_prefix + "è!")]),
        "removed",
    )
    result_df = remove_repeated_passages(docs)
    assert physical_plan(result_df).count(") Exchange") == 1
    assert_colliding_columns_preserved(result_df)
    assert_rows(result_df.filter("doc_id = 2").select("kept_text"), [("\ufffd!",)])
