"""Detect and remove evaluation benchmark passages from training text.

Each task splits its documents into shards, builds an FM-index over each shard's words, and runs a
backward search for every benchmark n-gram. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    arrow_udf,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from landfall.llm import arrays
from landfall.llm.fm_index import FMIndex
from landfall.llm.frames import PassthroughColumns, split_around_spans, materialize
from landfall.sources import files

SHARD_BYTES = 2 << 20
BENCHMARK_BYTES = 8 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_END_OF_TEXT, _FIRST_WORD = 1, 2
_SPANS_SCHEMA = "array<struct<first_word: long, n_words: long, start: long, end: long>>"
_MATCHES_SCHEMA = (
    f"struct<n_words: long, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
)


class _NgramIndex(NamedTuple):
    """The distinct n-grams in a set of benchmark items."""

    vocabulary: pa.Array
    codes: np.ndarray
    """One row per n-gram: the vocabulary indices of its words, padded with -1."""
    item_ids: pa.ListArray
    """The ids of the items that contain each n-gram."""


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Find every occurrence of `window` consecutive words of a benchmark item in the documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than `window` is treated as a single n-gram, and an item with no words matches nothing.

    Returns each input row with ``n_words``; ``spans``, its maximal runs of matched words, as
    ``first_word``, ``n_words`` and the UTF-8 offsets ``start`` and ``end``; ``item_ids``, the
    distinct ids of the matching items as sorted strings; and ``clean_text``, with the spans removed.

    Each row is processed independently and in full, regardless of its id or length. Null text has
    no words and stays null. Benchmark items are deduplicated, and an item with a null id can match
    but is omitted from ``item_ids``. An empty benchmark matches nothing, and empty input produces
    empty output.

    Args:
        benchmark: Rows with ``item_id`` and ``text``.
        benchmark_bytes: Target size of each broadcast partition of the benchmark. A larger
            benchmark requires multiple passes over the corpus.
    """
    spark = docs.sparkSession
    passthrough = PassthroughColumns(docs, "text")
    df = passthrough.rows.withColumns(
        {
            "spans": array().cast(_SPANS_SCHEMA),
            "item_ids": array().cast("array<string>"),
        }
    )
    for pass_idx, items in enumerate(
        _iter_benchmark_partitions(benchmark, benchmark_bytes)
    ):
        if pass_idx:
            df = materialize(df, files.new_work_folder(spark, "contamination")).rows
        search_udf = _make_search_udf(
            spark.sparkContext.broadcast(tuple(_build_ngram_index(items, window))),
            shard_bytes,
        )
        item_ids = array_union("item_ids", array_compact("hits.item_ids"))
        match_columns = {"n_words": col("hits.n_words"), "spans": col("hits.spans")}
        df = df.withColumn("hits", search_udf("text", "spans"))
        df = df.withColumns(match_columns | {"item_ids": sort_array(item_ids)}).drop(
            "hits"
        )
    segments = split_around_spans(col("text").cast("binary"), col("spans")).cast(
        "array<string>"
    )
    df = df.withColumn("clean_text", when(isnotnull("text"), array_join(segments, "")))
    return passthrough.restore(df, "n_words", "spans", "item_ids", "clean_text")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows in which `mark_contamination` finds a match, leaving the rest unchanged."""
    passthrough = PassthroughColumns(docs, "text")
    marked_df = mark_contamination(passthrough.rows, benchmark, window)
    return passthrough.restore(marked_df.filter(size("spans") == 0))


def _iter_benchmark_partitions(
    benchmark: DataFrame, partition_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + arrays.ROW_BYTES)).first()[0] or 0
    )
    num_partitions = total_bytes // partition_bytes + 1
    for partition_id in range(num_partitions):
        in_partition = (
            pmod(xxhash64("item_id", "text"), lit(num_partitions)) == partition_id
        )
        yield items_df.filter(in_partition & isnotnull("text")).toArrow()


def _build_ngram_index(items: pa.Table, window: int) -> _NgramIndex:
    words = arrays.split_words(items["text"], _SEPARATORS)
    encoded = words.values.dictionary_encode()
    word_counts = np.diff(words.bounds)
    ngram_counts = np.maximum(word_counts - window + 1, word_counts > 0)
    item_idx = arrays.lengths_to_parent_indices(ngram_counts)
    positions = arrays.concat_ranges(words.bounds[:-1], ngram_counts)[
        :, None
    ] + np.arange(window)
    in_bounds = positions < words.bounds[item_idx + 1, None]
    codes = np.where(
        in_bounds, encoded.indices.to_numpy().take(positions, mode="clip"), -1
    )
    codes, ngram_idx = np.unique(codes, axis=0, return_inverse=True)
    ngram_idx, item_idx = _distinct_pairs(ngram_idx, item_idx)
    item_ids = items["item_id"].combine_chunks().take(item_idx)
    return _NgramIndex(
        encoded.dictionary,
        codes,
        arrays.build_list_array(item_ids, ngram_idx, len(codes)),
    )


def _make_search_udf(
    ngrams_broadcast: Broadcast, shard_bytes: int
) -> Callable[..., Column]:
    @arrow_udf(_MATCHES_SCHEMA)
    def search(texts: pa.Array, prev_spans: pa.Array) -> pa.Array:
        ngrams = _NgramIndex(*ngrams_broadcast.value)
        shards = arrays.iter_slices(texts, shard_bytes)
        return pa.concat_arrays(
            [_search_shard(texts[s], prev_spans[s], ngrams) for s in shards]
        )

    return search


def _search_shard(
    texts: pa.Array, prev_spans: pa.ListArray, ngrams: _NgramIndex
) -> pa.StructArray:
    """Return the matches for each text, merged with the spans from previous passes."""
    words = arrays.split_words(texts, _SEPARATORS)
    ngram_idx, starts = _find_ngram_matches(words, ngrams)
    ends = starts + (ngrams.codes[ngram_idx] >= 0).sum(axis=1)
    # Index positions include one end-of-text marker per text, so spans never merge across texts.
    text_starts = words.bounds + np.arange(len(words.bounds))

    text_idx, ngram_idx = _distinct_pairs(
        np.searchsorted(text_starts, starts, "right") - 1, ngram_idx
    )
    item_ids = ngrams.item_ids.take(ngram_idx)
    item_text_idx = np.repeat(text_idx, item_ids.value_lengths().to_numpy())

    flat_prev_spans = prev_spans.flatten()
    prev_starts = np.repeat(text_starts[:-1], prev_spans.value_lengths().to_numpy())
    prev_starts += flat_prev_spans.field("first_word").to_numpy()
    prev_ends = prev_starts + flat_prev_spans.field("n_words").to_numpy()
    starts, ends = arrays.merge_spans(
        np.append(starts, prev_starts), np.append(ends, prev_ends)
    )
    text_idx = np.searchsorted(text_starts, starts, "right") - 1
    last_word_idx = ends - 1 - text_idx
    spans = arrays.build_struct_array(
        first_word=starts - text_starts[text_idx],
        n_words=ends - starts,
        start=words.starts[starts - text_idx],
        end=words.starts[last_word_idx]
        + pc.binary_length(words.values.take(last_word_idx)).to_numpy(),
    )
    return arrays.build_struct_array(
        n_words=np.diff(words.bounds),
        spans=arrays.build_list_array(spans, text_idx, len(texts)),
        item_ids=arrays.build_list_array(item_ids.flatten(), item_text_idx, len(texts)),
    )


def _find_ngram_matches(
    words: arrays.TokenizedTexts, ngrams: _NgramIndex
) -> tuple[np.ndarray, np.ndarray]:
    encoded = words.values.dictionary_encode()
    symbols = encoded.indices.to_numpy() + _FIRST_WORD
    index = FMIndex(np.insert(symbols, words.bounds[1:], _END_OF_TEXT))
    shard_codes = arrays.index_in(ngrams.vocabulary, encoded.dictionary)
    # The padding code -1 indexes the appended zero. Skip n-grams with a word missing from the shard.
    code_to_symbol = np.append(
        np.where(shard_codes < 0, -1, shard_codes + _FIRST_WORD), 0
    ).astype(np.int32)
    patterns = code_to_symbol[ngrams.codes]
    candidates = np.flatnonzero((patterns >= 0).all(axis=1))
    candidate_idx, starts = index.find(patterns[candidates])
    return candidates[candidate_idx], starts


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    return np.divmod(pairs[arrays.run_start_mask(pairs)], 1 << 32)
