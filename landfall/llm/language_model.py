"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root stores the count of every word in the training text. Longer contexts and their
continuations must meet a minimum count that is independent of corpus size. Every level therefore
grows with the corpus, and is counted, tested for divergence and queried as a distributed table.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from landfall.llm import sequences
from landfall.llm.blocks import BLOCK_BYTES, BlockStore
from landfall.llm.frames import PassthroughColumns, materialize
from landfall.sources import files

# Pseudocount added to each word's count at the root (the Krichevsky-Trofimov estimator).
ROOT_PRIOR = 0.5

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ContextLevel(NamedTuple):
    """The contexts of a given length, which are the frequent n-grams of the previous level."""

    grams: DataFrame
    """The frequent continuations: ``context``, ``suffix``, ``id``, ``count`` and ``backoff``."""
    retained: DataFrame
    """The contexts that passed the divergence test. All others back off to their suffix."""


@dataclass(frozen=True)
class SuffixTree:
    """A trained model, stored as tables keyed as described in `sequences`.

    For an n-gram retained as a context, ``backoff`` is the weight applied to its suffix's
    probabilities for words that are not among its stored continuations. Otherwise it is 0.
    """

    vocabulary: DataFrame
    """Every training ``word``, as UTF-8 bytes, and its ``id``, ``count`` and ``backoff``."""
    tokens: int
    distinct: int
    levels: list[ContextLevel]
    smoothing: float
    shards: int
    """Number of shards per table, chosen so that each shard fits in a single task."""


def train_suffix_tree(
    docs: DataFrame,
    depth: int = 3,
    *,
    min_count: int = 3,
    smoothing: float = 10.0,
    block_bytes: int = BLOCK_BYTES,
) -> SuffixTree:
    """Train a suffix tree on the full ``text`` of every row.

    Null text is treated as empty, and rows are not deduplicated.

    A context is retained if its next-word distribution diverges from its suffix's by more than its
    description length: its count times the Kullback-Leibler divergence must exceed half the log of
    the token count for each stored continuation.

    Args:
        depth: Maximum context length, in words.
        min_count: Minimum count for an n-gram to be stored, regardless of corpus size.
        smoothing: Weight, in tokens, of the suffix's distribution when smoothing a context's.
    """
    spark = docs.sparkSession
    texts_df = docs.select("text")
    shards = sequences.estimate_shard_count(texts_df)
    with _enable_shuffle_cleanup(spark), files.scratch_folder(
        spark, "sequences"
    ) as scratch_folder:
        unigrams_df, *ngram_tables = sequences.count_ngrams(
            texts_df, block_bytes, shards, depth + 1, min_count, scratch_folder
        )
        tokens, distinct = unigrams_df.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        unigram_prob = _smoothed_probabilities(
            col("count"), tokens, distinct, ROOT_PRIOR
        )
        unigrams_df = unigrams_df.withColumn("probability", unigram_prob)
        tables = list(
            _build_backoff_tables(
                unigrams_df, ngram_tables, smoothing, tokens, scratch_folder
            )
        )
    levels = [
        ContextLevel(ngrams_df, contexts_df.filter("backoff > 0"))
        for contexts_df, ngrams_df in pairwise(tables)
    ]
    return SuffixTree(tables[0], tokens, distinct, levels, smoothing, shards)


def score_texts(
    docs: DataFrame, tree: SuffixTree, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to each input row.

    ``score`` is the text's log10 probability, with each token conditioned on the longest retained
    context before it. ``base_score`` is its log10 probability under a unigram model with add-one
    smoothing, and ``n_known`` counts the tokens seen in training.

    Each row is scored independently and in full, regardless of its id or length. Null text is
    scored as just the end token. A model trained on no data scores 0, and empty input produces
    empty output.

    N-gram lookups are deduplicated per block, which avoids hot keys. The text is never shuffled.
    """
    spark = docs.sparkSession
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    blocks = BlockStore(passthrough.rows, block_bytes)
    shards = tree.shards
    tables = [tree.vocabulary, *(level.grams for level in tree.levels)]
    with _enable_shuffle_cleanup(spark):
        lookup_results = sequences.look_up_ngrams(
            blocks, shards, tables, files.new_work_folder(spark, "answers")
        )
    model_params = (
        shards,
        len(tree.levels),
        tree.tokens,
        tree.distinct,
        tree.smoothing,
    )
    result_schema = "n_tokens long, n_known long, base_score double, score double"
    scored_df = blocks.rewrite(
        lookup_results, partial(_score_block, *model_params), result_schema
    )
    return passthrough.restore(scored_df, "n_tokens", "n_known", "base_score", "score")


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once its result is written, to limit disk usage."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _smoothed_probabilities(
    counts: np.ndarray | Column, tokens: int, distinct: int, prior: float
) -> np.ndarray | Column:
    """Return additively smoothed word probabilities, reserving one pseudocount for unknown words."""
    return (counts + prior) / (tokens + prior * (distinct + 1))


def _build_backoff_tables(
    lower_order_df: DataFrame,
    ngram_tables: list[DataFrame],
    smoothing: float,
    tokens: int,
    scratch_folder: str,
) -> Iterator[DataFrame]:
    """Materialize each table with its ``backoff``, starting from unigrams and their ``probability``."""
    folder = files.new_work_folder(lower_order_df.sparkSession, "suffix-tree")
    contexts_df = lower_order_df.drop("probability")
    for ngrams_df in ngram_tables:
        suffixes_df = lower_order_df.filter("id > 0").selectExpr(
            "id AS suffix", "probability AS inherited"
        )
        continuations_df = materialize(
            ngrams_df.join(suffixes_df, "suffix").drop("suffix"), scratch_folder
        ).rows
        backoff_df = materialize(
            _with_backoff(contexts_df, continuations_df, smoothing, tokens), folder
        ).rows
        yield backoff_df

        retained_df = backoff_df.filter("backoff > 0").selectExpr(
            "id AS context", "count AS total"
        )
        smoothed_prob = (col("count") + smoothing * col("inherited")) / (
            col("total") + smoothing
        )
        probability = coalesce(smoothed_prob, "inherited").alias("probability")
        lower_order_df = continuations_df.join(retained_df, "context", "left").select(
            "id", probability
        )
        contexts_df = ngrams_df
    yield materialize(contexts_df.withColumn("backoff", lit(0.0)), folder).rows


def _with_backoff(
    contexts_df: DataFrame, continuations_df: DataFrame, smoothing: float, tokens: int
) -> DataFrame:
    # A word's probability is its weight divided by its context's total weight. Normalizing after
    # the sums allows partial aggregation of contexts with very many continuations.
    weight = col("count") + smoothing * col("inherited")
    context_stats_df = continuations_df.groupBy(col("context").alias("id")).agg(
        count("*").alias("listed"),
        F.sum("count").alias("seen"),
        F.sum("inherited").alias("inherited"),
        F.sum(weight * log(weight / col("inherited"))).alias("gain"),
    )
    total_weight = col("count") + smoothing
    suffix_residual_mass = 1 - col("inherited")
    residual_mass = (
        col("count") - col("seen") + smoothing * suffix_residual_mass
    ) / total_weight
    backoff = try_divide(residual_mass, suffix_residual_mass)
    divergence = (
        col("gain") / total_weight
        - (1 - residual_mass) * log(total_weight)
        + residual_mass * log(backoff)
    )
    is_retained = col("count") * divergence > col("listed") * math.log(tokens) / 2

    frequent_df = contexts_df.filter("id > 0").join(context_stats_df, "id", "left")
    backoff_df = frequent_df.withColumn(
        "backoff", when(is_retained, backoff).otherwise(0.0)
    )
    # Rare words all share id 0, which would be a hot key in the join.
    rare_df = contexts_df.filter("id = 0").withColumn("backoff", lit(0.0))
    return backoff_df.select(*rare_df.columns).union(rare_df)


def _score_block(
    shards: int,
    depth: int,
    tokens: int,
    distinct: int,
    smoothing: float,
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    ngrams = sequences.BlockNgrams(
        *sequences.tokenize(block["text"], shards)[1:], shards, answers
    )
    counts = ngrams.answered("count")
    sum_by_text = partial(np.add.reduceat, indices=ngrams.firsts)
    results = {
        "n_tokens": np.diff(ngrams.firsts, append=len(ngrams.codes)),
        "n_known": sum_by_text(np.sign(counts)[ngrams.codes]),
        "base_score": sum_by_text(
            np.log10(_smoothed_probabilities(counts, tokens, distinct, 1))[ngrams.codes]
        ),
    }
    # Track the probability of each n-gram's last word given the preceding words. Each token uses
    # the longest stored n-gram that ends with it, backing off from any longer context.
    ngram_probs = _smoothed_probabilities(counts, tokens, distinct, ROOT_PRIOR)
    token_probs = ngram_probs[ngrams.codes]
    for _ in range(depth):
        context_counts = counts
        backoff = ngrams.answered("backoff", np.float64)
        token_contexts = ngrams.contexts()
        is_retained = backoff > 0
        backoff_weights = np.where(backoff > 0, backoff, 1)
        context_idx, suffix_idx = ngrams.lengthen()
        counts = ngrams.answered("count")
        stored_idx = np.flatnonzero(counts > 0)
        context_idx = context_idx[stored_idx]
        suffix_probs = ngram_probs[suffix_idx[stored_idx]]
        smoothed_probs = (counts[stored_idx] + smoothing * suffix_probs) / (
            context_counts[context_idx] + smoothing
        )
        ngram_probs = np.zeros(len(counts))
        ngram_probs[stored_idx] = np.where(
            is_retained[context_idx], smoothed_probs, suffix_probs
        )
        token_probs *= backoff_weights[token_contexts]
        matched_probs = ngram_probs[ngrams.codes]
        token_probs = np.where(matched_probs > 0, matched_probs, token_probs)
    results["score"] = sum_by_text(np.log10(token_probs))
    for name, values in results.items():
        block = block.append_column(name, pa.array(values))
    return block
