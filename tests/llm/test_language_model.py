from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pytest

from landfall.llm import queries
from landfall.llm.language_model import score_texts, train_suffix_tree
from landfall.llm.sequences import distinct_pairs
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    ascii_lower,
    add_colliding_columns,
    split_words,
)


def tokenize(text):
    return [*split_words(ascii_lower(text)), ""]


def context_token_pairs(text):
    tokens = ["", *tokenize(text)]
    return [
        (tuple(tokens[max(i - 3, 0) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


class ReferenceTree:
    """Unvectorized, dictionary-based reference implementation of the suffix tree model."""

    def __init__(self, texts):
        self.next = defaultdict(Counter)
        for context, token in (
            pair for text in texts for pair in context_token_pairs(text)
        ):
            for start in range(len(context) + 1):
                self.next[context[start:]][token] += 1
        self.counts, self.total = self.next[()], self.next[()].total()
        self.node = cache(self.node)

    def node(self, context):
        token_counts = self.next[context]
        parent_probs = {
            w: self.probability(context[1:], w)
            for w, n in token_counts.items()
            if n >= 3
        }
        total = token_counts.total()
        node_probs = {
            w: (token_counts[w] + 10 * p) / (total + 10)
            for w, p in parent_probs.items()
        }
        remaining_mass = 1 - sum(node_probs.values())
        backoff = remaining_mass / (1 - sum(parent_probs.values()))
        divergence = sum(
            p * math.log(p / parent_probs[w]) for w, p in node_probs.items()
        )
        gain = total * (divergence + remaining_mass * math.log(backoff))
        return (
            (node_probs, backoff)
            if gain > len(node_probs) * math.log(self.total) / 2
            else ({}, 1)
        )

    def probability(self, context, token, prior=0.5):
        if not context:
            return (self.counts[token] + prior) / (
                self.total + prior * (len(self.counts) + 1)
            )
        node_probs, backoff = self.node(context)
        return node_probs.get(token) or backoff * self.probability(context[1:], token)

    def scores(self, text):
        base_score = sum(
            math.log10(self.probability((), token, 1)) for token in tokenize(text)
        )
        return base_score, sum(
            math.log10(self.probability(*pair)) for pair in context_token_pairs(text)
        )


def markov_text(seed):
    """Generate synthetic text from a noisy second-order Markov chain."""
    rng = random.Random(seed)
    words = rng.choices(range(5), k=2)
    for _ in range(80):
        words.append(
            (words[-1] + words[-2]) % 5 if rng.random() < 0.9 else rng.randrange(5)
        )
    return " ".join(f"w{word}" for word in words)


def test_report_matches_reference_implementation(spark, rows, corpus_dir):
    def is_held_out(doc_id):
        return doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2

    reference = ReferenceTree(row[1] for row in rows if not is_held_out(row[0]))
    expected = []
    for doc_id, text, *_ in rows:
        in_vocab = [token in reference.counts for token in tokenize(text)]
        counts = (
            doc_id,
            is_held_out(doc_id),
            len(in_vocab),
            sum(in_vocab),
            reference.total,
        )
        expected.append((repr(counts), reference.scores(text)))
    report = queries.suffix_tree_scores(spark, corpus_dir).collect()
    actual = sorted((repr(tuple(row[:5])), tuple(row[5:])) for row in report)
    assert actual == [
        (counts, pytest.approx(scores)) for counts, scores in sorted(expected)
    ]


def test_tree_retains_informative_contexts_and_predicts_held_out_text(spark):
    tree = train_suffix_tree(
        make_documents(spark, [(n, markov_text(n)) for n in range(300)])
    )
    _, bigram_count, trigram_count = (level.retained.count() for level in tree.levels)
    assert bigram_count == 25 and trigram_count == 0
    held_out_df = make_documents(spark, [(n, markov_text(n)) for n in range(300, 340)])
    scored_df = score_texts(
        add_colliding_columns(held_out_df, "score"), tree, block_bytes=700
    )
    assert_colliding_columns_preserved(scored_df)
    assert all(row.base_score / 1.5 < row.score < 0 for row in scored_df.collect())


def test_learns_phrase_seen_three_times_in_large_corpus(spark):
    texts = [
        *["filler " * 100_000] * 31,
        *["red green blue"] * 3,
        *["one two three"] * 2,
    ]
    tree = train_suffix_tree(make_documents(spark, enumerate(texts)))
    assert tree.tokens > 3_000_000
    eval_texts = ["red green blue", "blue green red", "one two three", "three two one"]
    scored_rows = score_texts(
        make_documents(spark, enumerate(eval_texts)), tree
    ).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert scores["red green blue"] > scores["blue green red"] + 10
    assert scores["one two three"] == pytest.approx(scores["three two one"])


def test_multi_block_scores_match_reference(spark, settings, no_broadcasts):
    # Predicting the last word of these phrases requires a three-word context.
    texts = [
        *map(markov_text, range(40)),
        *["a b c d", "e b c f", "", None] * 30,
        "seen once",
    ]
    tree = train_suffix_tree(make_documents(spark, enumerate(texts)), block_bytes=700)
    assert not any(level.retained.isEmpty() for level in tree.levels)
    reference = ReferenceTree(texts)
    eval_texts = [*texts, "a b c f", "b c new", markov_text(99)]
    # Using more tasks than in training distributes lookups across replicas of each shard.
    settings("spark.sql.shuffle.partitions", 2 * tree.shards)
    for batch in (eval_texts, ["new"]):
        scored_rows = score_texts(
            make_documents(spark, enumerate(batch)), tree, block_bytes=500
        ).collect()
        actual = [(row.base_score, row.score) for row in sorted(scored_rows)]
        assert actual == [
            pytest.approx(reference.scores(text), rel=1e-9) for text in batch
        ]


@pytest.mark.parametrize("largest", [5, 2**31 - 1, 2**62])
def test_distinct_pairs_handles_small_and_large_ids(largest):
    left, right = np.random.default_rng(0).choice(
        [0, 1, largest - 1, largest], (2, 200)
    )
    distinct_left, distinct_right, codes = distinct_pairs(left, right)
    assert list(zip(distinct_left, distinct_right)) == sorted(set(zip(left, right)))
    assert list(zip(distinct_left[codes], distinct_right[codes])) == list(
        zip(left, right)
    )


def test_probabilities_sum_to_one_for_each_context():
    reference = ReferenceTree(map(markov_text, range(50)))
    for context in [("",), ("w1",), ("w1", "w2"), ("w0", "w1", "w2"), ("new", "w3")]:
        total = sum(
            reference.probability(context, token)
            for token in [*reference.counts, "new"]
        )
        assert total == pytest.approx(1)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    tree = train_suffix_tree(make_documents(spark, []))
    [row] = score_texts(make_documents(spark, [(1, "two words")]), tree).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
