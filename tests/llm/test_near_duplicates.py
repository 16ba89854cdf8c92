from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import arrays, minhash, queries, set_join
from landfall.llm.components import EDGE_SCHEMA, connected_components
from landfall.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from landfall.operators.bags import create_literal_df
from tests.llm.corpus import (
    make_documents,
    replace_words,
    ascii_lower,
    generate_text,
    add_colliding_columns,
    split_words,
)
from tests.support import assert_rows, row_multiset


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force(rows, threshold_percent=85):
    word_lists = [split_words(ascii_lower(row[1])) for row in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in word_lists
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    ]
    for index, component in find_connected_components(range(len(rows)), edges).items():
        min_doc_id = min(
            {rows[member][0] for member in component} - {None}, default=None
        )
        yield rows[index][0], len(shingle_sets[index]), min_doc_id


def assert_matches_brute_force(spark, texts):
    rows = list(enumerate(texts))
    groups_df = group_near_duplicates(
        make_documents(spark, rows), queries.NEAR_DUPLICATE_CONFIG, block_bytes=9_000
    )
    assert_rows(groups_df.drop("is_first"), brute_force(rows))


def test_report_matches_brute_force(spark, rows, corpus_dir):
    expected = [
        (doc_id, size, min_doc_id, doc_id == min_doc_id)
        for doc_id, size, min_doc_id in brute_force(rows)
    ]
    assert_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_handles_transitive_matches_shared_passages_and_threshold_boundary(spark):
    chain = [
        replace_words(generate_text(0, 200), range(5, 5 + 10 * step, 10), 0)
        for step in range(18)
    ]
    overlapping_texts = [
        f"{generate_text(1, 90)} {generate_text(100 + n, 3 + n % 25)}"
        for n in range(120)
    ]
    boundary_texts = [
        generate_text(2, 104),
        generate_text(2, 89),
        generate_text(3, 104),
        generate_text(3, 88),
    ]
    assert_matches_brute_force(
        spark,
        [*reversed(overlapping_texts), *chain[::2], *chain[1::2], *boundary_texts],
    )


def test_large_sparse_group_is_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(set_join, "TILE_SETS", 20)
    rng = random.Random(0)
    base_text = generate_text(4, 100)
    variants = [
        replace_words(base_text, rng.sample(range(100), rng.randint(1, 3)), n)
        for n in range(260)
    ]
    assert_matches_brute_force(
        spark, [*(replace_words(base_text, [50], -n) for n in range(1, 60)), *variants]
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(5, 100)
    rows = [
        (7, replace_words(text, [9], 0)),
        (3, text),
        (3, text),
        (None, text),
        (3, "other"),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        add_colliding_columns(make_documents(spark, rows), "is_first")
    )
    assert row_multiset(deduplicated_df) == row_multiset(
        add_colliding_columns(make_documents(spark, [rows[1], *rows[-2:]]), "is_first")
    )


def test_union_find_across_partitions(spark, tmp_path):
    path_edges = [(n, n + 1) for n in range(60)]
    star_edges = [(100, n) for n in range(101, 300)]
    edges = [*path_edges, *star_edges, (400, 401), (401, 400), (500, 500)]
    components = connected_components(
        create_literal_df(spark, edges, EDGE_SCHEMA).repartition(5), str(tmp_path), 150
    )
    members = defaultdict(list)
    for node, root in components.rows.collect():
        members[root].append(node)
    groups = sorted(sorted([root, *nodes]) for root, nodes in members.items())
    assert groups == [list(range(61)), list(range(100, 300)), [400, 401]]


@pytest.mark.parametrize("count", [1, 7, 300])
def test_early_termination_does_not_change_signature(count):
    num_hashes, expected = 16, [2**64] * 16
    for element in arrays.splitmix64(np.arange(count)):
        slots = list(range(num_hashes))
        for rank, hash_value in enumerate(
            arrays.splitmix64(arrays.hash_factors(num_hashes) + element).tolist()
        ):
            swap_index = rank + ((hash_value >> 32) * (num_hashes - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            expected[slots[rank]] = min(
                expected[slots[rank]], rank << 32 | hash_value % 2**32
            )
    sets = pa.array([[5, 6], [], list(range(count))])
    assert minhash.compute_signatures(sets, num_hashes)[2].tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_independent_hashes():
    starts = (n + shift for n in range(0, 100_000, 100) for shift in (0, 20))
    sets = [list(range(start, start + 60)) for start in starts]
    signatures = minhash.compute_signatures(pa.array(sets), 128)
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128
