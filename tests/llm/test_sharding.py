from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from landfall.llm import queries
from landfall.llm.sharding import (
    SlotMap,
    assign_shards,
    read_slot_map,
    rebalance_slot_map,
    write_shards,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_rows, row_multiset, physical_plan


def test_assigns_unique_shard_and_slot_to_each_row(spark, rows, corpus_dir):
    report_df = queries.slot_shards(spark, corpus_dir)
    assert "Python" not in physical_plan(report_df)
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    assert_rows(
        report_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        [
            (doc_id, len(data) + 1, crc32(data), "bytes", None)
            for doc_id, data in encoded_docs
        ],
    )
    assignments = sorted(map(tuple, report_df.select("shard", "slot").collect()))
    row_counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(8) for slot in range(row_counts[shard])
    ]


def test_shards_are_balanced_with_skewed_texts_and_ids(spark, tmp_path):
    rows = [
        row
        for n in range(600)
        for row in ((n, "copy"), (None, generate_text(n, 9)), (n, generate_text(n, n)))
    ]
    write_shards(
        make_documents(spark, rows), 8, f"{tmp_path}/map", f"{tmp_path}/shards"
    )
    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_rows(shards_df.select("doc_id", "text"), rows)
    shard_sizes = [size for _, size in shards_df.groupBy("shard").sum("size").collect()]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.01 * min(shard_sizes)


def test_slot_maps_are_versioned_and_updated_only_when_needed(spark, tmp_path):
    docs = make_documents(spark, [(n, generate_text(n, 20)) for n in range(900)])
    map_dir = str(tmp_path)
    initial_assignments = row_multiset(assign_shards(docs, 4, map_dir, slots=512))
    assert (
        row_multiset(assign_shards(docs.repartition(3), 4, map_dir))
        == initial_assignments
    )
    assert_colliding_columns_preserved(
        assign_shards(add_colliding_columns(docs, "shard", "Size"), 5, map_dir)
    )
    versions = (
        read_slot_map(spark, map_dir, 1),
        read_slot_map(spark, map_dir),
        read_slot_map(spark, map_dir, 3),
    )
    assert [v and (v.version, v.shards) for v in versions] == [(1, 4), (2, 5), None]


@pytest.mark.parametrize("shards, moved_share", [(9, 1 / 9), (7, 1 / 8), (8, 0)])
def test_resharding_minimizes_data_movement(shards, moved_share):
    slot_sizes = np.random.default_rng(0).integers(1, 1_000, 4_096)
    old_map = rebalance_slot_map(SlotMap(0, 0, [-1] * 4_096), slot_sizes.tolist(), 8)
    new_map = rebalance_slot_map(old_map, slot_sizes.tolist(), shards)
    moved_sizes = slot_sizes[np.not_equal(old_map.shard_of_slot, new_map.shard_of_slot)]
    assert moved_sizes.sum() / slot_sizes.sum() == pytest.approx(moved_share, abs=0.002)
    shard_sizes = np.bincount(new_map.shard_of_slot, slot_sizes)
    assert len(shard_sizes) == shards and shard_sizes.max() < 1.003 * shard_sizes.min()
