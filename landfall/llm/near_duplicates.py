"""Cluster near duplicates using SuperMinHash, LSH banding, exact Jaccard checks and union-find.

Rows with the same shingle set collapse into one *node*, so exact duplicates add no work after the
first pass. Nodes that share an LSH bucket are candidates. Each is verified against its bucket's
pivot, which is linear in the bucket size and connects almost every group. Buckets whose non-pivot
members still span multiple groups are resolved exactly by `set_join.find_edges_between_groups`.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    isnull,
    size,
    struct,
)

from landfall.llm import arrays, minhash, set_join
from landfall.llm.blocks import BLOCK_BYTES, BlockStore, find_row_indices
from landfall.llm.components import connected_components
from landfall.llm.frames import PassthroughColumns, MaterializedFrame, materialize
from landfall.sources import files

_SKETCH_SCHEMA = "block long, row long, doc_id long, n_shingles long, digest binary, buckets array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate (no shared bucket) is about 1 in 4 million
    for a pair at 85% similarity, and 1 in 17,000 at 80%.
    """

    percent: int = 80
    """Minimum Jaccard similarity between two shingle sets."""
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``is_first`` for each row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased, and is never truncated. Text shorter
    than a shingle becomes a single shingle. Null text and text without words match nothing.
    ``component_id`` is the minimum id in the connected component, or null if all its ids are null.
    Rows are matched on text only, never on id. ``is_first`` marks exactly one row per group, one
    with that minimum id, even among duplicate rows. Empty input produces empty output, and other
    columns are ignored.
    """
    members = _assign_components(
        BlockStore(docs.select("doc_id", "text"), block_bytes), similarity
    )
    return members.select("doc_id", "n_shingles", "component_id", "is_first")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the first row, unchanged, of each group found by `group_near_duplicates`."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    blocks = BlockStore(passthrough.rows, block_bytes)
    duplicates = (
        _assign_components(blocks, similarity)
        .filter("NOT is_first")
        .select("block", "row")
    )
    return passthrough.restore(blocks.rewrite(duplicates, _exclude_rows))


def _assign_components(blocks: BlockStore, similarity: SimilarityConfig) -> DataFrame:
    spark = blocks.rows.sparkSession
    with files.scratch_folder(spark, "near-duplicates") as scratch:
        sketches = materialize(
            blocks.map(partial(_sketch_block, similarity), _SKETCH_SCHEMA), scratch
        ).rows
        sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "digest", "row")
        nodes = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min(struct(sort_key.alias("first"), "block", "buckets")).alias("node")
            )
            .select("digest", "node.*", col("node.first.row").alias("node"))
        )
        nodes = materialize(nodes, scratch).rows
        roots = _find_component_roots(
            blocks, _find_candidates(nodes, scratch), similarity, scratch
        )

        labeled_nodes = _with_root(nodes, roots)
        representatives = materialize(
            labeled_nodes.groupBy("root").agg(F.min("first").alias("leader")), scratch
        )
        representative_by_digest = labeled_nodes.join(
            representatives.join_side, "root"
        ).select("digest", "leader")
        members = sketches.join(representative_by_digest, "digest", "left").select(
            "block",
            "row",
            "doc_id",
            "n_shingles",
            coalesce("leader.doc_id", "doc_id").alias("component_id"),
            (coalesce("leader.row", "row") == col("row")).alias("is_first"),
        )
        return materialize(members, files.new_work_folder(spark, "groups")).rows


def _find_candidates(nodes: DataFrame, scratch: str) -> DataFrame:
    """Return the members of each bucket with multiple nodes, along with the bucket's ``pivot``."""
    members = nodes.select("block", "node", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter("n > 1"), scratch)
    return materialize(members.join(shared_buckets.join_side, "bucket"), scratch).rows


def _find_component_roots(
    blocks: BlockStore,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: str,
) -> MaterializedFrame:
    candidate_nodes = candidates.select("block", "node").distinct()
    shingle_sets = blocks.map_with(
        candidate_nodes,
        partial(_shingle_selected_rows, similarity),
        "node long, shingles array<long>",
    )
    shingle_sets = materialize(shingle_sets, scratch).rows

    non_pivots = candidates.filter("node != pivot")
    intersection_size = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("pivot_shingles")
    # Join the pivot's set last so partition size reflects a hot pivot's cost and Spark splits it.
    verified_pairs = (
        non_pivots.select("node", "pivot")
        .distinct()
        .join(shingle_sets, "node")
        .join(shingle_sets.toDF("pivot", "pivot_shingles"), "pivot")
        .filter(set_join.is_similar(intersection_size, total_size, similarity.percent))
    )
    roots = connected_components(
        verified_pairs.selectExpr("node", "pivot AS root"), scratch
    )

    labeled_nodes = _with_root(non_pivots, roots)
    buckets = labeled_nodes.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("divided")
    )
    unresolved_buckets = materialize(buckets.filter("divided"), scratch)
    if not unresolved_buckets.count:
        return roots
    unresolved_nodes = labeled_nodes.join(
        unresolved_buckets.join_side, "bucket", "left_semi"
    ).select("node", "root")
    unresolved_nodes = shingle_sets.join(
        materialize(unresolved_nodes.distinct(), scratch).join_side, "node"
    )
    missing_edges = set_join.find_edges_between_groups(
        unresolved_nodes, similarity.percent, scratch
    )
    return connected_components(roots.rows.union(missing_edges), scratch)


def _with_root(nodes: DataFrame, roots: MaterializedFrame) -> DataFrame:
    joined = nodes.join(roots.join_side, "node", "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _sketch_block(similarity: SimilarityConfig, block: pa.Table) -> pa.Table:
    tables = []
    for batch in arrays.iter_slices(block["text"]):
        shingle_sets = minhash.build_shingle_sets(
            block["text"][batch], similarity.shingle_words
        )
        signatures = minhash.compute_signatures(
            shingle_sets, similarity.bands * similarity.band_size
        )
        buckets = minhash.hash_bands(signatures, similarity.bands).ravel()
        shingles, offsets = (
            shingle_sets.values.to_numpy(),
            shingle_sets.offsets.to_numpy(),
        )
        digests = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(offsets)
        ]
        parent_indices = np.arange(len(buckets)) // similarity.bands
        sketch = {
            "n_shingles": np.diff(offsets).astype(np.int64),
            "digest": pa.array(digests, pa.binary()),
            "buckets": arrays.build_list_array(
                buckets, parent_indices, len(shingle_sets)
            ),
        }
        tables.append(
            pa.table(
                {name: block[name][batch] for name in ("block", "row", "doc_id")}
                | sketch
            )
        )
    return pa.concat_tables(tables)


def _shingle_selected_rows(
    similarity: SimilarityConfig, block: pa.Table, wanted: pa.Table
) -> pa.Table:
    texts = block["text"].take(find_row_indices(block, wanted["node"]))
    chunks = [
        minhash.build_shingle_sets(texts[batch], similarity.shingle_words)
        for batch in arrays.iter_slices(texts)
    ]
    shingles = pa.chunked_array(chunks, pa.list_(pa.int64()))
    return pa.table({"node": wanted["node"], "shingles": shingles})


def _exclude_rows(block: pa.Table, unwanted: pa.Table) -> pa.Table:
    return block.filter(pc.invert(pc.is_in(block["row"], unwanted["row"])))
