"""Distributed connected components using union-find, for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from landfall.llm.arrays import splitmix64
from landfall.llm.frames import MaterializedFrame, materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, folder: str, edges_per_task: int = EDGES_PER_TASK
) -> MaterializedFrame:
    """Map each ``node`` in the edge list to its component's ``root``. Root nodes are omitted.

    Each task runs union-find on its partition of the edges and emits a spanning forest. The forest
    is repartitioned by child node, so all roots of a node are co-located and merged in the next
    iteration. A child has at most one edge per task, so a giant component does not cause skew. Once
    every node has a single parent, pointer jumping flattens the trees. Each iteration is
    materialized under `folder`.

    Args:
        edges: Undirected edges as pairs of ``node`` and ``root``.
    """
    forest = materialize(edges.mapInArrow(_build_partial_forests, EDGE_SCHEMA), folder)
    while forest.count > edges_per_task:
        if forest.rows.groupBy("node").count().filter("count > 1").isEmpty():
            return _compress_paths(forest, folder)
        repartitioned_df = forest.rows.repartition(
            math.ceil(2 * forest.count / edges_per_task), "node"
        )
        forest = materialize(
            repartitioned_df.mapInArrow(_build_partial_forests, EDGE_SCHEMA), folder
        )
    return materialize(
        forest.rows.coalesce(1).mapInArrow(_build_full_forest, EDGE_SCHEMA), folder
    )


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Run union-find on the given edges and return each non-root node with its root.

    The root is the node with the smallest hash. Ordering by hash keeps the number of iterations
    logarithmic regardless of how the nodes are numbered.
    """
    endpoints = np.concatenate((src, dst))
    _, first_indices, inverse = np.unique(
        splitmix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    edges = inverse.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
    is_child = nodes != nodes[parent]
    return pa.table({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def _build_partial_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forests for a partition's edges, processing them in bounded chunks."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        num_edges = num_edges + len(batch)
        if num_edges >= EDGES_PER_TASK:
            yield from _build_full_forest(buffer)
            buffer, num_edges = [], 0
    yield from _build_full_forest(buffer)


def _build_full_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield from spanning_forest(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()


def _compress_paths(forest: MaterializedFrame, folder: str) -> MaterializedFrame:
    while True:
        grandparents_df = forest.rows.selectExpr("node AS root", "root AS higher")
        joined_df = forest.rows.join(grandparents_df, "root", "left")
        if joined_df.filter("higher IS NOT NULL").isEmpty():
            return forest
        forest = materialize(
            joined_df.select("node", coalesce("higher", "root").alias("root")), folder
        )
