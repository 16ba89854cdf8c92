"""Resolve the roots of parent-child hierarchies of any depth."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from landfall.operators.bags import union_all
from landfall.operators.joins import lookup_join
from landfall.sources import files


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` edges. A root's parent is null.

    Returns ``node``, ``status``, ``root`` and ``hops``. The status is 'resolved', 'dead_end' if
    an ancestor is missing, or 'loop' for a cycle. Only resolved nodes have a root and hops.

    Uses pointer jumping: each iteration replaces a node's target with that target's target, so a
    path of length n takes about log2(n) iterations. When an iteration completes no more paths, the
    remaining nodes must be in a cycle or lead into one. Each iteration is materialized to the
    shared work folder, which truncates lineage and limits recomputation after executor loss to
    part of one iteration.
    """
    spark = edges.sparkSession
    with files.scratch_folder(spark, "walks") as scratch:
        return files.materialize(
            _traverse_hierarchy(edges, scratch), files.new_work_folder(spark, "roots")
        )


def _traverse_hierarchy(edges: DataFrame, folder: str) -> DataFrame:
    is_root = col("parent").isNull()
    paths = edges.select(
        "node",
        coalesce("parent", "node").alias("target"),
        (~is_root).cast("long").alias("hops"),
        when(is_root, "resolved").alias("status"),
    )
    completed = []
    for iteration in count():
        paths = files.materialize(paths, folder)
        path_count, completed_count = paths.agg(F.count("*"), F.count("status")).first()
        completed.append(paths.filter(col("status").isNotNull()))
        paths = paths.filter(col("status").isNull())
        # Missing parents are not detected until the first lookup, so run it even if there are no roots.
        if completed_count == path_count or (iteration > 0 and completed_count == 0):
            break
        paths = _jump_pointers(paths, union_all([paths, *completed]))

    is_resolved = col("status") == "resolved"
    return union_all([*completed, paths.withColumn("status", lit("loop"))]).select(
        "node",
        "status",
        when(is_resolved, col("target")).alias("root"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def _jump_pointers(active_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    next_jumps = all_paths.select(
        col("node").alias("target"), struct("target", "hops", "status").alias("onward")
    )
    return lookup_join(active_paths, next_jumps, ["target"], spread_by="node").select(
        "node",
        col("onward.target").alias("target"),
        (col("hops") + col("onward.hops")).alias("hops"),
        when(isnull("onward"), "dead_end")
        .otherwise(col("onward.status"))
        .alias("status"),
    )
