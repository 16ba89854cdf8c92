"""Exact set similarity join for the sets that comparison with a bucket's pivot did not link.

Such buckets are typically caused by a passage that many unrelated documents share. An all-pairs
comparison would be quadratic, so two lossless filters run first. The overlap filter requires enough
elements that also occur in other groups, and the prefix filter requires two sets to share one of
the rarest few elements of each. Sets are compared only within a connected component (``hood``) of
shared prefix elements, using matrix products over tiles of bounded size. Tasks return a spanning
forest rather than all matching pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from landfall.llm import arrays
from landfall.llm.components import EDGE_SCHEMA, connected_components, spanning_forest
from landfall.llm.frames import materialize

# Soft limits on the number of elements and sets on each side of a tile.
TILE_ELEMENTS = 500_000
TILE_SETS = 1_000

_COLUMNS_PER_BATCH = 2_048
_MIXED = -1


def is_similar(intersection_size, size_sum, percent: int):
    """Return whether the Jaccard similarity of two sets is at least `percent` percent."""
    return (100 + percent) * intersection_size >= percent * size_sum


def find_edges_between_groups(
    sets: DataFrame, percent: int, scratch_dir: str
) -> DataFrame:
    """Return edges that connect the roots of any two groups containing similar sets.

    Args:
        sets: Rows of ``node``, the ``root`` of its current group, and ``shingles``.
    """
    profiles = materialize(
        _build_prefix_profiles(sets, percent, scratch_dir), scratch_dir
    )
    if not profiles.count:
        return profiles.rows.select("node", "root")
    prefixes = profiles.rows.selectExpr(
        "node", "explode(slice(shared, 1, prefix)) AS shingle"
    )
    roots = materialize(
        prefixes.groupBy("shingle").agg(F.min("node").alias("root")), scratch_dir
    )
    components = connected_components(
        prefixes.join(roots.join_side, "shingle").select("node", "root"), scratch_dir
    )
    with_component = profiles.rows.join(
        components.join_side.toDF("node", "hood"), "node", "left"
    )
    tiles = _assign_tiles(
        with_component.withColumn("hood", coalesce("hood", "node")), scratch_dir
    )
    return tiles.groupBy("hood", "low", "high").applyInArrow(
        lambda t: _compare_tile(t, percent), EDGE_SCHEMA
    )


def _build_prefix_profiles(
    sets: DataFrame, percent: int, scratch_dir: str
) -> DataFrame:
    """Reduce each set to the elements ``shared`` with other groups, sorted rarest first.

    A similar set must contain one of the first ``prefix`` elements. Sets with too few are dropped.
    """
    elements = sets.select(
        "node", "root", "shingles", size("shingles").alias("size")
    ).select("node", "root", "size", explode("shingles").alias("shingle"))
    shingle_counts = elements.groupBy("shingle").agg(
        count("*").alias("holders"), (F.min("root") < F.max("root")).alias("crosses")
    )
    cross_group_shingles = materialize(
        shingle_counts.filter("crosses"), scratch_dir
    ).join_side
    rarest_first = sort_array(collect_list(struct("holders", "shingle")))["shingle"]
    min_overlap = expr(f"(size * {percent}L + 99) div 100")
    return (
        elements.join(cross_group_shingles, "shingle")
        .groupBy("node", "root", "size")
        .agg(rarest_first.alias("shared"))
        .withColumn("prefix", (size("shared") - min_overlap + 1).cast("int"))
        .filter("prefix > 0")
    )


def _assign_tiles(profiles: DataFrame, scratch_dir: str) -> DataFrame:
    """Hash sets into partitions and replicate each set to every tile that involves its partition.

    A tile is a pair of partitions, ``low`` and ``high``. A group too large for one partition gets
    its own ``party`` key, and its partitions are never compared with each other. The small groups
    of a component share the `_MIXED` key.
    """
    load = greatest(size("shared") / TILE_ELEMENTS, lit(1 / TILE_SETS))
    groups = profiles.groupBy("hood", "root").agg(F.sum(load).alias("load"))
    group_key = when(col("load") > 1, col("root")).otherwise(_MIXED)
    groups = materialize(groups.withColumn("party", group_key), scratch_dir)
    partition_counts = groups.rows.groupBy("hood", "party").agg(
        ceil(F.sum("load")).alias("lanes")
    )
    partition_counts = materialize(partition_counts, scratch_dir).join_side

    partition = array("party", pmod(xxhash64("node"), col("lanes")))
    other_partition = array("other", "other_lane")
    return (
        profiles.join(groups.join_side, ["hood", "root"])
        .join(partition_counts, ["hood", "party"])
        .join(partition_counts.toDF("hood", "other", "other_lanes"), "hood")
        .filter(f"party != other OR party = {_MIXED}")
        .withColumn("other_lane", explode(sequence(lit(0), col("other_lanes") - 1)))
        .select(
            *("hood", "root", "size", "shared"),
            least(partition, other_partition).cast("string").alias("low"),
            greatest(partition, other_partition).cast("string").alias("high"),
            (partition <= other_partition).alias("is_low"),
            (partition >= other_partition).alias("is_high"),
        )
    )


def _compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    low = tile.filter(tile["is_low"])
    high = tile.filter(tile["is_high"])
    intersection_sizes = _intersection_sizes(
        low["shared"].combine_chunks(), high["shared"].combine_chunks()
    )
    size_sums = np.add.outer(
        low["size"].to_numpy(), high["size"].to_numpy(), dtype=np.int64
    )
    rows, columns = np.nonzero(is_similar(intersection_sizes, size_sums, percent))
    return spanning_forest(
        low["root"].to_numpy()[rows], high["root"].to_numpy()[columns]
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    common = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())

    def iter_incidence_matrices(sets: pa.ListArray):
        set_indices = arrays.lengths_to_parent_indices(sets.value_lengths().to_numpy())
        batch_ids, columns = np.divmod(
            arrays.index_in(sets.flatten(), common), _COLUMNS_PER_BATCH
        )
        for batch_id in range(batch_ids.max(initial=-1) + 1):
            matrix = np.zeros(
                (len(sets), min(len(common), _COLUMNS_PER_BATCH)), np.float32
            )
            matrix[
                set_indices[batch_ids == batch_id], columns[batch_ids == batch_id]
            ] = 1
            yield matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        iter_incidence_matrices(left), iter_incidence_matrices(right)
    ):
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes
