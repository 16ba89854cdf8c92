"""Shard a corpus using a fixed number of virtual slots.

Rows are hashed into thousands of slots, and a small map assigns each slot to a shard. A row's slot
never changes, so rebalancing or changing the shard count updates the map and moves only the rows
in reassigned slots. All row-level processing uses built-in Spark functions.
"""

from __future__ import annotations

import bisect
import heapq
import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    xxhash64,
)

from landfall.llm.frames import PassthroughColumns, text_or_empty
from landfall.sources import files

NUM_SLOTS = 4096
# Shards are balanced when the largest exceeds the smallest by at most this fraction of the mean.
BALANCE_TOLERANCE = 0.002


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of slots to shards."""

    version: int
    shards: int
    shard_of_slot: list[int]


class _LoadStats(NamedTuple):
    rows: int = 0
    bytes: int = 0


def assign_shards(
    docs: DataFrame, num_shards: int, map_dir: str, slots: int = NUM_SLOTS
) -> DataFrame:
    """Assign each row to one of `num_shards` shards of nearly equal size in bytes.

    The latest slot map in `map_dir` is rebalanced for these rows and this shard count, and saved
    as a new version if it changed. `slots` is used only when creating the first map.

    Returns each input row with ``size``, its text's UTF-8 bytes plus one for a separator;
    ``virtual_slot``; ``shard``; and ``position``, a contiguous zero-based index within the shard.

    The slot is a hash of id and text, so duplicate texts and duplicate or null ids do not cause
    skew. Rows with the same id and text get consecutive positions. A null text is treated as empty.
    Texts are never split, so one larger than the target shard size produces an oversized shard.
    Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    current_map = read_slot_map(spark, map_dir) or SlotMap(0, 0, [-1] * slots)
    slots = len(current_map.shard_of_slot)
    rows = passthrough.rows.withColumns(
        {
            "size": octet_length(text_or_empty()).cast("long") + 1,
            "digest": xxhash64(col("doc_id").cast("long"), "text"),
        }
    ).withColumn("virtual_slot", pmod("digest", lit(slots)).cast("int"))

    loads = [_LoadStats()] * slots
    for slot, *load in (
        rows.groupBy("virtual_slot").agg(count("*"), F.sum("size")).collect()
    ):
        loads[slot] = _LoadStats(*load)
    updated_map = rebalance_slot_map(
        current_map, [load.bytes for load in loads], num_shards
    )
    if updated_map != current_map:
        content = json.dumps(asdict(updated_map))
        files.write_new_text(
            spark, _slot_map_path(map_dir, updated_map.version), content
        )

    slot_offsets = []
    shard_row_counts = [0] * num_shards
    for shard, load in zip(updated_map.shard_of_slot, loads):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += load.rows
    slot_row_number = row_number().over(
        Window.partitionBy("virtual_slot").orderBy("digest", "doc_id")
    )
    assigned = rows.withColumn("in_slot", slot_row_number).withColumns(
        {
            "shard": _look_up_by_slot(updated_map.shard_of_slot).cast("int"),
            "position": _look_up_by_slot(slot_offsets) + col("in_slot") - 1,
        }
    )
    return passthrough.restore(assigned, "size", "virtual_slot", "shard", "position")


def write_shards(
    docs: DataFrame, num_shards: int, map_dir: str, output_dir: str
) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by ``shard``."""
    assigned = assign_shards(docs, num_shards, map_dir)
    assigned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def read_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Read a slot map version (the latest by default), or return None if it does not exist."""
    escaped_dir = files.literal(map_dir)
    path = files.find_last_glob_match(
        spark,
        _slot_map_path(escaped_dir, version) if version else f"{escaped_dir}/*.json",
    )
    return SlotMap(**json.loads(files.read_text(spark, path))) if path else None


def rebalance_slot_map(
    current_map: SlotMap, slot_bytes: list[int], num_shards: int
) -> SlotMap:
    """Return the next map version balanced over `num_shards` shards, or `current_map` if unchanged.

    Slots without a valid shard are assigned, largest first, to the least loaded shard. Slots then
    move from the most loaded shard to the least loaded for as long as that reduces the imbalance.
    """
    slots_by_shard = [[] for _ in range(num_shards)]
    unassigned = []
    for slot, shard in enumerate(current_map.shard_of_slot):
        (slots_by_shard[shard] if 0 <= shard < num_shards else unassigned).append(
            (slot_bytes[slot], slot)
        )

    # Count an empty slot as one byte here, so that slots for future rows are distributed as well.
    load_heap = [
        (sum(size or 1 for size, _ in entries), shard)
        for shard, entries in enumerate(slots_by_shard)
    ]
    heapq.heapify(load_heap)
    for size, slot in sorted(unassigned, reverse=True):
        load, shard = load_heap[0]
        slots_by_shard[shard].append((size, slot))
        heapq.heapreplace(load_heap, (load + (size or 1), shard))
    _balance_shards(slots_by_shard)

    assignments = {
        slot: shard
        for shard, entries in enumerate(slots_by_shard)
        for _, slot in entries
    }
    shard_of_slot = [assignments[slot] for slot in range(len(slot_bytes))]
    if (num_shards, shard_of_slot) == (current_map.shards, current_map.shard_of_slot):
        return current_map
    return SlotMap(current_map.version + 1, num_shards, shard_of_slot)


def _balance_shards(slots_by_shard: list[list[tuple[int, int]]]) -> None:
    """Balance shard sizes in place by moving (bytes, slot) entries between the shards' lists."""
    for entries in slots_by_shard:
        entries.sort()
    loads = [sum(size for size, _ in entries) for entries in slots_by_shard]
    max_gap = BALANCE_TOLERANCE * sum(loads) / len(loads)
    source_shards = list(range(len(slots_by_shard)))
    while source_shards:
        source, target = max(source_shards, key=loads.__getitem__), loads.index(
            min(loads)
        )
        gap = loads[source] - loads[target]
        # The ideal slot size is half the gap, but any non-empty slot smaller than the gap reduces it.
        index = bisect.bisect(slots_by_shard[source], (gap / 2, 0))
        candidates = [
            e
            for e in slots_by_shard[source][max(index - 1, 0) : index + 1]
            if 0 < e[0] < gap
        ]
        if gap <= max_gap or not candidates:
            source_shards.remove(source)
            continue
        best_entry = min(candidates, key=lambda entry: abs(gap - 2 * entry[0]))
        slots_by_shard[source].remove(best_entry)
        bisect.insort(slots_by_shard[target], best_entry)
        loads[source] -= best_entry[0]
        loads[target] += best_entry[0]


def _look_up_by_slot(values: list[int]) -> Column:
    # One string that Spark constant-folds into an array is much faster to send than many literals.
    lookup = split(lit(",".join(map(str, values))), ",").cast("array<long>")
    return lookup[col("virtual_slot")]


def _slot_map_path(map_dir: str, version: int) -> str:
    return f"{map_dir}/{version:010d}.json"
