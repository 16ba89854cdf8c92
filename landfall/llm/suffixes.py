"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from landfall.llm.arrays import run_start_mask


def compute_bucket_pointers(
    symbols: np.ndarray, depth: int | None = None
) -> np.ndarray:
    """Return the start index of each suffix's bucket in sorted order.

    `symbols` must be non-negative integers. Suffixes share a bucket if their first `depth` symbols
    are equal. Without a depth, each gets its own bucket and the result is the inverse suffix array.

    Suffixes are first bucketed by as many symbols as fit in a machine word. Buckets with multiple
    members are then sorted by the pointer at a fixed offset. Each round uses the pointers refined
    by the previous one, so the offset doubles. Fully sorted buckets are skipped.
    """
    size = len(symbols)
    depth = depth or max(size, 1)
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    sorted_depth = min(63 // bits_per_symbol, depth)
    padded = np.concatenate(
        (symbols.astype(np.int64) + 1, np.zeros(sorted_depth, np.int64))
    )
    keys = np.zeros(size, np.int64)
    for offset in range(sorted_depth):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + size]

    # The last pointer is a sentinel for the empty suffix, which sorts before all others.
    pointers = np.full(size + 1, -1, np.int64)
    positions = np.arange(size)
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    while True:
        is_bucket_start = run_start_mask(keys)
        bucket_starts = np.maximum.accumulate(positions * is_bucket_start)
        pointers[suffixes] = bucket_starts
        tied_indices = np.flatnonzero(~(is_bucket_start & np.roll(is_bucket_start, -1)))
        if sorted_depth == depth or not len(tied_indices):
            return pointers[:size]
        positions = positions[tied_indices]
        suffixes = suffixes[tied_indices]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = bucket_starts[tied_indices] * (size + 1) + pointers.take(
            suffixes + offset, mode="clip"
        )
        # The keys are already ordered by bucket, which a merge-based sort can exploit.
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        suffixes = suffixes[order]
        sorted_depth = sorted_depth + offset
