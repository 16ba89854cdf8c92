"""Compute word shingles and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from landfall.llm import arrays

_UNSET = np.iinfo(np.uint64).max


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `shingle_size` words.

    A text with fewer words has one shingle, and a text with no words has none.
    """
    words = arrays.split_words(texts)
    encoded = words.values.dictionary_encode()
    word_counts = np.diff(words.bounds)
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = pd.util.hash_array(vocabulary, categorize=False)[
        encoded.indices.to_numpy()
    ]

    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    text_idx = arrays.lengths_to_parent_indices(shingle_counts)
    starts = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = np.zeros(len(text_idx), np.uint64)
    text_lengths = word_counts[text_idx]
    for offset, factor in enumerate(arrays.hash_factors(shingle_size)):
        shingles += (
            word_hashes.take(starts + offset, mode="clip")
            * factor
            * (offset < text_lengths)
        )

    shingles = shingles.view(np.int64)
    for start, end in pairwise(arrays.lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    distinct_mask = arrays.run_start_mask(shingles) | arrays.run_start_mask(text_idx)
    return arrays.build_list_array(
        shingles[distinct_mask], text_idx[distinct_mask], len(word_counts)
    )


def compute_signatures(shingle_sets: pa.ListArray, num_hashes: int) -> np.ndarray:
    """Return one signature of `num_hashes` values per set.

    The fraction of slots in which two signatures match estimates the sets' Jaccard similarity.

    Each element permutes the slots, one Fisher-Yates step at a time, and draws a candidate value
    between ``j`` and ``j + 1`` for the slot of rank ``j``. An element therefore rarely supplies the
    minimum for two slots, which reduces variance compared with independent hashes. A set terminates
    early once all its slots are filled, since later ranks cannot produce smaller values, so a large
    set needs only one step.
    """
    elements = arrays.splitmix64(shingle_sets.flatten().to_numpy())
    set_idx = arrays.lengths_to_parent_indices(shingle_sets.value_lengths().to_numpy())
    signatures = np.full((len(shingle_sets), num_hashes), _UNSET, np.uint64)
    incomplete = np.ones(len(shingle_sets), bool)
    seeds = arrays.hash_factors(num_hashes)

    def draw_candidates(rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index to swap with `rank` and the candidate value for each element."""
        bits = arrays.splitmix64(elements + seeds[rank])
        swap_idx = rank + ((bits >> 32) * (num_hashes - rank) >> 32).view(np.int64)
        return swap_idx, bits & 0xFFFFFFFF | rank << 32

    def update_signatures(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Update the slot minimums and return whether each element's set still has an empty slot."""
        np.minimum.at(signatures.reshape(-1), set_idx * num_hashes + slots, values)
        incomplete[incomplete] = signatures[incomplete].max(axis=1) == _UNSET
        return incomplete[set_idx]

    # The first step needs no permutations, so they are only allocated for small sets.
    swap_idx, values = draw_candidates(0)
    active = update_signatures(swap_idx, values)
    elements, set_idx = elements[active], set_idx[active]
    offsets = np.arange(len(elements)) * num_hashes
    permutations = np.tile(
        np.arange(num_hashes, dtype=np.min_scalar_type(num_hashes)), len(elements)
    )
    permutations[offsets + swap_idx[active]] = 0
    for rank in range(1, num_hashes):
        if not len(elements):
            break
        swap_idx, values = draw_candidates(rank)
        active = update_signatures(permutations[offsets + swap_idx], values)
        permutations[offsets + swap_idx] = permutations[offsets + rank]
        elements, set_idx, offsets = elements[active], set_idx[active], offsets[active]
    return signatures


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Equal values in different bands hash differently."""
    num_signatures, num_hashes = signatures.shape
    weighted = arrays.splitmix64(signatures) * arrays.hash_factors(num_hashes)
    return (
        weighted.reshape(num_signatures, num_bands, num_hashes // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )
