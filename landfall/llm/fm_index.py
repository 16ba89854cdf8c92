"""An FM-index over a sequence of word codes, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from landfall.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from landfall.llm.suffixes import compute_bucket_pointers

SAMPLE_INTERVAL = 16


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet tree level, where zeros are ordered before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class FMIndex:
    """An FM-index over positive integers, with a sampled suffix array.

    The Burrows-Wheeler transform is stored in a pointerless wavelet tree, with one bit vector for
    each bit of a symbol.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        self._size = len(symbols)
        suffix_ranks = compute_bucket_pointers(symbols)
        is_sampled = np.zeros(self._size, bool)
        is_sampled[suffix_ranks[::SAMPLE_INTERVAL]] = True
        self._sampled = _RankBitVector(is_sampled)
        self._samples = np.argsort(suffix_ranks[::SAMPLE_INTERVAL]) * SAMPLE_INTERVAL

        bwt = np.empty_like(symbols)
        bwt[suffix_ranks] = np.roll(symbols, 1)
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (bwt & (1 << level)).astype(bool)
            self._levels.append(_RankBitVector(bits))
            bwt = np.concatenate((bwt.compress(~bits), bwt.compress(bits)))
        # Adding this shift to a position in a symbol's leaf gives its row in the suffix array.
        leaf_starts = np.flatnonzero(run_start_mask(bwt))
        self._shift = lengths_to_offsets(np.bincount(symbols))
        self._shift[bwt[leaf_starts]] -= leaf_starts

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every occurrence.

        Each row of `patterns` is one zero-padded pattern. Its symbols must all occur in the index.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self._size)
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero((symbols > 0) & (low < high))
            low[active] = self._preceded_by(symbols[active], low[active])
            high[active] = self._preceded_by(symbols[active], high[active])
        return np.repeat(np.arange(len(patterns)), high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _preceded_by(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for level, bit_vector in enumerate(self._levels):
            rows = bit_vector.descend(rows, symbols >> level & 1)
        return rows + self._shift[symbols]

    def _one_earlier(self, rows: np.ndarray) -> np.ndarray:
        symbols = np.zeros(len(rows), np.int64)
        for level, bit_vector in enumerate(self._levels):
            bits = bit_vector.at(rows)
            symbols |= bits.astype(np.int64) << level
            rows = bit_vector.descend(rows, bits)
        return rows + self._shift[symbols]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._one_earlier(rows[~is_sampled])
            pending = pending[~is_sampled]
        return positions
