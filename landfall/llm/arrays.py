"""Vectorized NumPy and Arrow helpers for processing batches of texts within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so slices of very short texts are also bounded.
ROW_BYTES = 64

_SPACE = 0x20


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened in input order."""

    values: pa.Array
    bounds: np.ndarray
    """The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""
    starts: np.ndarray
    """The byte offset of each word within its text."""


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most `slice_bytes` plus one text."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(row_sizes)[:-1] // slice_bytes)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def concat_texts(
    texts: pa.Array | pa.ChunkedArray, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by `suffix`, into bytes and offsets. Treat null as empty."""
    dtype = pa.large_binary()
    values = texts.cast(dtype).fill_null(b"")
    values = pc.binary_join_element_wise(
        values, pa.scalar(b"", dtype), pa.scalar(suffix, dtype)
    )
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
) -> TokenizedTexts:
    """Lowercase A-Z and tokenize on ASCII `separators`, which must include the space."""
    data, offsets = concat_texts(texts, b" ")
    byte_map = bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    normalized = data.tobytes().translate(byte_map)
    edges = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != _SPACE, prepend=False)
    )
    starts, ends = edges[0::2], edges[1::2]
    buffers = [
        None,
        *map(
            pa.py_buffer,
            (lengths_to_offsets(ends - starts), normalized.translate(None, b" ")),
        ),
    ]
    bounds = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
        bounds,
        starts - np.repeat(offsets[:-1], np.diff(bounds)),
    )


def index_in(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    values, value_set = (
        pa.array(x) if isinstance(x, np.ndarray) else x for x in (values, value_set)
    )
    return (
        pc.index_in(values, value_set.cast(values.type))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return bits ^ (bits >> np.uint64(31))


def hash_factors(count: int) -> np.ndarray:
    """Return odd 64-bit multipliers for hashing a tuple of `count` integers as a weighted sum."""
    return splitmix64(np.arange(count)) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open intervals and merge those that overlap or are adjacent."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def build_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, count: int
) -> pa.ListArray:
    """Group `values` into `count` lists by `parent_indices`, which must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
