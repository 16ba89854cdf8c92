"""Deduplicate exact substrings across documents using partitioned suffix arrays.

A suffix array over a whole corpus is many times the corpus size, and nearly all of it indexes
unique text. The corpus is therefore first reduced to candidate duplicate segments:

1. Each text window has an *anchor* (minimizer), the minimum hash of its shorter substrings. Equal
   windows have equal anchors, and adjacent windows usually share one.
2. Each block emits its distinct anchors for counting. An anchor found in multiple rows is assigned
   an *owner*: the label of one of the regions where it occurs.
3. Runs of windows with the same owner are extracted as *segments* and partitioned into bins by
   owner. This co-locates equal windows and shuffles a duplicated passage as one segment.
4. Each bin's suffixes are sorted by bucket-pointer refinement, up to the window length. Within a
   bucket, windows from all but the first document are duplicates.

Hashes are used only for partitioning; window equality is always checked on the bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    explode,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    xxhash64,
)

from landfall.llm import arrays
from landfall.llm.blocks import BLOCK_BYTES, BlockStore, find_row_indices
from landfall.llm.frames import (
    PassthroughColumns,
    split_around_spans,
    materialize,
    text_or_empty,
)
from landfall.llm.suffixes import compute_bucket_pointers
from landfall.sources import files

BIN_BYTES = 1 << 19

# Limit each owner and segment to 2 ** 14 windows so that long documents spread across bins.
_REGION_BITS = 14
# Sized so that a batch of window hashes fits in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 16
_LOW_32_BITS_MASK = 0xFFFFFFFF
_SEGMENT_SCHEMA = (
    "owner long, block long, row long, doc_id long, start long, content binary"
)
_MATCH_SCHEMA = (
    "block long, row long, doc_id long, start long, end long, undecided binary"
)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: text index and [start, stop) window offsets."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    """The anchor's aggregation bucket in the high 32 bits and its fingerprint in the low 32 bits."""

    def opens_stretch(self) -> np.ndarray:
        return arrays.run_start_mask(self.text) | arrays.run_start_mask(
            self.start >> _REGION_BITS
        )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    bin_bytes: int = BIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a smaller id.

    Returns each input row with ``removed``, the maximal spans of removed UTF-8 bytes as ``start``
    and exclusive ``end``; ``kept_bytes``, the remaining bytes; and ``kept_text``, those bytes
    decoded, with U+FFFD wherever a removal split a character.

    Substrings are matched against the original input and never span documents. Null text is treated
    as empty. Rows with the same id, including duplicate rows, are not deduplicated against each
    other. Rows with a null id are left intact and cause no removals elsewhere. Text is never
    truncated, and empty input produces empty output.

    Args:
        bin_bytes: Target bytes of text per suffix array. Owners that exceed it are salted across
            several bins, and matches between those bins are resolved in a second pass.
    """
    if window < 8:
        raise ValueError("a window needs at least 8 bytes")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    blocks = BlockStore(passthrough.rows, block_bytes)
    with files.scratch_folder(docs.sparkSession, "passages") as scratch:
        segments = materialize(_find_shared_segments(blocks, window), scratch).rows
        repeats = _find_duplicate_spans(segments, window, bin_bytes, scratch)
        repeats = materialize(
            repeats, files.new_work_folder(docs.sparkSession, "repeats")
        ).rows

    annotated = blocks.rewrite(
        repeats, _with_removed_spans, "removed array<struct<start: long, end: long>>"
    )
    fragments = split_around_spans(text_or_empty().cast("binary"), col("removed"))
    deduplicated = annotated.withColumn(
        "rest", array_join(fragments.cast("array<string>"), "")
    ).withColumns(
        {"kept_bytes": col("rest").cast("binary"), "kept_text": make_valid_utf8("rest")}
    )
    return passthrough.restore(deduplicated, "removed", "kept_bytes", "kept_text")


def _find_shared_segments(blocks: BlockStore, window: int) -> DataFrame:
    """Return segments covering all windows whose anchor occurs in more than one row."""
    anchor_kwargs = {
        "window": window,
        "buckets": blocks.rows.select("block").distinct().count(),
    }
    anchors = blocks.map(
        partial(_extract_block_anchors, **anchor_kwargs),
        "block long, bucket long, anchors binary",
    )
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        _assign_anchor_owners, anchors.schema
    )
    segments = blocks.map_with(
        shared_anchors,
        partial(_extract_block_segments, **anchor_kwargs),
        _SEGMENT_SCHEMA,
    )
    return segments.filter(isnotnull("doc_id"))


def _find_duplicate_spans(
    segments: DataFrame, window: int, bin_bytes: int, scratch: str
) -> DataFrame:
    """Return the spans covered by duplicate windows, by ``block`` and ``row``. Spans may overlap."""
    owner_sizes = segments.groupBy("owner").agg(F.sum(length("content")).alias("bytes"))
    owner_sizes = materialize(owner_sizes, scratch).rows
    num_bins = math.ceil((owner_sizes.agg(F.sum("bytes")).first()[0] or 1) / bin_bytes)
    salt_counts = owner_sizes.select(
        "owner", ceil(col("bytes") / bin_bytes).alias("lanes")
    )
    skewed_owners = materialize(salt_counts.filter("lanes > 1"), scratch).join_side
    salt = pmod(xxhash64("row", "start"), col("lanes"))
    binned = segments.join(skewed_owners, "owner", "left").withColumn(
        "bin", pmod(xxhash64("owner", salt), lit(num_bins))
    )
    matches = binned.groupBy("bin").applyInArrow(
        lambda rows: _search_bin(rows, window), _MATCH_SCHEMA
    )
    matches = materialize(matches, scratch).rows
    span_columns = ("block", "row", "start", "end")
    cross_bin_matches = _find_cross_partition_duplicates(
        matches.filter("undecided IS NOT NULL"), window, scratch
    )
    return (
        matches.filter("undecided IS NULL")
        .select(*span_columns)
        .union(cross_bin_matches.select(*span_columns))
    )


def _find_cross_partition_duplicates(
    unresolved: DataFrame, window: int, scratch: str
) -> DataFrame:
    """Compare first occurrences across salted bins. Each bin emits one document per distinct window."""
    windows = unresolved.select(
        "*", explode(sequence(lit(0), length("undecided") - window)).alias("shift")
    ).selectExpr(
        "block",
        "row",
        "doc_id",
        "start + shift AS start",
        f"substring(undecided, shift + 1, {window}) AS content",
        "xxhash64(content) AS digest",
    )
    digests = windows.groupBy("digest").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("again")
    )
    return (
        windows.join(
            materialize(digests.filter("again"), scratch).join_side,
            "digest",
            "left_semi",
        )
        .withColumn("first_id", F.min("doc_id").over(Window.partitionBy("content")))
        .filter("doc_id > first_id")
        .withColumn("end", col("start") + window)
    )


def _find_anchor_runs(texts: pa.ChunkedArray, window: int, buckets: int) -> _AnchorRuns:
    batches = [
        _AnchorRuns(*[np.empty(0, np.int64)] * 4),
        *_iter_anchor_runs(texts, window, buckets),
    ]
    return _AnchorRuns(*map(np.concatenate, zip(*batches)))


def _iter_anchor_runs(
    texts: pa.ChunkedArray, window: int, buckets: int
) -> Iterator[_AnchorRuns]:
    data, offsets = arrays.concat_texts(texts)
    # Split runs at text boundaries, where windows begin to overrun a text, and at region boundaries.
    splits = np.concatenate((offsets, offsets - window + 1))
    for base in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        min_hashes = _window_min_hashes(
            data[base : base + _WINDOWS_PER_BATCH + window - 1], window
        )
        is_run_start = arrays.run_start_mask(min_hashes)
        is_run_start[
            splits[(splits >= base) & (splits < base + len(min_hashes))] - base
        ] = True
        is_run_start[:: 1 << _REGION_BITS] = True
        bounds = base + np.append(np.flatnonzero(is_run_start), len(min_hashes))
        text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        valid_idx = np.flatnonzero(bounds[:-1] + window <= offsets[text_idx + 1])
        text_idx = text_idx[valid_idx]
        hashes = arrays.splitmix64(min_hashes[bounds[valid_idx] - base])
        anchor = ((hashes >> 32) % buckets << 32 | hashes & _LOW_32_BITS_MASK).astype(
            np.int64
        )
        yield _AnchorRuns(
            text_idx,
            bounds[valid_idx] - offsets[text_idx],
            bounds[valid_idx + 1] - offsets[text_idx],
            anchor,
        )


def _window_min_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window length."""
    num_words = max(window // 16, 1)
    uint64_words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    num_hashes = len(data) - 8 * num_words + 1
    min_hashes = sum(
        uint64_words[8 * i :][:num_hashes] * factor
        for i, factor in enumerate(arrays.hash_factors(num_words))
    )
    covered = 1
    num_substrings = window - 8 * num_words + 1
    while step := min(covered, num_substrings - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _extract_block_anchors(block: pa.Table, window: int, buckets: int) -> pa.Table:
    """Return a block's distinct anchors, packed by bucket.

    Each entry is 8 bytes: the fingerprint, a 31-bit label for the text region where it occurs,
    and a 1-bit flag set if it also occurs in another row of the block.
    """
    runs = _find_anchor_runs(block["text"], window, buckets)
    region_ids = np.cumsum(runs.opens_stretch())
    order = np.argsort(runs.anchor)
    group_starts = np.flatnonzero(arrays.run_start_mask(runs.anchor[order]))
    anchor = runs.anchor[order[group_starts]]
    text_idx = runs.text[order]
    is_shared = np.minimum.reduceat(text_idx, group_starts) < np.maximum.reduceat(
        text_idx, group_starts
    )
    label_offset = int(arrays.splitmix64(block["block"].to_numpy()[:1])[0]) >> 33
    label = (label_offset + np.minimum.reduceat(region_ids[order], group_starts)) % (
        1 << 31
    )
    bucket, counts = np.unique(anchor >> 32, return_counts=True)
    packed = _pack_entries(anchor << 32 | label << 1 | is_shared, counts)
    block_ids = pa.repeat(block["block"][0], len(bucket))
    return pa.table({"block": block_ids, "bucket": bucket, "anchors": packed})


def _assign_anchor_owners(sent: pa.Table) -> pa.Table:
    """Return each block's anchors that occur in multiple rows, each labeled with a single owner."""
    entries, counts = _unpack_entries(sent["anchors"])
    order = np.argsort(entries)
    group_starts = np.flatnonzero(arrays.run_start_mask(entries[order] >> 32))
    block_counts = np.diff(group_starts, append=len(order))
    min_entries = entries[order[group_starts]]
    assignments = np.empty_like(entries)
    assignments[order] = np.repeat(min_entries | (block_counts > 1), block_counts)
    shared_idx = np.flatnonzero(assignments & 1)
    counts = np.diff(np.searchsorted(shared_idx, arrays.lengths_to_offsets(counts)))
    keys = sent.select(["block", "bucket"])
    return keys.append_column(
        "anchors", _pack_entries(assignments[shared_idx], counts)
    ).filter(counts > 0)


def _extract_block_segments(
    block: pa.Table, owned: pa.Table, window: int, buckets: int
) -> pa.Table:
    assignments, counts = _unpack_entries(owned["anchors"])
    shared_anchors = (
        np.repeat(owned["bucket"].to_numpy(), counts) << 32
        | assignments >> 32 & _LOW_32_BITS_MASK
    )
    runs = _find_anchor_runs(block["text"], window, buckets)
    match_idx = arrays.index_in(runs.anchor, shared_anchors)
    runs = _AnchorRuns(*(field[match_idx >= 0] for field in runs))
    owner = assignments[match_idx[match_idx >= 0]] & _LOW_32_BITS_MASK

    is_segment_start = (
        arrays.run_start_mask(owner)
        | runs.opens_stretch()
        | (runs.start != np.roll(runs.stop, 1))
    )
    text_idx = runs.text[is_segment_start]
    start = runs.start[is_segment_start]
    lengths = runs.stop[np.roll(is_segment_start, -1)] - start + window - 1
    data, offsets = arrays.concat_texts(block["text"])
    text_bytes = data.tobytes()
    positions = (offsets[text_idx] + start).tolist()
    content = [text_bytes[pos : pos + n] for pos, n in zip(positions, lengths.tolist())]
    id_columns = {
        name: block[name].take(text_idx) for name in ("block", "row", "doc_id")
    }
    return pa.table(
        {
            "owner": owner[is_segment_start],
            **id_columns,
            "start": start,
            "content": pa.array(content, pa.binary()),
        }
    )


def _search_bin(segments: pa.Table, window: int) -> pa.Table:
    """Return a bin's runs of duplicate windows, plus unresolved runs with their text in ``undecided``."""
    # Copies of a passage are usually identical segments, so dictionary-encode to sort suffixes once.
    encoded = segments["content"].combine_chunks().dictionary_encode()
    (data, offsets), codes = (
        arrays.concat_texts(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    segment_offsets = offsets[codes]
    counts = np.diff(offsets)[codes] - window + 1
    segment_idx = arrays.lengths_to_parent_indices(counts)
    positions = arrays.concat_ranges(segment_offsets, counts)
    buckets = compute_bucket_pointers(data, window)[positions]
    doc_ids = segments["doc_id"].to_numpy()[segment_idx]
    min_doc_ids = np.full(len(data), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, buckets, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[buckets]

    run_starts = np.flatnonzero(
        arrays.run_start_mask(is_duplicate) | arrays.run_start_mask(segment_idx)
    )
    lengths = np.diff(run_starts, append=len(positions)) + window - 1
    output_mask = (
        is_duplicate[run_starts]
        | segments["lanes"].is_valid().to_numpy()[segment_idx[run_starts]]
    )
    run_starts, lengths = run_starts[output_mask], lengths[output_mask]
    source_rows = segments.select(["block", "row", "doc_id", "start"]).take(
        segment_idx[run_starts]
    )
    start = (
        source_rows["start"].to_numpy()
        + positions[run_starts]
        - segment_offsets[segment_idx[run_starts]]
    )
    unresolved = [
        None if is_confirmed else data[pos : pos + n].tobytes()
        for is_confirmed, pos, n in zip(
            is_duplicate[run_starts], positions[run_starts], lengths
        )
    ]
    span_columns = {
        "start": start,
        "end": start + lengths,
        "undecided": pa.array(unresolved, pa.binary()),
    }
    return pa.table(
        {name: source_rows[name] for name in ("block", "row", "doc_id")} | span_columns
    )


def _with_removed_spans(block: pa.Table, repeats: pa.Table) -> pa.Table:
    row_offsets = find_row_indices(block, repeats["row"]) << 32
    start, end = arrays.merge_spans(
        *(row_offsets + repeats[name].to_numpy() for name in ("start", "end"))
    )
    spans = arrays.build_struct_array(
        start=start & _LOW_32_BITS_MASK, end=end & _LOW_32_BITS_MASK
    )
    return block.append_column(
        "removed", arrays.build_list_array(spans, start >> 32, len(block))
    )


def _pack_entries(entries: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = (8 * arrays.lengths_to_offsets(counts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _unpack_entries(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.concat_texts(packed)
    return data.view(np.int64), np.diff(offsets) // 8
