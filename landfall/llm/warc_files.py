"""Executor-side WARC I/O: write a file, or find and read the records in a byte range.

Files are uncompressed, or compressed with one gzip member per record if their name ends in ``.gz``.
"""

from __future__ import annotations

import gzip
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

MAX_HEADER_BYTES = 1 << 20

CANDIDATE_SCHEMA = "file string, file_size long, offset long, successor long, exit long"
RAW_RECORD_SCHEMA = (
    "file string, offset long, header binary, http_header binary, payload binary"
)

_BLANK_LINE = b"\r\n\r\n"
_MAGIC, _GZIP_MAGIC = b"WARC/1.", b"\x1f\x8b\x08"
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n(?:(?:[\w.-]+:|[ \t])[^\r\n]*\r\n)++\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?i)\ncontent-type:[ \t]*application/http")
_INFLATE_BYTES = 1 << 13


def write_partition(
    folder: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's ``record`` values to one file, and yield their count as ``records``.

    Output goes to a hidden temporary file that is renamed after the partition id once complete, so
    a failed attempt leaves no visible output and a retry overwrites the same file.
    """
    records = (record for batch in batches for record in batch["record"].to_pylist())
    if (first := next(records, None)) is None:
        return
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for count, record in enumerate(itertools.chain([first], records), start=1):
            file.write(
                gzip.compress(record, compresslevel=1, mtime=0) if compress else record
            )
    file_name = (
        f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    )
    filesystem.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch({"records": [count]})


def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the candidate records that begin between ``start`` and ``stop`` in each ``file``.

    Each candidate has the offset of its ``successor``, and its ``exit``: the first offset in its
    successor chain that is not a candidate in this range.
    """
    for path, size, start, stop in _iter_rows(batches):
        with _open(path) as file:
            data = file.read_at(min(stop + MAX_HEADER_BYTES, size) - start, start)
            magic = _GZIP_MAGIC if path.endswith(".gz") else _MAGIC
            matches = re.compile(re.escape(magic)).finditer(
                data, 0, stop - start + len(magic) - 1
            )
            get_length = (
                _gzip_member_length if magic == _GZIP_MAGIC else _plain_record_length
            )
            lengths = {
                m.start(): get_length(_RangeReader(file, start, data), m.start())
                for m in matches
            }
        offsets = start + np.array(
            [offset for offset, length in lengths.items() if length], np.int64
        )
        successors = offsets + np.array(
            [length for length in lengths.values() if length], np.int64
        )
        columns = {
            "offset": offsets,
            "successor": successors,
            "exit": _find_exit_offsets(offsets, successors),
        }
        metadata = {
            "file": pa.repeat(path, len(offsets)),
            "file_size": pa.repeat(size, len(offsets)),
        }
        yield pa.record_batch(metadata | columns)


def read_verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records of each ``file`` from a verified ``offset`` up to its ``exit``."""
    for path, start, stop in _iter_rows(batches):
        with _open(path) as file:
            source = _RangeReader(file, start, file.read_at(stop - start, start))
            records = (
                _iter_compressed_records(source)
                if path.endswith(".gz")
                else _iter_records(source.data)
            )
            offsets, *parts = zip(*records)
        columns = dict(zip(("header", "http_header", "payload"), map(pa.array, parts)))
        metadata = {
            "file": pa.repeat(path, len(offsets)),
            "offset": start + np.array(offsets),
        }
        yield pa.record_batch(metadata | columns)


class _RangeReader:
    """Buffered reader with offsets relative to `start`. Reads past the buffer go to the file."""

    def __init__(self, file: pa.NativeFile, start: int, data: bytes) -> None:
        self._file = file
        self._start = start
        self.data = data

    def read(self, place: int, length: int) -> bytes:
        if place + length <= len(self.data):
            return self.data[place : place + length]
        available = min(length, self._file.size() - self._start - place)
        return (
            self._file.read_at(available, self._start + place) if available > 0 else b""
        )


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Find the exit offset of every successor chain using vectorized pointer jumping."""
    next_idx = np.searchsorted(offsets, successors)
    has_next = offsets.take(next_idx, mode="clip") == successors
    last_idx = np.where(has_next, next_idx, np.arange(len(offsets)))
    while (last_idx[last_idx] != last_idx).any():
        last_idx = last_idx[last_idx]
    return successors[last_idx]


def _find_content_span(data: bytes, place: int) -> tuple[int, int] | None:
    """Return the content's (start, end) for the record at offset `place`, or None if its header is invalid."""
    header_match = _HEADER_PATTERN.match(data, place, place + MAX_HEADER_BYTES)
    length_match = header_match and _CONTENT_LENGTH_PATTERN.search(
        data, place, header_match.end()
    )
    return (
        (header_match.end(), header_match.end() + int(length_match[1]))
        if length_match
        else None
    )


def _plain_record_length(source: _RangeReader, place: int) -> int | None:
    span = _find_content_span(source.data, place)
    is_terminated = span and source.read(span[1], len(_BLANK_LINE)) == _BLANK_LINE
    return span[1] + len(_BLANK_LINE) - place if is_terminated else None


def _gzip_member_length(source: _RangeReader, place: int) -> int | None:
    content, length = _inflate(source, place, keep=len(_MAGIC))
    return length if content.startswith(_MAGIC) else None


def _inflate(
    source: _RangeReader, place: int, keep: float = np.inf
) -> tuple[bytes, int | None]:
    """Decompress a gzip member, returning at least its first `keep` bytes and its compressed length.

    The length is None if the member is truncated or corrupt.
    """
    inflater = zlib.decompressobj(wbits=31)
    content = bytearray()
    length = 0
    try:
        while not inflater.eof and (
            chunk := source.read(place + length, _next_chunk_size(length))
        ):
            inflated, length = inflater.decompress(chunk), length + len(chunk)
            if len(content) < keep:
                content += inflated
    except zlib.error:
        return b"", None
    return bytes(content), length - len(inflater.unused_data) if inflater.eof else None


def _next_chunk_size(bytes_read: int) -> int:
    """Return the next read size, which starts small for typical records and grows for large ones."""
    return _INFLATE_BYTES + bytes_read // 64


def _iter_records(data: bytes) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    offset = 0
    while offset < len(data):
        if not (span := _find_content_span(data, offset)) or not data.startswith(
            _BLANK_LINE, span[1]
        ):
            raise ValueError(f"malformed WARC record: {data[offset : offset + 200]!r}")
        header = data[offset : span[0]]
        block = data[span[0] : span[1]]
        is_http = _HTTP_CONTENT_TYPE_PATTERN.search(header)
        http_header, _, payload = (
            block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
        )
        yield offset, header, http_header, payload
        offset = span[1] + len(_BLANK_LINE)


def _iter_compressed_records(
    source: _RangeReader,
) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    offset = 0
    while offset < len(source.data):
        content, length = _inflate(source, offset)
        yield from ((offset, *parts) for _, *parts in _iter_records(content))
        offset += length


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop-style path to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
