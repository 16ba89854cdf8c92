"""Distributed n-gram counting and lookup for corpora of any size.

A frequent n-gram has a positive ``id``, and a rare one has 0. A unigram's key is its bytes. A longer
n-gram's key is a pair of ids: its ``context`` (all but the last word) and its ``suffix`` (all but
the first). Lengths are processed in order, since an n-gram cannot be frequent unless both parts are.

A block sends each distinct key once to the shard that owns it, which avoids hot keys. All data from
one block to one shard is batched into a single request row (a parcel). The response preserves the
request order, so it needs no keys. Modulo the number of shards, a unigram's shard is its checksum, a
longer n-gram's is the sum of its two parts' shards, and an id equals the shard that assigned it.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
)

from landfall.llm import arrays
from landfall.llm.blocks import BLOCK_BYTES, BlockStore, store_by_block
from landfall.llm.frames import materialize, text_or_empty
from landfall.operators.bags import get_shuffle_partitions
from landfall.sources import files

# Words are never empty, so the empty string is a safe sentinel for the end token.
END_TOKEN = b""

_MESSAGE_SCHEMA = "block long, shard long, length long, size long"
# A block's unigram requests, plus one row with a null shard holding its initial `BlockNgrams` state.
_TOKENIZED_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, word binary, count binary, codes binary, owners binary"
)


class BlockNgrams:
    """The distinct n-grams of one length in a block, starting with unigrams.

    Attributes:
        codes: For each token, the dictionary code of the n-gram that ends at it, or -1 if no such
            n-gram exists or one of its parts is rare.
        firsts: The index of each text's first token.
    """

    def __init__(
        self,
        codes: np.ndarray,
        owners: np.ndarray,
        shards: int,
        answers: pa.Table | None = None,
    ) -> None:
        self.codes, self.length = codes, 1
        self.firsts = np.flatnonzero(np.roll(codes == 0, 1))
        self._shards, self._answers = shards, answers
        self._deal(owners)

    def answered(self, column: str, dtype: type = np.int64) -> np.ndarray:
        """Return a response column indexed by n-gram code, with a trailing 0 for code -1."""
        responses = self._answers.select(["shard", column])
        responses = responses.filter(
            pc.equal(self._answers["length"], self.length)
        ).sort_by("shard")
        values = np.zeros(len(self._order) + 1, dtype)
        values[self._order] = _unpack_runs(responses[column], dtype)
        return values

    def contexts(self) -> np.ndarray:
        """Return the code of the n-gram that ends just before each token."""
        contexts = np.roll(self.codes, 1)
        # The end token also serves as the first word's context. Contexts never span multiple texts.
        contexts[self.firsts] = 0 if self.length == 1 else -1
        return contexts

    def lengthen(self) -> tuple[np.ndarray, np.ndarray]:
        """Extend the n-grams by one word and return their contexts' and suffixes' previous codes."""
        is_frequent = self.answered("frequent", np.bool_)
        contexts = self.contexts()
        candidates = np.flatnonzero(
            is_frequent.take(contexts) & is_frequent.take(self.codes)
        )
        context = contexts[candidates]
        suffix = self.codes[candidates]
        self.codes = np.full(len(contexts), -1, np.int32)
        context, suffix, self.codes[candidates] = distinct_pairs(context, suffix)
        self._deal((self._owners[context] + self._owners[suffix]) % self._shards)
        self.length += 1
        return context, suffix

    def parcels(
        self, block_id: int, counting: bool, **keys: pa.Array | np.ndarray
    ) -> pa.Table:
        """Build one request row per shard with the n-gram keys and, if `counting`, their counts."""
        sizes = np.bincount(self._owners)
        shard_ids = np.flatnonzero(sizes)
        sizes = sizes[sizes > 0]
        block_ids, lengths = (
            pa.repeat(value, len(shard_ids)) for value in (block_id, self.length)
        )
        requests = {
            "block": block_ids,
            "shard": shard_ids,
            "length": lengths,
            "size": sizes,
        }
        counts = {"count": np.bincount(self.codes + 1)[1:]} if counting else {}
        for name, values in (keys | counts).items():
            pack = _join_words if name == "word" else _pack_runs
            requests[name] = pack(values.take(self._order), sizes)
        return pa.table(requests)

    def _deal(self, owners: np.ndarray) -> None:
        self._owners = owners
        self._order = np.argsort(
            owners.astype(np.min_scalar_type(self._shards)), kind="stable"
        )


def estimate_shard_count(texts: DataFrame) -> int:
    """Estimate the shard count at which each shard receives at most about one block's requests."""
    row_bytes = octet_length(text_or_empty()).cast("long") + arrays.ROW_BYTES
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
    return max(
        math.ceil(total_bytes / BLOCK_BYTES), get_shuffle_partitions(texts.sparkSession)
    )


def count_ngrams(
    texts: DataFrame,
    block_bytes: int,
    shards: int,
    max_length: int,
    min_count: int,
    output_dir: str,
) -> list[DataFrame]:
    """Return one table per length: key, ``id`` and ``count`` of all unigrams or frequent n-grams."""
    tables: list[DataFrame] = []
    answers: list[DataFrame] = []
    with files.scratch_folder(texts.sparkSession, "tokens") as scratch_dir:
        tokenized = texts.mapInArrow(
            partial(_tokenize_batches, shards, block_bytes), _TOKENIZED_SCHEMA
        )
        tokenized = store_by_block(tokenized, f"{scratch_dir}/blocks")
        while len(tables) < max_length and not (
            tables and tables[-1].filter("id > 0").isEmpty()
        ):
            key_schema = "context long, suffix long" if tables else "word binary"
            schema = f"{key_schema}, id long, count long, {_MESSAGE_SCHEMA}, frequent binary, ids binary"
            count_shard = partial(
                _count_shard, shards, min_count, len(tables) + 1 < max_length
            )
            requests = _build_requests(
                tokenized, shards, answers, counting=True
            ).groupBy("shard")
            results = materialize(
                requests.applyInArrow(lambda parcels: count_shard(parcels), schema),
                output_dir,
            ).rows
            responses = results.filter(isnotnull("block")).select(results.columns[-6:])
            tables.append(results.filter(isnull("block")).drop(*responses.columns))
            answers.append(responses)
    return tables


def look_up_ngrams(
    blocks: BlockStore, shards: int, tables: Sequence[DataFrame], output_dir: str
) -> DataFrame:
    """Return responses for each block's `BlockNgrams`: ``count`` and ``backoff``, or 0 if not found.

    Args:
        shards: The shard count used to build the tables.
        tables: One table per n-gram length, with the key, ``id``, ``count`` and ``backoff``.
    """
    # Replicate each shard to spread the load if this corpus is several times the counted one's size.
    num_replicas = max(estimate_shard_count(blocks.rows) // shards, 1)
    schema = (
        f"{_MESSAGE_SCHEMA}, frequent binary, ids binary, count binary, backoff binary"
    )
    answers: list[DataFrame] = []
    with files.scratch_folder(blocks.rows.sparkSession, "tokens") as scratch_dir:
        tokenized = blocks.map(
            lambda block: _tokenize_block(
                block["text"], block["block"][0].as_py(), shards
            ),
            _TOKENIZED_SCHEMA,
        )
        tokenized = store_by_block(tokenized, f"{scratch_dir}/blocks")
        for table in tables:
            shard = (col("id") if answers else F.crc32("word")) % shards
            replica = explode(sequence(lit(0), lit(num_replicas - 1)))
            lookup_table = table.select(
                "*", shard.alias("shard"), replica.alias("copy")
            )
            requests = _build_requests(tokenized, shards, answers, counting=False)
            requests = requests.withColumn(
                "copy", pmod(F.hash("block"), lit(num_replicas))
            )
            cogrouped = requests.groupBy("shard", "copy").cogroup(
                lookup_table.groupBy("shard", "copy")
            )
            answers.append(
                materialize(
                    cogrouped.applyInArrow(_look_up_shard, schema), output_dir
                ).rows
            )
    return reduce(DataFrame.union, answers).drop("ids")


def tokenize(
    texts: pa.Array | pa.ChunkedArray, shards: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (end token first), each token's index in it, and each word's shard."""
    words, offsets = zip(
        *(arrays.split_words(texts[part])[:2] for part in arrays.iter_slices(texts))
    )
    encoded = pa.chunked_array(
        [pa.array([END_TOKEN], pa.large_binary()), *words]
    ).dictionary_encode()
    codes = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])[1:]
    text_ends = np.cumsum(np.concatenate([np.diff(part) for part in offsets]))
    vocabulary = encoded.chunks[0].dictionary.cast(pa.binary())
    checksums = np.fromiter(
        map(crc32, vocabulary.to_numpy(zero_copy_only=False)), np.uint32
    )
    return vocabulary, np.insert(codes, text_ends, 0), checksums % shards


def distinct_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort and deduplicate non-negative integer pairs, returning (left, right, inverse indices)."""
    right_bits = _max_bit_length(right)
    index_bits = len(left).bit_length()
    if _max_bit_length(left) + right_bits > 63:
        (unique_left, left), (unique_right, right) = (
            np.unique(x, return_inverse=True) for x in (left, right)
        )
        left, right, codes = distinct_pairs(left, right)
        return unique_left[left], unique_right[right], codes
    pairs = left.astype(np.int64) << right_bits
    pairs |= right
    if _max_bit_length(pairs) + index_bits > 63:
        order = np.argsort(pairs)
        pairs = pairs[order]
    else:
        # Packing the index into the low bits and sorting is several times faster than `argsort`.
        order = np.arange(len(pairs))
        pairs <<= index_bits
        pairs |= order
        pairs.sort()
        np.bitwise_and(pairs, (1 << index_bits) - 1, out=order)
        pairs >>= index_bits
    is_run_start = arrays.run_start_mask(pairs)
    codes = np.empty(len(pairs), np.int32)
    codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    pairs = pairs.compress(is_run_start)
    return pairs >> right_bits, pairs & ((1 << right_bits) - 1), codes


def _tokenize_batches(
    shards: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = (batch["text"] for batch in batches)
    blocks = (
        texts[part]
        for texts in columns
        for part in arrays.iter_slices(texts, block_bytes)
    )
    for block_id, texts in enumerate(blocks, TaskContext.get().partitionId() << 32):
        yield from _tokenize_block(texts, block_id, shards).to_batches()


def _tokenize_block(
    texts: pa.Array | pa.ChunkedArray, block_id: int, shards: int
) -> pa.Table:
    words, codes, owners = tokenize(texts, shards)
    requests = BlockNgrams(codes, owners, shards).parcels(
        block_id, counting=True, word=words
    )
    initial_state = {
        "codes": _pack_runs(codes, [len(codes)]),
        "owners": _pack_runs(owners, [len(owners)]),
    }
    return _concat_tables(requests, pa.table({"block": [block_id], **initial_state}))


def _build_requests(
    tokenized: DataFrame, shards: int, answers: list[DataFrame], counting: bool
) -> DataFrame:
    """Build the requests for the first n-gram length that has no responses yet."""
    if not answers:
        return tokenized.filter(isnotnull("shard")).drop("codes", "owners")
    initial_states = tokenized.filter(isnull("shard")).select(
        "block", "codes", "owners"
    )
    # Keys use only the previous length's ids. Earlier lengths need only their `frequent` flags.
    earlier = [
        response.withColumn("ids", lit(None).cast("binary"))
        for response in answers[:-1]
    ]
    columns = ("block", "shard", "length", "frequent", "ids")
    responses = reduce(
        DataFrame.union, (df.select(*columns) for df in (*earlier, answers[-1]))
    )
    build_for_block = partial(_build_block_requests, shards, counting, len(answers) + 1)
    schema = f"{_MESSAGE_SCHEMA}, context binary, suffix binary" + (
        ", count binary" if counting else ""
    )
    cogrouped = initial_states.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda start, block_responses: build_for_block(start, block_responses), schema
    )


def _build_block_requests(
    shards: int, counting: bool, length: int, start: pa.Table, answers: pa.Table
) -> pa.Table:
    codes = _unpack_runs(start["codes"], np.int32)
    owners = _unpack_runs(start["owners"], np.uint32)
    ngrams = BlockNgrams(codes, owners, shards, answers)
    while ngrams.length < length - 1:
        ngrams.lengthen()
    ids = ngrams.answered("ids")
    context, suffix = (ids[part_codes] for part_codes in ngrams.lengthen())
    return ngrams.parcels(
        start["block"][0].as_py(), counting, context=context, suffix=suffix
    )


def _count_shard(
    shards: int, min_count: int, answering: bool, parcels: pa.Table
) -> pa.Table:
    """Return a shard's n-gram counts and, if `answering`, responses with the ids for each block."""
    parcels = parcels.sort_by("block")
    keys, codes = _distinct_keys(_extract_keys(parcels))
    counts = np.bincount(codes, _unpack_runs(parcels["count"])).astype(np.int64)
    is_frequent = counts >= min_count
    ids = np.where(
        is_frequent, np.cumsum(is_frequent) * shards + parcels["shard"][0].as_py(), 0
    )
    ngram_counts = keys.append_column("id", pa.array(ids)).append_column(
        "count", pa.array(counts)
    )
    if "word" not in keys.column_names:
        ngram_counts = ngram_counts.filter(is_frequent)
    if not answering:
        parcels, codes = parcels[:0], codes[:0]
    return _concat_tables(ngram_counts, _build_responses(parcels, ids[codes]))


def _look_up_shard(parcels: pa.Table, listed: pa.Table) -> pa.Table:
    requested_keys = _extract_keys(parcels)
    keys, codes = _distinct_keys(
        _concat_tables(listed.select(requested_keys.column_names), requested_keys)
    )
    row_indices = np.full(len(keys), -1)
    row_indices[codes[: len(listed)]] = np.arange(len(listed))
    row_indices = row_indices[codes[len(listed) :]]
    ids, count, backoff = (
        np.append(listed[name].to_numpy(), 0)[row_indices]
        for name in ("id", "count", "backoff")
    )
    return _build_responses(parcels, ids, count=count, backoff=backoff)


def _build_responses(
    parcels: pa.Table, ids: np.ndarray, **extra_columns: np.ndarray
) -> pa.Table:
    responses = parcels.select(["block", "shard", "length", "size"])
    for name, values in {"frequent": ids > 0, "ids": ids, **extra_columns}.items():
        responses = responses.append_column(
            name, _pack_runs(values, parcels["size"].to_numpy())
        )
    return responses


def _extract_keys(parcels: pa.Table) -> pa.Table:
    if "word" in parcels.column_names:
        return pa.table(
            {"word": pc.split_pattern(parcels["word"].combine_chunks(), " ").flatten()}
        )
    return pa.table(
        {name: _unpack_runs(parcels[name]) for name in ("context", "suffix")}
    )


def _distinct_keys(keys: pa.Table) -> tuple[pa.Table, np.ndarray]:
    if "word" in keys.column_names:
        encoded = keys["word"].combine_chunks().dictionary_encode()
        return pa.table({"word": encoded.dictionary}), encoded.indices.to_numpy()
    context, suffix, codes = distinct_pairs(
        keys["context"].to_numpy(), keys["suffix"].to_numpy()
    )
    return pa.table({"context": context, "suffix": suffix}), codes


def _concat_tables(*tables: pa.Table) -> pa.Table:
    return pa.concat_tables(tables, promote_options="default")


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _join_words(words: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pc.binary_join(
        arrays.build_list_array(
            words, arrays.lengths_to_parent_indices(sizes), len(sizes)
        ),
        b" ",
    )


def _pack_runs(values: np.ndarray, sizes: Sequence[int]) -> pa.Array:
    """Compress each run of numbers as a nonzero bitmask followed by the nonzero values' byte planes.

    Each run has a header with its value count and its uncompressed size in bytes.
    """
    values = values.view(f"u{values.itemsize}")
    codec = pa.Codec("zstd")
    byte_width = math.ceil(_max_bit_length(values) / 8)
    runs = []
    for start, end in pairwise(arrays.lengths_to_offsets(sizes).tolist()):
        is_nonzero = values[start:end] != 0
        value_bytes = (
            values[start:end]
            .compress(is_nonzero)
            .view(np.uint8)
            .reshape(-1, values.itemsize)
        )
        data = (
            np.packbits(is_nonzero).tobytes()
            + value_bytes[:, :byte_width].T.copy().tobytes()
        )
        header = (end - start).to_bytes(4) + len(data).to_bytes(4)
        runs.append(header + codec.compress(data, asbytes=True))
    return pa.array(runs, pa.binary())


def _unpack_runs(runs: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    codec = pa.Codec("zstd")
    parts = [np.empty(0, dtype)]
    for run in runs.to_pylist():
        num_values = int.from_bytes(run[:4])
        uncompressed_size = int.from_bytes(run[4:8])
        data = np.frombuffer(codec.decompress(run[8:], uncompressed_size), np.uint8)
        is_nonzero = np.unpackbits(data, count=num_values).view(bool)
        values = np.zeros(num_values, dtype)
        if num_nonzero := np.count_nonzero(is_nonzero):
            value_bytes = np.zeros((num_nonzero, values.itemsize), np.uint8)
            for byte_index, plane in enumerate(
                data[math.ceil(num_values / 8) :].reshape(-1, num_nonzero)
            ):
                value_bytes[:, byte_index] = plane
            values[is_nonzero] = value_bytes.view(dtype).ravel()
        parts.append(values)
    return np.concatenate(parts)
