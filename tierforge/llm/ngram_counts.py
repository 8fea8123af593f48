"""Distributed aggregation of n-gram counts.

Nearly every n-gram in a corpus is distinct, so shuffling them as Spark rows would move several
times the size of the corpus. They are shuffled as compressed blocks instead, at about five bytes
per n-gram. Within a task, counts are held in an unsigned matrix (a tally) with one column per
n-gram: the key rows come first, followed by the value rows to sum.

N-grams are sharded by hash and pre-aggregated before the shuffle, so frequent words and phrases do
not cause data skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tierforge.llm.batches import Batches, find_run_starts

NGRAMS_PER_CHUNK = 1 << 19

_CACHE_CHUNK_SIZE = 1 << 13
_BLOCKS_SCHEMA = "shard long, block binary"
# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = values * _INCREMENT
    mixed += hashes + _INCREMENT
    for shift, factor in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def hash_columns(matrix: Sequence[np.ndarray]) -> np.ndarray:
    """Return the 64-bit hash of each column of an unsigned integer matrix."""
    hashes = np.zeros(len(matrix[0]), np.uint64)
    for chunk_start in range(0, len(hashes), _CACHE_CHUNK_SIZE):
        chunk = slice(chunk_start, chunk_start + _CACHE_CHUNK_SIZE)
        for values in matrix:
            hashes[chunk] = _combine_hashes(hashes[chunk], values[chunk])
    return hashes


def sort_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their original indices.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its hash. This can leave a few neighbours out of order, which a second, adaptive sort fixes.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    sort_indices = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes.take(sort_indices)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        sort_indices = sort_indices[sorted_hashes.argsort(kind="stable")]
        sorted_hashes = hashes.take(sort_indices)
    return sorted_hashes, sort_indices


def shard_slices(sorted_hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Partition sorted hashes by their top ``bits``, giving (shard, slice) per non-empty shard."""
    shards = sorted_hashes >> np.uint64(1) >> np.uint64(63 - bits)
    starts = find_run_starts(shards).tolist()
    return zip(shards[starts].tolist(), map(slice, starts, [*starts[1:], len(shards)]))


def iter_shard_counts(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the shard id and deserialized count matrix for each row of a table of blocks."""
    for batch in batches:
        for shard, block in zip(batch["shard"].to_pylist(), batch["block"]):
            yield shard, _deserialize_matrix(block.as_py())


@dataclass(frozen=True)
class ShardedCounter:
    """Sums counts by key into ``2 ** shard_bits`` shards.

    A count matrix has ``keys`` key rows and ``values`` value rows. To keep blocks large, a task
    splits each matrix into at most ``2 ** fan_out_bits`` blocks. Higher shard counts are reached
    through additional rounds of shuffling and splitting.
    """

    keys: int
    values: int
    shard_bits: int
    fan_out_bits: int = 9

    def summed(
        self, df: DataFrame, tally: Callable[[Batches], Iterable[np.ndarray]]
    ) -> DataFrame:
        """Aggregate the counts that ``tally`` produces from ``df`` into one block per shard."""
        bits = min(self.fan_out_bits, self.shard_bits)
        blocks = df.mapInArrow(
            partial(self._divided, tally=tally, bits=bits), _BLOCKS_SCHEMA
        )
        while bits < self.shard_bits:
            bits = min(bits + self.fan_out_bits, self.shard_bits)
            blocks = blocks.hint("rebalance", "shard").sortWithinPartitions("shard")
            blocks = blocks.mapInArrow(
                partial(self._divided, tally=_merge_blocks_by_shard, bits=bits),
                _BLOCKS_SCHEMA,
            )
        empty_block = _serialize_matrix(
            np.zeros((self.keys + self.values, 0), np.uint64)
        )
        all_shards = df.sparkSession.range(1 << self.shard_bits).select(
            "id", lit(empty_block)
        )
        blocks = (
            blocks.union(all_shards).repartition("shard").sortWithinPartitions("shard")
        )
        return blocks.mapInArrow(self._totals, _BLOCKS_SCHEMA)

    def _divided(
        self, batches: Batches, tally: Callable, bits: int
    ) -> Iterator[pa.RecordBatch]:
        for matrix in tally(batches):
            hashes, sums = self._combined(matrix)
            yield _shards_to_record_batch(
                {shard: sums[:, span] for shard, span in shard_slices(hashes, bits)}
            )

    def _totals(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard, blocks in groupby(iter_shard_counts(batches), itemgetter(0)):
            sums = np.zeros((self.keys + self.values, 0), np.uint32)
            for matrices in _gathered(blocks):
                _, sums = self._combined(np.hstack([sums, *matrices]))
            yield _shards_to_record_batch({shard: sums})

    def _combined(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum by key, returning the sorted distinct key hashes and a matrix with a column each."""
        if matrix[self.keys :].sum(dtype=np.uint64) > np.iinfo(matrix.dtype).max:
            matrix = matrix.astype(np.uint64)
        hashes, sort_indices = sort_with_indices(hash_columns(matrix[: self.keys]))
        starts = find_run_starts(hashes)
        duplicates = np.flatnonzero(hashes[1:] == hashes[:-1])
        aggregated = matrix.take(sort_indices[starts], axis=1)
        sources = sort_indices[duplicates + 1]
        targets = duplicates - np.arange(len(duplicates))
        for sums, values in zip(aggregated[self.keys :], matrix[self.keys :]):
            np.add.at(sums, targets, values.take(sources))
        return hashes[starts], aggregated


def _merge_blocks_by_shard(batches: Batches) -> Iterator[np.ndarray]:
    for _, blocks in groupby(iter_shard_counts(batches), itemgetter(0)):
        yield from map(np.hstack, _gathered(blocks))


def _gathered(blocks: Iterable[tuple[int, np.ndarray]]) -> Iterator[list[np.ndarray]]:
    buffer, num_ngrams = [], 0
    for _, matrix in blocks:
        buffer.append(matrix)
        num_ngrams += matrix.shape[1]
        if num_ngrams >= 2 * NGRAMS_PER_CHUNK:
            yield buffer
            buffer, num_ngrams = [], 0
    if buffer:
        yield buffer


def _shards_to_record_batch(counts_by_shard: dict[int, np.ndarray]) -> pa.RecordBatch:
    blocks = pa.array(map(_serialize_matrix, counts_by_shard.values()), pa.binary())
    return pa.record_batch(
        {"shard": pa.array(list(counts_by_shard), pa.int64()), "block": blocks}
    )


def _serialize_matrix(matrix: np.ndarray) -> bytes:
    """Serialize a matrix as a header (row count, byte width) followed by compressed byte planes.

    Splitting the values into byte planes improves the compression ratio.
    """
    byte_width = int(matrix.max(initial=0)).bit_length() // 8 + 1
    planes = [
        (matrix >> 8 * byte).astype(np.uint8).tobytes()
        for byte in range(min(byte_width, 8))
    ]
    return bytes([len(matrix), len(planes)]) + zstandard.compress(b"".join(planes), 1)


def _deserialize_matrix(block: bytes) -> np.ndarray:
    num_rows, byte_width = block[:2]
    planes = np.frombuffer(zstandard.decompress(block[2:]), np.uint8).reshape(
        byte_width, num_rows, -1
    )
    matrix = planes[-1].astype(np.uint32 if byte_width <= 4 else np.uint64)
    for plane in planes[-2::-1]:
        matrix <<= 8
        matrix |= plane
    return matrix
