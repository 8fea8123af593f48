"""Sorted arrays of 64-bit hashes and their values, stored as memory-mapped Arrow files.

Workers on the same machine share the mapped pages, and pages are loaded only when accessed.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles

from tierforge.llm.batches import lengths_to_offsets
from tierforge.llm.ngram_counts import hash_columns, shard_slices, sort_with_indices

_MAX_MAPPED_SHARDS = 8192


def is_mounted(folder: str) -> bool:
    """Return whether a shared folder is a local path that executors can memory-map directly."""
    return folder.startswith("file:")


@dataclass(frozen=True)
class HashArrays:
    """A lookup table of ``width`` values per hash, in ``2 ** shard_bits`` files in a shared folder.

    If ``mounted`` is false, the folder must be distributed with ``SparkContext.addFile`` before it
    is read. Workers then memory-map the local copy that Spark downloaded.
    """

    folder: str
    shard_bits: int
    width: int
    mounted: bool

    def write(self, shard: int, sorted_hashes: np.ndarray, values: np.ndarray) -> None:
        """Write a shard. Task retries are idempotent, and readers never see a partial file.

        Values are dictionary-encoded because there are few distinct combinations of counts.
        """
        codes = pa.array(hash_columns(values)).dictionary_encode().indices.to_numpy()
        unique_indices = np.zeros(codes.max(initial=-1) + 1, int)
        unique_indices[codes] = np.arange(len(codes))
        slots = self._slots(sorted_hashes, len(sorted_hashes))
        arrays = {
            "hashes": sorted_hashes,
            "directory": lengths_to_offsets(np.bincount(slots)).astype(np.uint32),
            "codes": codes.astype(np.min_scalar_type(len(unique_indices))),
            "combinations": values[:, unique_indices].T.astype(np.int64).ravel(),
        }
        lists = [
            pa.ListArray.from_arrays([0, len(array)], array)
            for array in arrays.values()
        ]
        batch = pa.record_batch(lists, list(arrays))
        fs, folder = self._store()
        path = f"{folder}/{shard}.arrow"
        tmp_path = f"{path}.{uuid.uuid4().hex}"
        with fs.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(tmp_path, path)

    def opened(self) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a function, for use within a task, that deduplicates hashes and looks them up.

        The function returns a matrix with one column of values per distinct hash (zeros if the hash
        is missing), and the column index of each input hash.
        """
        load_shard = lru_cache(_MAX_MAPPED_SHARDS)(self._mapped)

        def lookup(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            sorted_hashes, sort_indices = sort_with_indices(hashes)
            is_first = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            unique_hashes = sorted_hashes[is_first]
            column_indices = np.empty(len(hashes), np.int32)
            column_indices[sort_indices] = np.cumsum(is_first, dtype=np.int32) - 1
            spans = shard_slices(unique_hashes, self.shard_bits)
            values = [
                self._found(unique_hashes[span], *load_shard(shard))
                for shard, span in spans
            ]
            return np.hstack(values), column_indices

        return lookup

    def _found(
        self,
        queries: np.ndarray,
        hashes: np.ndarray,
        directory: np.ndarray,
        codes: np.ndarray,
        combinations: np.ndarray,
    ) -> np.ndarray:
        """Look up the query hashes in one shard, returning zeros for missing hashes.

        The directory narrows each search to a few positions, which avoids most cache misses.
        """
        if not len(hashes):
            return np.zeros((self.width, len(queries)), np.int64)
        pos = directory.take(self._slots(queries, len(hashes)), mode="clip").astype(
            np.int64
        )
        for step in (8, 4, 2, 1):
            pos += step * (hashes.take(pos + (step - 1), mode="clip") < queries)
        unresolved = np.flatnonzero(hashes.take(pos, mode="clip") < queries)
        pos[unresolved] = hashes.searchsorted(queries[unresolved])
        values = combinations.reshape(-1, self.width).take(
            codes.take(pos, mode="clip"), axis=0
        )
        return np.multiply(
            values.T, hashes.take(pos, mode="clip") == queries, order="C"
        )

    def _slots(self, hashes: np.ndarray, shard_size: int) -> np.ndarray:
        """Return the directory slot of each hash. A slot holds four to eight hashes on average."""
        bits = (shard_size >> 3).bit_length() or 1
        return (hashes << self.shard_bits >> 64 - bits).view(np.int64)

    def _mapped(self, shard: int) -> list[np.ndarray]:
        folder = (
            self._store()[1]
            if self.mounted
            else SparkFiles.get(self.folder.split("/")[-1])
        )
        with pa.memory_map(f"{folder}/{shard}.arrow") as source:
            return [
                array.values.to_numpy()
                for array in pa.ipc.open_file(source).get_batch(0)
            ]

    def _store(self) -> tuple[FileSystem, str]:
        if is_mounted(self.folder):
            return LocalFileSystem(), self.folder.removeprefix("file:")
        return FileSystem.from_uri(self.folder.replace("s3a://", "s3://", 1))
