"""Minimizer-based suffix sampling that lets a sparse suffix array find every long repeat.

Each window of ``length`` bytes selects its minimizer: the position whose next eight bytes have the
lowest hash. The selection depends only on the window's content, so identical windows select
suffixes that share their first ``depth`` bytes. Adjacent windows usually share a minimizer, leaving
about two suffixes per ``length - depth`` bytes. See Grabowski and Raniszewski, "Sampling the suffix
array with minimizers" (2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tierforge.llm.batches import (
    MEGABYTE,
    Batches,
    flag_first_and_duplicates,
    flatten_bytes,
    chunk_by_bytes,
    matrix_to_binary_array,
    find_run_starts,
)
from tierforge.llm.corpus import KEY_FIELD_DDL

# `offset` is the start of a suffix in its text. `before` and `after` delimit its context: the bytes
# around that offset covered by the windows that selected it. In periodic text, `run` is the number
# of additional bytes covered by repeats of that context.
POSITION_COLUMNS = ("offset", "before", "after", "run")

_WORD_BYTES = 8
_WINDOW_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SamplingConfig:
    """Minimum repeat ``length`` and suffix sort ``depth``, both in bytes."""

    length: int = 200
    depth: int = 32

    def __post_init__(self):
        if not _WORD_BYTES <= self.depth < self.length:
            raise ValueError(
                f"The depth must be at least {_WORD_BYTES} and less than the length."
            )

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its sampled suffix."""
        return self.length - self.depth

    def suffixes(self, texts_df: DataFrame) -> DataFrame:
        """Sample suffixes from keyed texts, returning prefix, key, POSITION_COLUMNS and two flags.

        Suffixes that share a prefix within a chunk of a few megabytes are deduplicated map-side:
        all are flagged ``matched``, and only the one flagged ``represents`` is indexed. A passage
        that appears in millions of documents is thus indexed once per chunk, not once per document.
        """
        position_ddl = ", ".join(f"{column} int" for column in POSITION_COLUMNS)
        return texts_df.mapInArrow(
            self._sample,
            f"prefix binary, {KEY_FIELD_DDL}, {position_ddl}, matched boolean, represents boolean",
        )

    def _sample(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_bytes(batches, 8 * MEGABYTE):
            data, doc_offsets = flatten_bytes(chunk["text"])
            block_starts = range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE)
            if not block_starts:
                continue
            doc_indices, *positions = np.hstack(
                [self._chosen(data, doc_offsets, start) for start in block_starts]
            )
            positions = dict(zip(POSITION_COLUMNS, np.array(positions, np.int32)))
            suffix_starts = doc_offsets[doc_indices] + positions["offset"]
            prefixes = matrix_to_binary_array(
                sliding_window_view(data, self.depth)[suffix_starts]
            )
            is_first, has_duplicate = flag_first_and_duplicates(prefixes)
            yield pa.record_batch(
                {
                    "prefix": prefixes,
                    "key": chunk["key"].take(doc_indices),
                    **positions,
                    "matched": has_duplicate | (positions["run"] > 0),
                    "represents": is_first,
                }
            )

    def _chosen(
        self, data: np.ndarray, doc_offsets: np.ndarray, block_start: int
    ) -> np.ndarray:
        """Sample a cache-sized block of windows; return document indices and POSITION_COLUMNS."""
        block = data[block_start : block_start + _WINDOW_BATCH_SIZE + self.length - 1]
        words = np.ndarray(len(block) - _WORD_BYTES + 1, "<u8", block, strides=1)
        minimizers = _minimizers(words[: len(block) - self.depth + 1], self.reach + 1)
        doc_offsets = doc_offsets - block_start
        boundaries = np.concatenate(
            [find_run_starts(minimizers), doc_offsets, doc_offsets - self.length + 1]
        )
        starts = np.unique(
            boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]
        )
        stops = np.append(starts[1:], len(minimizers)) - 1 + self.length
        doc_indices = doc_offsets.searchsorted(starts, "right") - 1
        within_doc = stops <= doc_offsets[doc_indices + 1]
        starts = starts[within_doc]
        stops = stops[within_doc]
        doc_indices = doc_indices[within_doc]

        run_heads = np.flatnonzero(
            ~_repeats_previous(words, starts, stops, doc_indices)
        )
        run_stops = stops[np.append(run_heads, len(stops))[1:] - 1]
        starts = starts[run_heads]
        stops = stops[run_heads]
        doc_indices = doc_indices[run_heads]
        suffix_starts = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        positions = [
            suffix_starts - doc_offsets[doc_indices],
            suffix_starts - starts,
            stops - suffix_starts,
            run_stops - stops,
        ]
        return np.array([doc_indices, *positions])


def _minimizers(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum hash per sliding window of words, with its position in the low bits."""
    min_hashes = words * _HASH_MULTIPLIER
    min_hashes &= ~_POSITION_MASK
    min_hashes |= np.arange(len(words), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        current_size += step
    return min_hashes


def _repeats_previous(
    words: np.ndarray, starts: np.ndarray, stops: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Flag contexts that are byte-identical to the previous context in the same document."""
    lengths = stops - starts
    candidates = (
        np.flatnonzero(
            (lengths[1:] == lengths[:-1]) & (doc_indices[1:] == doc_indices[:-1])
        )
        + 1
    )
    for offset in range(0, lengths.max(initial=0), _WORD_BYTES):
        if not len(candidates):
            break
        clamped_offsets = np.minimum(offset, lengths[candidates] - _WORD_BYTES)
        candidates = candidates[
            words[starts[candidates] + clamped_offsets]
            == words[starts[candidates - 1] + clamped_offsets]
        ]
    is_repeat = np.zeros(len(starts), bool)
    is_repeat[candidates] = True
    return is_repeat
