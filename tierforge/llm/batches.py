"""Utilities for rechunking Arrow record batches and converting to and from flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

MEGABYTE = 1 << 20


def chunk_by_bytes(
    batches: Batches, size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches to about ``size`` bytes of ``column`` each, without splitting rows."""
    pending, remaining_bytes = [], size
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + 64, dtype=np.int64
        )
        start = consumed_bytes = 0
        while start < len(batch):
            stop = min(
                int(end_offsets.searchsorted(consumed_bytes + remaining_bytes)) + 1,
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], size
    if pending:
        yield pa.concat_batches(pending)


def chunk_by_group(
    batches: Batches, column: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by ``column`` to about ``target_rows`` rows, keeping groups intact."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            chunk = batch[start : start + target_rows]
            group_keys = chunk[column].to_numpy()
            last_group_start = int(group_keys.searchsorted(group_keys[-1]))
            if last_group_start or (
                pending and pending[-1][column][0].as_py() != group_keys[0]
            ):
                yield pa.concat_batches([*pending, chunk[:last_group_start]])
                pending = []
            pending.append(chunk[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to an Arrow binary array with one value per row."""
    return split_bytes(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def flag_first_and_duplicates(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for first occurrences and for values that occur more than once."""
    codes = values.dictionary_encode().indices.to_numpy()
    return (
        np.diff(np.maximum.accumulate(codes), prepend=-1) > 0,
        np.bincount(codes)[codes] > 1,
    )


def map_characters(texts: list[str], encode_char: Callable[[str], int]) -> np.ndarray:
    """Encode the concatenated texts, calling ``encode_char`` once per distinct character."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup[code_points] = 1
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [
        encode_char(chr(code_point)) for code_point in distinct_points
    ]
    return lookup[code_points]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-row item counts into each item's row index and position within that row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(counts)[row_indices],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
