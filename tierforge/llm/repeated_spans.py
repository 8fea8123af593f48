"""Exact substring deduplication: remove every long substring that is repeated in a corpus.

The suffix index finds candidate suffixes that share a prefix. Only the bytes around those are
shuffled, then compared window by window to confirm duplicates. The comparison never relies on
hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import ceil, col, collect_list, count, pmod, struct, xxhash64

from tierforge.llm.batches import (
    MEGABYTE,
    Batches,
    lengths_to_offsets,
    split_bytes,
    flag_first_and_duplicates,
    flatten_bytes,
    chunk_by_bytes,
    chunk_by_group,
    matrix_to_binary_array,
)
from tierforge.llm.corpus import KEY_FIELD_DDL
from tierforge.llm.suffix_index import SuffixIndex
from tierforge.llm.suffix_sampling import POSITION_COLUMNS, SamplingConfig
from tierforge.llm.workspace import broadcast_if_small

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
_CONTEXT_BATCH_SIZE = 4096


def deduplicate_substrings(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig(), batches: int = 4
) -> DataFrame:
    """Index a corpus in the given number of batches and apply :func:`remove_repeated_spans`."""
    index = SuffixIndex(docs.sparkSession, sampling)
    index.add(docs, batches)
    index.close()
    return remove_repeated_spans(index)


def remove_repeated_spans(index: SuffixIndex, group_rows: int = 2000) -> DataFrame:
    """Remove every byte covered by a repeated window of ``index.sampling.length`` bytes.

    Returns one row per indexed row: doc_id, n_bytes, spans (the maximal removed UTF-8 byte ranges,
    stop exclusive) and kept (the remaining bytes; a span boundary may split a character). All
    occurrences are removed, including overlapping ones and those within a single text, so duplicate
    rows are all emptied. Windows never cross document boundaries. Nothing is removed from null,
    empty or short texts, and memory use is proportional to text length. Ids may be null or
    non-unique. Empty input yields empty output; other columns are ignored.

    Suffixes that share a prefix are compared in subgroups of about ``group_rows`` rows. This
    setting does not affect the result.
    """
    spans = _find_repeated_spans(index, group_rows).groupBy("key")
    spans = spans.agg(collect_list(struct("start", "stop")).alias("spans"))
    return (
        index.texts()
        .join(spans, "key", "left")
        .select("key.doc_id", col("text").cast("binary").alias("text"), "spans")
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, spans array<struct<start: int, stop: int>>, kept binary",
        )
    )


def _find_repeated_spans(index: SuffixIndex, group_rows: int) -> DataFrame:
    """Return (key, start, stop) spans that together cover exactly the repeated windows.

    The subgroups of a salted group are compared independently, so each also emits its distinct
    windows. Any window emitted by more than one subgroup is a duplicate as well.
    """
    compared_df = index.workspace.store(
        _build_contexts(index, group_rows)
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_compare_contexts, sampling=index.sampling),
            f"{KEY_FIELD_DDL}, start int, stop int, window binary",
        )
    )
    cross_subgroup_df = (
        compared_df.filter(col("window").isNotNull())
        .withColumn("parts", count("*").over(Window.partitionBy("window")))
        .filter("parts > 1")
        .drop("parts")
    )
    return (
        compared_df.filter(col("window").isNull())
        .union(cross_subgroup_df)
        .drop("window")
    )


def _build_contexts(index: SuffixIndex, group_rows: int) -> DataFrame:
    """Return each matched suffix's context bytes and comparison group, salting skewed prefixes."""
    subgroup_counts_df = (
        index.matches()
        .groupBy("prefix")
        .agg(ceil(count("*") / group_rows).alias("parts"))
    )
    skewed_prefixes_df = broadcast_if_small(
        index.workspace.store(subgroup_counts_df.filter("parts > 1"))
    )
    salt = pmod(xxhash64("key", "offset"), col("parts"))
    candidate = struct(
        xxhash64("prefix", salt).alias("group"),
        salt.isNotNull().alias("divided"),
        *POSITION_COLUMNS,
    )
    candidates = (
        index.matches()
        .join(skewed_prefixes_df, "prefix", "left")
        .select("key", candidate.alias("mark"))
    )
    candidates = candidates.repartition("key").distinct().groupBy("key")
    position_ddl = ", ".join(f"{column} int" for column in POSITION_COLUMNS)
    return (
        index.texts()
        .join(candidates.agg(collect_list("mark").alias("marks")), "key")
        .mapInArrow(
            partial(_extract_contexts, sampling=index.sampling),
            f"group long, divided boolean, {position_ddl}, {KEY_FIELD_DDL}, context binary",
        )
    )


def _extract_contexts(
    batches: Batches, sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Attach context bytes to candidates, emitting each distinct context once per chunk.

    Candidates with identical contexts are already confirmed duplicates. They are emitted as runs
    without context bytes and distributed across tasks.
    """
    for chunk in chunk_by_bytes(batches, 2 * MEGABYTE):
        data, doc_offsets = flatten_bytes(chunk["text"])
        doc_indices = pc.list_parent_indices(chunk["marks"]).to_numpy()
        candidates = pa.RecordBatch.from_struct_array(chunk["marks"].flatten())
        padded = np.pad(data, (sampling.reach, sampling.length))
        frames = sliding_window_view(padded, sampling.reach + sampling.length)
        mask = _context_mask(candidates, sampling)
        contexts = frames[doc_offsets[doc_indices] + candidates["offset"].to_numpy()][
            mask
        ]
        contexts = split_bytes(
            contexts, lengths_to_offsets(np.count_nonzero(mask, axis=1))
        )
        candidates = candidates.append_column("key", chunk["key"].take(doc_indices))
        is_first, has_duplicate = flag_first_and_duplicates(contexts)
        representatives = candidates.append_column("context", contexts).filter(is_first)
        yield representatives
        yield _build_duplicate_runs(candidates.filter(has_duplicate)).cast(
            representatives.schema
        )


def _build_duplicate_runs(duplicates: pa.RecordBatch) -> pa.RecordBatch:
    offset, before, after, run = (
        duplicates[column].to_numpy() for column in POSITION_COLUMNS
    )
    zeros = np.zeros_like(offset)
    return pa.record_batch(
        {
            "group": np.arange(len(duplicates))
            + (TaskContext.get().partitionId() << 32),
            "divided": zeros.astype(bool),
            **dict(
                zip(
                    POSITION_COLUMNS,
                    (offset - before, zeros, zeros, before + after + run),
                )
            ),
            "key": duplicates["key"],
            "context": pa.repeat(b"", len(duplicates)),
        }
    )


def _context_mask(candidates: pa.RecordBatch, sampling: SamplingConfig) -> np.ndarray:
    """Return a mask of the context bytes in fixed-width frames aligned on the suffix start."""
    relative_offsets = np.arange(-sampling.reach, sampling.length, dtype=np.int32)
    before, after = (
        candidates[column].to_numpy()[:, None] for column in ("before", "after")
    )
    return (relative_offsets >= -before) & (relative_offsets < after)


def _compare_contexts(
    batches: Batches, sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows among contexts aligned on the suffix start.

    The suffixes and their reversed preceding bytes are sorted separately. Two windows are equal if,
    in both orders, they fall in the same run of sufficiently large longest common prefixes (LCP).
    """
    reach, length = sampling.reach, sampling.length
    for chunk in chunk_by_group(batches, "group", _CONTEXT_BATCH_SIZE):
        mask = _context_mask(chunk, sampling)
        frames = np.zeros(mask.shape, np.uint8)
        frames[mask] = flatten_bytes(chunk["context"])[0]
        right_ranks, right_lcp = _ranks_and_common_prefixes(frames[:, reach:])
        left_ranks, left_lcp = _ranks_and_common_prefixes(frames[:, reach - 1 :: -1])
        frame_starts = chunk["offset"].to_numpy() - reach
        is_salted = chunk["divided"].to_numpy(zero_copy_only=False)

        is_repeated = np.zeros((len(chunk), reach + 1), bool)
        for column in range(reach + 1):
            rows = np.flatnonzero(mask[:, column] & mask[:, column + length - 1])
            left_run_ids = np.cumsum(left_lcp < reach - column)[left_ranks[rows]]
            right_run_ids = np.cumsum(right_lcp < column + sampling.depth)[
                right_ranks[rows]
            ]
            _, first_indices, inverse_indices, counts = np.unique_all(
                right_run_ids * (len(chunk) + 1) + left_run_ids
            )
            is_repeated[rows, column] = counts[inverse_indices] > 1
            if len(salted_rows := rows[first_indices][is_salted[rows[first_indices]]]):
                starts = frame_starts[salted_rows] + column
                windows = matrix_to_binary_array(
                    frames[salted_rows, column : column + length]
                )
                yield _build_span_batch(
                    chunk, salted_rows, starts, starts + length, windows
                )

        rows, boundaries = np.nonzero(
            np.diff(is_repeated, axis=1, prepend=False, append=False)
        )
        boundaries = frame_starts[rows] + boundaries
        yield _build_span_batch(
            chunk, rows[::2], boundaries[::2], boundaries[1::2] - 1 + length
        )
        yield _get_confirmed_spans(chunk)


def _ranks_and_common_prefixes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and, per rank, the LCP length with the preceding sorted row."""
    strings, width = np.ascontiguousarray(strings), strings.shape[1]
    order = strings.view(f"S{width}").ravel().argsort(kind="stable")
    mismatches = np.ones((len(order), width + 1), bool)
    mismatches[1:, :width] = strings[order[1:]] != strings[order[:-1]]
    return order.argsort(), mismatches.argmax(axis=1)


def _get_confirmed_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    rows = np.flatnonzero(chunk["run"].to_numpy())
    offset, before, after, run = (
        chunk[column].to_numpy()[rows] for column in POSITION_COLUMNS
    )
    return _build_span_batch(chunk, rows, offset - before, offset + after + run)


def _build_span_batch(
    chunk: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    windows: pa.Array | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": chunk["key"].take(rows),
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
            "window": pa.nulls(len(rows), pa.binary()) if windows is None else windows,
        }
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_bytes(batches, 4 * MEGABYTE):
        texts = chunk["text"].to_pylist()
        merged_spans = [
            _merge_spans(spans or []) for spans in chunk["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(merged_spans, _SPANS_TYPE),
                "kept": pa.array(
                    map(_get_bytes_outside_spans, texts, merged_spans), pa.binary()
                ),
            }
        )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def _get_bytes_outside_spans(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(boundary for run in runs for boundary in run), len(text)]
    return b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
