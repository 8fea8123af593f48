"""Exact deduplication by deterministic naming, which is unaffected by content hash collisions.

Texts are split into blocks, which are sorted to give equal blocks the same integer id (the ``name``
column). Adjacent ids are then paired and the pairs are assigned ids the same way, halving each
document until one id is left. Two documents end with the same id at the same level if and only if
their bytes are equal.

The texts are shuffled once. Each later level shuffles half as many integers as the previous one.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    row_number,
    sha2,
    shiftright,
    when,
    xxhash64,
)

from tierforge.llm.batches import (
    MEGABYTE,
    Batches,
    split_bytes,
    expand_counts,
    flatten_bytes,
    chunk_by_bytes,
)
from tierforge.llm.corpus import KEY_FIELD_DDL, select_keyed_texts
from tierforge.llm.workspace import Workspace

_ID_BITS_PER_PARTITION = 36


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept.

    Returns one row per input row: doc_id, keep_id, group_size, kept, and text_sha256 as a stable
    identifier for the text. Null and empty texts form one group. Duplicate rows all count towards
    group_size, and at most one of them is kept. A null id is kept only if its group has no non-null
    id. Each doubling of text length adds one level. Empty input produces empty output; other
    columns are ignored.
    """
    workspace = Workspace(docs.sparkSession)
    texts = select_keyed_texts(docs)
    occurrence = row_number().over(Window.partitionBy("key").orderBy("text_sha256"))
    text_ids = workspace.store(
        texts.select("key", sha2("text", 256).alias("text_sha256"))
        .join(assign_text_ids(texts, block_bytes, workspace), "key")
        .select(
            "key.doc_id", "level", "name", "text_sha256", occurrence.alias("repeat")
        )
    )
    groups = workspace.store(
        text_ids.groupBy("level", "name").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (col("repeat") == 1)
    return text_ids.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def assign_text_ids(
    texts: DataFrame, block_bytes: int, workspace: Workspace
) -> DataFrame:
    """Assign each distinct key a (level, name) pair that uniquely identifies its text."""
    if block_bytes < 1:
        raise ValueError("A block needs at least one byte.")
    values = texts.mapInArrow(
        partial(_split_into_blocks, size=block_bytes),
        f"{KEY_FIELD_DDL}, position long, last long, value binary",
    )
    finished = []
    while True:
        value_ids = _assign_value_ids(values, workspace)
        level = lit(len(finished)).alias("level")
        finished.append(value_ids.filter("last = 0").select("key", level, "name"))
        unfinished = value_ids.filter("last > 0")
        if unfinished.isEmpty():
            return reduce(DataFrame.union, finished).dropDuplicates(["key"])
        values = _pair_adjacent_ids(unfinished)


def _split_into_blocks(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_bytes(batches, 4 * MEGABYTE):
        data, offsets = flatten_bytes(chunk["text"])
        block_counts = np.maximum(1, -(-np.diff(offsets) // size))
        row_indices, positions = expand_counts(block_counts)
        yield pa.record_batch(
            {
                "key": chunk["key"].take(row_indices),
                "position": positions,
                "last": block_counts[row_indices] - 1,
                "value": split_bytes(
                    data, np.append(offsets[row_indices] + positions * size, len(data))
                ),
            }
        )


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ids into one value, encoding an unpaired last id on its own."""
    left, right = (
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    parent_positions = [
        shiftright(column, 1).alias(column) for column in ("position", "last")
    ]
    pair = concat_ws(",", F.hex(left), F.hex(right)).cast("binary")
    return value_ids.groupBy("key", *parent_positions).agg(pair.alias("value"))


def _assign_value_ids(values: DataFrame, workspace: Workspace) -> DataFrame:
    """Replace each value with an integer id shared only by equal values.

    The checksum is used only for partitioning and sorting, which keeps the range bounds small. A
    frequent value may span many partitions and get a different id in each. Every partition
    therefore also emits its boundary values, whose ids are reconciled through a lookup table of
    two rows per partition.
    """
    partitioned = values.withColumn("checksum", xxhash64("value")).repartitionByRange(
        "checksum", xxhash64("key", "position")
    )
    local_ids = workspace.store(
        partitioned.sortWithinPartitions("checksum", "value").mapInArrow(
            _assign_run_ids,
            f"{KEY_FIELD_DDL}, position long, last long, name long, end_value binary",
        )
    )
    canonical_ids = local_ids.filter(col("end_value").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("end_value")).alias("unified")
    )
    return (
        local_ids.filter(col("end_value").isNull())
        .join(broadcast(canonical_ids), "name", "left")
        .select("key", "position", "last", coalesce("unified", "name").alias("name"))
    )


def _assign_run_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Assign ids to runs of equal values in a sorted partition, then emit its boundary runs."""
    last_id = TaskContext.get().partitionId() << _ID_BITS_PER_PARTITION
    last_value, boundary_runs = None, []
    for chunk in chunk_by_bytes(batches, 4 * MEGABYTE, "value"):
        values = chunk["value"]
        value_changed = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(values[0].as_py() != last_value, value_changed)
        run_ids = last_id + np.cumsum(is_run_start)
        last_id = run_ids[-1]
        last_value = values[-1].as_py()
        chunk_with_ids = chunk.append_column("name", pa.array(run_ids))
        runs = pa.concat_batches([*boundary_runs, chunk_with_ids.filter(is_run_start)])
        checksums = runs["checksum"].to_numpy()
        boundary_runs = [
            runs.filter((checksums == checksums[0]) | (checksums == checksums[-1]))
        ]
        yield _build_output_batch(
            chunk_with_ids, pa.nulls(len(chunk_with_ids), values.type)
        )
    for runs in boundary_runs:
        yield _build_output_batch(runs, runs["value"])


def _build_output_batch(
    batch: pa.RecordBatch, boundary_values: pa.Array
) -> pa.RecordBatch:
    return batch.select(["key", "position", "last", "name"]).append_column(
        "end_value", boundary_values
    )
