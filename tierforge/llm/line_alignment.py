"""Line deduplication by aligning each document with the earlier documents that it overlaps.

This removes the same lines as aligning against every earlier document would. A common block
consists of short runs of lines present in both documents, so only documents that share a run are
candidate pairs. A document is aligned with the first document containing each run, then with other
earlier documents containing it until no line of that run remains. Pairs are aligned on line hashes,
so the text is shuffled only once, when the common blocks are removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_sort,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tierforge.llm.batches import Batches, lengths_to_offsets, expand_counts
from tierforge.llm.corpus import (
    KEY_FIELD_DDL,
    document_key,
    select_keyed_texts,
    evaluate_once,
)
from tierforge.llm.patience import find_common_blocks
from tierforge.llm.workspace import Workspace, broadcast_if_small

_WHITESPACE = " \t\r\n"
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_ROUND_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for detecting overlap between documents.

    A common block is removed if its lines total at least ``min_block_chars`` characters, which
    preserves headings and stock phrases. A run of lines is rare if it occurs at most ``rare_count``
    times. If aligning with its first source does not remove a run, the remaining sources are tried
    in a single round for a rare run, or in rounds of increasing size for a frequent one. This only
    affects how the work is batched, not which lines are removed.
    """

    min_block_chars: int = 100
    rare_count: int = 50


def dedup_lines(docs: DataFrame, config: OverlapConfig = OverlapConfig()) -> DataFrame:
    """Remove from each document the blocks of lines that align with a document with a smaller id.

    Returns one row per input row: doc_id, text (after removal), n_lines, n_removed_lines and
    blocks. Each block has zero-based start and exclusive stop line numbers, and the source_id of
    the matching document. Text is split on line feeds, and lines are compared by 64-bit hash and
    length after trimming whitespace. A line is never removed from the first document containing it.

    Null text is returned as an empty string. Rows with a null id are left intact, and rows with the
    same id are not compared with each other. Duplicate rows get the same result. Long texts are
    aligned without truncation. Other columns are ignored, and empty input produces empty output.
    """
    docs_with_blocks = select_keyed_texts(docs).join(
        _find_aligned_blocks(docs, config), "key", "left"
    )
    return docs_with_blocks.select(
        "key.doc_id",
        _remove_lines(col("text"), col("removed")).alias("text"),
        F.size(split("text", "\n")).cast("long").alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed_lines"),
        coalesce("blocks", F.array()).alias("blocks"),
    )


def drop_repeated_lines(
    docs: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, preserving all columns of ``docs``.

    Documents with no non-blank lines left after removal are dropped. Documents with nothing removed
    are returned unchanged, even if their text is null or empty.
    """
    blocks = _find_aligned_blocks(docs, config)
    text = _remove_lines(docs["text"], blocks["removed"]).alias("text")
    return (
        docs.join(blocks, document_key(docs) == blocks["key"], "left")
        .filter(~blocks["emptied"].eqNullSafe(True))
        .select(
            *(text if name == "text" else docs[f"`{name}`"] for name in docs.columns)
        )
    )


def _find_aligned_blocks(docs: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return key, blocks, removed (line numbers) and emptied per document with lines to remove."""
    workspace = Workspace(docs.sparkSession)
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE)))
    hashed_docs = workspace.store(
        select_keyed_texts(docs.filter(docs["doc_id"].isNotNull()))
        .select("key", lines.alias("lines"))
        .select(
            "key",
            transform("lines", lambda line: xxhash64(line)).alias("hashes"),
            transform("lines", lambda line: F.length(line)).alias("sizes"),
        )
        .dropDuplicates(["key"])
    )
    runs = _find_shared_runs(hashed_docs, config, workspace)
    duplicate_runs = runs.filter(col("source.doc_id") < col("key.doc_id"))
    aligned = workspace.store(_align_pairs(duplicate_runs, hashed_docs, config))
    pending = workspace.store(
        _filter_uncovered_runs(duplicate_runs.drop("source"), aligned)
    )
    if not pending.isEmpty():
        aligned = _align_remaining_sources(
            aligned, pending, runs, hashed_docs, config, workspace
        )
    blocks = array_sort(collect_set(struct("start", "stop", "source_id")))
    line_numbers = transform(
        "blocks", lambda block: sequence(block.start, block.stop - 1)
    )
    remaining_sizes = _remove_at_positions(col("sizes"), col("removed"))
    removals = workspace.store(
        aligned.groupBy("key")
        .agg(blocks.alias("blocks"))
        .withColumn("removed", array_distinct(flatten(line_numbers)))
        .join(hashed_docs, "key")
        .select(
            "key",
            "blocks",
            "removed",
            forall(remaining_sizes, lambda size: size == 0).alias("emptied"),
        )
    )
    # The result grows with the corpus, so never broadcast it. A hash join avoids sorting the texts.
    return removals.hint("shuffle_hash")


def _find_shared_runs(
    hashed_docs: DataFrame, config: OverlapConfig, workspace: Workspace
) -> DataFrame:
    """Find every occurrence of the runs that appear under more than one document id.

    Returns run, key, start, stop, occurrences and source (the first document containing the run).
    """
    runs = hashed_docs.mapInArrow(
        partial(_hash_shortest_runs, min_chars=max(config.min_block_chars, 1)),
        f"{KEY_FIELD_DDL}, run long, start int, stop int",
    )
    shared_runs = workspace.store(
        runs.groupBy("run")
        .agg(
            F.min("key").alias("source"),
            F.max("key.doc_id").alias("last_id"),
            count("*").alias("occurrences"),
        )
        .filter("source.doc_id < last_id")
        .drop("last_id")
    )
    return workspace.store(runs.join(shared_runs.hint("shuffle_hash"), "run"))


def _hash_shortest_runs(batches: Batches, min_chars: int) -> Iterator[pa.RecordBatch]:
    """Hash the shortest runs of at least ``min_chars`` characters that start or end at each line.

    In any block of that size, every line is covered by one such run within the block. A hash
    collision only adds an extra candidate pair to align.
    """
    for batch in batches:
        row_indices, line_numbers = expand_counts(
            batch["sizes"].value_lengths().to_numpy()
        )
        offsets, num_lines = lengths_to_offsets(
            batch["sizes"].flatten().to_numpy()
        ), len(row_indices)
        lines = np.arange(num_lines)
        ends = offsets.searchsorted(offsets[:-1] + min_chars) - 1
        starts = offsets.searchsorted(offsets[1:] - min_chars, "right") - 1
        forward = ends < num_lines
        backward = (starts >= 0) & (ends[starts] != lines)
        bounds = np.hstack(
            [[lines[forward], ends[forward]], [starts[backward], lines[backward]]]
        )
        first, last = bounds[:, row_indices[bounds[0]] == row_indices[bounds[1]]]
        powers, inverses = (
            np.full(
                num_lines, pow(_ROLLING_HASH_BASE, sign, 1 << 64), np.uint64
            ).cumprod()
            for sign in (1, -1)
        )
        terms = batch["hashes"].flatten().to_numpy().view(np.uint64) * powers
        sums = terms.cumsum()
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices[first]),
                "run": (
                    (sums[last] - sums[first] + terms[first]) * inverses[first]
                ).view(np.int64),
                "start": pa.array(line_numbers[first], pa.int32()),
                "stop": pa.array(line_numbers[last] + 1, pa.int32()),
            }
        )


def _filter_uncovered_runs(runs: DataFrame, aligned: DataFrame) -> DataFrame:
    """Return the ``runs`` with a line not covered by any ``aligned`` block of their document."""
    blocks = aligned.select("key", "start", col("stop").alias("block_stop"))
    window = Window.partitionBy("key").orderBy("start")
    prev_max_stop = F.max("block_stop").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.unionByName(blocks, allowMissingColumns=True)
        .withColumn("after_gap", col("start") > coalesce(prev_max_stop, lit(-1)))
        .withColumn("stretch", count_if("after_gap").over(window))
        .withColumn(
            "deleted_to", F.max("block_stop").over(Window.partitionBy("key", "stretch"))
        )
        .filter(col("stop") > coalesce("deleted_to", lit(0)))
        .select(*runs.columns)
    )


def _align_remaining_sources(
    aligned: DataFrame,
    pending: DataFrame,
    runs: DataFrame,
    hashed_docs: DataFrame,
    config: OverlapConfig,
    workspace: Workspace,
) -> DataFrame:
    """Extend ``aligned`` until each ``pending`` run is covered or has no earlier source to try.

    A run's sources are assigned to rounds by hash, which avoids sorting them for frequent runs.
    """
    run_hashes = workspace.store(pending.select("run").distinct())
    occurrences = runs.join(broadcast_if_small(run_hashes), "run")
    hashed_docs = workspace.store(
        hashed_docs.join(occurrences.hint("shuffle_hash"), "key", "left_semi")
    )
    sources = workspace.store(
        occurrences.join(_compute_alignment_signatures(hashed_docs, workspace), "key")
        .groupBy("run", "occurrences", "shape")
        .agg(F.min("key").alias("source"))
        .select(
            "run", "source", pmod(xxhash64("source"), col("occurrences")).alias("turn")
        )
    )
    start, stop = 0, max(config.rare_count, 1)
    while not pending.isEmpty():
        round_sources = sources.filter(col("turn").between(start, stop - 1))
        pairs = pending.select("key", "run").distinct().join(round_sources, "run")
        candidate_pairs = pairs.filter(col("source.doc_id") < col("key.doc_id"))
        aligned = aligned.union(
            workspace.store(_align_pairs(candidate_pairs, hashed_docs, config))
        )
        pending = pending.filter(col("occurrences") > stop)
        if not pending.isEmpty():
            pending = workspace.store(_filter_uncovered_runs(pending, aligned))
        start, stop = stop, stop * _ROUND_GROWTH_FACTOR
    return aligned


def _compute_alignment_signatures(
    hashed_docs: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute an alignment signature (``shape``) for each document key.

    Documents that differ only in lines no other document contains have the same signature. Any
    third document aligns with all of them identically, so the first can represent the group.
    """
    lines = hashed_docs.select(
        "key",
        F.size("sizes").alias("n_lines"),
        posexplode(arrays_zip("hashes", "sizes")).alias("number", "line"),
    ).withColumn("line", xxhash64("line"))
    key_hash = xxhash64("key")
    shared_lines = workspace.store(
        lines.groupBy("line")
        .agg((F.min(key_hash) < F.max(key_hash)).alias("shared"))
        .filter("shared")
        .select("line")
    )
    positional_hashes = array_sort(collect_list(xxhash64("n_lines", "number", "line")))
    return (
        lines.join(broadcast_if_small(shared_lines), "line")
        .groupBy("key")
        .agg(xxhash64(positional_hashes).alias("shape"))
    )


def _align_pairs(
    pairs: DataFrame, hashed_docs: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Align each (key, source) pair and return the blocks to remove: key, source_id, start, stop."""
    return (
        pairs.select("key", "source")
        .repartition("key")
        .distinct()
        .join(hashed_docs, "key")
        .join(hashed_docs.toDF("source", "source_hashes", "source_sizes"), "source")
        .mapInArrow(
            partial(_align_batches, min_chars=config.min_block_chars),
            f"{KEY_FIELD_DDL}, source_id long, start int, stop int",
        )
    )


def _align_batches(batches: Batches, min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, starts, stops = [], [], []
        columns = batch.select(
            ["hashes", "sizes", "source_hashes", "source_sizes"]
        ).columns
        for row_index, fields in enumerate(zip(*columns)):
            hashes, sizes, *source = (
                field.values.to_numpy().tolist() for field in fields
            )
            for start, _, length in find_common_blocks(
                list(zip(hashes, sizes)), list(zip(*source))
            ):
                if sum(sizes[start : start + length]) >= max(min_chars, 1):
                    row_indices.append(row_index)
                    starts.append(start)
                    stops.append(start + length)
        pairs = batch.select(["key", "source"]).take(pa.array(row_indices, pa.int32()))
        yield pa.record_batch(
            {
                "key": pairs["key"],
                "source_id": pairs["source"].field("doc_id"),
                "start": pa.array(starts, pa.int32()),
                "stop": pa.array(stops, pa.int32()),
            }
        )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    remaining_text = array_join(
        _remove_at_positions(split(text, "\n"), line_numbers), "\n"
    )
    return when(line_numbers.isNull(), text).otherwise(remaining_text)


def _remove_at_positions(items: Column, positions: Column) -> Column:
    def select_remaining(array: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), F.size(array) - 1), positions
        )
        return transform(remaining_positions, lambda position: array[position])

    return evaluate_once(items, select_remaining)
