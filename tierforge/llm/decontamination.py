"""Benchmark decontamination of training documents with spaced seeds, using only Spark SQL.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it still
matches when a few words are substituted. Document and benchmark seeds are joined, and each hit is
verified by comparing the surrounding words. Only documents with a hit are tokenised a second time.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_remove,
    array_sort,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tierforge.llm.corpus import select_keyed_texts, evaluate_once, exclude_by_key
from tierforge.llm.workspace import Workspace, broadcast_if_small

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_BLOOM_FILTER_CELLS = 1 << 22


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class MatchTolerance:
    """Overlap criteria: ``window`` consecutive words with at most ``substitutions`` mismatches.

    A benchmark item shorter than the window must match exactly and in full. Items with fewer than
    ``min_words`` words are ignored, since ordinary prose would match them. The masks are validated
    to detect every overlap, regardless of where the substitutions occur.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1101111", "110100111")

    def __post_init__(self):
        placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"No mask hits a window whose words {replaced} are replaced."
                )
        if not min(map(len, self.masks)) <= self.min_words <= self.window:
            raise ValueError(
                "The shortest item must hold a mask and not exceed the window."
            )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Find document spans that match items in ``benchmark`` (item_id, text).

    Returns doc_id, item_id, the span's start_word and stop_word (exclusive) in the document, and
    its number of substitutions. Words are lowercased runs of letters and digits, so punctuation and
    whitespace do not affect matching. Items with the same words are deduplicated, keeping the
    smallest id.
    """
    return _compute_overlaps(docs, benchmark, tolerance).select(
        "key.doc_id", "item_id", "start_word", "stop_word", "substitutions"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return doc_id, contaminated, item_ids and longest_overlap (in words) for each input row.

    Null and empty texts on either side never match, and an empty benchmark flags nothing. Long
    texts are searched in full. A row's result depends only on its text, even if its id is null or
    duplicated. An item with a null id still flags documents but is omitted from item_ids. Empty
    input produces empty output; other columns are ignored.
    """
    doc_overlaps = _compute_overlaps(docs, benchmark, tolerance).groupBy("key")
    doc_overlaps = doc_overlaps.agg(
        array_sort(collect_set("item_id")).alias("item_ids"),
        F.max(col("stop_word") - col("start_word")).alias("longest"),
    )
    return (
        select_keyed_texts(docs)
        .join(doc_overlaps, "key", "left")
        .select(
            "key.doc_id",
            col("longest").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("longest", lit(0)).alias("longest_overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    return exclude_by_key(docs, _compute_overlaps(docs, benchmark, tolerance))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    workspace = Workspace(docs.sparkSession)
    texts = select_keyed_texts(docs)
    items = workspace.store(
        benchmark.select("item_id", _extract_words(col("text")).alias("words"))
        .filter(size("words") >= tolerance.min_words)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("words"))
    )
    item_seeds = workspace.store(
        _generate_seeds(items.select("item", "words"), tolerance.masks).toDF(
            "item", "item_position", "seed"
        )
    )
    doc_seeds = _generate_seeds(
        texts.select("key", _extract_words(col("text")).alias("words")), tolerance.masks
    )
    # Hits with the same document-to-item offset belong to one passage, so verify them only once.
    hits = workspace.store(
        _apply_bloom_filter(doc_seeds, item_seeds)
        .join(item_seeds, "seed")
        .groupBy("key", "item", (col("position") - col("item_position")).alias("shift"))
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
    )
    overlaps = workspace.store(
        _verify_passages(
            _extract_candidate_passages(texts, hits, tolerance), items, tolerance
        )
    )
    workspace.release(items, item_seeds, hits)
    return overlaps


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _generate_seeds(df: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Explode (id, words) rows into (id, position, seed) for each position where a mask fits."""
    id_column = df.columns[0]
    hashes = col("hashes")
    position = col("position")
    seeds = [
        when(
            position + len(mask) <= size(hashes),
            xxhash64(
                lit(mask_index),
                *(hashes[position + offset] for offset in _get_mask_offsets(mask)),
            ),
        )
        for mask_index, mask in enumerate(masks)
    ]
    return (
        df.select(
            id_column, transform("words", lambda word: xxhash64(word)).alias("hashes")
        )
        .withColumn("position", explode(sequence(lit(0), size(hashes))))
        .select(id_column, "position", explode(array(*seeds)).alias("seed"))
        .filter(col("seed").isNotNull())
    )


def _apply_bloom_filter(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Drop nearly all document seeds that are absent from the benchmark, before any shuffle.

    The Bloom filter is a broadcast table of 64-bit cells. It has at most _BLOOM_FILTER_CELLS rows
    regardless of benchmark size, and produces no false negatives.
    """
    cell = pmod("seed", lit(_BLOOM_FILTER_CELLS))
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in (32, 40, 48)
        )
    )
    bloom_filter = item_seeds.groupBy(cell.alias("cell")).agg(
        bit_or(bits).alias("set_bits")
    )
    might_contain = (cell == col("cell")) & (bits.bitwiseAND(col("set_bits")) == bits)
    return doc_seeds.join(broadcast(bloom_filter), might_contain, "left_semi")


def _extract_candidate_passages(
    texts: DataFrame, hits: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Extract the words within one window of the hits as (key, item, shift, start, passage)."""

    def extract_passage(words: Column, hit: Column) -> Column:
        start = greatest(lit(0), hit.shift, hit.first - tolerance.window)
        passage_words = F.slice(words, start + 1, hit.last + tolerance.window - start)
        return struct(
            hit.item.alias("item"),
            hit.shift.alias("shift"),
            start.alias("start"),
            passage_words.alias("passage"),
        )

    candidate_docs = texts.join(
        broadcast_if_small(hits.select("key")), "key", "left_semi"
    )
    hits_by_doc = hits.groupBy("key").agg(
        collect_list(struct("item", "shift", "first", "last")).alias("hits")
    )
    passages = evaluate_once(
        _extract_words(col("text")),
        lambda words: transform("hits", lambda hit: extract_passage(words, hit)),
    )
    return candidate_docs.join(hits_by_doc, "key").select("key", inline(passages))


def _verify_passages(
    passages: DataFrame, items: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return the span from the first to the last window of each passage that matches its item."""
    width = least(size("words"), lit(tolerance.window))
    max_mismatches = when(width == tolerance.window, tolerance.substitutions).otherwise(
        0
    )
    item_words = F.slice("words", col("start") - col("shift") + 1, size("passage"))
    mismatch_flags = array_compact(zip_with("passage", item_words, lambda x, y: x != y))

    def count_mismatches(flags: Column, start: Column, length: Column) -> Column:
        return size(array_remove(F.slice(flags, start + 1, length), False))

    def find_matching_windows(flags: Column) -> Column:
        return F.filter(
            sequence(lit(0), size(flags)),
            lambda i: (i + width <= size(flags))
            & (count_mismatches(flags, i, width) <= max_mismatches),
        )

    def build_overlap(flags: Column, window_starts: Column) -> Column:
        start = array_min(window_starts)
        stop = array_max(window_starts) + width
        overlap = struct(
            (col("start") + start).alias("start_word"),
            (col("start") + stop).alias("stop_word"),
            count_mismatches(flags, start, stop - start).alias("substitutions"),
        )
        return when(start.isNotNull(), array(overlap))

    overlaps = evaluate_once(
        mismatch_flags,
        lambda flags: evaluate_once(
            find_matching_windows(flags), lambda starts: build_overlap(flags, starts)
        ),
    )
    return passages.join(items, "item").select("key", "item_id", inline(overlaps))
