"""Near-duplicate detection using SimHash fingerprints.

Texts are read once and never shuffled. The search runs over distinct fingerprints, so a group of
exact duplicates costs no more to search than a single document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tierforge.llm.batches import MEGABYTE, Batches, chunk_by_bytes
from tierforge.llm.components import connected_components
from tierforge.llm.corpus import (
    KEY_FIELD_DDL,
    document_key,
    select_keyed_texts,
    exclude_by_key,
)
from tierforge.llm.hamming_search import FINGERPRINT_BITS, find_hamming_pairs
from tierforge.llm.workspace import Workspace, broadcast_if_small

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in ``words`` and maximum Hamming ``distance`` between matching fingerprints."""

    words: int = 4
    distance: int = 4


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: doc_id, fingerprint and component_id, the smallest id in the
    component. Null, empty and blank texts have fingerprint zero and are matched like any other
    text. Long texts are hashed in full. Rows that share an id are matched on their own texts, and
    duplicate rows get the same result. A row with a null id can connect other rows but never
    supplies the component id, which is null only if all ids in the component are null. Empty input
    yields empty output; other columns are ignored.
    """
    return _assign_components(docs, config).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`find_near_duplicates`.

    The row with the smallest id is kept, with ties broken by the smaller text digest. Among
    duplicate rows, an arbitrary one is kept.
    """
    duplicate_keys_df = Workspace(docs.sparkSession).store(
        _assign_components(docs, config)
        .groupBy("key", (col("key") == col("leader")).alias("leads"))
        .count()
        .filter("count > 1 OR NOT leads")
    )
    duplicate_leaders_df = broadcast_if_small(
        duplicate_keys_df.filter("leads").select("key")
    )
    deduplicated_leaders_df = (
        docs.select(document_key(docs).alias("key"), struct("*").alias("row"))
        .join(duplicate_leaders_df, "key", "left_semi")
        .dropDuplicates(["key"])
    )
    return exclude_by_key(docs, duplicate_keys_df).union(
        deduplicated_leaders_df.select("row.*")
    )


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_size`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for _ in range(0, len(words), _SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's key, fingerprint and leader (the key of its component's representative)."""

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_bytes(batches, 4 * MEGABYTE):
            texts = chunk["text"].cast(pa.binary()).to_pylist()
            fingerprints = [fingerprint(text, config.words) for text in texts]
            yield pa.record_batch({"key": chunk["key"], "fingerprint": fingerprints})

    if config.words < 1:
        raise ValueError("A shingle needs at least one word.")
    workspace = Workspace(docs.sparkSession)
    fingerprints_df = workspace.store(
        select_keyed_texts(docs).mapInArrow(
            fingerprint_batches, f"{KEY_FIELD_DDL}, fingerprint long"
        )
    )
    # Each fingerprint expands to dozens of probes, so input size is a poor guide to parallelism.
    distinct_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .repartition(workspace.partitions)
    )
    edges_df = find_hamming_pairs(
        workspace.store(distinct_df), config.distance, workspace
    )
    roots_df = connected_components(edges_df, workspace).toDF("fingerprint", "root")
    components_df = fingerprints_df.join(roots_df, "fingerprint", "left")
    components_df = workspace.store(
        components_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    leaders_df = workspace.store(
        components_df.groupBy("root").agg(min_key.alias("leader"))
    )
    # Most components are singletons, so use a sort-merge join instead of broadcasting the leaders.
    return components_df.join(leaders_df.hint("merge"), "root")
