import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import to_multiset, get_max_broadcast_rows
from tierforge.llm.components import connected_components
from tierforge.llm.hamming_search import (
    allocate_thresholds,
    find_hamming_pairs,
    group_correlated_bits,
    choose_partition_count,
)
from tierforge.llm.simhash import drop_near_duplicates, find_near_duplicates
from tierforge.llm.workspace import Workspace


def compute_fingerprint_reference(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicates_reference(rows):
    fingerprints = [compute_fingerprint_reference(text) for _, text in rows]
    components = list(range(len(rows)))
    for i, j in product(range(len(rows)), repeat=2):
        if (
            components[i] != components[j]
            and (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
        ):
            components = [
                components[i] if component == components[j] else component
                for component in components
            ]
    for (doc_id, _), fingerprint, doc_component in zip(rows, fingerprints, components):
        ids = [
            row[0]
            for row, component in zip(rows, components)
            if component == doc_component and row[0] is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def make_near_duplicate_rows():
    """Return rows containing a chain of successive small edits and a large near-duplicate cluster."""
    rng = random.Random(13)
    texts = [generate_text(rng, 500)]
    cluster_text = generate_text(rng, 300)
    for _ in range(60):
        texts.append(replace_random_words(rng, texts[-1], 1))
    texts += [replace_random_words(rng, cluster_text, n % 3) for n in range(90)] + [
        "One Two",
        "one\ttwo ",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(40_000)]


def test_components_match_brute_force_reference(spark):
    rows = make_near_duplicate_rows()
    actual = find_near_duplicates(table(spark, rows)).collect()
    assert to_multiset(
        (n, bits % 2**64, root) for n, bits, root in actual
    ) == to_multiset(find_near_duplicates_reference(rows))


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = make_near_duplicate_rows()
    docs = table(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    representatives = {
        row for row in find_near_duplicates_reference(rows) if row[0] == row[2]
    }
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        row[:1] for row in representatives
    )


def test_broadcasts_no_rows_without_near_duplicates(spark):
    rng = random.Random(17)
    rows = [(n, generate_text(rng, 30)) for n in range(200)]
    actual = []
    docs = table(spark, rows)
    assert (
        get_max_broadcast_rows(
            spark, lambda: actual.extend(find_near_duplicates(docs).collect())
        )
        == 0
    )
    assert to_multiset(
        (n, bits % 2**64, root) for n, bits, root in actual
    ) == to_multiset(find_near_duplicates_reference(rows))


def test_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_hamming_search_finds_all_pairs_among_skewed_fingerprints(spark, distance):
    rng = np.random.default_rng(14)
    centroids = rng.random((3, 64)) < 0.5
    bits = centroids[rng.integers(3, size=500)] ^ (
        rng.random((500, 64)) < np.linspace(0, 0.1, 64)
    )
    fingerprints = np.unique(np.packbits(bits).view(np.int64))
    hamming_distances = np.bitwise_count(
        (fingerprints[:, None] ^ fingerprints).view(np.uint64)
    )
    expected = {
        (fingerprints[i], fingerprints[j])
        for i, j in np.argwhere(hamming_distances <= distance)
        if i > j
    }
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    assert (
        set(
            to_multiset(
                find_hamming_pairs(
                    fingerprints_df, distance, Workspace(spark), tile_size=8
                )
            )
        )
        == expected
    )


def test_allocates_minimum_cost_valid_thresholds():
    costs = list(np.random.default_rng(15).random((3, 50, 6)).cumsum(axis=2))
    candidates = [
        thresholds
        for thresholds in product(range(-1, 5), repeat=3)
        if sum(thresholds) == 4 - 3 + 1
    ]
    for row, chosen in enumerate(allocate_thresholds(costs).T):
        total_costs = {
            thresholds: sum(c[row, t + 1] for c, t in zip(costs, thresholds))
            for thresholds in candidates
        }
        assert tuple(chosen) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    bit_groups = np.arange(64) % 4
    partitions = group_correlated_bits(
        (bit_groups[:, None] == bit_groups).astype(float), 4
    )
    assert sorted(map(sorted, partitions)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_large_corpus_uses_wider_bit_partitions():
    assert [choose_partition_count(count, 4) for count in (0, 10**6, 10**10)] == [
        3,
        3,
        2,
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(16)
    chain = rng.sample(range(-500, 500), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1000, 1500)),
        (7000, 7000),
    ]
    src, dst = zip(*rng.sample(edges, len(edges)))
    edges_df = spark.createDataFrame(pa.table({"one": src, "other": dst}))
    expected = [(n, -500) for n in range(-499, 500)]
    expected += [(n, 1000) for n in [*range(1001, 1500), 2000]]
    assert to_multiset(connected_components(edges_df, Workspace(spark))) == to_multiset(
        expected
    )
