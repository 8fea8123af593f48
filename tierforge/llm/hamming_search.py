"""All-pairs Hamming search over 64-bit fingerprints, using the generalised pigeonhole principle.

The bits are split into m partitions with thresholds that sum to ``distance - m + 1``. Two
fingerprints within the distance are then within the threshold of at least one partition; a
threshold of -1 skips the partition. Any such allocation finds every pair, so each fingerprint uses
its lowest-cost allocation. See Qin et al., "GPH: Similarity search in Hamming space" (2018).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tierforge.llm.batches import Batches
from tierforge.llm.workspace import Workspace, broadcast_if_small

FINGERPRINT_BITS = 64

# Approximate cost of shuffling and joining one probe, measured in candidate comparisons.
_PROBE_COST = 16
_HISTOGRAM_BITS = 8
_PROBES_PER_CHUNK = 1 << 18


def find_hamming_pairs(
    fingerprints: DataFrame, distance: int, workspace: Workspace, tile_size: int = 256
) -> DataFrame:
    """Pair each fingerprint with all smaller fingerprints within Hamming ``distance``.

    ``fingerprints`` must be distinct and already materialised. A pair may be emitted by more than
    one bit partition. Fingerprints with the same value in a bit partition are split into tiles of
    about ``tile_size``, which spreads skewed keys across many rows and tasks.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be between 0 and {FINGERPRINT_BITS - 1}.")
    partitions = fit_partitions(fingerprints, distance)
    probes = fingerprints.mapInArrow(
        partial(_generate_probes, partitions=partitions, distance=distance),
        "part int, slot long, fingerprint long",
    )
    tiles = _build_index_tiles(fingerprints, partitions, workspace, tile_size)

    def is_neighbour(candidate: Column) -> Column:
        query = col("fingerprint")
        return (candidate < query) & (
            bit_count(candidate.bitwiseXOR(query)) <= distance
        )

    join_condition = [
        probes.part == tiles.part,
        probes.slot == tiles.slot,
        exists("members", is_neighbour),
    ]
    # Spark estimates the probes' size from the fingerprints and would broadcast them, although they
    # have dozens of times as many rows. A sort-merge join holds neither side in memory.
    return probes.join(tiles.hint("merge"), join_condition).select(
        "fingerprint", explode(F.filter("members", is_neighbour)).alias("neighbour")
    )


@dataclass(frozen=True)
class BitPartition:
    """A set of bits probed together, split into groups small enough for exact histograms.

    ``nearby[g][v, d]`` is the fraction of fingerprints whose group g differs from v in d bits.
    """

    groups: list[np.ndarray]
    nearby: list[np.ndarray]
    population: int

    @property
    def bits(self) -> list[int]:
        """The bit positions in this partition."""
        return np.concatenate(self.groups).tolist()

    @property
    def mask(self) -> int:
        """The partition's bitmask as a signed 64-bit integer."""
        return int(np.uint64(sum(1 << bit for bit in self.bits)).view(np.int64))

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` bits of this partition."""
        bit_values = [1 << bit for bit in self.bits]
        masks = [
            sum(subset)
            for n in range(threshold + 1)
            for subset in combinations(bit_values, n)
        ]
        return np.array(masks, np.uint64).view(np.int64)

    def costs(self, bits: np.ndarray, distance: int) -> np.ndarray:
        """Estimate each fingerprint's search cost for thresholds from -1 to ``distance``.

        Candidate counts are estimated by convolving the groups' histograms, assuming independence.
        """
        probs = np.zeros((len(bits), distance + 1))
        probs[:, 0] = 1
        for group, distance_table in zip(self.groups, self.nearby):
            group_probs = distance_table[_values(bits, group)]
            prev_probs = probs.copy()
            for d in range(distance + 1):
                probs[:, d] = (prev_probs[:, : d + 1] * group_probs[:, d::-1]).sum(
                    axis=1
                )
        probe_counts = np.array(
            [comb(len(self.bits), d) for d in range(distance + 1)], float
        )
        total_costs = np.cumsum(
            self.population * probs + _PROBE_COST * probe_counts, axis=1
        )
        return np.insert(total_costs, 0, 0, axis=1)


def fit_partitions(fingerprints: DataFrame, distance: int) -> list[BitPartition]:
    """Fit bit partitions and histograms using two fixed-size aggregations over all fingerprints."""
    population = fingerprints.count()
    cooccurrence = _sum_over_fingerprints(
        fingerprints,
        (FINGERPRINT_BITS, FINGERPRINT_BITS),
        lambda bits: bits.T @ bits.astype(float),
    )
    joint_probs = cooccurrence / max(population, 1)
    covariance = joint_probs - np.outer(np.diag(joint_probs), np.diag(joint_probs))
    stddev = np.sqrt(np.diag(covariance)) + 1e-9
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    layout = [
        np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))
        for bits in group_correlated_bits(
            correlation, choose_partition_count(population, distance)
        )
    ]

    groups = [group for part in layout for group in part]
    values = np.arange(1 << _HISTOGRAM_BITS)
    histograms = _sum_over_fingerprints(
        fingerprints,
        (len(groups), len(values)),
        lambda bits: [
            np.bincount(_values(bits, group), minlength=len(values)) for group in groups
        ],
    )
    is_at_distance = np.bitwise_count(values[:, None] ^ values)[..., None] == np.arange(
        distance + 1
    )
    distance_tables = iter(
        np.tensordot(histograms / max(population, 1), is_at_distance, axes=1)
    )
    return [
        BitPartition(part, [next(distance_tables) for _ in part], population)
        for part in layout
    ]


def choose_partition_count(population: int, distance: int) -> int:
    """Choose a bit partition count that keeps thresholds near 1, or near 2 if that is cheaper.

    Fewer partitions are wider, so they need more probes but produce far fewer false positives.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        budget = distance + 1
        allocations = [
            budget // num_partitions + (i < budget % num_partitions)
            for i in range(num_partitions)
        ]
        num_probes = sum(comb(width, d) for units in allocations for d in range(units))
        return num_probes * (_PROBE_COST + population / 2**width)

    return min(distance // 2 + 1, distance // 3 + 1, key=estimate_cost)


def group_correlated_bits(
    correlation: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Split the bits evenly, greedily adding to each partition the bit most correlated with it.

    This concentrates data skew in a few partitions, which threshold allocation can then avoid.
    """
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for split in np.array_split(unassigned, num_partitions):
        selected = []
        for _ in split:
            scores = correlation[np.ix_(unassigned, selected or unassigned)].sum(axis=1)
            selected.append(unassigned.pop(scores.argmax()))
        partitions.append(selected)
    return partitions


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed by partition and fingerprint.

    Thresholds start at -1, and each increment uses one unit of a ``distance + 1`` budget that must
    be fully allocated. Dynamic programming tracks the minimum cost of allocating each number of
    units to the partitions processed so far.
    """
    num_rows, num_options = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = [
            min_costs[:, units::-1] + cost[:, : units + 1]
            for units in range(num_options)
        ]
        choices.append(np.column_stack([total.argmin(axis=1) for total in totals]))
        min_costs = np.column_stack([total.min(axis=1) for total in totals])
    remaining = np.full(num_rows, num_options - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _generate_probes(
    batches: Batches, partitions: list[BitPartition], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints, bits = batch["fingerprint"].to_numpy(), _unpack_fingerprint_bits(
            batch
        )
        thresholds = allocate_thresholds(
            [partition.costs(bits, distance) for partition in partitions]
        )
        for partition_index, partition in enumerate(partitions):
            for threshold in np.setdiff1d(thresholds[partition_index], [-1]):
                queries = fingerprints[thresholds[partition_index] == threshold]
                flip_masks = partition.flips(threshold)
                for chunk in np.array_split(
                    queries, len(queries) * len(flip_masks) // _PROBES_PER_CHUNK + 1
                ):
                    slots = ((chunk & partition.mask)[:, None] ^ flip_masks).ravel()
                    yield pa.record_batch(
                        {
                            "part": np.full(len(slots), partition_index, np.int32),
                            "slot": slots,
                            "fingerprint": np.repeat(chunk, len(flip_masks)),
                        }
                    )


def _build_index_tiles(
    fingerprints: DataFrame,
    partitions: list[BitPartition],
    workspace: Workspace,
    size: int,
) -> DataFrame:
    """Build an inverted index from part and slot (the partition's bit values) to fingerprints.

    Skewed slots are salted into tiles of about ``size`` members to bound the size of each row.
    """
    slots = [
        col("fingerprint").bitwiseAND(lit(part.mask).cast("long"))
        for part in partitions
    ]
    members = fingerprints.select("*", posexplode(array(*slots)).alias("part", "slot"))
    tile_counts = members.groupBy("part", "slot").agg(
        ceil(count("*") / size).alias("tiles")
    )
    skewed_slots = broadcast_if_small(workspace.store(tile_counts.filter("tiles > 1")))
    return workspace.store(
        members.join(skewed_slots, ["part", "slot"], "left")
        .withColumn("tile", pmod(xxhash64("fingerprint"), col("tiles")))
        .repartition("part", "slot", "tile")
        .groupBy("part", "slot", "tile")
        .agg(collect_list("fingerprint").alias("members"))
    )


def _sum_over_fingerprints(
    fingerprints: DataFrame, shape: tuple[int, int], batch_func
) -> np.ndarray:
    """Sum the matrices that ``batch_func`` computes from each batch of fingerprint bits."""

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_func(_unpack_fingerprint_bits(batch)) for batch in batches),
            np.zeros(shape),
        )
        yield pa.record_batch({"cell": np.arange(total.size), "amount": total.ravel()})

    total = np.zeros(shape)
    partial_sums = fingerprints.mapInArrow(sum_partition, "cell long, amount double")
    for cell, amount in partial_sums.groupBy("cell").sum("amount").collect():
        total.flat[cell] = amount
    return total


def _unpack_fingerprint_bits(batch: pa.RecordBatch) -> np.ndarray:
    packed = batch["fingerprint"].to_numpy().view(np.uint8)
    return np.unpackbits(packed, bitorder="little").reshape(-1, FINGERPRINT_BITS)


def _values(bits: np.ndarray, group: np.ndarray) -> np.ndarray:
    return np.packbits(bits[:, group], axis=1, bitorder="little").ravel()
