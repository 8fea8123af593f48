"""An interpolated modified Kneser-Ney language model, following Chen and Goodman (1998).

Spark counts words, then the highest-order n-grams, and derives each lower order from the one above
without pruning. Each order is stored as sorted hash arrays in the shared folder, so scoring is a
single pass over the texts with no shuffle, and the model is never collected or broadcast.

Texts are ASCII-lowercased and split on ASCII whitespace, and an end token is appended to each.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tierforge.llm.batches import MEGABYTE, Batches, lengths_to_offsets, chunk_by_bytes
from tierforge.llm.corpus import texts
from tierforge.llm.hash_arrays import HashArrays, is_mounted
from tierforge.llm.ngram_counts import (
    NGRAMS_PER_CHUNK,
    ShardedCounter,
    hash_columns,
    iter_shard_counts,
)
from tierforge.llm.workspace import Workspace

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_UNKNOWN, _START, _FIRST_WORD = range(3)
_TEXT_BYTES_PER_CHUNK = 3 * MEGABYTE
# Each lower-order n-gram stores five values: its continuation count (distinct preceding words) and,
# as a context, the total count of its extensions and how many have a count of 1, 2, and 3 or more.
_LOWER_ORDER_VALUES = 5


@dataclass(frozen=True)
class CountTable:
    """Stored counts, their total, and the number of entries with a count of 1, 2, 3, 4 and 5+."""

    arrays: HashArrays
    total: int
    counts_of_counts: tuple[int, ...]

    @property
    def distinct(self) -> int:
        """The number of entries with a nonzero count."""
        return sum(self.counts_of_counts)

    @property
    def discounts(self) -> tuple[float, ...]:
        """The discounts for counts of 1, 2 and 3+, or fallbacks if there is no valid estimate."""
        n = self.counts_of_counts
        if not all(n[:4]):
            return FALLBACK_DISCOUNTS
        scale = n[0] / (n[0] + 2 * n[1])
        estimates = tuple(k - (k + 1) * scale * n[k] / n[k - 1] for k in (1, 2, 3))
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNey:
    """A fitted model: the vocabulary (count and id per word) and n-gram tables from order 1 up."""

    vocabulary: CountTable
    orders: tuple[CountTable, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, copy_to_executors: bool = False
    ) -> "KneserNey":
        """Fit the model on all rows, including duplicates. Null text is treated as empty.

        If the shared folder is mounted, workers memory-map the model in place. Otherwise, or if
        ``copy_to_executors`` is set, Spark first copies it to each executor's local disk.
        """
        if order < 1:
            raise ValueError("The order must be at least 1.")
        workspace = Workspace(docs.sparkSession)
        corpus = texts(docs).select("text")

        def create_arrays(shard_bits: int, width: int) -> HashArrays:
            folder = workspace.new_folder()
            mounted = is_mounted(folder) and not copy_to_executors
            return HashArrays(folder, shard_bits, width, mounted)

        word_bits = (workspace.partitions - 1).bit_length()
        word_counts = ShardedCounter(1, 1, word_bits).summed(corpus, _count_words)
        assign_ids = partial(_assign_word_ids, shard_bits=word_bits)
        vocabulary = _write_count_table(
            word_counts, create_arrays(word_bits, 2), workspace, assign_ids
        )

        tables = []
        ngram_bits = (vocabulary.total // NGRAMS_PER_CHUNK).bit_length()
        counter = ShardedCounter(order, 1, ngram_bits)
        count_ngrams = partial(_count_ngrams, vocabulary=vocabulary.arrays, order=order)
        counts = workspace.store(counter.summed(corpus, count_ngrams))
        for n in range(order, 0, -1):
            current_counts = counts
            arrays = create_arrays(counter.shard_bits, counter.values)
            if n > 1:
                counter = ShardedCounter(
                    n - 1, _LOWER_ORDER_VALUES, ngram_bits if n > 2 else word_bits
                )
                counts = workspace.store(
                    counter.summed(
                        current_counts, partial(_count_lower_order_ngrams, n=n)
                    )
                )
            tables.insert(0, _write_count_table(current_counts, arrays, workspace))
            workspace.release(current_counts)
        return cls(vocabulary, tuple(tables))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score, score and perplexity for each input row.

        ``score`` is the log10 probability of the full text, and ``base_score`` is the same under a
        unigram baseline with add-one smoothing. Out-of-vocabulary words share one extra vocabulary
        entry, so scores are always finite. A model fitted on no rows scores every text as 0.

        Null or empty text is scored as a single end token. Memory use is proportional to text
        length, and identical texts get identical scores. Ids are passed through and other columns
        are ignored. Empty input produces empty output.
        """
        return texts(docs).mapInArrow(
            self._scored,
            "doc_id long, n_tokens long, n_known long, "
            "base_score double, score double, perplexity double",
        )

    def _scored(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        word_lookup = self.vocabulary.arrays.opened()
        ngram_lookups = [table.arrays.opened() for table in self.orders]
        add_one_total = self.vocabulary.total + self.vocabulary.distinct + 1
        for chunk in chunk_by_bytes(batches, _TEXT_BYTES_PER_CHUNK):
            word_hashes, tokens, lengths = _tokenize(chunk["text"])
            entries, column_indices = word_lookup(hash_columns([word_hashes]))
            counts, ids = entries.take(column_indices, axis=1)
            padded_ids, positions = _pad_with_start_tokens(
                ids[tokens], lengths, len(self.orders)
            )
            probs = self._probabilities(padded_ids, ngram_lookups)[positions]
            sum_per_text = partial(
                np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1]
            )
            scores = sum_per_text(np.log10(probs))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": lengths,
                    "n_known": sum_per_text(np.sign(counts)[tokens]),
                    "base_score": sum_per_text(
                        np.log10((counts + 1) / add_one_total)[tokens]
                    ),
                    "score": scores,
                    "perplexity": 10 ** (-scores / lengths),
                }
            )

    def _probabilities(
        self, token_ids: np.ndarray, ngram_lookups: list[Callable]
    ) -> np.ndarray:
        """Return each token's probability given its context, interpolated from order 1 upwards."""
        n1, n2, *n3_plus = self.orders[0].counts_of_counts
        totals = np.array(self.orders[0].total)
        backoff_mass = np.dot(self.orders[0].discounts, [n1, n2, sum(n3_plus)])
        probs = np.full(len(token_ids), 1 / (self.vocabulary.distinct + 1))
        ngrams, is_candidate = [], token_ids != _UNKNOWN
        for table, lookup, next_table in zip_longest(
            self.orders, ngram_lookups, self.orders[1:]
        ):
            ngrams.insert(0, np.roll(token_ids, len(ngrams)))
            (counts, *context_stats), indices = lookup(
                hash_columns(ngrams) * is_candidate
            )
            discounted = (
                counts - np.array([0, *table.discounts]).take(counts, mode="clip")
            )[indices]
            np.divide(
                discounted + backoff_mass * probs, totals, out=probs, where=totals > 0
            )
            if next_table:
                context_indices = np.roll(indices, 1)
                totals = context_stats[0][context_indices]
                backoff_mass = sum(
                    map(np.multiply, next_table.discounts, context_stats[1:])
                )[context_indices]
                # A higher-order n-gram can be in the model only if its prefix and suffix both are.
                is_candidate = (totals > 0) & (counts + context_stats[0] > 0)[indices]
        return probs


def _tokenize(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and token counts per text."""
    # Splitting text with a trailing space yields a final empty string, which acts as the end token.
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(strings)).cast(pa.string())
    suffixes = pc.if_else(pc.equal(trimmed, ""), "", " ")
    token_lists = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, suffixes, "")
    )
    tokens = token_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct = tokens.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return (
        hashes,
        tokens.indices.to_numpy(),
        token_lists.value_lengths().to_numpy().astype(np.int64),
    )


def _pad_with_start_tokens(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text.

    Returns the padded ids and the positions of the original ids among them.
    """
    positions = np.arange(len(ids)) + np.repeat(
        np.arange(1, len(lengths) + 1) * (order - 1), lengths
    )
    padded_ids = np.full(
        positions[-1] + 1, _START, np.uint64 if ids.max() >> 32 else np.uint32
    )
    padded_ids[positions] = ids
    return padded_ids, positions


def _count_words(batches: Batches) -> Iterator[np.ndarray]:
    for chunk in chunk_by_bytes(batches, 2 * _TEXT_BYTES_PER_CHUNK):
        word_hashes, tokens, _ = _tokenize(chunk["text"])
        yield np.array([word_hashes, np.bincount(tokens).astype(np.uint64)])


def _assign_word_ids(shard: int, tally: np.ndarray, shard_bits: int) -> np.ndarray:
    """Assign ids to a shard's words. Frequent words get small ids so that n-grams compress well."""
    ranks = (~tally[1]).argsort(kind="stable").argsort()
    return np.vstack(
        [tally, (_FIRST_WORD + (ranks << shard_bits) + shard).astype(np.uint64)]
    )


def _count_ngrams(
    batches: Batches, vocabulary: HashArrays, order: int
) -> Iterator[np.ndarray]:
    word_lookup = vocabulary.opened()
    for chunk in chunk_by_bytes(batches, _TEXT_BYTES_PER_CHUNK):
        word_hashes, tokens, lengths = _tokenize(chunk["text"])
        (_, ids), column_indices = word_lookup(hash_columns([word_hashes]))
        padded_ids, positions = _pad_with_start_tokens(
            ids[column_indices][tokens], lengths, order
        )
        ngrams = [padded_ids[positions - lag] for lag in reversed(range(order))]
        yield np.array([*ngrams, np.ones(len(positions), padded_ids.dtype)])


def _count_lower_order_ngrams(batches: Batches, n: int) -> Iterator[np.ndarray]:
    """Derive (n-1)-gram statistics from n-gram counts.

    Each distinct n-gram adds 1 to its suffix's continuation count and contributes its own count to
    its prefix's context statistics.
    """
    for _, tally in iter_shard_counts(batches):
        tally = tally[: n + 1].compress(tally[n] > 0, axis=1)
        counts = tally[n]
        lower_order = np.zeros(
            (n - 1 + _LOWER_ORDER_VALUES, 2 * len(counts)), tally.dtype
        )
        suffixes, contexts = np.hsplit(lower_order, 2)
        suffixes[: n - 1], suffixes[n - 1] = tally[1:n], 1
        contexts[: n - 1], contexts[n] = tally[: n - 1], counts
        contexts[n + 1 :] = counts == 1, counts == 2, counts >= 3
        yield lower_order


def _write_count_table(
    counts: DataFrame,
    arrays: HashArrays,
    workspace: Workspace,
    transform: Callable[[int, np.ndarray], np.ndarray] = lambda _, tally: tally,
) -> CountTable:
    """Write each shard's block as a hash array, computing the counts of counts in the same pass."""
    names = ["total", "once", "twice", "thrice", "four_times", "more_often"]

    def write_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard, tally in iter_shard_counts(batches):
            keys, values = np.vsplit(transform(shard, tally), [-arrays.width])
            arrays.write(shard, hash_columns(keys), values)
            frequencies = values[0].astype(np.int64)
            stats = [
                frequencies.sum(),
                *np.bincount(np.minimum(frequencies, 5), minlength=6)[1:],
            ]
            yield pa.record_batch([[stat] for stat in stats], names)

    stats_df = workspace.store(
        counts.mapInArrow(write_shards, ", ".join(f"{n} long" for n in names))
    )
    total, *counts_of_counts = stats_df.groupBy().sum().first()
    workspace.release(stats_df)
    if not arrays.mounted:
        workspace.spark.sparkContext.addFile(arrays.folder, recursive=True)
    return CountTable(arrays, total, tuple(counts_of_counts))
