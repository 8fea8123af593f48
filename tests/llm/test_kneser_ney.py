import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import make_edge_case_rows, table, words
from tierforge.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey
from tierforge.llm.ngram_counts import ShardedCounter, iter_shard_counts


def tokenize_reference(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    """Dictionary-based reference implementation of the recursive Kneser-Ney definition."""

    def __init__(self, texts, order):
        self.order = order
        self.unigrams = Counter(
            token for text in texts for token in tokenize_reference(text)
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.after = defaultdict(Counter)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            n, discounts = Counter(counts.values()), [0]
            if n[1] and n[2] and n[3] and n[4]:
                y = n[1] / (n[1] + 2 * n[2])
                discounts = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
            self.discounts[length] = [
                0,
                *(discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                token_counts.total(),
                sum(self.discount(context, n) for n in token_counts.values()),
            )
            for context, token_counts in self.after.items()
        }

    def ngrams(self, text):
        padded = ["start"] * (self.order - 1) + tokenize_reference(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.after[context][ngram[-1]],
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def figures(self, text):
        counts = [self.unigrams[token] for token in tokenize_reference(text)]
        total = self.unigrams.total() + len(self.unigrams) + 1
        unigram_log_prob = sum(math.log10((count + 1) / total) for count in counts)
        log_prob = sum(
            math.log10(self.probability(ngram)) for ngram in self.ngrams(text)
        )
        return (
            len(counts),
            np.count_nonzero(counts),
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(counts)),
        )


def make_zipfian_rows():
    rng = random.Random(12)
    vocabulary = [*words(rng, 1500), "Mixed", "MIXED", "É", "é"]
    weights = [1 / (rank + 1) ** 1.2 for rank in range(1500)] + [0.01] * 4
    token_lists = [
        rng.choices(vocabulary, weights, k=rng.randrange(60)) for _ in range(400)
    ]
    return [
        (n, rng.choice([" ", "\n", " \t"]).join(["", *tokens]))
        for n, tokens in enumerate(token_lists)
    ]


@pytest.mark.parametrize(("order", "copied"), [(1, False), (3, False), (4, True)])
def test_scores_match_reference_model(spark, order, copied):
    rows = [
        *make_zipfian_rows(),
        *make_edge_case_rows(3000),
        (9999, "ka lo " * 150_000 * (order == 1)),
    ]
    training_rows = rows[100:]
    model = KneserNey.fit(table(spark, training_rows), order, copy_to_executors=copied)
    assert order > 3 or FALLBACK_DISCOUNTS not in [
        ngram_order.discounts for ngram_order in model.orders
    ]
    reference_model = ReferenceModel([text for _, text in training_rows], order)
    actual = model.score(table(spark, rows)).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(actual, rows):
        assert row[1:] == pytest.approx(reference_model.figures(text), rel=1e-9)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([text for _, text in make_zipfian_rows()], 3)
    for context in [*list(model.after)[:20], (b"never", b"seen")]:
        total = sum(
            model.probability((*context, word)) for word in [*model.unigrams, "unknown"]
        )
        assert total == pytest.approx(1)


def test_empty_input(spark):
    model = KneserNey.fit(table(spark, []))
    assert model.score(table(spark, [])).collect() == []
    assert model.score(table(spark, [(1, "a b")])).collect() == [(1, 3, 0, 0, 0, 1)]


def test_multi_stage_shuffle_balances_shards_despite_hot_key(spark):
    def emit_counts(batches):
        for batch in batches:
            ids = batch["id"].to_numpy().astype(np.uint64)
            yield np.array([ids % 4000 * (ids % 3 > 0), np.ones_like(ids)])

    blocks_df = ShardedCounter(1, 1, shard_bits=5, fan_out_bits=2).summed(
        spark.range(9000), emit_counts
    )
    shards = dict(iter_shard_counts(blocks_df.toArrow().to_batches()))
    expected = Counter(row_id % 4000 * (row_id % 3 > 0) for row_id in range(9000))
    assert sorted(zip(*np.hstack(list(shards.values())).tolist())) == sorted(
        expected.items()
    )
    assert (
        len(shards) == 32
        and max(shard.shape[1] for shard in shards.values()) < 2 * 4000 / 32
    )
