"""Document quality classifier based on regularized quadratic discriminant analysis (QDA).

Each class is modeled as a Gaussian with its own covariance. This suits the task because
high-quality text forms a tight cluster surrounded by low-quality text, so the classes are not
linearly separable. Fitting needs only per-class moments, which tasks sum over all labeled rows.
"""

import operator
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierforge.llm.batches import (
    MEGABYTE,
    Batches,
    lengths_to_offsets,
    chunk_by_bytes,
    map_characters,
)
from tierforge.llm.corpus import KEY_FIELD_DDL, select_keyed_texts, exclude_by_key
from tierforge.llm.workspace import Workspace

THRESHOLD = 0.3
SHRINKAGE = 0.03

_LETTER, _CAPITAL, _DIGIT, _SPACE, _PAUSE, _SYMBOL = _CHARACTER_KINDS = range(6)
_PAUSE_PUNCTUATION = ".,;:、。，"
_SHORT_WORD_LENGTH = 3
_NUM_FEATURES = 12
_MIN_VARIANCE = 0.01


def score_quality(
    docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Train on the documents in ``labels`` (doc_id, quality 0 or 1) and score all documents.

    Returns one row per input row: doc_id and score, the probability of quality 1. The score depends
    only on the full text, so identical texts score the same; null text is treated as empty. Labels
    with a null id or any other quality value are ignored, and duplicate labels count once. If
    either class has no examples, every document gets the smoothed positive rate, which is 0.5 when
    there are no examples at all. Empty input yields empty output; other columns are ignored.
    """
    return _fit_and_score(docs, labels, shrinkage).select("key.doc_id", "score")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows whose :func:`score_quality` score is below ``threshold``, keeping all columns."""
    rejected_df = _fit_and_score(docs, labels, SHRINKAGE).filter(
        col("score") < threshold
    )
    return exclude_by_key(docs, Workspace(docs.sparkSession).store(rejected_df))


def _fit_and_score(docs: DataFrame, labels: DataFrame, shrinkage: float) -> DataFrame:
    features_df = Workspace(docs.sparkSession).store(extract_document_features(docs))
    valid_labels_df = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    train_df = features_df.select("key.doc_id", "statistics").join(
        valid_labels_df.distinct(), "doc_id"
    )
    return Discriminant.fit(train_df, shrinkage).score(features_df)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each document's key and feature vector, transformed to be roughly Gaussian."""

    def featurize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_bytes(batches, MEGABYTE):
            features = list(_compute_features(chunk["text"].to_pylist()))
            yield pa.record_batch({"key": chunk["key"], "statistics": features})

    return select_keyed_texts(docs).mapInArrow(
        featurize_batches, f"{KEY_FIELD_DDL}, statistics array<double>"
    )


def _compute_features(texts: list[str]) -> np.ndarray:
    """Compute log1p of word count and mean word length, and arcsine square roots of ten ratios."""
    char_classes = np.split(
        map_characters(texts, _classify_character),
        lengths_to_offsets([len(text) for text in texts])[1:-1],
    )
    char_counts = np.array(
        [
            np.bincount(classes, minlength=len(_CHARACTER_KINDS))
            for classes in char_classes
        ]
    ).T
    num_words, *word_stats = np.array([_compute_word_stats(text) for text in texts]).T
    num_chars = char_counts.sum(axis=0)
    safe_num_words = np.maximum(num_words, 1)
    size_features = [num_words, (num_chars - char_counts[_SPACE]) / safe_num_words]
    ratio_features = [
        *char_counts[[_LETTER, _CAPITAL, _DIGIT, _PAUSE, _SYMBOL]]
        / np.maximum(num_chars, 1),
        *word_stats / safe_num_words,
    ]
    return np.vstack([np.log1p(size_features), np.arcsin(np.sqrt(ratio_features))]).T


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _PAUSE if character in _PAUSE_PUNCTUATION else _SYMBOL


def _compute_word_stats(text: str) -> tuple[int, ...]:
    """Compute word-level counts for a text.

    Returns the number of words, short words, repeats of the most frequent word, duplicate words,
    consecutive duplicate words and duplicate bigrams.
    """
    words = text.split()
    word_counts = Counter(words)
    num_short_words = sum(
        count for word, count in word_counts.items() if len(word) <= _SHORT_WORD_LENGTH
    )
    bigram_repeats = len(words[1:]) - len(set(zip(words, words[1:])))
    top_word_repeats = max(word_counts.values(), default=1) - 1
    consecutive_repeats = sum(map(operator.eq, words, words[1:]))
    return (
        len(words),
        num_short_words,
        top_word_repeats,
        len(words) - len(word_counts),
        consecutive_repeats,
        bigram_repeats,
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: mean, inverse Cholesky factor and log-density constant."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, moments: np.ndarray, target: np.ndarray, shrinkage: float
    ) -> "Gaussian":
        """Build from moments, shrinking the covariance toward ``target`` and factoring it once."""
        count, mean, covariance = _compute_mean_and_covariance(moments)
        cholesky = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * target)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(count) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        whitened = (features - self.mean) @ self.whitening.T
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class Discriminant:
    """Binary QDA model that falls back to the prior log-odds if either class had no examples."""

    classes: tuple[Gaussian, ...]
    prior_log_odds: float

    @classmethod
    def fit(cls, train_df: DataFrame, shrinkage: float = SHRINKAGE) -> "Discriminant":
        """Fit on (statistics, quality) rows, shrinking covariances toward the overall variances."""
        if not 0 < shrinkage <= 1:
            raise ValueError("The shrinkage must be above 0 and at most 1.")
        moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
        partial_moments_df = train_df.mapInArrow(
            _accumulate_moments, "cell long, amount double"
        )
        for flat_index, total in (
            partial_moments_df.groupBy("cell").sum("amount").collect()
        ):
            moments.flat[flat_index] = total
        num_negative, num_positive = moments[:, 0, 0]
        classes = ()
        if num_negative and num_positive:
            variances = np.diag(_compute_mean_and_covariance(moments.sum(axis=0))[2])
            target = np.diag(np.maximum(variances, _MIN_VARIANCE))
            classes = tuple(
                Gaussian.of(class_moments, target, shrinkage)
                for class_moments in moments
            )
        return cls(classes, np.log((num_positive + 1) / (num_negative + 1)))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the high-quality class for each feature vector."""
        if self.classes:
            log_odds = self.classes[1].log_density(features) - self.classes[
                0
            ].log_density(features)
        else:
            log_odds = np.full(len(features), self.prior_log_odds)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return the key and score for each row of :func:`extract_document_features`."""

        def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = self.probability(_to_feature_matrix(batch))
                yield pa.record_batch({"key": batch["key"], "score": scores})

        return features_df.mapInArrow(score_batches, f"{KEY_FIELD_DDL}, score double")


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, _NUM_FEATURES)


def _accumulate_moments(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum (1, x)(1, x)^T per class within a partition, giving counts, sums and cross-products."""
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for batch in batches:
        design_matrix = np.insert(_to_feature_matrix(batch), 0, 1, axis=1)
        for label in (0, 1):
            class_rows = design_matrix[batch["quality"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "amount": moments.ravel()})


def _compute_mean_and_covariance(
    moments: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    count = moments[0, 0]
    mean = moments[0, 1:] / count
    return count, mean, moments[1:, 1:] / count - np.outer(mean, mean)
