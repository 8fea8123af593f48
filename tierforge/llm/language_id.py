"""Language identification using multinomial naive Bayes over hashed character n-grams.

The model is a single languages-by-buckets matrix, regardless of corpus size. Neither training nor
prediction shuffles the text.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from tierforge.llm.batches import (
    Batches,
    lengths_to_offsets,
    chunk_by_bytes,
    find_run_starts,
    map_characters,
)
from tierforge.llm.corpus import texts

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 26

_COUNTS_SCHEMA = "lang string, bucket long, uses long"
_WORD_SEPARATOR = ord(" ")
_CHARS_PER_CHUNK = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-gram features of length 1 to ``longest``, hashed into ``2 ** bits`` buckets.

    Letters are lowercased, and the characters between two words collapse to a single space.
    """

    longest: int = 3
    bits: int = 18

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.bits <= 20:
            raise ValueError("N-grams need at least one character and 1 to 20 bits.")

    def counts(
        self, strings: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the sparse count matrix of up to 4,096 texts as (rows, buckets, counts) chunks."""
        padded = [f" {string} " for string in strings]
        codes = map_characters(padded, _normalize_character)
        offsets = lengths_to_offsets([len(text) for text in padded])
        keep_mask = codes != _WORD_SEPARATOR
        keep_mask[1:] |= codes[:-1] != _WORD_SEPARATOR
        keep_mask[offsets[:-1]] = True
        rows = np.repeat(np.arange(len(padded), dtype=np.uint32), np.diff(offsets))
        codes, rows = codes[keep_mask], rows[keep_mask]
        for chunk_start in range(0, len(codes), _CHARS_PER_CHUNK):
            chunk = slice(
                chunk_start, chunk_start + _CHARS_PER_CHUNK + self.longest - 1
            )
            cells = np.sort(
                np.concatenate(list(self._cells(codes[chunk], rows[chunk])))
            )
            starts = find_run_starts(cells)
            yield *np.divmod(cells[starts], 1 << self.bits), np.diff(
                starts, append=len(cells)
            )

    def _cells(self, codes: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        hashes = np.zeros(min(len(codes), _CHARS_PER_CHUNK), np.uint32)
        for offset in range(self.longest):
            last_codes = codes[offset : offset + len(hashes)]
            hashes = hashes[: len(last_codes)]
            start_rows = rows[: len(last_codes)]
            hashes = (hashes ^ (hashes >> 15) ^ last_codes) * _HASH_MULTIPLIER
            cells = start_rows << self.bits | hashes >> (32 - self.bits)
            yield cells[start_rows == rows[offset : offset + len(last_codes)]]


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_SEPARATOR
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: the sorted language labels with their log-priors and log-probabilities."""

    ngrams: NgramFeatures
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ngrams: NgramFeatures = NgramFeatures(),
        smoothing: float = 0.1,
    ) -> "LanguageIdentifier":
        """Fit the model on the full text of every row that has a ``lang`` and at least one letter.

        Rows are not deduplicated. To bound the size of the later broadcast, a model larger than
        MAX_MODEL_CELLS is rejected before any counts are collected to the driver.
        """
        examples = docs.select(
            docs["lang"].cast("string").alias("lang"), docs["text"]
        ).dropna()
        num_buckets = 1 << ngrams.bits
        if (
            docs.select("lang").dropna().distinct().count() * num_buckets
            > MAX_MODEL_CELLS
        ):
            raise ValueError(
                "So many languages need fewer buckets; lower the n-grams' bits."
            )
        rows = (
            examples.mapInArrow(partial(_count_features, ngrams=ngrams), _COUNTS_SCHEMA)
            .groupBy("lang", "bucket")
            .agg(F.sum("uses").alias("uses"))
            .groupBy("lang")
            .agg(collect_list(struct("bucket", "uses")).alias("cells"))
            .toArrow()
            .sort_by("lang")
        )

        doc_counts = np.zeros(len(rows))
        log_probs = np.zeros((len(rows), num_buckets), np.float32)
        for lang_index, row in enumerate(rows["cells"]):
            counts = np.zeros(num_buckets + 1)
            counts[row.values.field("bucket").to_numpy()] = row.values.field(
                "uses"
            ).to_numpy()
            doc_counts[lang_index], smoothed = counts[-1], counts[:-1] + smoothing
            log_probs[lang_index] = np.log(smoothed / smoothed.sum())
        return cls(
            ngrams,
            rows["lang"].to_pylist(),
            np.log(doc_counts / doc_counts.sum()),
            log_probs,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, lang_pred and score (the posterior probability) for each input row.

        Text that is null or has no letters is labeled ``und`` with score 0, as is every text if the
        model is empty. Ties go to the language that sorts first. Long texts are scored in chunks
        without truncation. Ids are passed through and other columns are ignored. Empty input
        produces empty output.
        """
        log_probs_bc = docs.sparkSession.sparkContext.broadcast(self.log_probabilities)
        ngrams = self.ngrams
        log_priors = self.log_priors
        labels = [*self.languages, UNDETERMINED]

        def predict_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_by_bytes(batches, _CHARS_PER_CHUNK):
                indices, scores = _predict_languages(
                    chunk["text"].to_pylist(), ngrams, log_priors, log_probs_bc.value
                )
                languages = pa.array(labels).take(indices)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "lang_pred": languages, "score": scores}
                )

        return texts(docs).mapInArrow(
            predict_batches, "doc_id long, lang_pred string, score double"
        )


def _count_features(
    batches: Batches, ngrams: NgramFeatures
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra last bucket counts documents."""
    bucket_counts = defaultdict(lambda: np.zeros((1 << ngrams.bits) + 1, np.int64))
    for chunk in chunk_by_bytes(batches, _CHARS_PER_CHUNK):
        texts_by_language = defaultdict(list)
        for language, text in zip(chunk["lang"].to_pylist(), chunk["text"].to_pylist()):
            if _has_letter(text):
                texts_by_language[language].append(text)
        for language, strings in texts_by_language.items():
            bucket_counts[language][-1] += len(strings)
            for _, buckets, counts in ngrams.counts(strings):
                np.add.at(bucket_counts[language], buckets, counts)
    for language, counts in bucket_counts.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "uses": counts[nonzero],
            }
        )


def _predict_languages(
    strings: list[str],
    ngrams: NgramFeatures,
    log_priors: np.ndarray,
    log_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and posterior probability of each text's most likely language.

    An index of ``len(log_probs)`` means the language is undetermined.
    """
    if not len(log_probs):
        return np.zeros(len(strings), int), np.zeros(len(strings))
    log_joint = np.tile(log_priors[:, None], len(strings))
    for rows, buckets, counts in ngrams.counts(strings):
        starts = find_run_starts(rows)
        for lang_scores, lang_log_probs in zip(log_joint, log_probs):
            lang_scores[rows[starts]] += np.add.reduceat(
                lang_log_probs[buckets] * counts, starts
            )
    posteriors = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    has_letter = np.array([_has_letter(string) for string in strings])
    return (
        np.where(has_letter, log_joint.argmax(axis=0), len(log_probs)),
        posteriors * has_letter,
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
