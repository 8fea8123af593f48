import random

import numpy as np
import pytest

from tests.llm.corpora import make_edge_case_rows, generate_text, table, words
from tests.support import create_df
from tierforge.llm.quality import (
    SHRINKAGE,
    extract_document_features,
    drop_low_quality,
    score_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_corpus():
    """Return synthetic rows and labels, with every fourth text deliberately corrupted in one of four ways."""
    rng, rows = random.Random(6), []
    for doc_id in range(400):
        tokens = words(rng, rng.randrange(30, 400))
        corrupted_texts = [
            "!! ".join(tokens).upper(),
            "$$$ ".join(tokens),
            " | ".join(tokens),
            f"{tokens[0]} " * 99,
        ]
        rows.append(
            (doc_id, " ".join(tokens) if doc_id % 4 else rng.choice(corrupted_texts))
        )
    return rows, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def scored(spark):
    rows, labels = make_labelled_corpus()
    trailing_spam_row = (500, generate_text(random.Random(7), 2000) + " buy!!" * 20_000)
    docs = table(spark, [*rows, trailing_spam_row, *make_edge_case_rows()])
    dirty_labels = [(None, 1), (301, None), (302, 7), (777, 0), *labels[:50]]
    return (
        docs,
        score_quality(
            docs, create_df(spark, LABELS_SCHEMA, labels + dirty_labels)
        ).collect(),
    )


def test_classifies_held_out_documents(scored):
    scores = dict(scored[1])
    assert all(
        (scores[doc_id] >= 0.3) == (doc_id % 4 > 0) for doc_id in range(300, 400)
    )
    assert scores[500] < 0.3


def test_edge_case_rows_get_valid_probabilities(scored):
    docs, rows = scored
    assert len(rows) == docs.count() and all(0 <= score <= 1 for _, score in rows)
    assert dict(rows)[9000] == pytest.approx(dict(rows)[9001])


def test_scores_match_gaussian_reference(scored):
    docs, rows = scored
    features = dict(
        extract_document_features(docs).select("key.doc_id", "statistics").collect()
    )
    features = np.array([features[doc_id] for doc_id in range(400)])
    train_features = features[:300]
    is_positive = np.arange(300) % 4 > 0
    shrinkage_target = np.diag(np.maximum(train_features.var(axis=0), 0.01))

    def log_density(class_features):
        covariance = (1 - SHRINKAGE) * np.cov(
            class_features.T, bias=True
        ) + SHRINKAGE * shrinkage_target
        centered = features - class_features.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            np.log(len(class_features))
            - (distances + np.log(np.linalg.det(covariance))) / 2
        )

    log_densities = log_density(train_features[is_positive]), log_density(
        train_features[~is_positive]
    )
    expected = np.exp(log_densities[0] - np.logaddexp(*log_densities))
    actual = [dict(rows)[doc_id] for doc_id in range(400)]
    assert actual == pytest.approx(expected, rel=1e-6, abs=1e-300)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(9003, 1), (9004, 1)], 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    scores = score_quality(
        table(spark, make_edge_case_rows(100)), create_df(spark, LABELS_SCHEMA, labels)
    ).collect()
    assert [row.score for row in scores] == pytest.approx(
        [score] * len(make_edge_case_rows(100))
    )


def test_drop_low_quality_keeps_high_quality_rows_and_preserves_columns(spark):
    rows, labels = make_labelled_corpus()
    docs = table(spark, rows)
    filtered_df = drop_low_quality(docs, create_df(spark, LABELS_SCHEMA, labels))
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(400) if n % 4
    ]


def test_empty_input(spark):
    assert (
        score_quality(
            table(spark, []), create_df(spark, LABELS_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )
