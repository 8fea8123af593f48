"""Test the queries on the sample corpus against the reference implementations from the operator tests."""

from hashlib import sha256
from statistics import mean
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tests.llm import test_repeated_spans, test_simhash
from tests.llm.test_credentials import find_strong_spans
from tests.llm.test_kneser_ney import ReferenceModel
from tests.llm.test_tokenization import REFERENCE_TOKENIZER
from tests.support import to_multiset
from tierforge.llm import queries


@pytest.fixture(scope="module")
def column(sample_dir):
    def read_column_by_id(dataset, column_name):
        arrow_table = pq.read_table(f"{sample_dir}/{dataset}.parquet")
        return dict(
            zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist())
        )

    return read_column_by_id


@pytest.fixture(scope="module")
def texts(column):
    return column("documents", "text")


def get_fold(doc_id, num_folds):
    return crc32(str(doc_id).encode()) % num_folds


def test_line_dedup_keeps_distinct_lines_and_removes_long_duplicates(
    spark, sample_dir, texts
):
    deduped_texts = [
        row.text for row in queries.aligned_line_dedup(spark, sample_dir).collect()
    ]
    assert {*"\n".join(deduped_texts).split("\n"), ""} == {
        *"\n".join(texts.values()).split("\n"),
        "",
    }
    assert set(
        to_multiset([text] for text in deduped_texts if len(text) > 200).values()
    ) == {1}


def test_quality_scores(spark, sample_dir, column):
    rows = queries.quality_scores(spark, sample_dir).collect()
    labels = column("labels", "quality")
    assert all(row.held_out == (get_fold(row.doc_id, 5) == 0) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert mean(row.predicted == labels[row.doc_id] for row in eval_rows) >= 0.85


def test_repeated_span_removal(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in test_repeated_spans.remove_spans_reference(
            texts.items(), 200
        )
    ]
    assert to_multiset(queries.repeated_span_removal(spark, sample_dir)) == to_multiset(
        expected
    )


def test_benchmark_contamination(spark, sample_dir, texts, column):
    rows = queries.benchmark_contamination(spark, sample_dir).collect()
    benchmark_items = column("benchmark", "text").values()
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert exact_match_ids <= flagged_ids and len(flagged_ids) < len(texts) / 10


def test_credential_scan(spark, sample_dir, texts):
    for row in queries.credential_scan(spark, sample_dir).collect():
        spans = [
            ":".join(map(str, span)) for span in find_strong_spans(texts[row.doc_id])
        ]
        counts = [",".join(spans).count(kind) for kind in ("assign", "access", "hex")]
        assert row[1:5] == (*counts, sha256(",".join(spans).encode()).hexdigest())
        assert set(spans) <= set(row.spans.split(","))


def test_language_model_scores(spark, sample_dir, texts):
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if get_fold(doc_id, 7) != 2], 3
    )
    for row in queries.language_model_scores(spark, sample_dir).collect():
        assert row.held_out == (get_fold(row.doc_id, 7) == 2)
        assert row.train_tokens == model.unigrams.total()
        assert row[2:4] + row[5:] == pytest.approx(model.figures(texts[row.doc_id]))


def test_predicted_languages(spark, sample_dir, column):
    rows = queries.predicted_languages(spark, sample_dir).collect()
    lang_by_id = column("documents", "lang")
    assert all(row.held_out == (get_fold(row.doc_id, 5) == 0) for row in rows)
    assert (
        mean(row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out)
        >= 0.9
    )


def test_simhash_components(spark, sample_dir, texts):
    expected = test_simhash.find_near_duplicates_reference(list(texts.items()))
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert to_multiset(queries.simhash_components(spark, sample_dir)) == to_multiset(
        expected
    )


def test_sentencepiece_tokens(spark, sample_dir, texts):
    rows = queries.tokenize_documents(spark, sample_dir).collect()
    assert {row.doc_id: row.token_ids for row in rows if row.round_trip} == {
        doc_id: REFERENCE_TOKENIZER.encode(text) for doc_id, text in texts.items()
    }
