import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, get, lit

from tests.llm.corpora import SYLLABLES, make_edge_case_rows, generate_text, table
from tests.support import to_multiset, create_df
from tierforge.llm import language_id
from tierforge.llm.language_id import LanguageIdentifier, NgramFeatures

LANGUAGES = {"aa": SYLLABLES[:8], "bb": SYLLABLES[4:], "cc": ["да", "нет", "ка", "ло"]}
LANGUAGE_CODES = list(LANGUAGES)
RNG = random.Random(8)
TRAINING_ROWS = [
    (n, generate_text(RNG, 40, LANGUAGES[LANGUAGE_CODES[n % 3]])) for n in range(100)
]


@pytest.fixture(scope="module")
def model(spark):
    docs = table(
        spark, [*TRAINING_ROWS, (300, None), (301, "12 34"), (None, "unlabelled text")]
    )
    lang = get(lit(LANGUAGE_CODES), (col("doc_id") % 3).cast("int"))
    return LanguageIdentifier.fit(docs.withColumn("lang", lang))


def plain_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )


def test_predicts_language_of_held_out_texts(spark, model):
    rows = [
        (n, generate_text(RNG, 15, LANGUAGES[LANGUAGE_CODES[n % 3]]).upper())
        for n in range(300)
    ]
    mixed_language_row = (
        301,
        f"{generate_text(RNG, 20_000, LANGUAGES['aa'])} {'schövo pidru ' * 40_000}",
    )
    predictions = model.predict(table(spark, [*rows, mixed_language_row])).collect()
    assert len(predictions) == 301
    assert all(
        lang == LANGUAGE_CODES[doc_id % 3] and 0.5 < score <= 1
        for doc_id, lang, score in predictions
    )


def test_posteriors_match_unhashed_naive_bayes(spark, model):
    rows = list(enumerate(["su", "ta, ré!", "vosu 7 ta", "Résu"]))
    for doc_id, lang, score in model.predict(table(spark, rows)).collect():
        class_scores = {}
        for index, lang_code in enumerate(LANGUAGE_CODES):
            texts = [text for _, text in TRAINING_ROWS[index::3]]
            ngram_counts = sum(map(plain_ngrams, texts), Counter())
            class_scores[lang_code] = len(texts) * math.prod(
                (ngram_counts[ngram] + 0.1) / (ngram_counts.total() + 0.1 * 2**18)
                for ngram in plain_ngrams(rows[doc_id][1]).elements()
            )
        assert lang == max(class_scores, key=class_scores.get)
        assert score == pytest.approx(
            class_scores[lang] / sum(class_scores.values()), abs=1e-4
        )


def test_long_text_ngrams_are_counted_once_across_chunks():
    texts = ["", generate_text(RNG, 50_000), "a"]
    totals = Counter()
    for row_indices, _, counts in NgramFeatures().counts(texts):
        totals.update({index: counts[row_indices == index].sum() for index in range(3)})
    assert [totals[index] for index in range(3)] == [
        plain_ngrams(text).total() for text in texts
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 ² Ⅷ _ ?! ́")]
    predictions = model.predict(table(spark, rows)).collect()
    assert to_multiset([row[:1] for row in predictions]) == to_multiset(
        [row[:1] for row in rows]
    )
    undetermined = {
        (row.doc_id, row.score)
        for row in predictions
        if row.lang_pred not in LANGUAGE_CODES
    }
    assert undetermined == {(doc_id, 0) for doc_id in (1, 9000, 9001, 9002, None)}


def test_breaks_ties_by_language_code(spark):
    training_df = create_df(
        spark, "lang string, text string", [("b", "same"), ("a", "same")]
    )
    assert LanguageIdentifier.fit(training_df).predict(
        table(spark, [(1, "x")])
    ).first() == (1, "a", 0.5)


def test_empty_input(spark, model):
    empty_df = table(spark, []).withColumn("lang", lit("aa"))
    assert model.predict(empty_df).collect() == []
    empty_model = LanguageIdentifier.fit(empty_df)
    assert empty_model.predict(table(spark, [(1, "word")])).collect() == [(1, "und", 0)]


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 1 << 18)
    with pytest.raises(ValueError, match="fewer buckets"):
        LanguageIdentifier.fit(
            create_df(spark, "lang string, text string", [("a", "x"), ("b", "y")])
        )
