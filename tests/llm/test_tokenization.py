import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import make_edge_case_rows, table
from tests.support import create_df
from tierforge.llm.piece_lattice import Lattice, Vocabulary
from tierforge.llm.tokenization import DEFAULT_MODEL, detokenize, tokenize

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)
VOCABULARY = Vocabulary.load(MODEL_FILE)

SCORES = {
    "a": -3.0,
    "b": -2.5,
    "ab": -4.1,
    "ba": -3.3,
    "aba": -7.9,
    "bb": -5.0,
    "abab": -6.2,
}
PIECES = {
    piece: (256 + index, score) for index, (piece, score) in enumerate(SCORES.items())
}
UNIGRAM_VOCABULARY = Vocabulary(PIECES, list(range(256)), merges=False)


def test_token_ids_match_sentencepiece_and_round_trip(spark):
    rng = random.Random(17)
    pieces = [
        *VOCABULARY.pieces,
        *["  ", " " * 19, "\n", "\t", "🜁", "aaa", "====="] * 800,
    ]
    rows = [(n, "".join(rng.choices(pieces, k=rng.randrange(60)))) for n in range(600)]
    rows += [*make_edge_case_rows(), (1000, "ab" * 30_000), (1001, " " * 1000)]
    actual = tokenize(table(spark, rows)).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(actual, rows):
        expected_ids = REFERENCE_TOKENIZER.encode(text or "")
        assert row[1:] == (expected_ids, len(expected_ids), True)


def test_literal_word_boundary_marker_round_trips(spark):
    rows = list(enumerate(["a▁b", "▁", " ▁ "]))
    assert (
        detokenize(tokenize(table(spark, rows), MODEL_FILE), MODEL_FILE).collect()
        == rows
    )


def test_detokenize_skips_special_and_invalid_ids(spark):
    word_ids = REFERENCE_TOKENIZER.encode("word")
    partial_utf8_id = REFERENCE_TOKENIZER.piece_to_id("<0xC3>")
    sequences = [None, [], [1, *word_ids, None, -5, 99_999, 2], [partial_utf8_id]]
    decoded_df = detokenize(
        create_df(spark, "doc_id long, token_ids array<int>", enumerate(sequences))
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "word", "\ufffd"]


def test_empty_input(spark):
    assert tokenize(table(spark, [])).collect() == []


def best_score(word):
    prefixes = filter(word.startswith, SCORES)
    return max(
        (SCORES[piece] + best_score(word[len(piece) :]) for piece in prefixes),
        default=0,
    )


@settings(max_examples=100)
@given(st.lists(st.text("ab", max_size=9), max_size=12).map(sorted))
def test_unigram_encoding_selects_highest_scoring_segmentation(words):
    piece_bytes = UNIGRAM_VOCABULARY.surfaces()
    for word, ids in zip(
        words, Lattice(UNIGRAM_VOCABULARY).encode_sorted(words), strict=True
    ):
        pieces = [piece_bytes[token_id].decode() for token_id in ids]
        assert "".join(pieces) == word
        assert sum(map(SCORES.get, pieces)) == pytest.approx(best_score(word))


def test_ties_prefer_longer_piece_and_unknown_characters_use_byte_fallback():
    ids = list(Lattice(UNIGRAM_VOCABULARY).encode_sorted(["bb", "bé"]))
    assert ids == [[PIECES["bb"][0]], [PIECES["b"][0], 0xC3, 0xA9]]
