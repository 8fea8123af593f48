"""SentencePiece encoding and decoding of a corpus.

Each task pre-tokenizes its texts into space-prefixed words, encodes each distinct word once, and
reuses the result for repeated words. There is no shuffle, so frequent words or sources cannot cause
skew. Only the vocabulary is broadcast, so the executors do not need the model file.
"""

import os
from array import array
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tierforge.llm.batches import (
    MEGABYTE,
    Batches,
    lengths_to_offsets,
    split_bytes,
    flatten_bytes,
    chunk_by_bytes,
)
from tierforge.llm.corpus import texts
from tierforge.llm.piece_lattice import Lattice, Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = ord(" ")
_CHUNKS_PER_TRIE = 32
_WORD_BATCH_SIZE = 1 << 16
_TEXT_BATCH_SIZE = 256


def tokenize(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Tokenize each document, returning doc_id, token_ids (no BOS/EOS), n_tokens and round_trip.

    The default model is loaded from TOKENIZER_DIR. Token IDs match the SentencePiece library, with
    one exception to keep decoding lossless: a literal word boundary marker (U+2581) is encoded as
    its bytes instead of as a space. ``round_trip`` is true if the IDs decode to the original text.

    Null or empty texts have no tokens, long texts are not truncated, and identical texts get
    identical IDs. Ties between lattice paths go to the longer final piece. Document IDs pass
    through unchanged. Empty input produces empty output; other columns are ignored.
    """
    vocab_broadcast = _broadcast_vocabulary(docs.sparkSession, model_file)

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(**vocab_broadcast.value)
        lattice = Lattice(vocabulary)
        surfaces = pa.array(vocabulary.surfaces())
        for chunks in batched(chunk_by_bytes(batches, MEGABYTE), _CHUNKS_PER_TRIE):
            for chunk, ids in zip(
                chunks, _encode_chunks([batch["text"] for batch in chunks], lattice)
            ):
                text = chunk["text"].cast(pa.binary())
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "token_ids": ids,
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "round_trip": pc.equal(_decode_tokens(ids, surfaces), text),
                    }
                )

    return texts(docs).mapInArrow(
        encode_batches,
        "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean",
    )


def detokenize(tokens: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode (doc_id, token_ids) rows to (doc_id, text). A null array decodes to an empty string.

    Null, control and unknown IDs are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    vocab_broadcast = _broadcast_vocabulary(tokens.sparkSession, model_file)

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        surfaces = pa.array(Vocabulary(**vocab_broadcast.value).surfaces())
        for batch in batches:
            for offset in range(0, len(batch), _TEXT_BATCH_SIZE):
                doc_ids, token_ids = batch[offset : offset + _TEXT_BATCH_SIZE].columns
                yield pa.record_batch(
                    {"doc_id": doc_ids, "text": _decode_tokens(token_ids, surfaces)}
                )

    return (
        tokens.select(col("doc_id").cast("long"), col("token_ids").cast("array<int>"))
        .mapInArrow(decode_batches, "doc_id long, text binary")
        .withColumn("text", make_valid_utf8(col("text").cast("string")))
    )


def _broadcast_vocabulary(spark: SparkSession, model_file: str | None) -> Broadcast:
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return spark.sparkContext.broadcast(vars(Vocabulary.load(model_file)))


def _encode_chunks(chunks: list[pa.Array], lattice: Lattice) -> Iterator[pa.Array]:
    """Yield the token IDs for each chunk, encoding the distinct words of all chunks in one pass."""
    words, word_offsets = zip(*map(_pretokenize, chunks))
    words = pa.chunked_array(words).dictionary_encode().chunks
    ids_by_word = _encode_words(words[0].dictionary.cast(pa.string()), lattice)
    for chunk, offsets in zip(words, word_offsets):
        ids = ids_by_word.take(chunk.indices)
        yield pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def _pretokenize(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return space-prefixed words with a trailing empty sentinel, and each text's word offset."""
    prefixed = [text and b" " + text for text in strings.cast(pa.binary()).to_pylist()]
    data, offsets = flatten_bytes(pa.array(prefixed))
    is_space = data == _SPACE
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    return split_bytes(data, np.append(starts, len(data))), starts.searchsorted(offsets)


def _encode_words(unique_words: pa.Array, lattice: Lattice) -> pa.Array:
    order = pc.sort_indices(unique_words)
    batch_starts = range(0, len(order), _WORD_BATCH_SIZE)
    batches = (
        unique_words.take(order[start : start + _WORD_BATCH_SIZE])
        for start in batch_starts
    )
    words = (word for batch in batches for word in batch.to_numpy(zero_copy_only=False))
    ids, offsets = array("i"), array("i", [0])
    for word_ids in lattice.encode_sorted(words):
        ids.fromlist(word_ids)
        offsets.append(len(ids))
    ids_by_sorted_word = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
    return ids_by_sorted_word.take(pc.sort_indices(order))


def _decode_tokens(token_ids: pa.Array, surfaces: pa.Array) -> pa.Array:
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
    data, offsets = flatten_bytes(
        surfaces.take(pa.array(flat_ids, mask=flat_ids >= len(surfaces)))
    )
    prefixed = split_bytes(
        data,
        offsets[lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())],
    )
    return pa.array(
        [text.removeprefix(b" ") for text in prefixed.to_pylist()], pa.binary()
    )
