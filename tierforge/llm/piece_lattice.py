"""Viterbi segmentation of sorted words into SentencePiece pieces, reusing work across prefixes.

Iterating over sorted words is a depth-first traversal of their trie. The forward scores of a prefix
do not depend on what follows it, so each word reuses the scores of its common prefix with the
previous word.

For a unigram model, the best path maximizes the sum of scores. BPE scores are merge ranks, so their
sum is meaningless. The BPE encoding is instead the unique path on which every pair of adjacent
pieces, encoded in isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing
BPE tokenization", 2023). Disallowing all other transitions makes Viterbi reproduce the model's ids.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from math import inf

from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"

_UNKNOWN_PENALTY = 10
_PAIR_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from piece to (id, score), plus the byte fallback ids.

    Pieces use a space in place of the word boundary marker. ``merges`` is true for BPE models.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    merges: bool

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a model with identity normalization, leading word markers and byte fallback."""
        model = SentencePieceProcessor(model_file=model_file)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        pieces = {
            model.id_to_piece(token_id).replace(WORD_BOUNDARY_MARKER, " "): (
                token_id,
                model.get_score(token_id),
            )
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_token_checks)
        }
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if (
            model.normalize("Aﬁ  \t")
            != f"{WORD_BOUNDARY_MARKER}Aﬁ{WORD_BOUNDARY_MARKER}{WORD_BOUNDARY_MARKER}\t"
            or not all(map(model.is_byte, byte_ids))
            or any(" " in piece.lstrip(" ") for piece in pieces)
        ):
            raise ValueError(
                f"{model_file} does not encode text word by word and without loss."
            )
        return cls(pieces, byte_ids, merges=not _supports_nbest(model))

    def surfaces(self) -> list[bytes]:
        """Return each token's surface bytes, indexed by id. Control tokens map to empty bytes."""
        bytes_by_id = {
            token_id: piece.encode() for piece, (token_id, _) in self.pieces.items()
        }
        bytes_by_id.update(
            (token_id, bytes([byte])) for byte, token_id in enumerate(self.byte_ids)
        )
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]


def _supports_nbest(model: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding, which only unigram models do."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


class Lattice:
    """Viterbi word encoder for one vocabulary, with cached arc and transition lookups."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pieces = vocabulary.pieces
        self._beginnings = {
            piece[:n] for piece in self._pieces for n in range(len(piece) + 1)
        }
        self._arcs = lru_cache(_PAIR_CACHE_SIZE)(self._find_arcs)
        self._ending_in = cache(self._find_endings)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's token ids. Any order works, but sorted input maximizes prefix reuse."""
        # One entry per character on the trie path: the best score, the last piece on the best path
        # (empty for an out-of-vocabulary character), and the longest suffix that is a piece prefix.
        path, prev_word = [(0.0, "", "")], ""
        find_arcs = self._arcs
        is_valid_transition = self._may_follow
        is_bpe = self._vocabulary.merges
        for word in words:
            prefix_length = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            suffix = path[-1][2]
            for character in word[prefix_length:]:
                suffix, candidates = find_arcs(suffix + character)
                best_score, best_piece = -inf, ""
                for offset, piece, score in candidates:
                    prev_score, prev_piece, _ = path[offset]
                    if is_bpe:
                        if is_valid_transition(prev_piece, piece):
                            best_score, best_piece = prev_score + score, piece
                            break
                    elif prev_score + score > best_score:
                        best_score, best_piece = prev_score + score, piece
                path.append((best_score, best_piece, suffix))
            prev_word = word
            yield self._traced(word, path)

    def _traced(self, word: str, path: list[tuple]) -> list[int]:
        ids, end = [], len(word)
        while end:
            if piece := path[end][1]:
                ids.append(self._pieces[piece][0])
                end -= len(piece)
            else:
                end -= 1
                ids += [
                    self._vocabulary.byte_ids[byte] for byte in word[end].encode()[::-1]
                ]
        return ids[::-1]

    def _find_arcs(self, text: str) -> tuple[str, tuple]:
        """Return the longest suffix of ``text`` that is a piece prefix, and its incoming arcs."""
        suffix = text
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        return suffix, self._ending_in(suffix)

    def _find_endings(self, text: str) -> tuple:
        """Return (negative offset, piece, score) for each piece ending ``text``, longest first."""
        suffixes = [
            text[start:] for start in range(len(text)) if text[start:] in self._pieces
        ]
        arcs = [(-len(piece), piece, self._pieces[piece][1]) for piece in suffixes]
        if text[-1:] not in self._pieces:
            min_score = min(score for _, score in self._pieces.values())
            arcs.append((-1, "", min_score - _UNKNOWN_PENALTY))
        return tuple(arcs)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding the two concatenated pieces yields the same two pieces."""
        symbols = list(left + right)
        while merge_candidates := [
            (-self._pieces[pair][1], position)
            for position, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if pair in self._pieces
        ]:
            _, position = min(merge_candidates)
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
        return symbols == [piece for piece in (left, right) if piece]
