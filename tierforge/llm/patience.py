"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class MatchingBlock(NamedTuple):
    """A run of ``length`` matching items, starting at ``left`` and ``right`` in the two sequences."""

    left: int
    right: int
    length: int


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[MatchingBlock]:
    """Return the maximal runs of aligned items, in the order they appear in both sequences."""
    blocks = []
    for i, j in sorted(_align_sequences(left, right)):
        if blocks and i - blocks[-1].left == j - blocks[-1].right == blocks[-1].length:
            blocks[-1] = blocks[-1]._replace(length=blocks[-1].length + 1)
        else:
            blocks.append(MatchingBlock(i, j, 1))
    return blocks


def _align_sequences(left: Sequence, right: Sequence) -> list[tuple[int, int]]:
    """Return matching index pairs by anchoring on unique items, then aligning the gaps.

    A gap with no anchors is matched on its common prefix and suffix.
    """
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        left_unique, right_unique = _index_unique_items(
            left, left_range
        ), _index_unique_items(right, right_range)
        candidates = [
            (i, right_unique[item])
            for item, i in left_unique.items()
            if item in right_unique
        ]
        if not candidates:
            matches += _match_prefix_and_suffix(left, right, left_range, right_range)
            continue
        anchors = _longest_increasing_subsequence(candidates)
        matches += anchors
        bounds = [
            (left_range.start - 1, right_range.start - 1),
            *anchors,
            (left_range.stop, right_range.stop),
        ]
        for (i, j), (next_i, next_j) in zip(bounds, bounds[1:]):
            if next_i > i + 1 and next_j > j + 1:
                gaps.append((range(i + 1, next_i), range(j + 1, next_j)))
    return matches


def _index_unique_items(items: Sequence, index_range: range) -> dict:
    counts = Counter(items[index_range.start : index_range.stop])
    return {items[index]: index for index in index_range if counts[items[index]] == 1}


def _match_prefix_and_suffix(
    left: Sequence, right: Sequence, left_range: range, right_range: range
) -> list:
    matches = []
    max_matches = min(len(left_range), len(right_range))
    for pairs in (
        zip(left_range, right_range),
        zip(reversed(left_range), reversed(right_range)),
    ):
        for i, j in pairs:
            if len(matches) == max_matches or left[i] != right[j]:
                break
            matches.append((i, j))
    return matches


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, top_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence, node = [], top_nodes[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
