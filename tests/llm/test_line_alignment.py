import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_edge_case_rows, generate_text, table
from tests.support import to_multiset
from tierforge.llm.line_alignment import OverlapConfig, dedup_lines, drop_repeated_lines
from tierforge.llm.patience import find_common_blocks

RNG = random.Random(5)
A, B, C, D, E, F, G, H = (generate_text(RNG, 30) for _ in range(8))
FOOTER = "All rights reserved."

# doc_id -> (input lines, expected lines after deduplication or None if unchanged).
CASES = {
    1: ([A, B, C, D, FOOTER], None),
    2: ([A, B, C, D, FOOTER], []),
    3: ([A, "changed", C, D, "new"], ["changed", "new"]),
    4: ([E, FOOTER], None),
    5: (["own", f"  {B}\r", "", "own"], ["own", "", "own"]),
    6: ([D, A, B, C], [D]),
    7: (["p" * 50, "q" * 50, "-", "r" * 50, "s" * 49], None),
    8: (["p" * 50, "q" * 50, "+", "r" * 50, "s" * 49], ["+", "r" * 50, "s" * 49]),
    9: ([F, "", F], None),
    10: (["first", G, "", H], None),
    **{n: ([f"copy {n}", G, "", H], [f"copy {n}"]) for n in range(11, 111)},
    200: ([f"line {n}" for n in range(30_000)], None),
    201: ([*(f"line {n}" for n in range(30_000)), "end"], ["end"]),
}
ROWS = [(doc_id, "\n".join(lines)) for doc_id, (lines, _) in CASES.items()]
EXPECTED_ROWS = [
    (n, "\n".join(lines if expected is None else expected))
    for n, (lines, expected) in CASES.items()
]
UNCHANGED_ROWS = [*make_edge_case_rows(), (None, A)]


def test_removes_aligned_blocks_from_later_documents(spark):
    result = dedup_lines(table(spark, [*ROWS, ROWS[2], *UNCHANGED_ROWS])).collect()
    expected = [
        *EXPECTED_ROWS,
        EXPECTED_ROWS[2],
        *((doc_id, text or "") for doc_id, text in UNCHANGED_ROWS),
    ]
    assert to_multiset(row[:2] for row in result) == to_multiset(expected)
    edited_doc = next(row for row in result if row.doc_id == 3)
    assert edited_doc[2:] == (5, 3, [(0, 1, 1), (2, 4, 1)])


def test_drop_repeated_lines_removes_emptied_documents_and_preserves_columns(spark):
    docs = table(spark, [*ROWS, *UNCHANGED_ROWS])
    deduped_df = drop_repeated_lines(docs, OverlapConfig(rare_count=2))
    assert deduped_df.columns == docs.columns
    expected = [*(row for row in EXPECTED_ROWS if row[0] != 2), *UNCHANGED_ROWS]
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(expected)


def dedup_lines_reference(rows, min_chars=100):
    docs = [(doc_id, text.split("\n")) for doc_id, text in rows]
    for doc_id, lines in docs:
        removed = {
            line_index
            for source_id, source_lines in docs
            if source_id < doc_id
            for start, _, length in find_common_blocks(lines, source_lines)
            if sum(map(len, lines[start : start + length])) >= min_chars
            for line_index in range(start, start + length)
        }
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )


@pytest.mark.parametrize("copies", [4, 60])
@pytest.mark.parametrize(
    ("firsts", "copy", "left"),
    [
        ([["x", A, "y", A, "z"]], ["top {0}", A, "end {0}"], ["top {0}", "end {0}"]),
        ([[A, B]], [B, A], []),
        ([["p" * 60], ["q" * 60]], ["top {0}", "p" * 60, "q" * 60], ["top {0}"]),
    ],
    ids=["repeated", "swapped", "scattered"],
)
def test_deduplicates_copies_when_first_occurrence_does_not_align(
    spark, firsts, copy, left, copies
):
    rows = [
        (n, "\n".join(lines).format(n))
        for n, lines in enumerate(firsts + [copy] * copies)
    ]
    result = dict(dedup_lines(table(spark, rows)).select("doc_id", "text").collect())
    assert result == dict(dedup_lines_reference(rows))
    assert all(
        result[n] == "\n".join(left).format(n)
        for n in range(len(firsts) + 1, len(rows))
    )


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(min_block_chars=30, rare_count=1)]
)
def test_dedup_lines_matches_reference_on_random_documents(spark, overlap):
    rng = random.Random(7)
    line_pool = [
        "",
        "",
        *(letter * rng.choice([3, 20, 45, 60, 120]) for letter in "abcdefghijkl"),
    ]
    rows = [
        (
            rng.randrange(250),
            "\n".join(rng.choices([*line_pool, f"own {n}"], k=rng.randint(1, 9))),
        )
        for n in range(300)
    ]
    result_df = dedup_lines(table(spark, rows), overlap).select("doc_id", "text")
    assert to_multiset(result_df) == to_multiset(
        dedup_lines_reference(rows, overlap.min_block_chars)
    )


def test_empty_input(spark):
    assert dedup_lines(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("left", "right", "blocks"),
    [
        ("abcd", "abcd", [(0, 0, 4)]),
        ("abxcd", "abcd", [(0, 0, 2), (3, 2, 2)]),
        ("aaaa", "aa", [(0, 0, 2)]),
        ("}}}u", "u}}}", [(3, 0, 1)]),
        ("x.a..b.y", "z.a..b.w", [(1, 1, 6)]),
        ("", "a", []),
    ],
)
def test_patience_diff_anchors_on_unique_items(left, right, blocks):
    assert find_common_blocks(left, right) == blocks


@settings(max_examples=300)
@given(st.text("abcdef", max_size=14), st.text("abcdef", max_size=14))
def test_blocks_are_equal_and_in_order(left, right):
    prev_end = (0, 0)
    for i, j, length in find_common_blocks(left, right):
        assert left[i : i + length] == right[j : j + length]
        assert i >= prev_end[0] and j >= prev_end[1]
        prev_end = (i + length, j + length)


@settings(max_examples=100)
@given(st.permutations(range(9)))
def test_unique_items_align_as_their_longest_common_subsequence(items):
    lcs_lengths = []
    for item in items:
        lcs_lengths.append(
            1
            + max(
                (n for n, prev_item in zip(lcs_lengths, items) if prev_item < item),
                default=0,
            )
        )
    assert sum(
        block.length for block in find_common_blocks(items, sorted(items))
    ) == max(lcs_lengths)
