import random
import re
from itertools import combinations

import pytest

from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import to_multiset
from tierforge.llm import workspace
from tierforge.llm.decontamination import (
    MatchTolerance,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

RNG = random.Random(9)
BENCHMARK_ITEMS = list(
    enumerate(generate_text(RNG, count) for count in (13, 40, 55, 20, 10, 7))
)
EDGE_CASE_ITEMS = [
    (10, None),
    (11, ""),
    (12, BENCHMARK_ITEMS[1][1].upper()),
    BENCHMARK_ITEMS[2],
]


def has_overlap(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", text.lower()) for text in (doc_text, item_text)
    )
    window_size, max_mismatches = (
        (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
    )
    return len(item_words) >= 8 and any(
        sum(
            a != b
            for a, b in zip(
                doc_words[i : i + window_size], item_words[j : j + window_size]
            )
        )
        <= max_mismatches
        for i in range(len(doc_words) - window_size + 1)
        for j in range(len(item_words) - window_size + 1)
    )


def replace_words_at(text, positions):
    return " ".join(
        "other" if n in positions else word for n, word in enumerate(text.split())
    )


@pytest.mark.parametrize("broadcast_rows", [workspace.BROADCAST_ROWS, -1])
def test_flags_match_brute_force_window_comparison(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(10)
    texts = [
        replace_words_at(BENCHMARK_ITEMS[0][1], positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    for _ in range(150):
        excerpt = rng.choice(BENCHMARK_ITEMS)[1].split()[rng.choice([0, 0, 1, 3]) :][
            : rng.randrange(9, 30)
        ]
        passage = replace_random_words(rng, " ".join(excerpt), rng.randrange(5))
        texts.append(
            f"{generate_text(rng, rng.randrange(4))} {passage} {generate_text(rng, rng.randrange(4))}"
        )
    docs = table(spark, [*enumerate(texts), *make_edge_case_rows(100)])
    actual = flag_contaminated(
        docs, table(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS, "item_id")
    ).collect()
    expected = [
        (n, *(i for i, item in BENCHMARK_ITEMS if has_overlap(text, item)))
        for n, text in enumerate(texts)
    ]
    expected += [row[:1] for row in make_edge_case_rows(100)]
    assert to_multiset((row.doc_id, *row.item_ids) for row in actual) == to_multiset(
        expected
    )
    assert all(row.contaminated == bool(row.item_ids) for row in actual)
    assert expected[:78] == [(n, 0) for n in range(78)] and expected[78] == (78,)


def test_finds_overlap_at_end_of_long_text(spark):
    perturbed_text = (
        replace_words_at(BENCHMARK_ITEMS[1][1], {5, 20}).upper().replace(" ", ",\n")
    )
    docs = table(spark, [(1, f"{generate_text(RNG, 100_000)} {perturbed_text}")])
    overlaps_df = find_overlaps(docs, table(spark, BENCHMARK_ITEMS, "item_id"))
    assert overlaps_df.collect() == [(1, 1, 100_000, 100_040, 2)]


def test_drop_contaminated_filters_by_text_not_id(spark):
    leaked_text = BENCHMARK_ITEMS[3][1]
    docs = table(
        spark,
        [
            *make_edge_case_rows(100),
            (None, leaked_text),
            (9006, leaked_text),
            (1, leaked_text),
            (1, leaked_text),
        ],
    )
    clean_df = drop_contaminated(docs, table(spark, [(None, leaked_text)], "item_id"))
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        make_edge_case_rows(100)
    )


def test_empty_corpus_or_benchmark(spark):
    assert (
        flag_contaminated(
            table(spark, []), table(spark, BENCHMARK_ITEMS, "item_id")
        ).collect()
        == []
    )
    flags_df = flag_contaminated(
        table(spark, BENCHMARK_ITEMS[:1]), table(spark, [], "item_id")
    )
    assert flags_df.collect() == [(0, False, [], 0)]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="No mask hits"):
        MatchTolerance(masks=("111111",))
