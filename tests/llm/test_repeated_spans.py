import random
import re
from collections import Counter
from itertools import compress

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import to_multiset, local_path, get_query_plan
from tierforge.llm.corpus import select_keyed_texts
from tierforge.llm.repeated_spans import remove_repeated_spans, deduplicate_substrings
from tierforge.llm.suffix_index import SuffixIndex
from tierforge.llm.suffix_sampling import SamplingConfig


def remove_spans_reference(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray([1]) * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                keep_mask[i : i + length] = bytes(length)
        spans = tuple(run.span() for run in re.finditer(b"\0+", keep_mask))
        yield doc_id, len(text), spans, bytes(compress(text, keep_mask))


def outcome(result_df):
    rows = result_df.collect()
    return to_multiset(
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


def test_matches_reference_on_known_duplicates_and_edge_cases(spark):
    rng = random.Random(2)
    text = generate_text(rng, 900)
    passage = rng.randbytes(300).hex()
    rows = [
        (1, text),
        (2, replace_random_words(rng, text, 25)),
        (3, f"<{passage[:200]}>"),
        (4, f"[{passage[:200]}]"),
        (5, f"<{passage[200:399]}>"),
        (6, f"[{passage[200:399]}]"),
        (7, passage[400:500]),
        (8, passage[500:]),
        (9, passage[400:]),
        (10, "z" * 200),
        (11, "y" * 201),
        (12, f"{generate_text(rng, 30)} {'again ' * 9000}{generate_text(rng, 30)}"),
        (13, generate_text(rng, 14) * 7),
        (14, "\0" * 70_000),
        *make_edge_case_rows(),
    ]
    actual = outcome(deduplicate_substrings(table(spark, rows)))
    assert actual == to_multiset(remove_spans_reference(rows, 200))
    spans_by_id = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert [spans_by_id[doc_id] for doc_id in (3, 5, 9, 10, 11)] == [
        ((1, 201),),
        (),
        (),
        (),
        ((0, 201),),
    ]


def test_index_compacts_levels_and_split_groups_match_reference(spark):
    rng = random.Random(3)

    def generate_noise(length):
        return "".join(rng.choices("ab\0", weights=[6, 3, 1], k=length))

    frequent_span = generate_noise(40)
    rows = [
        (
            n,
            generate_noise(rng.randrange(90))
            + frequent_span * (n % 3 == 0)
            + generate_noise(20),
        )
        for n in range(300)
    ]
    index = SuffixIndex(spark, SamplingConfig(length=20, depth=8))
    level_sizes = []
    for batch_start in range(0, 300, 60):
        index.add(table(spark, rows[batch_start : batch_start + 60]))
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert outcome(remove_repeated_spans(index, group_rows=10)) == to_multiset(
        remove_spans_reference(rows, 20)
    )

    older_df, newer_df = (level.suffixes for level in index.levels)
    assert len(older_df.inputFiles()) == index.workspace.partitions
    for file in older_df.inputFiles():
        prefixes = pq.read_table(local_path(file))["prefix"].to_pylist()
        assert prefixes == sorted(prefixes)
    assert "Exchange" not in get_query_plan(
        older_df.join(newer_df.hint("merge"), "prefix", "left_semi")
    )


def test_frequent_passage_is_indexed_once_per_task(spark):
    text = generate_text(random.Random(4), 100)
    suffixes = SamplingConfig().suffixes(
        select_keyed_texts(table(spark, [(n, text) for n in range(300)]))
    )
    assert set(
        to_multiset(suffixes.filter("represents").select("prefix")).values()
    ) == {3}


def test_empty_input(spark):
    assert deduplicate_substrings(table(spark, []), batches=2).collect() == []


@pytest.mark.parametrize("depth", [7, 200])
def test_sampling_config_rejects_out_of_range_depth(depth):
    with pytest.raises(ValueError, match="depth"):
        SamplingConfig(200, depth)
