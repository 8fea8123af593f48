"""Results must not change when every mapInArrow task fails on its first attempt and is retried."""

import pytest
from pyspark import TaskContext

from tests.llm import test_block_naming, test_repeated_spans
from tests.llm.corpora import table
from tests.llm.test_kneser_ney import ReferenceModel, make_zipfian_rows
from tests.support import to_multiset
from tierforge.llm.block_naming import find_exact_duplicates
from tierforge.llm.kneser_ney import KneserNey
from tierforge.llm.repeated_spans import deduplicate_substrings

ROWS = [
    *make_zipfian_rows(),
    *((doc_id + 1000, text) for doc_id, text in make_zipfian_rows()[::3]),
]


@pytest.fixture(autouse=True)
def tasks_die_once(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map(df, func, schema):
        def fail_after_last_batch(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

        return map_in_arrow(df, fail_after_last_batch, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map)


def test_exact_duplicates_are_consistent_across_retries(spark):
    result_df = find_exact_duplicates(table(spark, ROWS), block_bytes=400)
    assert to_multiset(result_df) == to_multiset(
        test_block_naming.find_duplicates_reference(ROWS)
    )


def test_retries_do_not_cause_suffix_self_matches(spark):
    actual = test_repeated_spans.outcome(
        deduplicate_substrings(table(spark, ROWS), batches=2)
    )
    assert actual == to_multiset(test_repeated_spans.remove_spans_reference(ROWS, 200))


def test_retries_rewrite_model_files_without_double_counting(spark):
    docs = table(spark, ROWS)
    reference_model = ReferenceModel([text for _, text in ROWS], 2)
    scores = [row.score for row in KneserNey.fit(docs, order=2).score(docs).collect()]
    assert scores == pytest.approx(
        [reference_model.figures(text)[3] for _, text in ROWS]
    )
