import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import make_edge_case_rows, generate_text, table
from tests.llm.test_quality import make_labelled_corpus
from tests.support import to_multiset, get_max_broadcast_rows
from tierforge.llm.workspace import Workspace

RNG = random.Random(18)
ITEM, SHARED, OWN, ORIGINAL = (generate_text(RNG, count) for count in (30, 60, 80, 200))
INJECTED_ROWS = [
    (1001, f"{generate_text(RNG, 70)}\n{SHARED}"),
    (1002, f"{SHARED}\n{OWN}"),
    (1003, ORIGINAL),
    (1004, ORIGINAL),
    (1005, ORIGINAL.replace(" ", "\n", 3)),
    (1006, f"{generate_text(RNG, 90)} {ITEM}"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir, (rows, labels) = tmp_path_factory.mktemp("corpus"), make_labelled_corpus()
    documents(spark, rows + INJECTED_ROWS).write.parquet(
        str(data_dir / "documents.parquet")
    )
    pq.write_table(
        pa.table(list(zip(*labels)), ["doc_id", "quality"]), data_dir / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def documents(spark, rows):
    return table(spark, rows).withColumn("n_chars", length("text").cast("long"))


def test_each_stage_removes_only_expected_rows(spark, corpus_dir):
    docs, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = Workspace(spark).store(stage(spark, docs, corpus_dir))
        assert output_df.dtypes == docs.dtypes
        removed_ids[name] = {
            row[0]
            for row in to_multiset(docs.select("doc_id"))
            - to_multiset(output_df.select("doc_id"))
        }
        docs = output_df
    assert removed_ids == {
        "quality": set(range(0, 400, 4)),
        "line_dedup": {1004},
        "near_dedup": {1005},
        "decontamination": {1006},
    }
    assert docs.filter("doc_id = 1002").select("text", "n_chars").first() == (
        OWN,
        len(OWN),
    )


def test_run_tokenizes_retained_documents(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id for row in rows} == {
        *(n for n in range(400) if n % 4),
        1001,
        1002,
        1003,
    }
    assert all(row.round_trip and row.n_tokens for row in rows)


def test_near_dedup_broadcast_is_bounded_by_document_count(spark, corpus_dir):
    docs = documents(spark, INJECTED_ROWS)
    deduplicated_rows = []

    def run_near_dedup():
        deduplicated_rows.extend(
            corpus_pipeline.remove_near_duplicates(spark, docs, corpus_dir).collect()
        )

    assert 0 < get_max_broadcast_rows(spark, run_near_dedup) <= len(INJECTED_ROWS)
    assert sorted(row.doc_id for row in deduplicated_rows) == [1001, 1002, 1003, 1006]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    blank_duplicates, exact_duplicates = 3, 1
    expected = len(make_edge_case_rows()) - (blank_duplicates + exact_duplicates) * (
        name == "near_dedup"
    )
    assert (
        stage(spark, documents(spark, make_edge_case_rows()), corpus_dir)
        .toArrow()
        .num_rows
        == expected
    )
    assert stage(spark, documents(spark, []), corpus_dir).collect() == []
