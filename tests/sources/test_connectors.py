import os
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import rand

from tests.awkward_data import NOTES
from tests.support import to_multiset, create_df, local_path, get_query_plan, settings
from tierforge.operators.incremental import filter_after_watermark
from tierforge.sources.brokers import to_change_messages
from tierforge.sources.formats import LOSSLESS_CSV
from tierforge.sources.landing import read_landing_zone, read_sender_folder
from tierforge.sources.scratch import (
    materialized,
    create_scratch_folder,
    get_shared_folder,
)

EDGE_CASE_TEXT = st.none() | st.text('a,"\\\r\n\t #\0﻿ 😀', max_size=5)


@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=60))
@example([(note, note) for note in NOTES])
def test_csv_round_trip_preserves_arbitrary_text(spark, pairs):
    df = create_df(spark, "a string, b string", pairs)
    folder = create_scratch_folder(spark)
    LOSSLESS_CSV.write(df.coalesce(1), folder)
    assert to_multiset(LOSSLESS_CSV.read(spark, folder, df.schema)) == to_multiset(
        pairs
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_embedded_carriage_return_does_not_split_line(spark, tmp_path, line_end):
    (tmp_path / "orders.csv").write_bytes(line_end.join(["a\rb", "c"]).encode())
    lines_df = read_sender_folder(spark, str(tmp_path), "shop", line_end=line_end)
    assert to_multiset(lines_df.select("raw_line")) == to_multiset([("a\rb",), ("c",)])


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    source_file = tmp_path / "orders.csv"
    source_file.write_text("\n".join(map(str, range(5000))))
    os.utime(source_file, (86_400, 86_400))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = (
            read_sender_folder(spark, str(tmp_path), "shop")
            .orderBy("line_no")
            .collect()
        )
    assert [int(line.raw_line) for line in lines] == list(range(5000))
    assert (lines[0].source_system, lines[0].arrived_at) == (
        "shop",
        datetime(1970, 1, 2),
    )


def test_landing_zone_derives_lineage_from_partition_paths(spark, tmp_path):
    folder = (
        tmp_path
        / "source_system=007/arrived_at=2026-02-01 10%3A00%3A00/source_file=a.csv"
    )
    folder.mkdir(parents=True)
    (folder / "part-0").write_text("first\n")
    lines_df = read_landing_zone(spark, str(tmp_path)).drop("line_no")
    assert to_multiset(lines_df) == to_multiset(
        [("a.csv", "007", datetime(2026, 2, 1, 10), "first")]
    )
    filtered_df = filter_after_watermark(lines_df, "arrived_at", datetime(2026, 2, 2))
    assert "PartitionFilters: [isnotnull(arrived_at" in get_query_plan(filtered_df)


def test_converts_broker_records_to_change_messages(spark):
    record = (7, b"{}", datetime(2026, 2, 1, 10, tzinfo=UTC))
    messages_df = to_change_messages(
        create_df(spark, "offset long, value binary, timestamp timestamp", [record])
    )
    assert to_multiset(messages_df) == to_multiset(
        [(7, "{}", datetime(2026, 2, 1, 10))]
    )


def test_materialized_writes_to_shared_folder_and_cleans_up(spark):
    with materialized(spark.range(5).withColumn("draw", rand())) as materialized_df:
        file = local_path(materialized_df.inputFiles()[0])
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
