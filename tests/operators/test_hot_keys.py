"""Test operators on skewed data where one hot key accounts for a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import to_multiset, get_query_plan, settings
from tierforge.operators.dedup import keep_latest, top_n_per_key
from tierforge.operators.history import range_join_versions
from tierforge.operators.joins import lookup
from tierforge.operators.layout import cluster_by_keys
from tierforge.operators.ordering import renumber_rows, count_blocks, sort_within_keys

ROW_COUNT = 30_000

# Lower Spark's size thresholds so that it treats the small test tables as large.
LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def rows(spark):
    row_id = col("id")
    with settings(spark, LARGE_TABLE_CONF):
        yield spark.range(ROW_COUNT, numPartitions=16).select(
            row_id,
            when(row_id % 3 == 0, 7).when(row_id % 50 > 0, row_id % 1000).alias("key"),
            when(row_id % 7 > 0, xxhash64(row_id) % 1000).alias("value"),
        )


def largest_task_share(df):
    partition_sizes = to_multiset(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("size", [ROW_COUNT, 40])
def test_sliced_windows_match_native_windows(rows, keys, size):
    def build_lookback_columns(window):
        return {"recent": F.sum("value").over(window.rowsBetween(-5, -1))}

    rows = rows.filter(col("id") < size)
    sliced = (
        sort_within_keys(rows, keys, ["id"])
        .with_lookback(5, build_lookback_columns)
        .with_row_number("place")
        .with_max_before("highest", col("value"))
    )
    native_window = Window.partitionBy(*keys).orderBy("id")
    expected_df = rows.withColumns(
        {
            **build_lookback_columns(native_window),
            "place": row_number().over(native_window),
            "highest": F.max("value").over(
                native_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    assert to_multiset(sliced.rows()) == to_multiset(expected_df)


def test_window_distributes_hot_key_across_tasks(rows):
    numbered_df = (
        sort_within_keys(rows, ["key"], ["id"]).with_row_number("place").rows()
    )
    assert largest_task_share(numbered_df.filter("place > 0")) < 0.15


def test_row_numbers_are_consecutive_across_blocks(rows, monkeypatch):
    monkeypatch.setattr("tierforge.operators.ordering.BLOCK_SIZE", 100)
    rows = rows.filter("key IS NOT NULL")
    expected = row_number().over(Window.partitionBy("key").orderBy("id"))
    numbered_df = renumber_rows(
        rows, ["key"], "id", "place", count_blocks(rows, ["key", "value"], "id")
    )
    assert to_multiset(numbered_df) == to_multiset(rows.withColumn("place", expected))


def test_lookup_uses_skew_join_against_unmaterialized_aggregate(rows):
    joined_df = lookup(
        rows, rows.groupBy("key").agg(F.max("id").alias("last")), ["key"]
    )
    assert len(joined_df.collect()) == ROW_COUNT
    assert "skew=true" in get_query_plan(joined_df, "simple")


def test_range_join_distributes_long_history_across_tasks(spark, rows):
    day = date_from_unix_date(col("id").cast("int"))
    dates_df = spark.range(3000).select(lit(7).alias("key"), day.alias("day"))
    history_df = dates_df.selectExpr("key", "day AS effective_date", "day AS end_date")
    joined_df = range_join_versions(dates_df, history_df, ["key"], "day")
    assert joined_df.count() == 3000
    assert largest_task_share(joined_df) < 0.15


def test_dedup_and_top_n_reduce_rows_before_shuffle(rows):
    assert "partial_max" in get_query_plan(keep_latest(rows, ["key"], ["id"]))
    assert ", 3, Partial" in get_query_plan(
        top_n_per_key(rows, ["key"], [desc("id")], 3, "rank")
    )


def test_clustering_distributes_hot_key_across_partitions(rows):
    assert largest_task_share(cluster_by_keys(rows, ["key"])) < 0.15
