"""Test shuffles, key skew and edge cases when building the order history from all bronze loads."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import to_multiset, create_df, get_query_plan
from tierforge.operators import dedup, scd2
from tierforge.plans.inputs import SCHEMAS, Inputs
from tierforge.plans.orders import ORDER_COLUMNS, ORDER_KEY, get_latest_per_day
from tierforge.plans.silver.order_history import scd2_from_history


def write_bronze_loads(spark, data_dir, loads):
    """Write bronze rows from (row_seq, order_id, status, day of February), with other columns null."""
    rows = [
        (
            row_seq,
            order_id,
            None,
            None,
            None,
            status,
            None,
            day and datetime(2026, 2, day),
            *[None] * 3,
        )
        for row_seq, order_id, status, day in loads
    ]
    inputs = Inputs(spark, str(data_dir))
    create_df(spark, SCHEMAS["bronze_orders"], rows).write.parquet(
        inputs.path("bronze_orders")
    )
    return inputs


def test_unskewed_loads_are_shuffled_and_sorted_once(spark, tmp_path):
    loads = [(seq, seq // 3, "pending", 1 + seq % 3) for seq in range(3000)]
    plan = get_query_plan(
        scd2_from_history(spark, write_bronze_loads(spark, tmp_path, loads).folder),
        "simple",
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize("copies", [0, 1, 50])
def test_history_matches_reference_with_nulls_and_duplicates(spark, tmp_path, copies):
    loads = [
        (1, None, "pending", 1),
        (2, 1, None, 1),
        (3, 1, "pending", 2),
        (3, 1, "shipped", 2),
        (4, 1, None, 3),
        (5, 2, "pending", None),
        (None, 2, "shipped", 1),
    ]
    inputs = write_bronze_loads(spark, tmp_path, loads * copies)
    expected_df = scd2.build_history(
        get_latest_per_day(inputs["bronze_orders"]), ORDER_KEY, ORDER_COLUMNS
    )
    actual_rows = to_multiset(scd2_from_history(spark, inputs.folder))
    assert actual_rows == to_multiset(expected_df)
    assert actual_rows[1, None, None, None, None, date(2026, 2, 3), None, True] == min(
        copies, 1
    )


def test_hot_key_is_deduplicated_before_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_MIN_TASK_ROWS", 1000)
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key", "id % 10 AS day"
    )
    repartitioned_df = dedup.repartition_by_keys(skewed_df, ["key"], ["day"], ["id"])
    rows_per_partition = to_multiset(repartitioned_df.select(spark_partition_id()))
    assert max(rows_per_partition.values()) < 3000
    actual_df, expected_df = (
        dedup.keep_latest(df, ["key", "day"], ["id"])
        for df in (repartitioned_df, skewed_df)
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)
