"""Test that results are unchanged when every task fails partway through its first attempt."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col
from tierforge.operators.ordering import sort_within_keys
from tierforge.quality.loads import load_with_metrics


def inject_task_failure(df):
    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(fail_after_last_batch, df.schema)


@pytest.fixture
def numbers(spark):
    return inject_task_failure(spark.range(50_000, numPartitions=2))


def test_observed_metrics_count_each_row_once(warehouse, numbers):
    metrics_df = load_with_metrics(numbers, warehouse.table("staging.numbers"), ["id"])
    assert metrics_df.first().total_rows == 50_000


def test_row_numbers_remain_contiguous(numbers):
    numbered_df = sort_within_keys(numbers, [], ["id"]).with_row_number("place").rows()
    assert numbered_df.filter(col("place") == col("id") + 1).count() == 50_000
