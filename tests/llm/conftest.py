import pytest

from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def small_batches_in_several_tasks(spark):
    """Configure Spark so that even small inputs span multiple tasks and Arrow batches."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with settings(spark, spark_conf):
        yield
