"""Helpers for comparing results, inspecting query plans and simulating job failures."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col

from tierforge.cross_checks import get_reference_sql
from tierforge.plans.silver import holding
from tierforge.plans.warehouse import Warehouse
from tierforge.sources import catalog, tables
from tierforge.sources.literals import create_literal_df
from tierforge.sources.partitioned_tables import PartitionedTable

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset, with floats at 10 significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(f"{v:.10g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def create_df(spark, schema, rows):
    return create_literal_df(spark, rows, schema)


def evaluate_expression(spark, expression, data_type, values) -> list:
    """Apply ``expression`` to each value and return the results in input order."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_matches_sql(result_df, query, data_dir):
    """Assert that columns, types and rows match the query's reference SQL run in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        reference = connection.sql(get_reference_sql(query))
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in reference.types
        ]
        assert result_df.dtypes == list(zip(reference.columns, types, strict=True))
        actual = to_multiset(result_df)
        expected = to_multiset(reference.fetchall())
    assert (
        actual == expected
    ), f"unexpected: {actual - expected}, missing: {expected - actual}"


def get_query_plan(df, mode="formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_scanned_rows(spark, job) -> int:
    """Count the rows Spark reads from files while ``job`` runs, excluding skipped row groups."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    job()
    context.listenerBus().waitUntilEmpty()
    stages = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def count_shuffled_rows(spark, job) -> int:
    """Count the shuffle records Spark writes while ``job`` runs."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    job()
    context.listenerBus().waitUntilEmpty()
    stages = range(first_stage_id, context.dagScheduler().nextStageId())
    store = context.statusStore()
    return sum(store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)


def get_max_broadcast_rows(spark, job) -> int:
    """Return the row count of the largest table Spark broadcasts while ``job`` runs."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return 0 if executions.isEmpty() else executions.last().executionId() + 1

    first_execution_id = get_next_execution_id()
    row_counts = [0]
    job()
    for execution_id in range(first_execution_id, get_next_execution_id()):
        values = as_java(store.executionMetrics(execution_id).toSeq())
        accumulator_ids = {
            metric.accumulatorId()
            for node in as_java(store.planGraph(execution_id).allNodes())
            if node.name() == "BroadcastExchange"
            for metric in as_java(node.metrics())
            if metric.name() == "number of output rows"
        }
        row_counts += [
            int(entry._2().replace(",", ""))
            for entry in values
            if entry._1() in accumulator_ids
        ]
    return max(row_counts)


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse as a later run would, without this instance's in-memory state."""
    return Warehouse(warehouse.spark, warehouse.storage.root, warehouse.prefix)


@contextmanager
def settings(spark, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_before(table: str):
    """Inject and expect a job failure after ``table`` is written but before it is published."""
    original_publish = catalog.publish_view
    original_alter = PartitionedTable._alter

    def publish_or_fail(spark, name, query):
        if name.endswith(table):
            raise SimulatedJobFailure(f"stopped before {table}")
        original_publish(spark, name, query)

    def alter_or_fail(partitioned_table, clause):
        if f"{table}__" in partitioned_table.name:
            raise SimulatedJobFailure(f"stopped before {table}")
        original_alter(partitioned_table, clause)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(tables, "publish_view", publish_or_fail)
        patch.setattr(holding, "publish_view", publish_or_fail)
        patch.setattr(PartitionedTable, "_alter", alter_or_fail)
        yield
