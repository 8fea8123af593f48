"""Streaming sinks that handle micro-batch replays without data loss or duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierforge.plans.warehouse import Warehouse


def checkpointed_writer(
    df: DataFrame, warehouse: Warehouse, name: str, trigger_interval: timedelta | None
) -> DataStreamWriter:
    """Create a stream writer with a trigger and a warehouse checkpoint under ``name``."""
    writer = df.writeStream.queryName(warehouse.prefix + name)
    writer = writer.option("checkpointLocation", warehouse.checkpoint(name))
    if trigger_interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_interval.total_seconds()} seconds")


def append_to(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    partition_cols: list[str],
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Append a stream to a partitioned table using Spark's exactly-once file sink."""
    qualified_name = warehouse.catalog_name(table)
    return checkpointed_writer(df, warehouse, table, trigger_interval).toTable(
        qualified_name,
        format="parquet",
        partitionBy=partition_cols,
        path=warehouse.storage.home(qualified_name),
    )
