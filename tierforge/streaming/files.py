"""Streaming ingestion of JSON files into the bronze layer."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    current_timestamp,
    length,
)
from pyspark.sql.streaming import StreamingQuery

from tierforge.functions.times import instant_to_utc
from tierforge.plans.bronze.files import parse_json_orders
from tierforge.plans.warehouse import Warehouse
from tierforge.streaming.sinks import append_to

STREAMED_ORDERS = "bronze.orders_streamed"


def land_json_files(
    warehouse: Warehouse, lines: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Append every line of a file stream to bronze.orders_streamed, including malformed lines."""
    orders_df = parse_json_orders(lines).withColumn(
        "loaded_at", instant_to_utc(current_timestamp())
    )
    return append_to(orders_df, warehouse, STREAMED_ORDERS, ["load_date"], every)


def landing_summary(warehouse: Warehouse) -> DataFrame:
    """Count ingested files, rows, malformed rows and characters per load date and source system."""
    return (
        warehouse.read(STREAMED_ORDERS)
        .groupBy("load_date", "source_system")
        .agg(
            count_distinct("source_file").alias("file_count"),
            count("*").alias("landed_rows"),
            count_if("malformed").alias("malformed_rows"),
            F.sum(length("raw_json")).alias("total_chars"),
        )
    )
