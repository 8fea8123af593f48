"""Partitioning and clustering for data skipping, with metrics on the resulting layout."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from tierforge.operators.layout import (
    cluster_by_keys,
    clustering_quality,
    get_storage_stats,
    with_file_number,
)
from tierforge.operators.ordering import sort_within_keys
from tierforge.plans.defaults import BUSINESS_DAY
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS, ORDER_VERSION_COLUMNS
from tierforge.plans.warehouse import BY_LOAD_YEAR, Warehouse, filter_loaded_on
from tierforge.sources.keyed_tables import KeyedTable
from tierforge.sources.tables import Table


def scan_recent_partitions(
    spark: SparkSession,
    data_dir: str,
    load_date: date = BUSINESS_DAY,
    amount_threshold: int = 1000,
) -> DataFrame:
    """Rerun the load for ``load_date`` and return the large orders loaded since the previous day.

    The rerun overwrites one partition, and partition pruning limits the scan to the queried dates.
    """
    bronze_df = Inputs(spark, data_dir)["bronze_orders"]
    table = Warehouse.scratch(spark).partitioned("bronze.orders_by_day")
    table.replace_partitions(bronze_df)
    table.replace_partitions(filter_loaded_on(bronze_df, load_date))
    recent_df = table.read().filter(col("load_date") >= load_date - timedelta(days=1))
    large_orders_df = recent_df.filter(col("order_amount") > amount_threshold)
    return large_orders_df.select("row_seq", *ORDER_COLUMNS, "load_date")


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive bronze orders by load year and return row, file and byte counts per partition."""
    archive_table = Warehouse.scratch(spark).partitioned(
        "bronze.orders_archive", BY_LOAD_YEAR
    )
    archive_table.replace_partitions(Inputs(spark, data_dir)["bronze_orders"])
    return get_storage_stats(archive_table.read(), [BY_LOAD_YEAR.column])


def recluster(table: Table, keys: Sequence[str]) -> DataFrame:
    """Rewrite a table clustered by ``keys`` (unclustered if empty) and read back the new files."""
    df = table.read()
    if isinstance(table, KeyedTable):
        df = table.by.apply(df)
        keys = [table.by.column, *keys]
    return table.spark.table(table.replace(cluster_by_keys(df, keys)).base)


def cluster_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the order history by customer and effective date and return it with file numbers."""
    silver_table = Warehouse.scratch(spark).table("silver.orders")
    silver_table.adopt(Inputs(spark, data_dir).path("silver_orders"))
    clustered_df = recluster(silver_table, ["customer_id", "effective_date"])
    return with_file_number(clustered_df).select(*ORDER_VERSION_COLUMNS, "file_no")


def clustering_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between bronze source files for each candidate clustering column."""
    bronze_df = Inputs(spark, data_dir)["bronze_orders"]
    return clustering_quality(
        bronze_df, "source_file", ["order_id", "customer_id", "order_date"]
    )


def sort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order a global row number, sorted by status, date (descending), amount and ID."""
    orders_df = Inputs(spark, data_dir)["source_orders"]
    status_asc = asc_nulls_last("status")
    date_desc = desc_nulls_last("order_date")
    sort_columns = [status_asc, date_desc, "order_amount", "order_id"]
    selected_df = orders_df.select("order_id", "status", "order_date", "order_amount")
    return (
        sort_within_keys(selected_df, [], sort_columns)
        .with_row_number("sort_position")
        .rows()
    )
