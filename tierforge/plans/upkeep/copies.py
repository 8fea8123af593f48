"""Table snapshots for development or recovery, and flat file exports."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, to_date

from tierforge.functions.times import timestamp
from tierforge.plans.fan_out import replace_tables, union_with_label
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS
from tierforge.plans.warehouse import Warehouse


def filter_as_of_load_time(df: DataFrame, as_of_time: datetime) -> DataFrame:
    """Return the rows of an append-only table loaded at or before ``as_of_time``."""
    return df.filter(col("loaded_at") <= timestamp(as_of_time))


def get_snapshot_namespace(snapshot_time: datetime) -> str:
    """Return the namespace of the snapshot for ``snapshot_time``."""
    return f"snapshot_{snapshot_time:%Y%m%d_%H%M%S}"


def take_snapshot(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], snapshot_time: datetime
) -> dict[str, DataFrame]:
    """Copy tables into the snapshot namespace for ``snapshot_time`` and return the copies.

    These are deep copies, so later loads and retention on the source tables do not affect them.
    """
    snapshot_dfs = {
        f"{get_snapshot_namespace(snapshot_time)}.{name}": df
        for name, df in tables.items()
    }
    return dict(zip(tables, replace_tables(warehouse, snapshot_dfs), strict=True))


def drop_snapshot(
    warehouse: Warehouse, table_names: Iterable[str], snapshot_time: datetime
) -> None:
    """Drop snapshot tables created by :func:`take_snapshot`."""
    for name in table_names:
        warehouse.table(f"{get_snapshot_namespace(snapshot_time)}.{name}").drop()


def snapshot_tables(
    spark: SparkSession,
    data_dir: str,
    snapshot_time: datetime = datetime(2026, 2, 26, 10, 0),
) -> DataFrame:
    """Snapshot the three bronze feeds and summarize the copied rows by table and load date."""
    inputs = Inputs(spark, data_dir)
    table_names = ("bronze_orders", "bronze_customers", "product_prices")
    feed_dfs = {
        name: filter_as_of_load_time(inputs[name], snapshot_time)
        for name in table_names
    }
    return (
        union_with_label(
            "table_name",
            take_snapshot(Warehouse.scratch(spark), feed_dfs, snapshot_time),
        )
        .groupBy("table_name", to_date("loaded_at").alias("load_date"))
        .agg(
            count("*").alias("copied_rows"),
            count_distinct("row_seq").alias("distinct_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source orders to CSV losslessly and read them back."""
    orders_df = Inputs(spark, data_dir)["source_orders"].select(
        *ORDER_COLUMNS, "note", "updated_at"
    )
    return Warehouse.scratch(spark).table("export.orders").replace(orders_df).read()
