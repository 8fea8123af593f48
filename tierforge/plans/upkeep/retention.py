"""Retention policies for bronze load date partitions and closed SCD2 versions in silver."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierforge.operators.history import drop_expired_versions
from tierforge.operators.reconcile import count_row_occurrences
from tierforge.plans.defaults import BUSINESS_DAY
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_VERSION_COLUMNS
from tierforge.plans.warehouse import BY_LOAD_DATE, Warehouse
from tierforge.sources.partitioned_tables import PartitionedTable
from tierforge.sources.tables import Table

BRONZE_RETENTION_YEARS = 2
SILVER_RETENTION_YEARS = 5


def years_before(day: date, years: int) -> date:
    """Subtract ``years`` calendar years from ``day``, treating February 29 as February 28."""
    is_leap_day = (day.month, day.day) == (2, 29)
    return date(day.year - years, day.month, 28 if is_leap_day else day.day)


def expire_loads(bronze_table: PartitionedTable, cutoff: date) -> list[date]:
    """Drop partitions before ``cutoff`` and return their dates. Other partitions are untouched."""
    dropped_partitions = bronze_table.drop_partitions(
        "load_date", lambda day: date.fromisoformat(day) < cutoff
    )
    return [date.fromisoformat(day) for day in dropped_partitions]


def expire_versions(history_table: Table, cutoff: date) -> DataFrame:
    """Rewrite an SCD2 table without closed versions that ended before ``cutoff`` and return it."""
    return history_table.replace(
        drop_expired_versions(history_table.read(), cutoff)
    ).read()


def bronze_retention(
    spark: SparkSession, data_dir: str, today: date = BUSINESS_DAY
) -> DataFrame:
    """Return bronze row counts per load date before and after applying two-year retention."""
    bronze_df = BY_LOAD_DATE.apply(Inputs(spark, data_dir)["bronze_orders"])
    table = Warehouse.scratch(spark).partitioned("bronze.orders_by_day")
    table.replace_partitions(bronze_df)
    dropped_dates = expire_loads(table, years_before(today, BRONZE_RETENTION_YEARS))
    counts_df = count_row_occurrences(
        ["load_date"], rows_before=bronze_df, rows_after=table.read()
    )
    return counts_df.withColumn("dropped", col("load_date").isin(dropped_dates))


def silver_retention(
    spark: SparkSession, data_dir: str, today: date = BUSINESS_DAY
) -> DataFrame:
    """Return the order history after applying five-year retention. Current rows never expire."""
    silver_table = Warehouse.scratch(spark).table("silver.orders")
    silver_table.adopt(Inputs(spark, data_dir).path("silver_orders"))
    return expire_versions(
        silver_table, years_before(today, SILVER_RETENTION_YEARS)
    ).select(*ORDER_VERSION_COLUMNS)
