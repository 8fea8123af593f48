"""Monthly sales: a persisted aggregate by customer and a pivot by status."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day, lit, when

from tierforge.functions.numbers import (
    MONEY_TYPE,
    MONEY_GRAND_TOTAL_TYPE,
    MONEY_TOTAL_TYPE,
    rounded_mean,
)
from tierforge.functions.times import start_of_month, timestamp
from tierforge.operators.history import current
from tierforge.plans.defaults import FIRST_OPEN_DAY
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS, STATUSES
from tierforge.plans.warehouse import BY_MONTH, Warehouse

SALES_KEY = ["month_year", "customer_id"]

_OTHER_STATUS = "other_status"


def with_month(orders: DataFrame) -> DataFrame:
    """Add month_year, the order date truncated to the first day of its month."""
    return orders.withColumn("month_year", start_of_month("order_date"))


def aggregate_sales_by_month(
    orders: DataFrame, group_column: str = "customer_id"
) -> DataFrame:
    """Compute the order count, total amount and mean amount per month and ``group_column``."""
    total = F.sum("order_amount")
    return (
        with_month(orders)
        .groupBy("month_year", group_column)
        .agg(
            count("*").alias("total_orders"),
            total.cast(MONEY_TOTAL_TYPE).alias("total_amount"),
            rounded_mean(total, count("order_amount"))
            .cast(MONEY_TYPE)
            .alias("avg_order_size"),
        )
    )


def rebuild_sales(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Replace gold.agg_monthly_sales with the aggregate of ``orders``, and return it."""
    return (
        warehouse.table("gold.agg_monthly_sales")
        .replace(aggregate_sales_by_month(orders))
        .read()
    )


def mark_stale_months(
    warehouse: Warehouse, old_orders: DataFrame, new_orders: DataFrame
) -> None:
    """Record the old and new months of changed orders in control.stale_months.

    Call this before publishing the change, as the old rows are no longer available afterwards.
    """
    orders = old_orders.select("order_date").union(new_orders.select("order_date"))
    months = with_month(orders).select("month_year").distinct()
    warehouse.append_only("control.stale_months").append(months)


def refresh_sales(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Compute the stale months of gold.agg_monthly_sales again from ``orders``, and return it.

    Other months' partitions stay untouched, and the filter on order_date reaches the scan.
    """
    sales = warehouse.keyed("gold.agg_monthly_sales")
    stale_months = warehouse.append_only("control.stale_months")
    if not sales.exists():
        rebuild_sales(warehouse, orders)
    elif stale_months.exists():
        month_rows = (
            BY_MONTH.apply(stale_months.read().select("month_year"))
            .distinct()
            .collect()
        )
        months = [row[0] for row in month_rows]
        partitions = [row[1] for row in month_rows]
        sales.replace_partitions(
            aggregate_sales_by_month(orders.filter(_order_date_in_months(months))),
            partitions,
        )
    stale_months.drop()
    return sales.read()


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the aggregate of current silver orders by month and customer."""
    orders = current(Inputs(spark, data_dir)["silver_orders"])
    return rebuild_sales(Warehouse.scratch(spark), orders)


def refresh_monthly_sales(
    spark: SparkSession, data_dir: str, since: date = FIRST_OPEN_DAY
) -> DataFrame:
    """Refresh the monthly aggregate for source orders updated since ``since`` and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    orders = warehouse.keyed("silver.order_replica")
    initial_orders = orders.replace(
        current(inputs["silver_orders"]).select(*ORDER_COLUMNS)
    )
    rebuild_sales(warehouse, initial_orders.read())
    updates = inputs["source_orders"].filter(col("updated_at") >= timestamp(since))
    mark_stale_months(warehouse, orders.rows_of(updates), updates)
    return refresh_sales(warehouse, orders.upsert(updates.select(*ORDER_COLUMNS)))


def pivot_sales_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly order totals by status, grouping all unknown statuses into one column."""
    status = col("status")
    status_group = when(status.isin(*STATUSES), status).otherwise(_OTHER_STATUS)
    return (
        with_month(Inputs(spark, data_dir)["source_orders"])
        .withColumn("status", status_group)
        .groupBy("month_year")
        .pivot("status", [*STATUSES, _OTHER_STATUS])
        .agg(F.sum("order_amount").cast(MONEY_GRAND_TOTAL_TYPE))
    )


def _order_date_in_months(months: list[date | None]) -> Column:
    """Build a predicate for order_date in ``months``, with a range for Parquet data skipping."""
    order_date = col("order_date")
    non_null_months = list(filter(None, months))
    start = lit(min(non_null_months, default=None))
    end = last_day(lit(max(non_null_months, default=None)))
    in_months = order_date.between(start, end) & start_of_month(order_date).isin(
        non_null_months
    )
    return in_months | order_date.isNull() if None in months else in_months
