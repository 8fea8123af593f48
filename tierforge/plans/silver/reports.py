"""Silver layer reports: current state, point-in-time queries and change history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, when, year

from tierforge.operators import history
from tierforge.operators.reconcile import count_row_occurrences
from tierforge.plans.customers import CUSTOMER_KEY
from tierforge.plans.defaults import BUSINESS_DAY, SILVER_DAY
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS

_ORDER_SUMMARY_COLUMNS = ("order_id", "customer_id", "order_date", "order_amount")


def preview_current_orders(
    spark: SparkSession, data_dir: str, size: int = 1000
) -> DataFrame:
    """Return the most recently changed current orders, breaking ties deterministically."""
    orders_df = history.current(Inputs(spark, data_dir)["silver_orders"])
    preview_df = orders_df.select(*ORDER_COLUMNS, "effective_date")
    return preview_df.orderBy(desc("effective_date"), *ORDER_COLUMNS).limit(size)


def join_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders with the customer's current name, country and segment."""
    inputs = Inputs(spark, data_dir)
    joined_df = history.join_current_versions(
        inputs["silver_orders"], inputs["silver_customers"], CUSTOMER_KEY
    )
    return joined_df.select(
        *_ORDER_SUMMARY_COLUMNS, "customer_name", "country", "segment"
    )


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders whose customer key is null, unknown or has no current version."""
    inputs = Inputs(spark, data_dir)
    orders_df = history.current(inputs["silver_orders"]).select(
        "order_id", "customer_id", "effective_date", "order_amount"
    )
    return history.orphans(orders_df, inputs["silver_customers"], CUSTOMER_KEY)


def scd2_as_of_date(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 10, 15)
) -> DataFrame:
    """Return the customer versions that were valid on ``as_of_date``."""
    return history.as_of(
        Inputs(spark, data_dir)["silver_customers"], as_of_date
    ).select(
        "customer_id",
        "customer_name",
        "address",
        "country",
        "segment",
        "effective_date",
        "end_date",
    )


def scd2_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with the customer's address and segment as of the order date."""
    inputs = Inputs(spark, data_dir)
    orders_df = inputs["source_orders"].select(*_ORDER_SUMMARY_COLUMNS)
    return history.lookup_as_of(
        orders_df,
        inputs["silver_customers"],
        CUSTOMER_KEY,
        "order_date",
        ["address", "segment"],
    )


def scd2_timeline(
    spark: SparkSession, data_dir: str, today: date = BUSINESS_DAY
) -> DataFrame:
    """Return each customer's address timeline, with the previous address and validity duration."""
    customers_df = Inputs(spark, data_dir)["silver_customers"]
    return history.build_timeline(customers_df, CUSTOMER_KEY, "address", today)


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions and distinct customers by year, previous segment and new segment."""
    customers_df = Inputs(spark, data_dir)["silver_customers"]
    return (
        history.find_transitions(customers_df, CUSTOMER_KEY, "segment")
        .groupBy(
            year("effective_date").alias("change_year"), "from_segment", "to_segment"
        )
        .agg(
            count("*").alias("transition_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )


def diff_versions(
    spark: SparkSession, data_dir: str, as_of_date: date = SILVER_DAY
) -> DataFrame:
    """Return the order rows added or removed in the week ending on ``as_of_date``."""
    orders_df = Inputs(spark, data_dir)["silver_orders"]
    before_df = history.as_of(orders_df, as_of_date - timedelta(weeks=1))
    after_df = history.as_of(orders_df, as_of_date)
    count_diff = col("present") - col("past")
    change_type = when(count_diff > 0, "added").otherwise("removed")
    changed_df = count_row_occurrences(
        ORDER_COLUMNS, past=before_df, present=after_df
    ).filter(count_diff != 0)
    return changed_df.select(
        *ORDER_COLUMNS, change_type.alias("side"), F.abs(count_diff).alias("copies")
    )
