"""Checks for key uniqueness, referential integrity and consistency between layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierforge.operators.history import current, find_integrity_violations
from tierforge.plans.customers import CUSTOMER_KEY
from tierforge.plans.fan_out import union_with_label
from tierforge.plans.gold.sales import with_month
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS, ORDER_KEY
from tierforge.quality import checks
from tierforge.quality.keys import (
    compare_totals,
    duplicate_profile,
    missing_parent_profile,
)

# Maps each uniqueness check to its table and unique key columns.
DECLARED_KEYS = {
    "source_key": ("source_orders", ["order_id"]),
    "order_version_key": ("silver_orders", ["order_id", "effective_date"]),
    "customer_version_key": ("silver_customers", ["customer_id", "effective_date"]),
    "legacy_key": ("legacy_orders", ["order_id"]),
    "legacy_row": ("legacy_orders", ORDER_COLUMNS),
}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate statistics for each declared key."""
    inputs = Inputs(spark, data_dir)
    profiles = {
        name: duplicate_profile(inputs[table], keys)
        for name, (table, keys) in DECLARED_KEYS.items()
    }
    return union_with_label("check_name", profiles)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with an unknown customer or product, and list the ten smallest orphan keys."""
    inputs = Inputs(spark, data_dir)
    orders = inputs["source_orders"]
    parents = {
        "customer_id": current(inputs["silver_customers"]),
        "product_id": inputs["product_prices"],
    }
    profiles = {
        key: missing_parent_profile(orders, parent, key)
        for key, parent in parents.items()
    }
    return union_with_label("column_name", profiles)


def check_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order items with an unknown order or product, or a duplicate order line number."""
    inputs = Inputs(spark, data_dir)
    orders = inputs.as_stored("orders").withColumnRenamed("o_orderkey", "l_orderkey")
    products = inputs.as_stored("part").withColumnRenamed("p_partkey", "l_partkey")
    suite = [
        checks.has_parent("l_orderkey", orders, "order_exists"),
        checks.has_parent("l_partkey", products, "product_exists"),
        checks.unique(["l_orderkey", "l_linenumber"], "unique_line"),
    ]
    return checks.run_checks(inputs.as_stored("lineitem"), suite).select(
        "check_name", col("checked").alias("checked_rows"), "violations", "passed"
    )


def check_scd2_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order histories with a wrong number of current rows, invalid end dates or overlaps."""
    return find_integrity_violations(
        Inputs(spark, data_dir)["silver_orders"], ORDER_KEY
    )


def check_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer histories with a wrong number of current rows, invalid end dates or overlaps."""
    return find_integrity_violations(
        Inputs(spark, data_dir)["silver_customers"], CUSTOMER_KEY
    )


def check_aggregate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile warehouse order counts and totals with the source, per month and customer."""
    inputs = Inputs(spark, data_dir)
    warehouse_orders = with_month(current(inputs["silver_orders"]))
    source_orders = with_month(inputs["source_orders"])
    return compare_totals(
        warehouse_orders, source_orders, ["month_year", "customer_id"], "order_amount"
    )
