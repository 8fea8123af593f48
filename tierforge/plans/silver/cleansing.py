"""Validate, normalise and enrich orders for the silver layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, to_date

from tierforge.functions.times import local_to_utc
from tierforge.operators.cleansing import conform_schema, split_valid
from tierforge.operators.dedup import keep_latest
from tierforge.operators.joins import lookup
from tierforge.operators.records import split_csv_lines
from tierforge.plans.bronze.files import filter_by_extension
from tierforge.plans.customers import CUSTOMER_KEY, join_customer_pricing
from tierforge.plans.defaults import BUSINESS_DAY
from tierforge.plans.fan_out import replace_tables
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import (
    LOAD_ORDER,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    STATUSES,
    order_reject_rules,
)
from tierforge.plans.warehouse import Warehouse


def conform_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast landed CSV records to the silver schema, listing each record's failed casts.

    The list distinguishes values missing at the source from values that could not be parsed. A
    missing status defaults to pending.
    """
    lines = filter_by_extension(Inputs(spark, data_dir)["landing_lines"], "csv")
    records = split_csv_lines(lines, ORDER_COLUMNS).filter("NOT malformed")
    conformed = conform_schema(
        records, ORDER_SCHEMA, defaults={"status": lit("pending")}
    )
    return conformed.select("source_file", "line_no", *ORDER_COLUMNS, "failed_casts")


def quarantine_invalid(warehouse: Warehouse, bronze: DataFrame) -> list[DataFrame]:
    """Write valid bronze rows to silver and quarantine the rest with all their reject reasons."""
    reject_rules = order_reject_rules(to_date("loaded_at")) | {
        "bad_status": ~col("status").isin(*STATUSES)
    }
    valid_rows, rejected_rows = split_valid(bronze, reject_rules)
    return replace_tables(
        warehouse,
        {"silver.valid_orders": valid_rows, "quarantine.bronze_orders": rejected_rows},
    )


def split_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bronze orders and return valid and quarantined rows, with any reject reasons."""
    bronze = Inputs(spark, data_dir)["bronze_orders"]
    valid_rows, rejected_rows = quarantine_invalid(Warehouse.scratch(spark), bronze)
    return valid_rows.unionByName(rejected_rows, allowMissingColumns=True).select(
        "row_seq", *ORDER_COLUMNS, isnull("reasons").alias("is_valid"), "reasons"
    )


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    product_prices: DataFrame,
    pricing: DataFrame,
) -> DataFrame:
    """Join orders with the latest customer attributes, price tier and product list price."""
    attributes = ["customer_name", "country", "segment"]
    non_null_prices = product_prices.filter(isnotnull("price")).withColumnRenamed(
        "price", "list_price"
    )
    list_prices = keep_latest(non_null_prices, ["product_id"], LOAD_ORDER)
    orders_with_customer = lookup(
        orders, join_customer_pricing(customers, pricing, attributes), CUSTOMER_KEY
    )
    return lookup(orders_with_customer, list_prices, ["product_id"]).select(
        *orders.columns, *attributes, "price_tier", "list_price"
    )


def load_enriched_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    product_prices: DataFrame,
    pricing: DataFrame,
    day: date,
) -> DataFrame:
    """Land the three extracts, then build silver.orders_enriched from the landed copies.

    Silver is built only after all three have landed, so it never mixes a new extract with an old.
    """
    orders, customers, product_prices = replace_tables(
        warehouse,
        {
            "staging.orders": orders,
            "staging.customers": customers,
            "staging.prices": product_prices,
        },
    )
    valid_rows, rejected_rows = split_valid(orders, order_reject_rules(lit(day)))
    orders_to_enrich = valid_rows.select(
        *ORDER_COLUMNS[:2], "product_id", *ORDER_COLUMNS[2:]
    )
    enriched_orders, _ = replace_tables(
        warehouse,
        {
            "silver.orders_enriched": enrich_orders(
                orders_to_enrich, customers, product_prices, pricing
            ),
            "quarantine.source_orders": rejected_rows,
        },
    )
    return enriched_orders


def multi_source_silver_load(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Load valid source orders, enriched from the customer, pricing and product price extracts."""
    inputs = Inputs(spark, data_dir)
    orders = inputs["source_orders"]
    lookup_tables = (
        inputs["bronze_customers"],
        inputs["product_prices"],
        inputs["pricing_master"],
    )
    return load_enriched_orders(Warehouse.scratch(spark), orders, *lookup_tables, day)


def normalize_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order's creation time to UTC, or null if its time zone is missing or unknown."""
    created_utc = local_to_utc(spark, "created_local", "source_zone").alias(
        "created_utc"
    )
    orders = Inputs(spark, data_dir)["source_orders"]
    utc_orders = orders.select("order_id", "created_local", "source_zone", created_utc)
    return utc_orders.withColumn("utc_date", to_date("created_utc"))
