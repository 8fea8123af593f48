"""The order fact table: one row per order with its month, discount and net amount.

Facts use the discounts in effect at write time. An upsert therefore never changes the amounts of
orders outside its batch; only a full rebuild reprices all orders.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tierforge.functions.numbers import MONEY_TYPE
from tierforge.functions.times import start_of_month
from tierforge.operators.dedup import keep_latest
from tierforge.operators.history import current
from tierforge.operators.joins import lookup
from tierforge.operators.merges import classify_upsert_actions
from tierforge.plans.customers import CUSTOMER_KEY, get_max_discounts
from tierforge.plans.defaults import SILVER_DAY
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_KEY
from tierforge.plans.warehouse import Warehouse
from tierforge.sources.scratch import materialize

# Inconsistent history can hold duplicates of an order. Keep the row sorting last by these columns.
_VERSION_ORDER = (
    "effective_date",
    "order_amount",
    "customer_id",
    "order_date",
    "status",
)


def get_latest_order_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order in ``versions``."""
    return keep_latest(
        versions.select(*ORDER_KEY, *_VERSION_ORDER), ORDER_KEY, _VERSION_ORDER
    )


def build_order_facts(orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """Build one fact per order row. Only the discount is rounded, so amounts reconcile exactly."""
    amount = col("order_amount")
    discount = F.round(amount * zeroifnull("discount_pct"), 2).cast(MONEY_TYPE)
    return lookup(orders, get_max_discounts(discounts), CUSTOMER_KEY).select(
        "order_id",
        "customer_id",
        "order_date",
        start_of_month("order_date").alias("month_year"),
        "order_amount",
        discount.alias("discount_amount"),
        (amount - discount).cast(MONEY_TYPE).alias("net_amount"),
        "status",
    )


def rebuild_facts(
    warehouse: Warehouse, versions: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Replace gold.fact_orders with a fact for each order among ``versions``, and return it."""
    facts = build_order_facts(get_latest_order_versions(versions), discounts)
    return warehouse.table("gold.fact_orders").replace(facts).read()


def build_recent_facts(
    history: DataFrame, discounts: DataFrame, since: date
) -> DataFrame:
    """Build facts for the current versions with an effective date on or after ``since``."""
    recent_versions = current(history).filter(col("effective_date") >= since)
    return build_order_facts(get_latest_order_versions(recent_versions), discounts)


def upsert_recent_facts(
    warehouse: Warehouse, history: DataFrame, discounts: DataFrame, since: date
) -> DataFrame:
    """Upsert the :func:`recent_facts` into gold.fact_orders, and return the table.

    Facts replace those of the same order, so a retry repeats no key.
    """
    return warehouse.keyed("gold.fact_orders").upsert(
        build_recent_facts(history, discounts, since)
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table for all current silver orders."""
    inputs = Inputs(spark, data_dir)
    orders = current(inputs["silver_orders"])
    return rebuild_facts(Warehouse.scratch(spark), orders, inputs["dim_discounts"])


def load_fact_increment(
    spark: SparkSession, data_dir: str, day: date = SILVER_DAY
) -> DataFrame:
    """Upsert versions from the day before ``day`` onward and return all facts with load_action."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history = inputs["silver_orders"]
    discounts = inputs["dim_discounts"]
    facts = warehouse.keyed("gold.fact_orders")
    previous_day = day - timedelta(days=1)
    rebuild_facts(
        warehouse, history.filter(col("effective_date") < previous_day), discounts
    )
    updates = build_recent_facts(history, discounts, previous_day)
    actions = materialize(
        classify_upsert_actions(facts.rows_of(updates), updates, ORDER_KEY)
    )
    upserted_df = upsert_recent_facts(warehouse, history, discounts, previous_day)
    return lookup(upserted_df, actions, ORDER_KEY).fillna({"load_action": "kept"})
