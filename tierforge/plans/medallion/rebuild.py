"""Full rebuild of silver and gold from bronze, e.g. after a rule change or the loss of a table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tierforge.operators import scd2
from tierforge.operators.cleansing import split_valid
from tierforge.operators.dedup import keep_latest
from tierforge.operators.history import current
from tierforge.operators.incremental import get_high_watermark
from tierforge.plans.customers import get_latest_customers
from tierforge.plans.defaults import RUN_TIME
from tierforge.plans.fan_out import replace_tables
from tierforge.plans.gold.customers import (
    DIMENSION_ATTRIBUTES,
    build_customer_dimension,
)
from tierforge.plans.gold.facts import build_order_facts
from tierforge.plans.gold.sales import aggregate_sales_by_month
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import (
    LOAD_ORDER,
    ORDER_COLUMNS,
    ORDER_KEY,
    TRACKED_COLUMNS,
    order_reject_rules,
)
from tierforge.plans.warehouse import BY_LOAD_DATE, MERGED_THROUGH, Warehouse
from tierforge.sources.scratch import materialized

_LINEAGE_COLUMNS = (*LOAD_ORDER, "source_system", "source_file")


def rebuild_silver(warehouse: Warehouse, bronze: DataFrame, now: datetime) -> None:
    """Replace silver.orders with the history that ``bronze`` tells, and quarantine the rejects.

    A day that is still running is included but not marked as merged, so a later job completes it.
    """
    with materialized(_deduplicate_daily(bronze)) as daily_orders:
        valid_rows, rejected_rows = split_valid(
            daily_orders, order_reject_rules(col("effective_date"))
        )
        high_watermark = get_high_watermark(daily_orders, "effective_date")
        outputs = {
            "quarantine.orders": rejected_rows.withColumnRenamed(
                "effective_date", "load_date"
            ),
            "silver.orders": scd2.initialize_history(
                valid_rows.drop(*_LINEAGE_COLUMNS), ORDER_KEY, TRACKED_COLUMNS, now
            ),
        }
        replace_tables(warehouse, outputs)
    if high_watermark:
        warehouse.progress(MERGED_THROUGH).set(
            min(high_watermark, now.date() - timedelta(days=1))
        )


def rebuild_gold(
    warehouse: Warehouse, bronze_customers: DataFrame, discounts: DataFrame
) -> None:
    """Rebuild the fact table, customer dimension and monthly aggregate from rebuilt silver."""
    orders = current(warehouse.table("silver.orders").read())
    customers = get_latest_customers(bronze_customers, DIMENSION_ATTRIBUTES)
    outputs = {
        "gold.fact_orders": build_order_facts(orders, discounts),
        "gold.dim_customers": build_customer_dimension(customers, orders),
        "gold.agg_monthly_sales": aggregate_sales_by_month(orders),
    }
    replace_tables(warehouse, outputs)


def rebuild_medallion(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild silver and gold, and return monthly spend per customer after all corrections."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rebuild_silver(warehouse, inputs["bronze_orders"], now)
    rebuild_gold(warehouse, inputs["bronze_customers"], inputs["dim_discounts"])
    return warehouse.table("gold.agg_monthly_sales").read()


def _deduplicate_daily(bronze: DataFrame) -> DataFrame:
    """Return the latest row per order and load date. Null-key rows are all kept for quarantine."""
    dated_orders = BY_LOAD_DATE.apply(bronze).select(
        *ORDER_COLUMNS,
        *_LINEAGE_COLUMNS,
        col("load_date").alias("effective_date"),
        when(isnull("order_id"), col("row_seq")).alias("keyless_row"),
    )
    latest_orders = keep_latest(
        dated_orders, [*ORDER_KEY, "effective_date", "keyless_row"], LOAD_ORDER
    )
    return latest_orders.drop("keyless_row")
