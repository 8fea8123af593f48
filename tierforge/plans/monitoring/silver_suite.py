"""Daily data quality suite for the current silver orders."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tierforge.operators.history import current
from tierforge.plans.defaults import FIRST_OPEN_DAY, RUN_TIME
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_KEY, ORDER_SCHEMA, STATUSES
from tierforge.plans.warehouse import Warehouse
from tierforge.quality import checks
from tierforge.quality.gates import SuiteResult, run_suite
from tierforge.quality.loads import baseline_rows

REQUIRED_SCHEMA = (
    StructType(list(ORDER_SCHEMA))
    .add("effective_date", "date")
    .add("end_date", "date")
    .add("is_current", "boolean")
)


def check_silver_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    runs: DataFrame,
    day: date,
    now: datetime,
) -> SuiteResult:
    """Run every check on the current rows of the order history, and log the results."""
    suite = [
        checks.has_schema(orders.schema, REQUIRED_SCHEMA),
        checks.not_null(["customer_id", "order_date"]),
        checks.no_duplicate_keys(ORDER_KEY, "single_current"),
        checks.Check("open_ended", ["end_date"], violations=count("end_date")),
        checks.in_range("order_amount", "amounts", low=0),
        checks.allowed_values("status", STATUSES, "status_valid"),
        checks.values_present("status", STATUSES, "status_present"),
        checks.has_parent(
            "customer_id", current(customers), "customer_exists", count_keys=True
        ),
        checks.has_data_since("order_date", day - timedelta(days=1), "recent_orders"),
        checks.volume(baseline_rows(runs, "silver.orders", day)),
    ]
    # Let the schema check report a missing is_current column instead of raising here.
    orders_to_check = current(orders) if "is_current" in orders.columns else orders
    suite_result = run_suite(orders_to_check, suite, "silver.orders", day)
    warehouse.audit.record([suite_result], now)
    return suite_result


def silver_quality_suite(
    spark: SparkSession, data_dir: str, day: date = FIRST_OPEN_DAY
) -> DataFrame:
    """Run the suite and return its logged results, excluding the schema check."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    orders = inputs.as_stored("silver_orders")
    customers = inputs["silver_customers"]
    check_silver_orders(
        warehouse, orders, customers, inputs["load_audit"], day, RUN_TIME
    )
    results = warehouse.audit.results.read().filter(col("check_name") != "schema")
    return results.select("check_name", "violations", "passed")
