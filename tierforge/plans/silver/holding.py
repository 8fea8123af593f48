"""Handle late-arriving customers by holding their orders for up to a grace period."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, when

from tierforge.functions.times import EPOCH, interval, timestamp
from tierforge.operators.history import current
from tierforge.operators.incremental import filter_interval
from tierforge.operators.joins import lookup
from tierforge.plans.customers import CUSTOMER_KEY, CUSTOMER_COLUMN_MAPPING
from tierforge.plans.fan_out import union_all
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS
from tierforge.plans.warehouse import Warehouse
from tierforge.sources.catalog import publish_view
from tierforge.sources.partitioned_tables import Partitioning, batch_id_at

GRACE_PERIOD = timedelta(hours=48)

# Maps each output view to its SQL filter on staging.order_admissions.
OUTPUT_FILTERS = {
    "silver.admitted_orders": "outcome IN ('passed', 'released')",
    "quarantine.unattributed_orders": "outcome IN ('rejected', 'expired')",
    "staging.waiting_orders": "outcome = 'waiting' AND batch_id = {run}",
}


def admit_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    bronze_customers: DataFrame,
    customer_history: DataFrame,
    now: datetime,
    grace_period: timedelta = GRACE_PERIOD,
) -> None:
    """Assign an outcome to waiting orders and to those loaded between the last run and ``now``.

    Each run makes a single append to staging.order_admissions, partitioned by outcome, and the
    views in OUTPUT_FILTERS select from that table. A run is therefore atomic even if interrupted.
    """
    admissions = warehouse.append_only(
        "staging.order_admissions", Partitioning("outcome")
    )
    batch_id = batch_id_at(now)
    committed_batch_ids = admissions.batch_ids() if admissions.exists() else []
    if committed_batch_ids and batch_id < committed_batch_ids[-1]:
        raise ValueError(f"Orders were already admitted after {now}.")
    if batch_id not in committed_batch_ids:
        last_run_at = (
            EPOCH + timedelta(microseconds=committed_batch_ids[-1])
            if committed_batch_ids
            else datetime.min
        )
        orders_to_process = filter_interval(
            orders.drop("batch_id"), "loaded_at", last_run_at, now
        ).distinct()
        if committed_batch_ids:
            waiting_orders = admissions.read().filter(
                OUTPUT_FILTERS["staging.waiting_orders"].format(
                    run=committed_batch_ids[-1]
                )
            )
            orders_to_process = orders_to_process.unionByName(
                waiting_orders.select(*orders_to_process.columns)
            )
        known_customers = _get_customer_first_seen(
            bronze_customers, customer_history, now
        )
        admissions.append(
            _with_admission_outcome(
                orders_to_process, known_customers, now, grace_period
            ),
            batch_id,
        )
    for view, condition in OUTPUT_FILTERS.items():
        query = (
            f"SELECT * FROM {admissions.name} WHERE {condition.format(run=batch_id)}"
        )
        publish_view(warehouse.spark, warehouse.catalog_name(view), query)


def hold_orders_for_customers(
    spark: SparkSession,
    data_dir: str,
    runs: tuple[datetime, ...] = (datetime(2026, 2, 20), datetime(2026, 2, 27)),
) -> DataFrame:
    """Return the admitted, quarantined and waiting rows after a run at each time in ``runs``."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    sources = (
        inputs["bronze_orders"],
        inputs["bronze_customers"],
        inputs["silver_customers"],
    )
    for run_time in runs:
        admit_orders(warehouse, *sources, run_time)
    return union_all(warehouse.read(view) for view in OUTPUT_FILTERS).select(
        "row_seq", *ORDER_COLUMNS, "loaded_at", "outcome", "admitted_at"
    )


def _get_customer_first_seen(
    bronze: DataFrame, history: DataFrame, now: datetime
) -> DataFrame:
    """Return each customer's first load time, or ``datetime.min`` if it has a current version."""
    loaded_customers = bronze.withColumnsRenamed(CUSTOMER_COLUMN_MAPPING).filter(
        col("loaded_at") < timestamp(now)
    )
    existing_customers = current(history).select(*CUSTOMER_KEY, timestamp(datetime.min))
    load_times = loaded_customers.select(*CUSTOMER_KEY, "loaded_at").union(
        existing_customers
    )
    return load_times.groupBy(*CUSTOMER_KEY).agg(
        F.min("loaded_at").alias("known_since")
    )


def _with_admission_outcome(
    orders: DataFrame,
    known_customers: DataFrame,
    now: datetime,
    grace_period: timedelta,
) -> DataFrame:
    loaded_at = col("loaded_at")
    known_since = col("known_since")
    deadline = loaded_at + interval(grace_period)
    outcome = (
        when(isnull("customer_id"), "rejected")
        .when(known_since <= loaded_at, "passed")
        .when(known_since <= deadline, "released")
        .when(deadline < timestamp(now), "expired")
        .otherwise("waiting")
    )
    admitted_at = when(known_since <= deadline, greatest(loaded_at, known_since))
    return lookup(orders, known_customers, CUSTOMER_KEY).select(
        *orders.columns, outcome.alias("outcome"), admitted_at.alias("admitted_at")
    )
