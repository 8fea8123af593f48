"""Jobs that maintain customer history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierforge.functions.times import timestamp
from tierforge.operators.merges import stage_scd1, stage_scd2
from tierforge.operators.scd2 import VALIDITY_COLUMNS
from tierforge.plans.customers import (
    CUSTOMER_CONTENT,
    CUSTOMER_KEY,
    get_customer_snapshot,
    get_latest_customers,
)
from tierforge.plans.defaults import BUSINESS_DAY, RUN_TIME
from tierforge.plans.inputs import Inputs
from tierforge.plans.warehouse import Warehouse

# Address changes are versioned (SCD2). Name, email and country changes are corrections (SCD1).
TRACKED_COLUMNS = ["address"]
SCD1_COLUMNS = ["customer_name", "email", "country"]

_VERSION_COLUMNS = [*CUSTOMER_KEY, *CUSTOMER_CONTENT, *VALIDITY_COLUMNS]


def merge_customer_extract(
    warehouse: Warehouse, bronze: DataFrame, day: date, now: datetime
) -> DataFrame:
    """Merge the extract of ``day`` into silver.customers, and return the history.

    Customers missing from the extract keep their rows.
    """
    snapshot = get_customer_snapshot(bronze, day).withColumn("effective_date", lit(day))
    staged_table = stage_scd2(
        warehouse.history("silver.customers"),
        snapshot,
        TRACKED_COLUMNS,
        (day, day),
        now,
    )
    return staged_table.publish().read()


def correct_customers(
    warehouse: Warehouse, bronze: DataFrame, day: date, now: datetime
) -> DataFrame:
    """Apply SCD1 corrections to all versions of each customer, and return the history.

    New customers are inserted with an initial version effective from ``day``.
    """
    initial_version_columns = {
        "effective_date": lit(day),
        "end_date": lit(None).cast("date"),
        "is_current": lit(True),
        "updated_at": timestamp(now),
    }
    source = get_latest_customers(bronze).withColumns(initial_version_columns)
    return (
        stage_scd1(warehouse.history("silver.customers"), source, SCD1_COLUMNS)
        .publish()
        .read()
    )


def customer_master_scd2(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Merge the full extract for ``day``, versioning address changes, and return the history."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table("silver.customers").adopt(inputs.path("silver_customers"))
    history = merge_customer_extract(
        warehouse, inputs["bronze_customers"], day, RUN_TIME
    )
    return history.select(*_VERSION_COLUMNS)


def customer_scd1_upsert(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Upsert customers, overwriting names, emails and countries, and return the history."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table("silver.customers").adopt(inputs.path("silver_customers"))
    history = correct_customers(warehouse, inputs["bronze_customers"], day, RUN_TIME)
    return history.select(*_VERSION_COLUMNS)
