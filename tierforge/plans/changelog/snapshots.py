"""Change data capture for the customer extracts, whose source has no change log or timestamp."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierforge.functions.times import timestamp
from tierforge.operators.history import current
from tierforge.operators.incremental import diff_snapshots, diff_by_hash
from tierforge.operators.records import with_raw_json
from tierforge.plans.customers import (
    CUSTOMER_KEY,
    CUSTOMER_COLUMN_MAPPING,
    get_customer_snapshot,
    get_latest_customers,
)
from tierforge.plans.defaults import BUSINESS_DAY, FIRST_OPEN_DAY, RUN_TIME
from tierforge.plans.inputs import Inputs
from tierforge.plans.warehouse import Warehouse


def detect_changes_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose latest extracted record is new or changed relative to silver."""
    inputs = Inputs(spark, data_dir)
    source = get_latest_customers(inputs["bronze_customers"])
    return diff_by_hash(source, current(inputs["silver_customers"]), CUSTOMER_KEY)


def change_feed(
    spark: SparkSession,
    data_dir: str,
    old_day: date = FIRST_OPEN_DAY,
    new_day: date = BUSINESS_DAY,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Diff two customer snapshots into inserts, updates and deletes, with source column names."""
    bronze = Inputs(spark, data_dir)["bronze_customers"]
    old_df = get_customer_snapshot(bronze, old_day)
    new_df = get_customer_snapshot(bronze, new_day)
    source_names = {
        domain: source for source, domain in CUSTOMER_COLUMN_MAPPING.items()
    }
    return diff_snapshots(old_df, new_df, CUSTOMER_KEY, now).withColumnsRenamed(
        source_names
    )


def land_changes(
    warehouse: Warehouse, feed: DataFrame, table: str, now: datetime
) -> DataFrame:
    """Append a change feed's inserts and updates to a bronze table and return the new rows."""
    upserts = feed.filter(col("change_action") != "DELETE")
    records = with_raw_json(
        upserts.drop("change_action", "is_update", "row_id", "changed_at")
    )
    return warehouse.append_only(table).append(
        records.withColumn("loaded_at", timestamp(now))
    )


def land_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land only the latest customer extract's changes in bronze and return the appended rows."""
    feed = change_feed(spark, data_dir)
    return land_changes(
        Warehouse.scratch(spark), feed, "bronze.customer_changes", RUN_TIME
    )
