"""CDC log replay to build the current state, an SCD Type 2 history or an audit trail."""

from pyspark.sql import DataFrame, SparkSession

from tierforge.operators import cdc
from tierforge.operators.history import current
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS, ORDER_ENVELOPE
from tierforge.sources.scratch import materialize


def order_changes(messages_df: DataFrame) -> DataFrame:
    """Parse order CDC messages and return the valid changes with their row image fields."""
    return cdc.extract_valid_changes(
        cdc.parse_messages(messages_df, ORDER_ENVELOPE), ORDER_ENVELOPE
    )


def apply_cdc_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current silver orders with all CDC inserts, updates and deletes applied."""
    inputs = Inputs(spark, data_dir)
    snapshot_df = current(inputs["silver_orders"]).select(*ORDER_COLUMNS)
    latest_changes_df = cdc.get_latest_changes(
        order_changes(inputs["order_cdc_log"]), ORDER_ENVELOPE
    )
    # The changes are used to both remove and add rows; materialize to avoid parsing the log twice.
    materialized_df = materialize(
        latest_changes_df.withColumnRenamed("amount", "order_amount")
    )
    return cdc.apply_changes(snapshot_df, materialized_df, "order_id")


def scd2_from_cdc_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of order amounts. A delete closes the current version."""
    changes_df = order_changes(Inputs(spark, data_dir)["order_cdc_log"])
    versions_df = cdc.build_scd2_from_changes(changes_df, "order_id", ["amount"])
    return versions_df.withColumnRenamed("amount", "order_amount")


def cdc_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of every field changed by each CDC message."""
    parsed_df = cdc.parse_messages(
        Inputs(spark, data_dir)["order_cdc_log"], ORDER_ENVELOPE
    )
    return cdc.get_changed_fields(parsed_df, ORDER_ENVELOPE).select(
        "log_seq", "field_name", "order_id", "op", "ts_ms", "old_value", "new_value"
    )
