"""The order schema and the rules shared by all order jobs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tierforge.operators.cdc import Envelope
from tierforge.operators.cleansing import split_valid
from tierforge.operators.dedup import keep_latest
from tierforge.operators.incremental import get_high_watermark
from tierforge.operators.joins import drop_null_keys
from tierforge.operators.scd2 import VALIDITY_COLUMNS
from tierforge.plans.warehouse import BY_LOAD_DATE


def _build_order_schema(amount_column: str) -> StructType:
    return StructType(
        [
            StructField("order_id", LongType()),
            StructField("customer_id", LongType()),
            StructField("order_date", DateType()),
            StructField(amount_column, DecimalType(10, 2)),
            StructField("status", StringType()),
        ]
    )


ORDER_SCHEMA = _build_order_schema("order_amount")
ORDER_ENVELOPE = Envelope(_build_order_schema("amount"), key="order_id")
ORDER_COLUMNS = ORDER_SCHEMA.names
ORDER_KEY = ["order_id"]
ORDER_VERSION_COLUMNS = [*ORDER_COLUMNS, *VALIDITY_COLUMNS]

# Order statuses, in lifecycle order.
STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")

# Only an amount change creates a new SCD2 version of an order.
TRACKED_COLUMNS = ["order_amount"]

# Sort columns for deduplicating bronze rows: the highest values mark a key's latest row.
LOAD_ORDER = ("loaded_at", "row_seq")

# No order is older than this, so it is the default high watermark for an empty table.
HISTORY_START = datetime(2020, 1, 1)


def last_update(orders: DataFrame, now: datetime) -> datetime:
    """Return the high watermark of an order table: its maximum updated_at."""
    return get_high_watermark(
        orders, "updated_at", HISTORY_START, now - timedelta(days=30)
    )


def order_reject_rules(as_of_date: Column) -> dict[str, Column]:
    """Return the conditions that reject an order from silver on ``as_of_date``, keyed by reason."""
    return {
        "missing_key": isnull("order_id"),
        "bad_amount": col("order_amount") <= 0,
        "future_date": col("order_date") > as_of_date,
    }


def get_latest_per_day(
    bronze: DataFrame, order_by: Sequence[str] = LOAD_ORDER, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per order and load date, using the load date as effective_date.

    ``carried`` lists extra columns to keep alongside the order columns; all others are dropped.
    """
    dated_orders = drop_null_keys(BY_LOAD_DATE.apply(bronze), ORDER_KEY).select(
        *ORDER_COLUMNS, *carried, *order_by, col("load_date").alias("effective_date")
    )
    return keep_latest(dated_orders, [*ORDER_KEY, "effective_date"], order_by).drop(
        *order_by
    )


def get_valid_per_day(
    bronze: DataFrame, order_by: Sequence[str] = LOAD_ORDER, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the rows from :func:`get_latest_per_day` that pass validation.

    Validation runs after deduplication, so a superseded row never replaces a rejected one.
    """
    daily_orders = get_latest_per_day(bronze, order_by, carried)
    valid_rows, _ = split_valid(daily_orders, order_reject_rules(col("effective_date")))
    return valid_rows
