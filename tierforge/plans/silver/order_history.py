"""Jobs that maintain the SCD2 order history."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tierforge.operators import scd2
from tierforge.operators.cleansing import split_valid
from tierforge.operators.dedup import repartition_by_keys
from tierforge.operators.incremental import filter_after_watermark, filter_interval
from tierforge.operators.joins import drop_null_keys
from tierforge.operators.merges import stage_scd2, upsert_latest
from tierforge.plans.defaults import FIRST_OPEN_DAY, RUN_TIME, SECOND_WEEK
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import (
    LOAD_ORDER,
    ORDER_COLUMNS,
    ORDER_KEY,
    ORDER_VERSION_COLUMNS,
    TRACKED_COLUMNS,
    last_update,
    get_latest_per_day,
    order_reject_rules,
)
from tierforge.plans.warehouse import BY_LOAD_DATE, MERGED_UNTIL, Warehouse


def scd2_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 order history from all bronze rows, tracking changes in every order column."""
    bronze_df = Inputs(spark, data_dir)["bronze_orders"]
    orders_df = drop_null_keys(bronze_df, ORDER_KEY).select(*ORDER_COLUMNS, *LOAD_ORDER)
    partitioned_df = repartition_by_keys(
        BY_LOAD_DATE.apply(orders_df), ORDER_KEY, ["load_date"], LOAD_ORDER
    )
    # Recomputing load_date is cheaper than shuffling it.
    daily_df = get_latest_per_day(partitioned_df.drop("load_date"))
    return scd2.build_history(daily_df, ORDER_KEY, tracked=ORDER_COLUMNS)


def merge_source_changes(
    warehouse: Warehouse, source: DataFrame, now: datetime
) -> DataFrame:
    """Merge valid source orders updated after the silver watermark and return the history."""
    silver_table = warehouse.history("silver.orders")
    watermark = last_update(silver_table.read_or_empty(source), now)
    today = lit(now.date())
    valid_df, _ = split_valid(
        filter_after_watermark(source, "updated_at", watermark),
        order_reject_rules(today),
    )
    daily_df = valid_df.select(*ORDER_COLUMNS, today.alias("effective_date"))
    return (
        stage_scd2(
            silver_table, daily_df, TRACKED_COLUMNS, (now.date(), now.date()), now
        )
        .publish()
        .read()
    )


def incremental_orders_scd2(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the order history, with audit columns, after one incremental merge from the source."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table("silver.orders").adopt(inputs.path("silver_orders"))
    history_df = merge_source_changes(warehouse, inputs["source_orders"], now)
    return history_df.select(*ORDER_VERSION_COLUMNS, "created_at", "updated_at")


def merge_intraday_load(
    warehouse: Warehouse, bronze: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Merge the bronze rows loaded in ``[start, end)`` and return the history.

    The history has a daily grain, so a later load overwrites an order's earlier changes from the
    same day. Rows before the last merged ``end`` are skipped, which makes reruns idempotent.
    """
    silver_table = warehouse.history("silver.orders")
    if merged_until := warehouse.progress(MERGED_UNTIL).get():
        start = max(start, merged_until)
    if start < end:
        daily_df = get_latest_per_day(filter_interval(bronze, "loaded_at", start, end))
        date_range = start.date(), (end - timedelta.resolution).date()
        stage_scd2(
            silver_table, daily_df, TRACKED_COLUMNS, date_range, now=end
        ).publish()
        warehouse.progress(MERGED_UNTIL).set(end)
    return silver_table.read()


def scd2_same_day_reload(
    spark: SparkSession, data_dir: str, load_date: date = FIRST_OPEN_DAY
) -> DataFrame:
    """Return the order history after a morning and an afternoon load on the same day."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    silver_table = warehouse.table("silver.orders")
    silver_table.replace(
        inputs["silver_orders"].filter(col("effective_date") < load_date)
    )
    half_day = timedelta(hours=12)
    noon = datetime.combine(load_date, time(12))
    merge_intraday_load(warehouse, inputs["bronze_orders"], noon - half_day, noon)
    merge_intraday_load(warehouse, inputs["bronze_orders"], noon, noon + half_day)
    return silver_table.read().select(*ORDER_VERSION_COLUMNS)


def apply_by_change_time(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Merge bronze rows into silver.order_amounts, an event-time history, and return that history.

    A late-arriving change can split a version, making later days relevant even if they were no-ops
    on arrival. Each order's latest state per day is therefore stored in silver.order_days and used
    to rebuild the history of affected orders. Out-of-order and duplicate loads are safe.
    """
    daily_table = warehouse.keyed("silver.order_days")
    history_table = warehouse.keyed("silver.order_amounts")
    sequence_columns = ("updated_at", *LOAD_ORDER)
    updates_df = drop_null_keys(bronze, [*ORDER_KEY, "updated_at"]).select(
        *ORDER_KEY,
        *TRACKED_COLUMNS,
        to_date("updated_at").alias("effective_date"),
        *sequence_columns,
    )
    upsert_latest(
        daily_table, updates_df, [*ORDER_KEY, "effective_date"], sequence_columns
    )
    affected_df = daily_table.rows_of(updates_df.select(*ORDER_KEY).distinct()).drop(
        *sequence_columns
    )
    return history_table.upsert(
        scd2.build_history(affected_df, ORDER_KEY, TRACKED_COLUMNS)
    )


def scd2_backdated_changes(
    spark: SparkSession, data_dir: str, split: date = SECOND_WEEK
) -> DataFrame:
    """Build the event-time amount history from loads before ``split``, then apply later loads."""
    bronze_df = BY_LOAD_DATE.apply(Inputs(spark, data_dir)["bronze_orders"])
    warehouse = Warehouse.scratch(spark)
    apply_by_change_time(warehouse, bronze_df.filter(col("load_date") < split))
    return apply_by_change_time(warehouse, bronze_df.filter(col("load_date") >= split))
