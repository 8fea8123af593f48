"""Tables with one row per key: latest order state (SCD1) and current and previous price (SCD3)."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierforge.operators import scd3
from tierforge.operators.dedup import keep_latest
from tierforge.operators.incremental import (
    filter_after_watermark,
    get_high_watermark,
    with_cursor_days,
)
from tierforge.operators.joins import drop_null_keys, replace_by_key
from tierforge.plans.defaults import RUN_TIME, SECOND_WEEK
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import LOAD_ORDER, ORDER_COLUMNS, ORDER_KEY, last_update
from tierforge.plans.warehouse import BY_LOAD_DATE, Warehouse
from tierforge.sources.scratch import materialized

_ORDER_STATE_COLUMNS = [*ORDER_COLUMNS, "updated_at"]
_PRICE_COLUMNS = scd3.PairedColumns(
    "current_price", "previous_price", "price_changed_date"
)


def seed_latest_orders(warehouse: Warehouse, bronze_df: DataFrame) -> None:
    """Fill silver.orders_latest with each order's most recently loaded bronze row."""
    orders_df = drop_null_keys(bronze_df, ORDER_KEY).select(
        *_ORDER_STATE_COLUMNS, *LOAD_ORDER
    )
    latest_df = keep_latest(orders_df, ORDER_KEY, LOAD_ORDER).drop(*LOAD_ORDER)
    warehouse.table("silver.orders_latest").replace(with_cursor_days(latest_df))


def upsert_latest_orders(
    warehouse: Warehouse, source_df: DataFrame, now: datetime
) -> DataFrame:
    """Upsert source orders updated after the table's high watermark and return the updated table.

    The watermark is derived from the table itself, so the table is replaced atomically: a partial
    upsert would advance the watermark past rows that have not been written.
    """
    target_table = warehouse.table("silver.orders_latest")
    existing_df = target_table.read_or_empty(source_df.select(*_ORDER_STATE_COLUMNS))
    changed_df = filter_after_watermark(
        source_df, "updated_at", last_update(existing_df, now)
    ).select(*_ORDER_STATE_COLUMNS)
    with materialized(changed_df) as extract_df:
        upserted_df = replace_by_key(
            existing_df, extract_df.select(*ORDER_KEY), extract_df
        )
        return (
            target_table.replace(with_cursor_days(upserted_df))
            .read()
            .select(*_ORDER_STATE_COLUMNS)
        )


def incremental_orders_scd1(
    spark: SparkSession, data_dir: str, seed_cutoff: date = SECOND_WEEK
) -> DataFrame:
    """Return each order's latest state after seeding from bronze and upserting from the source."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    bronze_df = BY_LOAD_DATE.apply(inputs["bronze_orders"])
    seed_latest_orders(warehouse, bronze_df.filter(col("load_date") < seed_cutoff))
    return upsert_latest_orders(warehouse, inputs["source_orders"], RUN_TIME)


def update_prices(warehouse: Warehouse, feed_df: DataFrame, now: datetime) -> DataFrame:
    """Apply the ended load days of the price feed that silver.products has not seen. Returns it.

    A day counts by its last price per product, so the running day is left for a later run. Each
    row notes in loaded_through the last day that the table has seen.
    """
    products_table = warehouse.table("silver.products")
    existing_df = products_table.read() if products_table.exists() else None
    watermark = (
        None
        if existing_df is None
        else get_high_watermark(existing_df, "loaded_through")
    )
    new_df = filter_after_watermark(BY_LOAD_DATE.apply(feed_df), "load_date", watermark)
    valid_df = drop_null_keys(
        new_df.filter(col("load_date") < now.date()), ["product_id", "price"]
    )
    new_watermark = get_high_watermark(valid_df, "load_date", default=watermark)
    if new_watermark != watermark or existing_df is None:
        daily_df = keep_latest(
            valid_df, ["product_id", "load_date"], LOAD_ORDER
        ).withColumnsRenamed(
            {"price": _PRICE_COLUMNS.current, "load_date": _PRICE_COLUMNS.changed_on}
        )
        existing_prices_df = (
            None if existing_df is None else existing_df.drop("loaded_through")
        )
        prices_df = scd3.update(
            existing_prices_df, daily_df, ["product_id"], _PRICE_COLUMNS
        )
        products_table.replace(
            prices_df.withColumn("loaded_through", lit(new_watermark).cast("date"))
        )
    return products_table.read().drop("loaded_through")


def price_history_scd3(
    spark: SparkSession, data_dir: str, now: datetime = datetime.max
) -> DataFrame:
    """Load the price feed and return each product's current and previous price and change date."""
    return update_prices(
        Warehouse.scratch(spark), Inputs(spark, data_dir)["product_prices"], now
    )
