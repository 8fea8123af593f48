"""A single streaming query that propagates order changes through bronze, silver and gold."""

from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tierforge.functions.times import utc_now
from tierforge.operators import cdc, scd2
from tierforge.operators.history import current
from tierforge.operators.joins import null_safe_join
from tierforge.plans.gold.facts import (
    get_latest_order_versions,
    build_order_facts,
    rebuild_facts,
)
from tierforge.plans.gold.sales import mark_stale_months, rebuild_sales, refresh_sales
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import (
    ORDER_ENVELOPE,
    ORDER_KEY,
    TRACKED_COLUMNS,
    get_valid_per_day,
)
from tierforge.plans.warehouse import Warehouse
from tierforge.sources.scratch import materialized
from tierforge.streaming.sinks import checkpointed_writer

STREAMED_HISTORY = "silver.orders_streamed"

_LOG_ORDER = ["log_seq"]


def carry_through_layers(
    warehouse: Warehouse,
    messages: DataFrame,
    read_discounts: Callable[[], DataFrame],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Keep bronze.order_changes, silver.orders_streamed and the gold facts and sales up to date.

    Each layer is derived from the stored layer before it. So a batch that is replayed after a stop
    completes the layers that it had not reached, and leaves the others as they are. The discounts
    are read anew for each batch, since they may change while the stream runs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze_table = warehouse.append_only("bronze.order_changes")
        landed = bronze_table.append(new_order_states(batch_df), batch_id)
        load_layers = _update_layers if batch_id else _initialize_layers
        load_layers(warehouse, landed, read_discounts())

    return (
        checkpointed_writer(messages, warehouse, "medallion", every)
        .foreachBatch(process_batch)
        .start()
    )


def new_order_states(messages: DataFrame) -> DataFrame:
    """Extract the after-image of each create or update. Deletes are not propagated."""
    parsed_df = cdc.parse_messages(messages, ORDER_ENVELOPE)
    upserts_df = parsed_df.filter(
        col("op").isin(cdc.CREATE, cdc.UPDATE) & isnotnull("order_id")
    )
    states_df = upserts_df.select("log_seq", "order_id", "after.*", "received_at")
    return states_df.withColumnsRenamed(
        {"amount": "order_amount", "received_at": "loaded_at"}
    )


def stream_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full CDC log into an empty warehouse and return the gold order facts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    messages = inputs.stream("order_cdc_log")
    carry_through_layers(
        warehouse, messages, lambda: inputs["dim_discounts"]
    ).awaitTermination()
    return warehouse.table("gold.fact_orders").read()


def _initialize_layers(
    warehouse: Warehouse, landed: DataFrame, discounts: DataFrame
) -> None:
    """Fill silver and gold from the first batch, on top of silver.orders if that exists."""
    daily_df = get_valid_per_day(landed, _LOG_ORDER)
    now = utc_now()
    seed_table = warehouse.table("silver.orders")
    if seed_table.exists():
        history_df = scd2.merge(
            seed_table.read(), daily_df, ORDER_KEY, TRACKED_COLUMNS, now
        )
    else:
        history_df = scd2.initialize_history(daily_df, ORDER_KEY, TRACKED_COLUMNS, now)
    orders_df = current(warehouse.table(STREAMED_HISTORY).replace(history_df).read())
    rebuild_sales(warehouse, rebuild_facts(warehouse, orders_df, discounts))


def _update_layers(
    warehouse: Warehouse, landed: DataFrame, discounts: DataFrame
) -> None:
    """Roll back and re-merge the batch's orders from its earliest load date, then refresh gold.

    A day's last message can invalidate an SCD2 version opened by an earlier one, so the batch alone
    is not enough. Reads are limited to bronze partitions from that date on (usually just today),
    the affected key ranges of silver and the facts, and the affected months of the aggregate.
    """
    min_load_date = landed.agg(F.min("load_date")).first()[0]
    if min_load_date is None:
        return
    silver_table = warehouse.keyed(STREAMED_HISTORY)
    recent_df = warehouse.read("bronze.order_changes").filter(
        col("load_date") >= min_load_date
    )
    with ExitStack() as stack:

        def materialize_scoped(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        keys_df = materialize_scoped(landed.select(*ORDER_KEY).distinct())
        old_history_df = materialize_scoped(
            silver_table.rows_of(keys_df).hint("rebalance")
        )
        rolled_back_df = scd2.roll_back(old_history_df, lit(min_load_date))
        daily_df = get_valid_per_day(
            null_safe_join(recent_df, keys_df, ORDER_KEY, "left_semi"), _LOG_ORDER
        )
        merge_plan_df = materialize_scoped(
            scd2.plan_merge(rolled_back_df, daily_df, ORDER_KEY, TRACKED_COLUMNS)
        )
        new_history_df = materialize_scoped(
            scd2.apply_merge(
                rolled_back_df, merge_plan_df, ORDER_KEY, TRACKED_COLUMNS, utc_now()
            )
        )

        mark_stale_months(warehouse, current(old_history_df), current(new_history_df))
        silver_table.upsert(new_history_df, cleared=keys_df)
        facts_df = build_order_facts(
            get_latest_order_versions(current(new_history_df)), discounts
        )
        refresh_sales(
            warehouse,
            warehouse.keyed("gold.fact_orders").upsert(facts_df, cleared=keys_df),
        )
