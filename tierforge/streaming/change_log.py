"""Streaming order CDC: messages are ingested and routed once, then replicated and deduplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tierforge.operators import cdc
from tierforge.operators.merges import upsert_latest
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS, ORDER_ENVELOPE, ORDER_KEY
from tierforge.plans.warehouse import Warehouse
from tierforge.streaming.redelivery import drop_redelivered
from tierforge.streaming.sinks import append_to, checkpointed_writer

MESSAGES = "bronze.order_messages"

# Messages that match on these columns are duplicate deliveries of the same event.
EVENT_DEDUP_KEYS = ["order_id", "op", "ts_ms", "amount", "status"]


def route_messages(
    warehouse: Warehouse, messages: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Ingest every message into bronze.order_messages in both raw and parsed form.

    The table is partitioned by route, so creates, updates, deletes and rejected messages can be
    read separately. The other streams in this module read this table to avoid parsing twice.
    """
    routed_df = cdc.parse_messages(messages, ORDER_ENVELOPE).withColumn(
        "route", cdc.route()
    )
    return append_to(routed_df, warehouse, MESSAGES, ["route"], every)


def replicate_orders(
    warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Apply the landed messages to silver.order_replica.

    A delete stays as a marker row, so that an older update that comes later cannot undo it.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        replica_table = warehouse.keyed("silver.order_replica")
        upsert_latest(replica_table, batch_df, ORDER_KEY, cdc.EVENT_ORDER)

    states_df = _order_states(_read_bronze_stream(warehouse))
    return (
        checkpointed_writer(states_df, warehouse, "silver.order_replica", every)
        .foreachBatch(upsert_batch)
        .start()
    )


def replicated_orders(warehouse: Warehouse) -> DataFrame:
    """The orders in silver.order_replica that are not deleted."""
    states_df = _order_states(warehouse.read(MESSAGES))
    replica_df = warehouse.table("silver.order_replica").read_or_empty(like=states_df)
    return replica_df.filter(col("op") != cdc.DELETE).drop("op", "log_seq")


def deduplicate_events(
    warehouse: Warehouse,
    every: timedelta | None = None,
    grace: timedelta = timedelta(hours=48),
) -> StreamingQuery:
    """Append each distinct landed event to silver.order_events once, unless it came too late."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_only("silver.order_events").append(batch_df, batch_id)

    changes_df = cdc.extract_valid_changes(
        _read_bronze_stream(warehouse), ORDER_ENVELOPE
    )
    events_df = drop_redelivered(
        changes_df.select(*EVENT_DEDUP_KEYS, "received_at"), EVENT_DEDUP_KEYS, grace
    )
    writer = checkpointed_writer(events_df, warehouse, "silver.order_events", every)
    return writer.outputMode("update").foreachBatch(append_batch).start()


def distinct_events(warehouse: Warehouse) -> DataFrame:
    """The events in silver.order_events."""
    changes_df = cdc.extract_valid_changes(warehouse.read(MESSAGES), ORDER_ENVELOPE)
    events_df = warehouse.append_only("silver.order_events").read_or_empty(
        like=changes_df
    )
    return events_df.select(*EVENT_DEDUP_KEYS)


def stream_cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CDC log and return each message's route, plus key, time and amounts if valid."""
    routed_df = _create_warehouse_with_change_log(spark, data_dir).read(MESSAGES)
    field_paths = {
        "order_id": "order_id",
        "ts_ms": "ts_ms",
        "before_amount": "before.amount",
        "after_amount": "after.amount",
    }
    output_cols = [
        when(col("usable"), col(path)).alias(name) for name, path in field_paths.items()
    ]
    return routed_df.select("log_seq", "route", *output_cols)


def stream_cdc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CDC log and return the latest state of each non-deleted order."""
    warehouse = _create_warehouse_with_change_log(spark, data_dir)
    replicate_orders(warehouse).awaitTermination()
    return replicated_orders(warehouse)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CDC log and return the distinct events received within 48 hours of event time."""
    warehouse = _create_warehouse_with_change_log(spark, data_dir)
    deduplicate_events(warehouse).awaitTermination()
    return distinct_events(warehouse)


def _create_warehouse_with_change_log(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    route_messages(
        warehouse, Inputs(spark, data_dir).stream("order_cdc_log")
    ).awaitTermination()
    return warehouse


def _read_bronze_stream(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.readStream.table(warehouse.catalog_name(MESSAGES))


def _order_states(bronze_df: DataFrame) -> DataFrame:
    changes_df = cdc.extract_valid_changes(bronze_df, ORDER_ENVELOPE).withColumnRenamed(
        "amount", "order_amount"
    )
    return changes_df.select(*ORDER_COLUMNS, "op", *cdc.EVENT_ORDER)
