"""Streaming monitors for hourly data quality metrics.

The queries are stateless and have no watermark, so late-arriving rows are always counted. Each
micro-batch is stored under its batch ID, so a replay overwrites the previous attempt.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    percentile_approx,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from tierforge.functions.times import start_of_hour
from tierforge.operators.cdc import message_latencies
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS, order_reject_rules
from tierforge.plans.service_levels import LATENCY_LIMIT_MS, LATENCY_QUANTILE
from tierforge.plans.warehouse import BY_DAY_OF_HOUR, Warehouse
from tierforge.quality.loads import AlertRules
from tierforge.sources.catalog import publish_view
from tierforge.streaming.sinks import checkpointed_writer

HOURLY_METRICS_VIEW = """
SELECT hour_start,
       source_system,
       sum(total_rows) AS total_rows,
       sum(null_customers) AS null_customers,
       sum(null_amounts) AS null_amounts,
       sum(null_statuses) AS null_statuses,
       sum(invalid_rows) AS invalid_rows,
       greatest(sum(null_customers), sum(null_amounts), sum(null_statuses))
           > {max_null_share} * sum(total_rows) AS null_warning
FROM {counts}
GROUP BY hour_start, source_system
"""


def watch_loads(
    warehouse: Warehouse, bronze: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Keep each sender's hourly row, null and fault counts in audit.hourly_load_metrics.

    That is a view, which adds up the counts of the micro-batches in audit.batch_load_counts.
    """
    reject_rules = order_reject_rules(to_date("loaded_at"))

    def write_batch_counts(batch_df: DataFrame, batch_id: int) -> None:
        hour_start = start_of_hour(col("loaded_at")).alias("hour_start")
        counts_df = batch_df.groupBy(hour_start, "source_system").agg(
            count("*").alias("total_rows"),
            count_if(isnull("customer_id")).alias("null_customers"),
            count_if(isnull("order_amount")).alias("null_amounts"),
            count_if(isnull("status")).alias("null_statuses"),
            count_if(reject_rules["bad_amount"] | reject_rules["future_date"]).alias(
                "invalid_rows"
            ),
        )
        counts_table = warehouse.append_only("audit.batch_load_counts")
        counts_table.append(counts_df, batch_id)
        query = HOURLY_METRICS_VIEW.format(
            counts=counts_table.name, max_null_share=AlertRules.max_null_share
        )
        publish_view(
            warehouse.spark, warehouse.catalog_name("audit.hourly_load_metrics"), query
        )

    orders_df = bronze.select("loaded_at", "source_system", *ORDER_COLUMNS)
    writer = checkpointed_writer(
        orders_df, warehouse, "audit.hourly_load_metrics", every
    )
    return writer.foreachBatch(write_batch_counts).start()


def watch_latency(
    warehouse: Warehouse, messages: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Keep each hour's latency figures in audit.hourly_latency.

    Latencies are landed by day, and the hours that a batch touches are computed again from them.
    The percentile comes from a sketch, so tasks share the work of a busy hour.
    """

    def update_latency_metrics(batch_df: DataFrame, batch_id: int) -> None:
        latency_table = warehouse.append_only("audit.message_latencies", BY_DAY_OF_HOUR)
        hourly_table = warehouse.keyed("audit.hourly_latency")
        affected_hours_df = (
            latency_table.append(batch_df, batch_id).select("hour_start").distinct()
        )
        pruned_df = latency_table.read().filter(
            col(BY_DAY_OF_HOUR.column).isin(
                hourly_table.partitions_of(affected_hours_df)
            )
        )
        hourly_table.upsert(
            _latency_metrics(
                pruned_df.join(affected_hours_df, "hour_start", "left_semi")
            )
        )

    hour_start = start_of_hour(col("received_at")).alias("hour_start")
    latencies_df = message_latencies(messages).select(hour_start, "latency_ms")
    writer = checkpointed_writer(latencies_df, warehouse, "audit.hourly_latency", every)
    return writer.foreachBatch(update_latency_metrics).start()


def stream_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bronze orders and return the hourly quality metrics per source system."""
    warehouse = Warehouse.scratch(spark)
    watch_loads(
        warehouse, Inputs(spark, data_dir).stream("bronze_orders")
    ).awaitTermination()
    return warehouse.read("audit.hourly_load_metrics")


def stream_latency_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CDC log and return each hour's approximate p99 latency and SLA status."""
    warehouse = Warehouse.scratch(spark)
    watch_latency(
        warehouse, Inputs(spark, data_dir).stream("order_cdc_log")
    ).awaitTermination()
    return warehouse.read("audit.hourly_latency")


def _latency_metrics(latencies_df: DataFrame) -> DataFrame:
    metrics_df = latencies_df.groupBy("hour_start").agg(
        count("*").alias("message_count"),
        count_if(col("latency_ms") >= LATENCY_LIMIT_MS).alias("slow_count"),
        percentile_approx("latency_ms", LATENCY_QUANTILE).alias("p99_latency_ms"),
    )
    return metrics_df.withColumn("passed", col("p99_latency_ms") < LATENCY_LIMIT_MS)
