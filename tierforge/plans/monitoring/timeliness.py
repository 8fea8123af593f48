"""Timeliness checks: table freshness, load deadlines and CDC latency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tierforge.operators.cdc import message_latencies
from tierforge.plans.fan_out import union_with_label
from tierforge.plans.inputs import Inputs
from tierforge.plans.service_levels import (
    LATENCY_LIMIT_MS,
    LATENCY_QUANTILE,
    MAX_STALENESS,
)
from tierforge.quality.timeliness import (
    deadline_report,
    exact_percentile,
    freshness,
    schedule_gaps,
)

# The timestamp column used to determine when each table was last updated.
UPDATE_COLUMNS = {
    "source_orders": "updated_at",
    "bronze_orders": "loaded_at",
    "silver_orders": "updated_at",
    "silver_customers": "updated_at",
    "order_cdc_log": "received_at",
}


def check_freshness(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2026, 2, 27)
) -> DataFrame:
    """Report when each table was last updated, and whether that was within the last hour."""
    inputs = Inputs(spark, data_dir)
    freshness_by_table = {
        table: freshness(inputs[table], column, now, MAX_STALENESS)
        for table, column in UPDATE_COLUMNS.items()
    }
    return union_with_label("table_name", freshness_by_table)


def check_load_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled loads that finished after their deadline, per table and cadence."""
    return deadline_report(Inputs(spark, data_dir)["load_audit"])


def find_missed_loads(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2026, 2, 27)
) -> DataFrame:
    """Find scheduled loads that never ran, which checks on logged runs cannot detect."""
    return schedule_gaps(Inputs(spark, data_dir)["load_audit"], now)


def check_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's exact p99 CDC message latency against the SLA."""
    latencies = message_latencies(Inputs(spark, data_dir)["order_cdc_log"])
    dated_latencies = latencies.withColumn("received_date", to_date("received_at"))
    return exact_percentile(
        dated_latencies, ["received_date"], "latency_ms", LATENCY_QUANTILE
    ).select(
        "received_date",
        col("count").alias("message_count"),
        col("max").alias("max_latency_ms"),
        col("percentile").alias("p99_latency_ms"),
        (col("percentile") < LATENCY_LIMIT_MS).alias("passed"),
    )
