"""Record load metrics in the run log, and derive trends, alerts and reports from it."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, monotonically_increasing_id

from tierforge.functions.times import utc_now
from tierforge.operators.dedup import top_n_per_key
from tierforge.plans.defaults import BUSINESS_DAY, FIRST_OPEN_DAY
from tierforge.plans.fan_out import union_with_label
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS
from tierforge.plans.warehouse import BY_LOAD_DATE, Warehouse
from tierforge.quality.loads import (
    AlertRules,
    daily_volumes,
    load_with_metrics,
    run_alerts,
)
from tierforge.sources.catalog import publish_view
from tierforge.sources.partitioned_tables import batch_id_at

DASHBOARD_VIEW = """
SELECT table_name,
       CAST(metric_date AS DATE) AS metric_day,
       avg(total_rows) AS avg_rows,
       avg(null_pct) AS avg_null_pct,
       100 * count_if(validation_passed) / count(*) AS pass_rate,
       avg(load_duration_minutes) AS avg_load_minutes
FROM {runs}
WHERE metric_date >= CAST(date_sub({today}, {days}) AS TIMESTAMP_NTZ)
GROUP BY ALL
"""


def load_and_log(
    warehouse: Warehouse, extracts: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Load each extract into staging.<name> and append its metrics to the run log.

    Loads run sequentially so they do not distort each other's durations. Returns the new log rows.
    """
    metrics = {
        name: load_with_metrics(df, warehouse.table(f"staging.{name}"), columns)
        for name, df in extracts.items()
    }
    runs = union_with_label("table_name", metrics).coalesce(1)
    run_id = monotonically_increasing_id() + batch_id_at(utc_now())
    return warehouse.runs.append(runs.withColumn("run_id", run_id)).select(
        *runs.columns
    )


def capture_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each order table and return its logged row count, null rates, outcome and duration."""
    inputs = Inputs(spark, data_dir)
    extracts = {
        name: inputs[name]
        for name in ("source_orders", "bronze_orders", "silver_orders")
    }
    return load_and_log(Warehouse.scratch(spark), extracts, ORDER_COLUMNS)


def publish_dashboard(
    warehouse: Warehouse, today: date | None = None, lookback_days: int = 30
) -> DataFrame:
    """Create the view gold.quality_dashboard over audit.load_runs, and return it.

    Without ``today``, the view's period moves along with the calendar.
    """
    query = DASHBOARD_VIEW.format(
        runs=warehouse.catalog_name("audit.load_runs"),
        today=f"DATE '{today}'" if today else "current_date()",
        days=lookback_days,
    )
    view_name = warehouse.catalog_name("gold.quality_dashboard")
    publish_view(warehouse.spark, view_name, query)
    return warehouse.spark.table(view_name)


def quality_dashboard(
    spark: SparkSession, data_dir: str, today: date = BUSINESS_DAY
) -> DataFrame:
    """Return each table's daily load size, null rate, pass rate and duration for the last 30 days."""
    warehouse = Warehouse.scratch(spark)
    warehouse.runs.append(Inputs(spark, data_dir)["load_audit"])
    return publish_dashboard(warehouse, today)


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run log alerts for row count drops, late loads, null spikes and slowdowns."""
    return run_alerts(Inputs(spark, data_dir)["load_audit"], AlertRules())


def recent_runs(
    spark: SparkSession, data_dir: str, runs_per_table: int = 10
) -> DataFrame:
    """Return the latest runs of each table. Manually triggered runs are ranked by end time."""
    latest_first = [coalesce("scheduled_at", "metric_date").desc(), desc("run_id")]
    runs = Inputs(spark, data_dir)["load_audit"]
    return top_n_per_key(
        runs, ["table_name"], latest_first, runs_per_table, rank="recency_rank"
    ).select(
        "run_id",
        "table_name",
        "recency_rank",
        "scheduled_at",
        "metric_date",
        "total_rows",
        "validation_passed",
    )


def check_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_OPEN_DAY,
    last_day: date = BUSINESS_DAY,
) -> DataFrame:
    """Compare each day's bronze row count with the previous day's count in the run log."""
    inputs = Inputs(spark, data_dir)
    bronze = BY_LOAD_DATE.apply(inputs["bronze_orders"])
    return daily_volumes(
        bronze, inputs["load_audit"], "bronze.orders_raw", first_day, last_day
    )
