"""Write-audit-publish for the order history, gated on a row count check against a baseline."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tierforge.functions.numbers import sum_or_zero
from tierforge.operators.history import current
from tierforge.operators.merges import stage_scd2
from tierforge.operators.scd2 import initialize_history
from tierforge.plans.defaults import BUSINESS_DAY, RUN_TIME
from tierforge.plans.fan_out import union_with_label
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_KEY, TRACKED_COLUMNS, get_latest_per_day
from tierforge.plans.warehouse import Warehouse, filter_loaded_on
from tierforge.quality import checks
from tierforge.quality.gates import SuiteResult, run_suite, publish_or_discard
from tierforge.quality.loads import baseline_rows


def apply_batch_with_volume_check(
    warehouse: Warehouse,
    bronze_df: DataFrame,
    baseline_count: int | None,
    load_date: date,
    now: datetime,
    reload: bool = False,
) -> SuiteResult:
    """Merge the load of ``day`` into silver.orders, or with ``reload`` start over from it.

    The outcome is written aside and counted. Readers see it only if its current rows reach four
    fifths of ``baseline``; otherwise the history stays and an alert is raised.
    """
    silver_table = warehouse.history("silver.orders")
    batch_df = get_latest_per_day(filter_loaded_on(bronze_df, load_date))
    if reload:
        staged_write = silver_table.stage_replace(
            initialize_history(batch_df, ORDER_KEY, TRACKED_COLUMNS, now)
        )
    else:
        staged_write = stage_scd2(
            silver_table, batch_df, TRACKED_COLUMNS, (load_date, load_date), now
        )
    suite_result = run_suite(
        current(staged_write.read()),
        [checks.volume(baseline_count)],
        "silver.orders",
        load_date,
    )
    return publish_or_discard(staged_write, suite_result, warehouse.audit, now)


def validated_silver_merge(
    spark: SparkSession, data_dir: str, load_date: date = BUSINESS_DAY
) -> DataFrame:
    """Merge, then reload, one day's batch and report each outcome with the published totals."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    silver_table = warehouse.table("silver.orders")
    silver_table.adopt(inputs.path("silver_orders"))
    baseline_count = baseline_rows(inputs["load_audit"], "silver.orders", load_date)
    summaries = {}
    for attempt in ("merge", "reload"):
        suite_result = apply_batch_with_volume_check(
            warehouse,
            inputs["bronze_orders"],
            baseline_count,
            load_date,
            RUN_TIME,
            reload=attempt == "reload",
        )
        summaries[attempt] = current(silver_table.read()).agg(
            lit(suite_result["volume"].checked).cast("long").alias("candidate_rows"),
            lit(baseline_count).cast("long").alias("baseline_rows"),
            lit(suite_result.passed).alias("published"),
            count("*").alias("visible_rows"),
            sum_or_zero("order_amount").alias("visible_amount"),
        )
    return union_with_label("attempt", summaries)
