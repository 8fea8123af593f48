"""Daily merges that write to the run log and are validated against the previous day's counts."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierforge.operators.history import current
from tierforge.plans.defaults import BUSINESS_DAY, FIRST_OPEN_DAY, RUN_TIME
from tierforge.plans.inputs import Inputs
from tierforge.plans.medallion.backfill import require_day_ended, stage_days
from tierforge.plans.monitoring.load_runs import publish_dashboard
from tierforge.plans.orders import ORDER_COLUMNS
from tierforge.plans.warehouse import (
    BY_LOAD_DATE,
    MERGED_THROUGH,
    Warehouse,
    filter_loaded_on,
)
from tierforge.quality import checks
from tierforge.quality.gates import SuiteResult, run_suite
from tierforge.quality.loads import get_baseline_counts
from tierforge.quality.run_log import GatedLoad
from tierforge.sources.partitioned_tables import BATCH_ID, AppendOnlyTable, batch_id_at

# Minimum row count per layer, as a fraction of the previous day's logged count.
MIN_VOLUME_RATIOS = {"bronze.orders_raw": 0.8, "silver.orders": 0.75}


def validate_and_merge_day(
    warehouse: Warehouse, run_log: DataFrame, day: date, now: datetime
) -> list[SuiteResult]:
    """Merge one day of bronze into silver if both layers pass validation against ``run_log``.

    Returns one result per validated layer. Each is written to the warehouse's run log, pass or
    fail, replacing earlier attempts for the day. A failure alerts and leaves silver unchanged.
    """
    baselines = get_baseline_counts(run_log, list(MIN_VOLUME_RATIOS), day)
    loads = []

    def validate_layer(table_name: str, df: DataFrame, start_time: float) -> bool:
        loads.append(
            _validate_load(df, table_name, day, baselines.get(table_name), start_time)
        )
        return loads[-1].verdict.passed

    batch = filter_loaded_on(warehouse.read("bronze.orders_raw"), day)
    if validate_layer("bronze.orders_raw", batch, time.monotonic()):
        start_time = time.monotonic()
        staged = stage_days(warehouse, batch, (day, day), now)
        if validate_layer("silver.orders", current(staged.read()), start_time):
            staged.publish()
        else:
            staged.discard()
    results = [load.verdict for load in loads]
    warehouse.audit.record(results, now)
    warehouse.runs.record_day(loads, now)
    return results


@contextmanager
def logging_last_day(
    warehouse: Warehouse, bronze: DataFrame, now: datetime
) -> Iterator[None]:
    """Log row counts for the last day the wrapped job merges, as baselines for the next day."""
    previous_watermark = warehouse.progress(MERGED_THROUGH).get()
    start_time = time.monotonic()
    yield
    if (day := warehouse.progress(MERGED_THROUGH).get()) != previous_watermark:
        layers = {
            "bronze.orders_raw": filter_loaded_on(bronze, day),
            "silver.orders": current(warehouse.read("silver.orders")),
        }
        loads = [
            _validate_load(df, name, day, None, start_time)
            for name, df in layers.items()
        ]
        warehouse.runs.record_day(loads, now)


def load_audited_days(
    warehouse: Warehouse,
    source: DataFrame,
    first_day: date,
    last_day: date,
    now: datetime,
) -> DataFrame:
    """Land and merge each ended day missing from the run log, and return the log for the range.

    A day that fails validation is not merged into silver, but its count is the next day's baseline.
    ``source`` is read once for all days, but each day is appended to bronze only when processed.
    """
    require_day_ended(last_day, now)
    in_range = col("run_date").between(first_day, last_day)
    logged_days = {
        row.run_date for row in warehouse.runs.read().filter(in_range).collect()
    }
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    if pending_days := [day for day in days if day not in logged_days]:
        bronze = warehouse.append_only("bronze.orders_raw")
        with bronze.staged(_get_rows_to_land(bronze, source, pending_days)) as staged:
            for day in pending_days:
                _land_day(bronze, staged, day)
                validate_and_merge_day(warehouse, warehouse.runs.read(), day, now)
    publish_dashboard(warehouse)
    return warehouse.runs.read().filter(in_range)


def audited_daily_loads(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_OPEN_DAY,
    last_day: date = BUSINESS_DAY,
) -> DataFrame:
    """Run the daily loads starting from an empty run log and return the resulting log."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table("silver.orders").adopt(inputs.path("silver_orders"))
    run_log = load_audited_days(
        warehouse, inputs["bronze_orders"], first_day, last_day, RUN_TIME
    )
    return run_log.select(
        "run_date",
        "table_name",
        "total_rows",
        "null_pct",
        "baseline_rows",
        "validation_passed",
        "load_duration_minutes",
    )


def _validate_load(
    df: DataFrame, table_name: str, day: date, baseline: int | None, start_time: float
) -> GatedLoad:
    suite = [
        checks.volume(baseline, MIN_VOLUME_RATIOS[table_name]),
        checks.null_values(ORDER_COLUMNS),
    ]
    return GatedLoad(
        run_suite(df, suite, table_name, day), baseline, time.monotonic() - start_time
    )


def _get_rows_to_land(
    bronze: AppendOnlyTable, source: DataFrame, days: list[date]
) -> DataFrame:
    """Return rows loaded on ``days``, excluding those another job has landed for the same day."""
    in_days = col("load_date").isin(days)
    incoming_df = BY_LOAD_DATE.apply(source).filter(in_days)
    if not bronze.exists():
        return incoming_df
    is_replayed = col(BATCH_ID).isin([batch_id_at(day) for day in days])
    existing_df = bronze.read().filter(in_days & ~is_replayed)
    return incoming_df.join(existing_df, ["row_seq", "load_date"], "left_anti")


def _land_day(bronze: AppendOnlyTable, staged: dict[str, str], day: date) -> None:
    """Append the day's rows as one replayable batch."""
    bronze.append_staged(staged, day, batch_id_at(day))
