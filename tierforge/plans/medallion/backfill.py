"""Backfill the order history for missed days."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tierforge.operators.merges import stage_scd2
from tierforge.plans.defaults import BUSINESS_DAY, FIRST_OPEN_DAY, RUN_TIME
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import (
    ORDER_VERSION_COLUMNS,
    TRACKED_COLUMNS,
    get_valid_per_day,
)
from tierforge.plans.warehouse import MERGED_THROUGH, Warehouse, filter_loaded_between
from tierforge.sources.tables import StagedWrite

_DAY = timedelta(days=1)


def require_day_ended(day: date, now: datetime) -> None:
    """Raise if ``day`` has not ended, so it is not marked complete while loads can still arrive."""
    if now.date() <= day:
        raise ValueError(f"{day} has not ended at {now}.")


def get_resume_day(warehouse: Warehouse, first_day: date) -> date:
    """Return the day after the merge watermark, or ``first_day`` if there is no watermark.

    Raises if ``first_day`` leaves a gap: days must be merged in order, so skipped days are lost.
    """
    merged_through = warehouse.progress(MERGED_THROUGH).get()
    next_day = merged_through + _DAY if merged_through else first_day
    if first_day > next_day:
        raise ValueError(
            f"Silver is merged through {merged_through}; backfill from {next_day}."
        )
    return next_day


def stage_days(
    warehouse: Warehouse, batch: DataFrame, days: tuple[date, date], now: datetime
) -> StagedWrite:
    """Stage an SCD2 merge of a ``batch`` of whole bronze days, replacing earlier merges of them.

    If an order's last row of a day is rejected, the version created by an earlier row is removed.
    """
    silver = warehouse.history("silver.orders")
    return stage_scd2(
        silver, get_valid_per_day(batch), TRACKED_COLUMNS, days, now, redone=batch
    )


def merge_days(
    warehouse: Warehouse,
    bronze: DataFrame,
    first_day: date,
    last_day: date,
    now: datetime,
    days_per_commit: int = 7,
) -> DataFrame:
    """Merge the bronze loads of a range of ended days into silver.orders, and return the history.

    Several days are merged in one pass, with the same result as one run per day. After a stop the
    first unfinished day is next, and finished days are never merged again.
    """
    if days_per_commit < 1:
        raise ValueError("days_per_commit must be at least 1.")
    require_day_ended(last_day, now)
    start = get_resume_day(warehouse, first_day)
    while start <= last_day:
        end = min(start + (days_per_commit - 1) * _DAY, last_day)
        stage_days(
            warehouse, filter_loaded_between(bronze, start, end), (start, last_day), now
        ).publish()
        warehouse.progress(MERGED_THROUGH).set(end)
        start = end + _DAY
    return warehouse.read("silver.orders")


def backfill_missed_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_OPEN_DAY,
    last_day: date = BUSINESS_DAY,
) -> DataFrame:
    """Backfill silver with the unmerged bronze days and return the order history."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table("silver.orders").adopt(inputs.path("silver_orders"))
    history = merge_days(
        warehouse, inputs["bronze_orders"], first_day, last_day, RUN_TIME
    )
    return history.select(*ORDER_VERSION_COLUMNS)
