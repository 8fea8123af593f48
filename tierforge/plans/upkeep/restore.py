"""Point-in-time restore of SCD2 tables, used to roll back bad loads."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tierforge.operators import scd2
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_VERSION_COLUMNS
from tierforge.plans.warehouse import (
    EXTRACTED_THROUGH,
    FILES_ROLLED_BACK_FROM,
    MERGED_ROW_SEQ,
    MERGED_THROUGH,
    MERGED_UNTIL,
    Warehouse,
)


def restore_history(warehouse: Warehouse, table_name: str, day: date) -> DataFrame:
    """Restore an SCD2 table to its state at the end of ``day`` and return it.

    The order jobs' watermarks are rolled back first, so later days are reprocessed even if the
    restore fails partway. Those days are also withdrawn from the run log, but their check results
    and alerts are retained. Gold tables are unchanged until they are rebuilt.
    """
    if table_name == "silver.orders":
        _roll_back_order_jobs(warehouse, day)
    table = warehouse.table(table_name)
    return table.replace(scd2.restore_as_of(table.read(), day)).read()


def restore_silver_history(
    spark: SparkSession, data_dir: str, day: date = date(2026, 2, 5)
) -> DataFrame:
    """Restore the order history, dropping versions after ``day`` and reopening those they closed."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("silver.orders").adopt(
        Inputs(spark, data_dir).path("silver_orders")
    )
    return restore_history(warehouse, "silver.orders", day).select(
        *ORDER_VERSION_COLUMNS
    )


def _roll_back_order_jobs(warehouse: Warehouse, day: date) -> None:
    next_day = day + timedelta(days=1)
    midnight = datetime.combine(next_day, time())
    for checkpoint_name, cutoff in {
        MERGED_THROUGH: day,
        EXTRACTED_THROUGH: day,
        MERGED_UNTIL: midnight,
    }.items():
        if (warehouse.progress(checkpoint_name).get() or cutoff) > cutoff:
            warehouse.progress(checkpoint_name).set(cutoff)
    # Keep the file job's watermark, since it also tracks which rejects are already quarantined.
    if warehouse.progress(MERGED_ROW_SEQ).get() is not None:
        rollback_checkpoint = warehouse.progress(FILES_ROLLED_BACK_FROM)
        rollback_checkpoint.set(min(next_day, rollback_checkpoint.get() or next_day))
    warehouse.runs.withdraw_days_after(day)
