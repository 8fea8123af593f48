"""Ingest delivered files into the order history via the shared bronze table."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierforge.operators.cleansing import split_valid
from tierforge.operators.incremental import filter_after_watermark
from tierforge.operators.merges import stage_scd2
from tierforge.plans.bronze.files import ingest_files
from tierforge.plans.orders import (
    TRACKED_COLUMNS,
    order_reject_rules,
    get_valid_per_day,
)
from tierforge.plans.warehouse import (
    FILES_ROLLED_BACK_FROM,
    MERGED_ROW_SEQ,
    Warehouse,
    filter_loaded_between,
)


def load_files_to_silver(
    warehouse: Warehouse, lines: DataFrame, now: datetime
) -> DataFrame:
    """Land the new files among ``lines``, merge them into silver.orders, and return the history.

    Each version names the file that it came from. The merge starts over at the earliest arrival day
    with unmerged rows, so the job can run several times a day and take files that are found late.
    Days that a restore has undone count as unmerged. Malformed lines and rejects go to
    quarantine.delivered_orders with their text and reasons, once.
    """
    ingest_files(warehouse, lines, now)
    bronze = warehouse.read("bronze.orders_raw")
    silver = warehouse.history("silver.orders")
    merged_row_seq = warehouse.progress(MERGED_ROW_SEQ).get()
    pending_df = filter_after_watermark(bronze, "row_seq", merged_row_seq)
    first_day, min_row_seq, max_row_seq = pending_df.agg(
        F.min("load_date"), F.min("row_seq"), F.max("row_seq")
    ).first()
    rollback_marker = warehouse.progress(FILES_ROLLED_BACK_FROM)
    unmerged_from = min(filter(None, (first_day, rollback_marker.get())), default=None)
    if unmerged_from or not silver.exists():
        days = unmerged_from or now.date(), date.max
        batch = filter_loaded_between(bronze, *days)
        daily_orders = get_valid_per_day(batch, carried=["source_file"])
        stage_scd2(
            silver, daily_orders, TRACKED_COLUMNS, days, now, redone=batch
        ).publish()
        rollback_marker.clear()
    if first_day:
        reject_rules = {
            "malformed": col("malformed"),
            **order_reject_rules(col("load_date")),
        }
        _, rejected_df = split_valid(pending_df, reject_rules)
        warehouse.append_only("quarantine.delivered_orders").append(
            rejected_df, batch_id=min_row_seq
        )
        warehouse.progress(MERGED_ROW_SEQ).set(max_row_seq)
    return silver.read()
