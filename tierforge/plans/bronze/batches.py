"""Batch numbering for append-only tables, to support reads as of any batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tierforge.functions.times import timestamp
from tierforge.operators.incremental import get_high_watermark
from tierforge.operators.joins import null_safe_join
from tierforge.operators.ordering import sort_within_keys
from tierforge.plans.defaults import SECOND_WEEK
from tierforge.plans.fan_out import union_with_label
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS
from tierforge.plans.warehouse import Warehouse
from tierforge.sources.partitioned_tables import AppendOnlyTable

BATCH_NO = "batch_no"


def append_batches(table: AppendOnlyTable, df: DataFrame) -> int:
    """Append one batch per new loaded_at value and return the last batch number.

    Numbering continues from the existing batches in loaded_at order. The batches are published
    atomically, and the call is idempotent.
    """
    loads_df = df.select("loaded_at").distinct()
    last_batch_no = 0
    if table.exists():
        # An append's batch_id is its first batch number, so the latest append contains the maximum.
        latest_append_df = table.read().filter(
            col("batch_id") == max(table.batch_ids(), default=0)
        )
        last_batch_no = get_high_watermark(latest_append_df, BATCH_NO, default=0)
        min_load_date = df.agg(F.min(to_date("loaded_at"))).first()[0]
        existing_loads_df = (
            table.read().filter(col("load_date") >= min_load_date).select("loaded_at")
        )
        loads_df = loads_df.join(existing_loads_df.distinct(), "loaded_at", "left_anti")
    batches_df = (
        sort_within_keys(loads_df, [], ["loaded_at"]).with_row_number(BATCH_NO).rows()
    )
    batches_df = batches_df.withColumn(BATCH_NO, col(BATCH_NO) + last_batch_no)
    table.append(
        null_safe_join(df, batches_df, ["loaded_at"], "inner"),
        batch_id=last_batch_no + 1,
    )
    return last_batch_no + batches_df.count()


def split_at_batch(df: DataFrame, batch_no: int) -> dict[str, DataFrame]:
    """Split ``df`` into the rows ``as_of`` a batch and the rows ``added`` by later batches.

    When only one side is read, Parquet statistics allow the other side's rows to be skipped.
    """
    in_snapshot = col(BATCH_NO) <= batch_no
    return {"as_of": df.filter(in_snapshot), "added": df.filter(~in_snapshot)}


def bronze_as_of_batch(
    spark: SparkSession, data_dir: str, cutoff_date: date = SECOND_WEEK
) -> DataFrame:
    """Return each bronze row with its batch and whether it was loaded before ``cutoff_date``."""
    bronze_df = Inputs(spark, data_dir)["bronze_orders"]
    table = Warehouse.scratch(spark).append_only("bronze.order_batches")
    is_before_cutoff = col("loaded_at") < timestamp(cutoff_date)
    cutoff_batch_no = append_batches(table, bronze_df.filter(is_before_cutoff))
    append_batches(table, bronze_df.filter(~is_before_cutoff))
    return union_with_label(
        "side", split_at_batch(table.read(), cutoff_batch_no)
    ).select(
        "side", col(BATCH_NO).alias("batch_id"), "row_seq", *ORDER_COLUMNS, "loaded_at"
    )
