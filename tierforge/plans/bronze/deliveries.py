"""Reports on bronze orders: duplicates, latest records and late arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tierforge.operators.dedup import keep_latest
from tierforge.operators.joins import drop_null_keys
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import LOAD_ORDER, ORDER_COLUMNS, ORDER_KEY
from tierforge.quality.timeliness import late_arrivals


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded bronze row for each order, without cleansing."""
    bronze_df = drop_null_keys(Inputs(spark, data_dir)["bronze_orders"], ORDER_KEY)
    orders_df = bronze_df.select(*ORDER_COLUMNS, "row_seq", "updated_at", "loaded_at")
    return keep_latest(orders_df, ORDER_KEY, LOAD_ORDER)


def distinct_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct bronze order record with its count and first and last load times."""
    bronze_df = Inputs(spark, data_dir)["bronze_orders"]
    return bronze_df.groupBy(*ORDER_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per load date, the changes that grace periods of 0, 24 and 48 hours would miss."""
    bronze_df = Inputs(spark, data_dir)["bronze_orders"]
    return late_arrivals(
        bronze_df, ORDER_KEY, "updated_at", "loaded_at", graces=(24, 48)
    )
