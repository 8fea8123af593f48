"""Customer lookups, deduplicated to one row per customer so joins do not duplicate orders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierforge.operators.dedup import keep_latest
from tierforge.operators.joins import lookup, drop_null_keys
from tierforge.plans.orders import LOAD_ORDER
from tierforge.plans.warehouse import filter_loaded_on

CUSTOMER_KEY = ["customer_id"]
CUSTOMER_CONTENT = (
    "customer_name",
    "email",
    "address",
    "country",
    "segment",
    "pricing_id",
)

# Maps source column names to warehouse column names.
CUSTOMER_COLUMN_MAPPING = {"cust_id": "customer_id", "cust_name": "customer_name"}


def get_latest_customers(
    bronze: DataFrame, columns: Sequence[str] = CUSTOMER_CONTENT
) -> DataFrame:
    """Return ``columns`` from each customer's latest loaded row, using warehouse column names."""
    renamed_df = bronze.withColumnsRenamed(CUSTOMER_COLUMN_MAPPING).select(
        *CUSTOMER_KEY, *columns, *LOAD_ORDER
    )
    valid_df = drop_null_keys(renamed_df, CUSTOMER_KEY)
    return keep_latest(valid_df, CUSTOMER_KEY, LOAD_ORDER).drop(*LOAD_ORDER)


def get_customer_snapshot(bronze: DataFrame, day: date) -> DataFrame:
    """Return the latest record for each customer among the rows loaded on ``day``."""
    return get_latest_customers(filter_loaded_on(bronze, day))


def join_customer_pricing(
    bronze: DataFrame, pricing: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Join each customer's latest ``columns`` and pricing_id to the price tier and region."""
    return lookup(
        get_latest_customers(bronze, [*columns, "pricing_id"]), pricing, ["pricing_id"]
    )


def get_max_discounts(discounts: DataFrame) -> DataFrame:
    """Return each customer's maximum discount_pct, ignoring values outside [0, 1]."""
    valid_df = discounts.filter(col("discount_pct").between(0, 1))
    return valid_df.groupBy(*CUSTOMER_KEY).agg(
        F.max("discount_pct").alias("discount_pct")
    )
