"""The customer dimension with order totals, and role-based masked customer views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tierforge.functions.numbers import MONEY_TOTAL_TYPE
from tierforge.operators.dedup import keep_latest
from tierforge.operators.history import current
from tierforge.operators.masking import (
    EMAIL_MASK,
    MaskingPolicy,
    build_masked_select_list,
)
from tierforge.plans.customers import CUSTOMER_KEY
from tierforge.plans.fan_out import union_with_label
from tierforge.plans.inputs import Inputs
from tierforge.plans.warehouse import Warehouse
from tierforge.sources.catalog import publish_view
from tierforge.sources.history_tables import SETTLED_ON

DIMENSION_ATTRIBUTES = ("customer_name", "country", "segment")

ROLES = ("ANALYST", "BI_USER", "SYSADMIN")
CUSTOMER_POLICIES = [MaskingPolicy("email", EMAIL_MASK, roles={"ANALYST", "BI_USER"})]


def build_customer_dimension(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich ``customers`` (one row each) with lifetime value and last date of their ``orders``."""
    totals = orders.groupBy(*CUSTOMER_KEY).agg(
        F.sum("order_amount").alias("lifetime_value"),
        F.max("order_date").alias("last_order_date"),
    )
    return customers.join(totals, CUSTOMER_KEY, "left").select(
        *CUSTOMER_KEY,
        *DIMENSION_ATTRIBUTES,
        coalesce("lifetime_value", lit(0))
        .cast(MONEY_TOTAL_TYPE)
        .alias("lifetime_value"),
        "last_order_date",
    )


def rebuild_customer_dimension(
    warehouse: Warehouse, customer_history: DataFrame, order_history: DataFrame
) -> DataFrame:
    """Replace gold.dim_customers from the current rows of the two histories, and return it."""
    sort_columns = ("effective_date", *DIMENSION_ATTRIBUTES)
    versions = current(customer_history).select(*CUSTOMER_KEY, *sort_columns)
    customers = keep_latest(versions, CUSTOMER_KEY, sort_columns)
    dimension = build_customer_dimension(customers, current(order_history))
    return warehouse.table("gold.dim_customers").replace(dimension).read()


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current customer dimension with lifetime value and last order date."""
    inputs = Inputs(spark, data_dir)
    return rebuild_customer_dimension(
        Warehouse.scratch(spark), inputs["silver_customers"], inputs["silver_orders"]
    )


def publish_role_views(
    warehouse: Warehouse, roles: Sequence[str] = ROLES
) -> dict[str, DataFrame]:
    """Create the view gold.customers_<role> over silver.customers for each role. Copies no row."""
    customers = warehouse.table("silver.customers")
    # Exclude internal merge columns: they are transient, so a view referencing one would break.
    columns = [
        name for name in customers.read().drop(SETTLED_ON).columns if name[0] != "_"
    ]
    views = {}
    for role in roles:
        select_list = ", ".join(
            build_masked_select_list(columns, CUSTOMER_POLICIES, role)
        )
        name = warehouse.catalog_name(f"gold.customers_{role.lower()}")
        publish_view(
            warehouse.spark, name, f"SELECT {select_list} FROM {customers.name}"
        )
        views[role] = warehouse.spark.table(name)
    return views


def mask_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer emails as exposed by each role's view."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("silver.customers").adopt(
        Inputs(spark, data_dir).path("silver_customers")
    )
    views = union_with_label("role_name", publish_role_views(warehouse))
    return views.select("role_name", "customer_id", "effective_date", "email")
