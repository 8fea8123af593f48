"""Two load templates for most simple legacy jobs: filter-and-project and column mapping."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierforge.plans.defaults import BUSINESS_DAY
from tierforge.plans.fan_out import run_concurrently, union_with_label, union_all
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS
from tierforge.plans.warehouse import Warehouse
from tierforge.sources.catalog import quote_identifier
from tierforge.sources.literals import create_literal_df
from tierforge.sources.tables import Table

MAPPING_SCHEMA = (
    "source_table string, target_table string, column_mappings map<string,string>, "
    "is_active boolean"
)
INITIAL_MAPPINGS = [
    (
        "bronze_orders",
        "silver.orders",
        {"order_id": "order_id", "customer_id": "customer_id"},
        True,
    ),
    (
        "bronze_customers",
        "silver.customers",
        {"cust_id": "customer_id", "cust_name": "name"},
        True,
    ),
    ("bronze_customers", "silver.contacts", {"cust_id": "customer_id"}, False),
]


def load_filtered(
    source: DataFrame, condition: str, select_exprs: Sequence[str], target: Table
) -> DataFrame:
    """Filter by a SQL ``condition``, project ``select_exprs`` and overwrite ``target``."""
    return target.replace(source.filter(condition).selectExpr(*select_exprs)).read()


def extract_filter_load(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Load and return shipped and delivered orders, with their month and age as of ``day``."""
    return load_filtered(
        Inputs(spark, data_dir)["source_orders"],
        "status IN ('shipped', 'delivered') AND order_amount > 0",
        [
            *ORDER_COLUMNS,
            "trunc(order_date, 'month') AS month_year",
            f"datediff(DATE '{day}', order_date) AS age_days",
        ],
        Warehouse.scratch(spark).table("silver.fulfilled_orders"),
    )


def run_mappings(
    warehouse: Warehouse, read_source: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Carry out the active rows of config.table_mappings, and return each target's new rows.

    Mappings into the same target form one append. Different targets are loaded side by side.
    """
    dfs_by_target = defaultdict(list)
    for mapping in (
        warehouse.read("config.table_mappings").filter("is_active").collect()
    ):
        column_pairs = sorted(mapping.column_mappings.items())
        columns = [
            col(quote_identifier(source)).alias(target)
            for source, target in column_pairs
        ]
        dfs_by_target[mapping.target_table].append(
            read_source(mapping.source_table).select(*columns)
        )
    append_tasks = [
        partial(warehouse.append_only(target).append, union_all(dfs))
        for target, dfs in dfs_by_target.items()
    ]
    return dict(
        zip(dfs_by_target, run_concurrently(warehouse.spark, append_tasks), strict=True)
    )


def mapped_table_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial mappings once and return the rows of every target table."""
    warehouse = Warehouse.scratch(spark)
    mappings = create_literal_df(spark, INITIAL_MAPPINGS, MAPPING_SCHEMA)
    warehouse.table("config.table_mappings").replace(mappings.coalesce(1))
    rows_by_target = run_mappings(warehouse, Inputs(spark, data_dir).as_stored)
    loaded_rows = union_with_label("target_table", rows_by_target)
    return loaded_rows.select("target_table", "order_id", "customer_id", "name")
