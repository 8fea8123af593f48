"""Completeness and accuracy checks for missing values and business rule violations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tierforge.plans.bronze.files import filter_by_extension
from tierforge.plans.defaults import BUSINESS_DAY
from tierforge.plans.fan_out import union_with_label
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import ORDER_COLUMNS, ORDER_SCHEMA, STATUSES
from tierforge.plans.service_levels import BRONZE_COMPLETENESS, SILVER_COMPLETENESS
from tierforge.quality import checks
from tierforge.quality.keys import profile_allowed_values
from tierforge.quality.schemas import json_conformance, json_drift

EARLIEST_REALISTIC_ORDER = date(2000, 1, 1)


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order column's non-null rate against its SLA, with one scan per table."""
    inputs = Inputs(spark, data_dir)
    thresholds_by_table = {
        "source_orders": SILVER_COMPLETENESS,
        "bronze_orders": BRONZE_COMPLETENESS,
        "silver_orders": SILVER_COMPLETENESS,
    }
    results = {}
    for table, thresholds in thresholds_by_table.items():
        suite = [
            checks.complete([column], threshold, column)
            for column, threshold in thresholds.items()
        ]
        results[table] = checks.run_checks(inputs[table], suite)
    return union_with_label("table_name", results).select(
        "table_name",
        col("check_name").alias("column_name"),
        col("checked").alias("total_rows"),
        col("violations").alias("null_count"),
        checks.pass_rate().alias("completeness"),
        "threshold",
        "passed",
    )


def check_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze files with an all-null column, e.g. one that was renamed or dropped upstream.

    Files are checked individually because one file barely affects a table's overall completeness.
    """
    suite = [checks.not_empty([column], name=column) for column in ORDER_COLUMNS]
    bronze = Inputs(spark, data_dir)["bronze_orders"]
    failed_checks = checks.run_checks(bronze, suite, by=["source_file"]).filter(
        "NOT passed"
    )
    return failed_checks.select(
        "source_file",
        col("check_name").alias("column_name"),
        col("checked").alias("row_count"),
    )


def check_accuracy(
    spark: SparkSession, data_dir: str, today: date = BUSINESS_DAY
) -> DataFrame:
    """Count out-of-range order amounts, order dates and discounts."""
    inputs = Inputs(spark, data_dir)
    order_rules = [
        checks.positive("order_amount", "amount_positive"),
        checks.in_range("order_date", "date_not_future", high=today),
        checks.in_range("order_date", "date_realistic", low=EARLIEST_REALISTIC_ORDER),
    ]
    discount_rules = [
        checks.in_range("discount_pct", "discount_in_range", low=0, high=1)
    ]
    results = checks.run_checks(inputs["source_orders"], order_rules).unionByName(
        checks.run_checks(inputs["dim_discounts"], discount_rules)
    )
    return results.select(
        col("check_name").alias("rule_name"),
        col("checked").alias("checked_rows"),
        "violations",
        checks.pass_rate().alias("accuracy"),
        "passed",
    )


def check_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed statuses and any missing expected statuses for each load date."""
    bronze = Inputs(spark, data_dir)["bronze_orders"]
    dated_statuses = bronze.select(to_date("loaded_at").alias("load_date"), "status")
    return profile_allowed_values(dated_statuses, ["load_date"], "status", STATUSES)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source's JSON records have all order columns, with compatible values."""
    lines = filter_by_extension(Inputs(spark, data_dir)["landing_lines"], "json")
    return json_conformance(lines, ORDER_SCHEMA)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON key and value type observed per source, and when it was first seen."""
    return json_drift(
        filter_by_extension(Inputs(spark, data_dir)["landing_lines"], "json"),
        ORDER_COLUMNS,
    )
