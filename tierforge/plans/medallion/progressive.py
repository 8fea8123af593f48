"""Validate daily loads with a quality gate per layer, stopping each day at its first failure."""

from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierforge.operators.joins import null_safe_join, drop_null_keys
from tierforge.plans.customers import CUSTOMER_KEY, CUSTOMER_COLUMN_MAPPING
from tierforge.plans.defaults import RUN_TIME
from tierforge.plans.inputs import Inputs
from tierforge.plans.orders import (
    ORDER_COLUMNS,
    ORDER_KEY,
    ORDER_SCHEMA,
    get_valid_per_day,
)
from tierforge.plans.service_levels import (
    BRONZE_COMPLETENESS,
    GOLD_COMPLETENESS,
    SILVER_COMPLETENESS,
)
from tierforge.plans.warehouse import BY_LOAD_DATE, Warehouse
from tierforge.quality import checks
from tierforge.quality.gates import SuiteResult, run_suite_by_day
from tierforge.sources.scratch import materialized

_OUTCOME_SCHEMA = "load_date date, bronze_rows long, silver_rows long, published_rows long, stopped_at string"


def promote_loads(
    warehouse: Warehouse, bronze: DataFrame, customers: DataFrame, now: datetime
) -> DataFrame:
    """Publish to gold.validated_orders the load days that pass all three gates.

    Days are judged apart, yet each gate is one query for all of them. Every result is logged, and
    a stopped day raises an alert. Returns the days' outcomes as stored in audit.gate_outcomes.
    """
    bronze = BY_LOAD_DATE.apply(bronze)
    layer_results = {
        "bronze": _run_quality_gate(
            bronze, "bronze.orders_raw", _build_completeness_checks(BRONZE_COMPLETENESS)
        )
    }
    with materialized(
        _build_silver_candidate(
            _filter_passed_rows(bronze, layer_results["bronze"]), customers
        )
    ) as silver:
        suite = [
            *_build_completeness_checks(SILVER_COMPLETENESS),
            checks.unique(ORDER_KEY),
        ]
        layer_results["silver"] = _run_quality_gate(
            silver, "silver.orders", suite, _get_passed_days(layer_results["bronze"])
        )

        gold = _filter_passed_rows(silver, layer_results["silver"])
        completeness_check = checks.complete(
            ORDER_COLUMNS, GOLD_COMPLETENESS, "complete", strictly=True
        )
        suite = [completeness_check, checks.unique(ORDER_KEY)]
        layer_results["gold"] = _run_quality_gate(
            gold,
            "gold.validated_orders",
            suite,
            _get_passed_days(layer_results["silver"]),
        )

        warehouse.audit.record(
            [
                result
                for results in layer_results.values()
                for result in results.values()
            ],
            now,
        )
        # Deduplication shuffles days across partitions. Rebalance by date to avoid small files.
        validated_df = _filter_passed_rows(gold, layer_results["gold"]).hint(
            "rebalance", "load_date"
        )
        warehouse.partitioned("gold.validated_orders").replace_partitions(validated_df)
    outcomes = [
        _build_outcome_row(day, layer_results) for day in layer_results["bronze"]
    ]
    return warehouse.append_only("audit.gate_outcomes").append_values(
        outcomes, _OUTCOME_SCHEMA
    )


def progressive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load date's row count per layer and the quality gate it failed, if any."""
    inputs = Inputs(spark, data_dir)
    bronze = inputs.as_stored("bronze_orders")
    customers = inputs["bronze_customers"]
    return promote_loads(Warehouse.scratch(spark), bronze, customers, RUN_TIME)


def _build_silver_candidate(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    orders = get_valid_per_day(bronze).withColumnRenamed("effective_date", "load_date")
    customer_keys = (
        customers.withColumnsRenamed(CUSTOMER_COLUMN_MAPPING)
        .select(*CUSTOMER_KEY)
        .distinct()
    )
    non_null_orders = drop_null_keys(orders, [*CUSTOMER_KEY, "order_date"])
    return null_safe_join(non_null_orders, customer_keys, CUSTOMER_KEY, "left_semi")


def _build_completeness_checks(thresholds: Mapping[str, float]) -> list[checks.Check]:
    return [
        checks.complete([name], threshold, f"{name}_complete")
        for name, threshold in thresholds.items()
    ]


def _run_quality_gate(
    df: DataFrame,
    table_name: str,
    suite: list[checks.Check],
    expected_days: Collection[date] = (),
) -> dict[date, SuiteResult]:
    base_checks = [
        checks.has_schema(df.schema, ORDER_SCHEMA),
        checks.not_empty(ORDER_COLUMNS),
    ]
    return run_suite_by_day(
        df, [*base_checks, *suite], table_name, "load_date", expected_days
    )


def _get_passed_days(results: Mapping[date, SuiteResult]) -> list[date]:
    return [day for day, result in results.items() if result.passed]


def _filter_passed_rows(
    df: DataFrame, results: Mapping[date, SuiteResult]
) -> DataFrame:
    """Keep days that passed. Missing columns are added as nulls; days lacking them never pass."""
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in ORDER_SCHEMA
        if field.name not in df.columns
    }
    return df.filter(col("load_date").isin(_get_passed_days(results))).withColumns(
        missing_columns
    )


def _build_outcome_row(
    day: date, layer_results: Mapping[str, Mapping[date, SuiteResult]]
) -> tuple:
    day_results = {
        layer: results[day]
        for layer, results in layer_results.items()
        if day in results
    }
    counts = {
        layer: result["not_empty"].checked for layer, result in day_results.items()
    }
    failed_layer = next(
        (layer for layer, result in day_results.items() if not result.passed), None
    )
    return (
        day,
        counts["bronze"],
        counts.get("silver"),
        0 if failed_layer else counts["gold"],
        failed_layer,
    )
