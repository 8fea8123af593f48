"""Publish silver and gold behind quality gates on history, totals, aggregates and freshness."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tierforge.functions.numbers import sum_or_zero
from tierforge.operators.history import current
from tierforge.plans.fan_out import run_concurrently, stage_tables
from tierforge.plans.gold.sales import SALES_KEY, aggregate_sales_by_month
from tierforge.plans.orders import ORDER_KEY
from tierforge.plans.service_levels import MAX_STALENESS
from tierforge.plans.warehouse import Warehouse
from tierforge.quality import checks
from tierforge.quality.gates import SuiteResult, run_suite

GATES = ("history", "sums", "refresh", "delay")


@dataclass(frozen=True)
class Release:
    """Candidates for silver.orders and the two gold tables, and when their data were loaded."""

    history: DataFrame
    facts: DataFrame
    sales: DataFrame
    loaded_at: datetime


def release_layers(
    warehouse: Warehouse, release: Release, now: datetime
) -> SuiteResult:
    """Publish the history if its gate passes, and the facts and sales if every gate passes.

    Uses write-audit-publish: all three tables are staged, then the gates check the staged files.
    Every gate runs and is logged even after a failure, and a blocked release raises one alert.
    """
    outputs = {
        "silver.orders": release.history,
        "gold.fact_orders": release.facts,
        "gold.agg_monthly_sales": release.sales,
    }
    staged_tables = stage_tables(warehouse, outputs)
    history, facts, sales = (staged_table.read() for staged_table in staged_tables)
    expected_total = current(history).agg(sum_or_zero("order_amount")).first()[0]
    measures = ["total_orders", "total_amount"]
    suites = [
        (history, [checks.has_valid_history(ORDER_KEY, "history")]),
        (facts, [checks.sums_to("order_amount", expected_total, "sums")]),
        (
            sales,
            [
                checks.aggregate_matches(
                    aggregate_sales_by_month(facts), SALES_KEY, measures, "refresh"
                )
            ],
        ),
        (
            sales.limit(0),
            [checks.delay_within(now - release.loaded_at, MAX_STALENESS, "delay")],
        ),
    ]
    tasks = [
        lambda suite=suite: run_suite(*suite, "release", now.date()) for suite in suites
    ]
    results = [
        result
        for suite_result in run_concurrently(warehouse.spark, tasks)
        for result in suite_result.results
    ]
    release_result = SuiteResult("release", now.date(), results)
    warehouse.audit.record([release_result], now)
    for staged_table, passed in zip(
        staged_tables,
        (
            release_result["history"].passed,
            release_result.passed,
            release_result.passed,
        ),
    ):
        if passed:
            staged_table.publish()
        else:
            staged_table.discard()
    return release_result


def stopped_at(release_result: SuiteResult) -> str | None:
    """Return the name of the first failed gate, or None if all passed."""
    return next((gate for gate in GATES if not release_result[gate].passed), None)
