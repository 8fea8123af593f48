"""Write-audit-publish for the fact table, the final quality gate before reporting."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from tierforge.functions.numbers import sum_or_zero
from tierforge.plans.orders import ORDER_COLUMNS, ORDER_KEY
from tierforge.plans.service_levels import GOLD_COMPLETENESS
from tierforge.plans.warehouse import Warehouse
from tierforge.quality import checks
from tierforge.quality.gates import SuiteResult, run_suite, publish_or_discard


def validate_and_publish_facts(
    warehouse: Warehouse,
    candidate: DataFrame,
    source: DataFrame,
    day: date,
    now: datetime,
) -> SuiteResult:
    """Replace gold.fact_orders with ``candidate`` if its grain, sum and completeness hold.

    The checks run on the written files, so what is judged is exactly what readers would get. A
    failed candidate raises an alert and leaves the previous table in place.
    """
    staged = warehouse.table("gold.fact_orders").stage_replace(candidate)
    expected_total = source.agg(sum_or_zero("order_amount")).first()[0]
    suite = [
        checks.not_empty(),
        checks.unique(ORDER_KEY, "grain"),
        checks.sums_to("order_amount", expected_total, "sum_matches_source"),
        checks.complete(ORDER_COLUMNS, GOLD_COMPLETENESS, "complete", strictly=True),
    ]
    result = run_suite(staged.read(), suite, "gold.fact_orders", day)
    return publish_or_discard(staged, result, warehouse.audit, now)
