"""Data quality commands. Each runs all of its checks, then raises if any of them failed."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from tierforge.commands.context import RUN_LOG, Run, short_name
from tierforge.operators.history import current
from tierforge.plans.gold.facts import get_latest_order_versions, build_order_facts
from tierforge.plans.gold.publishing import validate_and_publish_facts
from tierforge.plans.gold.sales import aggregate_sales_by_month
from tierforge.plans.medallion.progressive import promote_loads
from tierforge.plans.medallion.release import Release, release_layers
from tierforge.plans.monitoring.load_runs import load_and_log
from tierforge.plans.monitoring.silver_suite import check_silver_orders
from tierforge.plans.orders import ORDER_COLUMNS
from tierforge.plans.silver.validated_merge import apply_batch_with_volume_check
from tierforge.plans.warehouse import filter_loaded_between
from tierforge.quality.gates import QualityError, SuiteResult
from tierforge.quality.loads import AlertRules, baseline_rows, run_alerts

log = logging.getLogger(__name__)


def check_silver(run: Run, day: date, runs: str = RUN_LOG) -> None:
    """Run the data quality suite on the current silver orders."""
    orders_df = run["silver.orders"]
    customers_df = run["silver.customers"]
    _report_check_result(
        check_silver_orders(
            run.warehouse, orders_df, customers_df, run[runs], day, run.now
        )
    )


def validate_loads(
    run: Run, first_day: date, last_day: date, bronze: str = "bronze.orders_raw"
) -> None:
    """Promote each daily load through the bronze, silver and gold quality gates."""
    loads_df = filter_loaded_between(run[bronze], first_day, last_day)
    results_df = promote_loads(
        run.warehouse, loads_df, run["bronze_customers"], run.now
    )
    failed_loads = (
        results_df.filter("stopped_at IS NOT NULL").orderBy("load_date").collect()
    )
    if failed_loads:
        failure_summary = ", ".join(
            f"{load.load_date} at {load.stopped_at}" for load in failed_loads
        )
        raise QualityError(f"Loads were stopped: {failure_summary}.")


def merge_validated(
    run: Run,
    day: date,
    bronze: str = "bronze.orders_raw",
    runs: str = RUN_LOG,
    reload: bool = False,
) -> None:
    """Merge or reload one day into the order history, unless too few current rows would remain."""
    baseline = baseline_rows(run[runs], "silver.orders", day)
    loads_df = run[bronze]
    verdict = apply_batch_with_volume_check(
        run.warehouse, loads_df, baseline, day, run.now, reload
    )
    _report_check_result(verdict)


def publish_facts(run: Run, day: date) -> None:
    """Rebuild the gold facts and publish them only if grain, sum and completeness checks pass."""
    orders_df = get_latest_order_versions(current(run["silver.orders"]))
    facts_df = build_order_facts(orders_df, run["dim_discounts"])
    _report_check_result(
        validate_and_publish_facts(run.warehouse, facts_df, orders_df, day, run.now)
    )


def release(
    run: Run,
    history: str,
    loaded_at: datetime,
    facts: str | None = None,
    sales: str | None = None,
) -> None:
    """Publish the order history, facts and monthly sales, subject to each layer's quality gate.

    If facts or sales are not specified, they are derived from the upstream layer.
    """
    orders_df = get_latest_order_versions(current(run[history]))
    facts_df = (
        run[facts] if facts else build_order_facts(orders_df, run["dim_discounts"])
    )
    sales_df = run[sales] if sales else aggregate_sales_by_month(facts_df)
    release_candidate = Release(run[history], facts_df, sales_df, loaded_at)
    _report_check_result(release_layers(run.warehouse, release_candidate, run.now))


def alert_on_runs(run: Run) -> None:
    """Write alerts for low-volume, late, slow or high-null-rate runs to audit.run_alerts."""
    run.warehouse.table("audit.run_alerts").replace(
        run_alerts(run[RUN_LOG], AlertRules())
    )


def measure_loads(
    run: Run, sources: Sequence[str], columns: Sequence[str] = ORDER_COLUMNS
) -> None:
    """Load datasets into staging and log each load's size, null rates and duration."""
    extracts = {short_name(source): run[source] for source in sources}
    failed_df = load_and_log(run.warehouse, extracts, columns).filter(
        "NOT validation_passed"
    )
    if failed_tables := [load.table_name for load in failed_df.collect()]:
        raise QualityError(f"Empty or with too many nulls: {', '.join(failed_tables)}.")


def _report_check_result(verdict: SuiteResult) -> None:
    verdict.raise_if_failed()
    log.info("%s", verdict)
