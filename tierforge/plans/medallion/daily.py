"""The nightly order job: source to bronze, silver and gold, with volume checks between layers."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierforge.operators.history import current
from tierforge.operators.joins import null_safe_join
from tierforge.operators.scd2 import OPENED_ON
from tierforge.plans.bronze.extracts import as_bronze_rows
from tierforge.plans.defaults import BUSINESS_DAY, RUN_TIME
from tierforge.plans.fan_out import run_concurrently
from tierforge.plans.gold.facts import get_latest_order_versions, build_order_facts
from tierforge.plans.gold.sales import rebuild_sales
from tierforge.plans.inputs import Inputs
from tierforge.plans.medallion.audited import validate_and_merge_day
from tierforge.plans.medallion.backfill import get_resume_day, require_day_ended
from tierforge.plans.orders import ORDER_COLUMNS, ORDER_KEY
from tierforge.plans.warehouse import (
    EXTRACTED_THROUGH,
    MERGED_THROUGH,
    Warehouse,
    filter_loaded_on,
)
from tierforge.quality.gates import SuiteResult
from tierforge.sources.partitioned_tables import batch_id_at
from tierforge.sources.scratch import materialized

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyReport:
    """Counts of a day's bronze rows, current silver rows and facts written; None if not reached."""

    day: date
    bronze_rows: int
    silver_rows: int | None = None
    gold_rows: int | None = None
    stopped_by: SuiteResult | None = None

    def __str__(self) -> str:
        counts = f"bronze {self.bronze_rows}, silver {self.silver_rows}, gold {self.gold_rows}"
        return (
            f"Rows for {self.day}: {counts}. {self.stopped_by or 'All gates passed'}."
        )


def run_day(
    warehouse: Warehouse,
    source: DataFrame,
    discounts: DataFrame,
    run_log: DataFrame,
    day: date,
    now: datetime,
) -> DailyReport:
    """Process ``day`` after it has ended, using ``run_log`` for the quality gate baselines.

    A failed gate leaves silver and gold unchanged. Until the day's extract is merged into silver, a
    rerun repeats the extract and merge, replacing the earlier attempt; after that, it only updates
    gold. A day that a rebuild or backfill merged from bronze alone is therefore merged again.
    """
    require_day_ended(day, now)
    next_day = get_resume_day(warehouse, day)
    if day <= (warehouse.progress(EXTRACTED_THROUGH).get() or date.min):
        batch = filter_loaded_on(warehouse.read("bronze.orders_raw"), day)
        counts = [batch.count(), current(warehouse.read("silver.orders")).count()]
    elif (next_day - day).days > 1:
        raise ValueError(
            f"Silver is merged beyond {day}; restore it to that day first."
        )
    else:
        _land_extract(warehouse, source, day, now)
        results = validate_and_merge_day(warehouse, run_log, day, now)
        counts = [result["volume"].checked for result in results]
        if not results[-1].passed:
            return DailyReport(day, *counts, stopped_by=results[-1])
        if next_day == day:
            warehouse.progress(MERGED_THROUGH).set(day)
        warehouse.progress(EXTRACTED_THROUGH).set(day)

    orders = current(warehouse.read("silver.orders"))
    steps = [
        partial(_upsert_facts, warehouse, orders, discounts, day),
        partial(rebuild_sales, warehouse, orders),
    ]
    return DailyReport(
        day, *counts, gold_rows=run_concurrently(warehouse.spark, steps)[0]
    )


def daily_orders_medallion(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DAY,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Run the nightly job for ``day`` and return the facts written (empty if validation fails)."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.append_only("bronze.orders_raw").append(
        filter_loaded_on(inputs["bronze_orders"], day)
    )
    warehouse.table("silver.orders").adopt(inputs.path("silver_orders"))
    source = inputs["source_orders"]
    discounts = inputs["dim_discounts"]
    log.info(
        "%s", run_day(warehouse, source, discounts, inputs["load_audit"], day, now)
    )
    return warehouse.table("gold.fact_orders").read_or_empty(
        build_order_facts(source, discounts)
    )


def _upsert_facts(
    warehouse: Warehouse, orders: DataFrame, discounts: DataFrame, day: date
) -> int:
    """Upsert a fact for each version opened on ``day`` and return the count of those versions.

    Reprocessing a day can remove a version that a rebuild has already written to the fact table.
    The day's facts that no longer match a current order are therefore replaced as well.
    """
    facts = warehouse.keyed("gold.fact_orders")
    new_versions = orders.filter(col(OPENED_ON) == day)
    if not facts.exists():
        return facts.upsert(build_order_facts(new_versions, discounts)).count()
    batch_keys = (
        filter_loaded_on(warehouse.read("bronze.orders_raw"), day)
        .select(*ORDER_KEY)
        .distinct()
    )
    existing_facts = facts.rows_of(batch_keys).select(*ORDER_COLUMNS)
    current_orders = null_safe_join(orders, batch_keys, ORDER_KEY, "left_semi")
    stale_facts = null_safe_join(
        existing_facts, current_orders, ORDER_COLUMNS, "left_anti"
    )
    with materialized(
        stale_facts.select(*ORDER_KEY).union(new_versions.select(*ORDER_KEY))
    ) as keys:
        versions = get_latest_order_versions(
            null_safe_join(orders, keys, ORDER_KEY, "left_semi")
        )
        facts.upsert(build_order_facts(versions, discounts), cleared=keys)
    return new_versions.count()


def _land_extract(
    warehouse: Warehouse, source: DataFrame, day: date, now: datetime
) -> None:
    """Append orders dated ``day`` as that day's last bronze batch, so they take precedence."""
    bronze = warehouse.append_only("bronze.orders_raw")
    extract = as_bronze_rows(source.filter(col("order_date") == day), bronze, now)
    end_of_day = datetime.combine(day, time.max)
    bronze.append(extract.withColumn("load_date", lit(day)), batch_id_at(end_of_day))
