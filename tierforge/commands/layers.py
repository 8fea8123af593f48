"""Batch load commands for the bronze, silver and gold layers."""

import logging
from datetime import date, datetime, timedelta

from tierforge.commands.context import RUN_LOG, Run
from tierforge.operators.history import current
from tierforge.operators.incremental import filter_after_watermark
from tierforge.plans.bronze import batches, extracts, files, headers
from tierforge.plans.fan_out import replace_tables
from tierforge.plans.gold.customers import (
    publish_role_views,
    rebuild_customer_dimension,
)
from tierforge.plans.gold.facts import rebuild_facts, upsert_recent_facts
from tierforge.plans.gold.sales import rebuild_sales
from tierforge.plans.medallion.audited import load_audited_days, logging_last_day
from tierforge.plans.medallion.backfill import merge_days
from tierforge.plans.medallion.daily import run_day
from tierforge.plans.medallion.deliveries import load_files_to_silver
from tierforge.plans.medallion.rebuild import rebuild_gold, rebuild_silver
from tierforge.plans.silver import (
    cleansing,
    customer_history,
    holding,
    latest_state,
    order_history,
)
from tierforge.plans.warehouse import filter_loaded_between, filter_loaded_on
from tierforge.quality.gates import QualityError

log = logging.getLogger(__name__)


def daily(
    run: Run, day: date, source: str = "source_orders", runs: str = RUN_LOG
) -> None:
    """Load one completed day from the source through bronze, silver and gold."""
    report = run_day(
        run.warehouse, run[source], run["dim_discounts"], run[runs], day, run.now
    )
    log.info("%s", report)
    if report.stopped_by:
        report.stopped_by.raise_if_failed()


def backfill(
    run: Run, first_day: date, last_day: date, bronze: str = "bronze.orders_raw"
) -> None:
    """Backfill the order history for a date range, resuming where a previous run stopped."""
    with logging_last_day(run.warehouse, run[bronze], run.now):
        merge_days(run.warehouse, run[bronze], first_day, last_day, run.now)


def rebuild(run: Run, bronze: str = "bronze.orders_raw") -> None:
    """Rebuild the order history and all gold tables from bronze."""
    with logging_last_day(run.warehouse, run[bronze], run.now):
        rebuild_silver(run.warehouse, run[bronze], run.now)
    rebuild_gold(run.warehouse, run["bronze_customers"], run["dim_discounts"])


def audited_loads(
    run: Run, first_day: date, last_day: date, source: str = "bronze_orders"
) -> None:
    """Ingest and merge a date range, validating each day against the previous day's logged counts."""
    results_df = load_audited_days(
        run.warehouse, run[source], first_day, last_day, run.now
    )
    if (
        failed_loads := results_df.filter("NOT validation_passed")
        .orderBy("run_date")
        .collect()
    ):
        failure_summary = ", ".join(
            f"{load.run_date} at {load.table_name}" for load in failed_loads
        )
        raise QualityError(f"Days were stopped: {failure_summary}.")


def ingest_files(
    run: Run,
    folder: str,
    sender: str | None = None,
    crlf: bool = False,
    arrived_after: datetime | None = None,
) -> None:
    """Ingest CSV and JSON files that are not yet in bronze.

    Use --arrived-after to avoid re-reading old files that remain in the folder.
    """
    lines_df = filter_after_watermark(
        run.delivered_lines(folder, sender, crlf), "arrived_at", arrived_after
    )
    files.register_sender_schemas(run.warehouse, lines_df)
    files.ingest_files(run.warehouse, lines_df, run.now)


def merge_files(
    run: Run, folder: str, sender: str | None = None, crlf: bool = False
) -> None:
    """Ingest new CSV and JSON files into bronze and merge them into the order history."""
    load_files_to_silver(
        run.warehouse, run.delivered_lines(folder, sender, crlf), run.now
    )


def ingest_by_header(
    run: Run, folder: str, sender: str, target: str, load_no: int, crlf: bool = False
) -> None:
    """Ingest a sender's new CSV files, matching each file's header to the sender's stored schema."""
    lines_df = run.delivered_lines(folder, sender, crlf)
    headers.ingest_by_header(run.warehouse, lines_df, sender, target, load_no, run.now)


def append_batches(run: Run, source: str, table: str = "bronze.order_batches") -> None:
    """Append new loads to a table, assigning batch IDs that continue from its last batch."""
    last_batch_id = batches.append_batches(
        run.warehouse.append_only(table), run[source]
    )
    log.info("The last batch of %s is %d.", table, last_batch_id)


def as_of_batch(run: Run, batch: int, table: str = "bronze.order_batches") -> None:
    """Copy a table's state as of a batch to <table>_as_of, and its later rows to <table>_added."""
    splits = batches.split_at_batch(run[table], batch)
    replace_tables(
        run.warehouse, {f"{table}_{suffix}": df for suffix, df in splits.items()}
    )


def extract_query(
    run: Run, database: str, statement: str, split_by: str, target: str, ranges: int = 8
) -> None:
    """Overwrite a bronze table with the result of a query pushed down to the source database."""
    source_db = run.database(database)
    extracts.extract_query(
        run.warehouse, source_db, statement, split_by, ranges, target, run.now
    )


def sync_orders(run: Run, database: str, table: str = "orders") -> None:
    """Overwrite bronze.orders with a full extract of a database table."""
    extracts.sync_orders(
        run.warehouse, run.database(database).extract(table, "order_id")
    )


def load_changes(
    run: Run, database: str, table: str = "orders", grace_hours: int = 0
) -> None:
    """Append the database rows that changed since bronze's high-water mark."""
    grace_period = timedelta(hours=grace_hours)
    changes_df = extracts.recent_changes(
        run.warehouse, run.database(database), table, run.now, grace_period
    )
    if grace_period:
        extracts.load_with_grace(run.warehouse, changes_df, run.now, grace_period)
    else:
        extracts.load_above_mark(run.warehouse, changes_df, run.now)


def merge_orders(run: Run, source: str = "source_orders") -> None:
    """Merge recent source changes into the SCD Type 2 order history."""
    order_history.merge_source_changes(run.warehouse, run[source], run.now)


def merge_intraday(
    run: Run, start: datetime, end: datetime, bronze: str = "bronze.orders_raw"
) -> None:
    """Merge an intraday load window into the order history, which keeps one version per day."""
    loads_df = filter_loaded_between(run[bronze], start.date(), end.date())
    order_history.merge_intraday_load(run.warehouse, loads_df, start, end)


def merge_backdated(run: Run, day: date, bronze: str = "bronze.orders_raw") -> None:
    """Merge a day's loads into the history versioned by change time rather than arrival time."""
    order_history.apply_by_change_time(
        run.warehouse, filter_loaded_on(run[bronze], day)
    )


def quarantine(run: Run, bronze: str = "bronze.orders_raw") -> None:
    """Split bronze into valid orders and quarantined records with their rejection reasons."""
    cleansing.quarantine_invalid(run.warehouse, run[bronze])


def upsert_orders(run: Run, source: str = "source_orders") -> None:
    """Upsert the latest state of the orders that changed in the source."""
    latest_state.upsert_latest_orders(run.warehouse, run[source], run.now)


def enrich_orders(run: Run, day: date, source: str = "source_orders") -> None:
    """Rebuild the validated orders, enriched with customer and product attributes."""
    lookups = run["bronze_customers"], run["product_prices"], run["pricing_master"]
    cleansing.load_enriched_orders(run.warehouse, run[source], *lookups, day)


def merge_customers(run: Run, day: date, bronze: str = "bronze_customers") -> None:
    """Add an SCD Type 2 version for each customer whose address changed in a day's extract."""
    customer_history.merge_customer_extract(run.warehouse, run[bronze], day, run.now)


def correct_customers(run: Run, day: date, bronze: str = "bronze_customers") -> None:
    """Apply name, email and country corrections across the customer history (SCD Type 1)."""
    customer_history.correct_customers(run.warehouse, run[bronze], day, run.now)


def admit_orders(
    run: Run, bronze: str = "bronze.orders_raw", grace_hours: int = 48
) -> None:
    """Load new and pending orders with a known customer; quarantine those past the grace period."""
    customer_dfs = run["bronze_customers"], run["silver.customers"]
    grace_period = timedelta(hours=grace_hours)
    holding.admit_orders(
        run.warehouse, run[bronze], *customer_dfs, run.now, grace_period
    )


def update_prices(run: Run, feed: str = "product_prices") -> None:
    """Update each product's current and previous price as of the end of yesterday."""
    latest_state.update_prices(run.warehouse, run[feed], run.now)


def upsert_facts(run: Run, since: date) -> None:
    """Upsert facts for the order versions effective on or after a given date."""
    upsert_recent_facts(
        run.warehouse, run["silver.orders"], run["dim_discounts"], since
    )


def refresh_gold(run: Run) -> None:
    """Rebuild gold from silver, repricing every fact at the current discount."""
    orders_df = current(run["silver.orders"])
    rebuild_facts(run.warehouse, orders_df, run["dim_discounts"])
    rebuild_sales(run.warehouse, orders_df)
    rebuild_customer_dimension(
        run.warehouse, run["silver.customers"], run["silver.orders"]
    )
    publish_role_views(run.warehouse)
