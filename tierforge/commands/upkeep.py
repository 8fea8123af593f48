"""Commands for warehouse initialization and table maintenance."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from tierforge.commands.context import Run, short_name
from tierforge.plans.monitoring.load_runs import publish_dashboard
from tierforge.plans.upkeep import copies, layout, retention
from tierforge.plans.upkeep.restore import restore_history

log = logging.getLogger(__name__)

# Input datasets that a new warehouse reads in place, keyed by table name.
SEED_DATASETS_BY_TABLE = {
    "silver.orders": "silver_orders",
    "silver.customers": "silver_customers",
}


def init(run: Run) -> None:
    """Initialize a warehouse from the input datasets, leaving existing tables unchanged."""
    for table_name, dataset in SEED_DATASETS_BY_TABLE.items():
        if not run.warehouse.table(table_name).exists():
            run.warehouse.table(table_name).adopt(run.inputs.path(dataset))
    bronze_table = run.warehouse.append_only("bronze.orders_raw")
    if not (bronze_table.exists() and bronze_table.batch_ids()):
        bronze_table.append(run["bronze_orders"])
    if run.warehouse.runs.read().isEmpty():
        run.warehouse.runs.append(run["load_audit"])
    publish_dashboard(run.warehouse)


def rewrite(run: Run, table: str, cluster_by: Sequence[str] = ()) -> None:
    """Rewrite a table, optionally clustering it by the given columns."""
    layout.recluster(run.warehouse.table(table), cluster_by)


def expire_bronze(
    run: Run,
    table: str = "bronze.orders_raw",
    years: int = retention.BRONZE_RETENTION_YEARS,
) -> None:
    """Drop a bronze table's load date partitions that are older than the retention period."""
    cutoff = retention.years_before(run.now.date(), years)
    dropped_partitions = retention.expire_loads(
        run.warehouse.partitioned(table), cutoff
    )
    log.info(
        "Dropped %d load days before %s from %s.",
        len(dropped_partitions),
        cutoff,
        table,
    )


def expire_silver(
    run: Run,
    table: str = "silver.orders",
    years: int = retention.SILVER_RETENTION_YEARS,
) -> None:
    """Delete a history table's closed versions that are older than the retention period."""
    cutoff = retention.years_before(run.now.date(), years)
    retention.expire_versions(run.warehouse.table(table), cutoff)


def restore(run: Run, day: date, table: str = "silver.orders") -> None:
    """Roll back a history table to the end of a day so that later days can be merged again."""
    restore_history(run.warehouse, table, day)


def snapshot(run: Run, tables: Sequence[str], at: datetime | None = None) -> None:
    """Snapshot tables in their current state, or append-only tables as of a past timestamp."""
    dfs_by_table = {
        short_name(dataset): (
            copies.filter_as_of_load_time(run[dataset], at) if at else run[dataset]
        )
        for dataset in tables
    }
    copies.take_snapshot(run.warehouse, dfs_by_table, at or run.now)
    log.info(
        "The copies are in %s%s.",
        run.warehouse.prefix,
        copies.get_snapshot_namespace(at or run.now),
    )


def drop_snapshot(run: Run, tables: Sequence[str], at: datetime) -> None:
    """Drop the given tables from a snapshot."""
    copies.drop_snapshot(run.warehouse, map(short_name, tables), at)


def export(run: Run, source: str, name: str) -> None:
    """Export a table as CSV files that round-trip losslessly."""
    target_table = run.warehouse.table(f"export.{name}")
    target_table.replace(run[source])
    log.info("Exported to %s", target_table.folder())
