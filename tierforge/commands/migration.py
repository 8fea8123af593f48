"""Commands for running migrated jobs and validating them for sign-off."""

import logging
from collections.abc import Sequence
from datetime import date

from tierforge.commands.context import Run
from tierforge.plans.migration import legacy_jobs, standard_loads, validation
from tierforge.sources.formats import external_csv_format

log = logging.getLogger(__name__)


def extract(
    run: Run,
    source: str,
    target: str,
    where: str = "true",
    columns: Sequence[str] = ("*",),
) -> None:
    """Overwrite a table with source rows, filtered and projected using SQL expressions."""
    standard_loads.load_filtered(
        run[source], where, columns, run.warehouse.table(target)
    )


def load_mapped(run: Run) -> None:
    """Append to the target of every active row of config.table_mappings."""
    standard_loads.run_mappings(run.warehouse, lambda source: run[source])


def export_regions(run: Run, source: str = "source_orders") -> None:
    """Export the order totals per sales region as CSV."""
    lookups = run["bronze_customers"], run["pricing_master"]
    legacy_jobs.export_regional_totals(run.warehouse, run[source], *lookups)
    log.info("Exported to %s", run.warehouse.table("export.regional_totals").folder())


def publish_totals(
    run: Run,
    day: date,
    source_database: str,
    target_database: str,
    table: str = "customer_totals",
) -> None:
    """Aggregate a day's new orders by customer from the source database into the target database."""
    orders_df = run.database(source_database).extract("orders", "order_id")
    lookups = run["bronze_customers"], run["pricing_master"]
    legacy_jobs.publish_customer_totals(
        orders_df, *lookups, day, run.database(target_database), table
    )


def customer_master(run: Run) -> None:
    """Rebuild the customer master from its four sources."""
    sources = (
        "bronze_customers",
        "pricing_master",
        "dim_discounts",
        "silver.customers",
    )
    legacy_jobs.rebuild_customer_master(run.warehouse, *(run[name] for name in sources))


def sales_from_files(
    run: Run, folder: str, sender: str | None = None, crlf: bool = False
) -> None:
    """Rebuild the monthly sales per sender directly from raw CSV files."""
    legacy_jobs.rebuild_sales_from_files(
        run.warehouse, run.delivered_lines(folder, sender, crlf)
    )


def sign_off(
    run: Run,
    legacy_folder: str,
    migrated: str = "source_orders",
    csv_options: Sequence[str] = (),
) -> None:
    """Reconcile a migrated order table with the legacy CSV output and fail if they differ.

    --csv-options sets the legacy dialect as Spark CSV options, such as sep=; encoding=ISO-8859-1.
    """
    csv_format = external_csv_format(
        **dict(option.split("=", 1) for option in csv_options)
    )
    validation.require_sign_off(
        validation.build_sign_off_report(legacy_folder, run[migrated], csv_format)
    )
    log.info("%s is signed off.", migrated)
