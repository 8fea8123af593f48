"""Warehouse tables and their physical layout."""

from __future__ import annotations

import atexit
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierforge.operators.incremental import with_cursor_days
from tierforge.quality.gates import AuditLog
from tierforge.quality.run_log import RunLog
from tierforge.sources.catalog import read_table
from tierforge.sources.formats import LOSSLESS_CSV, PARQUET
from tierforge.sources.history_tables import HistoryTable
from tierforge.sources.keyed_tables import KeyedTable
from tierforge.sources.partitioned_tables import (
    AppendOnlyTable,
    PartitionedTable,
    Partitioning,
)
from tierforge.sources.progress import ProgressCheckpoint
from tierforge.sources.scratch import create_scratch_folder
from tierforge.sources.storage import Storage, unique_label
from tierforge.sources.tables import Table

BY_LOAD_DATE = Partitioning("load_date", "CAST(loaded_at AS DATE)")
BY_LOAD_YEAR = Partitioning("load_year", "year(loaded_at)")

# Order IDs increase monotonically, so a batch of recent orders touches few partitions. The modulo
# caps the partition count at 1,024 regardless of the IDs.
BY_ORDER_RANGE = Partitioning(
    "order_range", "CAST(pmod(order_id DIV 1048576, 1024) AS INT)"
)
BY_MONTH = Partitioning(
    "month_no", "coalesce(year(month_year) * 100 + month(month_year), 0)"
)
BY_DAY_OF_HOUR = Partitioning("day_no", "unix_date(CAST(hour_start AS DATE))")

# Business keys of each SCD2 table.
HISTORY_KEYS = {"silver.orders": ["order_id"], "silver.customers": ["customer_id"]}

# Key columns and partitioning of each table that is upserted by key.
KEYED_LAYOUTS = {
    "silver.orders_streamed": (["order_id"], BY_ORDER_RANGE),
    "silver.order_replica": (["order_id"], BY_ORDER_RANGE),
    "silver.order_days": (["order_id"], BY_ORDER_RANGE),
    "silver.order_amounts": (["order_id"], BY_ORDER_RANGE),
    "gold.fact_orders": (["order_id"], BY_ORDER_RANGE),
    "gold.agg_monthly_sales": (["month_year", "customer_id"], BY_MONTH),
    "audit.hourly_latency": (["hour_start"], BY_DAY_OF_HOUR),
}

# Watermarks of the jobs that load silver.orders: the last full day merged, the last day merged with
# its source extract, the end of the last intraday load, and the file job's last merged bronze row.
MERGED_THROUGH = "orders_merged_through"
EXTRACTED_THROUGH = "orders_extracted_through"
MERGED_UNTIL = "orders_merged_until"
MERGED_ROW_SEQ = "orders_merged_row_seq"

# The earliest day rolled back by a restore that the file job has not yet reprocessed.
FILES_ROLLED_BACK_FROM = "order_files_undone_from"


def filter_loaded_between(
    bronze_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter bronze rows to an inclusive load date range, pruning partitions on stored tables."""
    return BY_LOAD_DATE.apply(bronze_df).filter(
        col("load_date").between(start_date, end_date)
    )


def filter_loaded_on(bronze_df: DataFrame, load_date: date) -> DataFrame:
    """Filter bronze rows to a single load date."""
    return filter_loaded_between(bronze_df, load_date, load_date)


class Warehouse:
    """Catalog tables named ``layer.table``, stored under one root directory.

    Each layer is a namespace. A ``prefix`` on the namespaces, such as "dev_", lets several
    warehouses share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.storage = Storage(spark, root)
        self.prefix = prefix
        self._namespaces: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared directory that lasts until application exit."""
        warehouse = cls(
            spark, create_scratch_folder(spark), f"scratch_{unique_label()}_"
        )

        def drop_namespaces() -> None:
            if SparkSession.getActiveSession() is spark:
                for namespace in warehouse._namespaces:
                    spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")

        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_namespaces)
        return warehouse

    def catalog_name(self, name: str) -> str:
        """Return the qualified name of a table or view, creating its namespace on first use."""
        full_name = self.prefix + name
        if not re.fullmatch(r"\w+\.\w+", full_name, re.ASCII):
            raise ValueError(f"{full_name!r} is not of the form layer.table.")
        namespace = full_name.partition(".")[0]
        if namespace not in self._namespaces:
            location = self.storage.home(namespace)
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location!r}"
            )
            self._namespaces.add(namespace)
        return full_name

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        return read_table(self.spark, self.catalog_name(name))

    def table(self, name: str) -> Table:
        """Return a table for full overwrites. The export layer uses CSV for external systems."""
        if name in HISTORY_KEYS:
            return self.history(name)
        if name in KEYED_LAYOUTS:
            return self.keyed(name)
        file_format = LOSSLESS_CSV if name.startswith("export.") else PARQUET
        return Table(self.storage, self.catalog_name(name), file_format)

    def history(self, name: str) -> HistoryTable:
        """Return an SCD2 table."""
        return HistoryTable(self.storage, self.catalog_name(name), HISTORY_KEYS[name])

    def keyed(self, name: str) -> KeyedTable:
        """Return a table that supports upserts by key."""
        return KeyedTable(self.storage, self.catalog_name(name), *KEYED_LAYOUTS[name])

    def append_only(
        self, name: str, partitioning: Partitioning | None = None
    ) -> AppendOnlyTable:
        """Return an append-only table. Bronze tables are always partitioned by load date."""
        full_name = self.catalog_name(name)
        if name.startswith("bronze."):
            return AppendOnlyTable(
                self.storage, full_name, BY_LOAD_DATE, with_cursor_days
            )
        return AppendOnlyTable(self.storage, full_name, partitioning)

    def partitioned(
        self, name: str, partitioning: Partitioning = BY_LOAD_DATE
    ) -> PartitionedTable:
        """Return a table that supports partition overwrites."""
        return PartitionedTable(self.storage, self.catalog_name(name), partitioning)

    @property
    def audit(self) -> AuditLog:
        """The log of check results and alerts."""
        return AuditLog(
            self.append_only("audit.check_results"), self.append_only("audit.alerts")
        )

    @property
    def runs(self) -> RunLog:
        """The log of load runs."""
        return RunLog(self.append_only("audit.load_runs"))

    def progress(self, name: str) -> ProgressCheckpoint:
        """Return the checkpoint that stores a job's watermark in the table control.<name>."""
        return ProgressCheckpoint(self.table(f"control.{name}"))

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return self.storage.home(f"{self.prefix}checkpoints.{stream_name}")
