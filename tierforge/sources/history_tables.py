"""SCD Type 2 history stored as two tables, open rows and closed versions, behind a single view.

A merge rewrites the open table and appends to the closed table without reading it. A version stays
in the open table until a later date is merged, since a second load for its date may reopen it.
Reads need no join, and queries for current rows never scan the closed table.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from tierforge.functions.logic import is_true
from tierforge.operators.incremental import with_cursor_days
from tierforge.operators.scd2 import is_closed_before
from tierforge.sources.catalog import quote_identifier
from tierforge.sources.partitioned_tables import PartitionedTable, Partitioning
from tierforge.sources.storage import Storage
from tierforge.sources.tables import StagedWrite, Table

# Start date of the merge that moved a version to the closed table. Null for open-table rows.
SETTLED_ON = "settled_on"


class HistoryTable(Table):
    """An SCD Type 2 table. The next merge splits adopted or replaced data into open and closed."""

    def __init__(self, storage: Storage, name: str, keys: list[str]):
        super().__init__(storage, name)
        self.keys = keys
        self.closed = PartitionedTable(
            storage, f"{name}_closed", Partitioning(SETTLED_ON)
        )

    def open_rows(self, merge_date: date) -> DataFrame:
        """Return the rows that a merge starting at ``merge_date`` must rewrite and may change."""
        df = self.read()
        if SETTLED_ON not in df.columns:
            return df
        return df.filter(isnull(SETTLED_ON) | (col(SETTLED_ON) > merge_date)).drop(
            SETTLED_ON
        )

    def stage_replace(self, df: DataFrame) -> StagedWrite:
        """Stage a full overwrite of the history with ``df``."""
        return super().stage_replace(with_cursor_days(df.drop(SETTLED_ON)))

    def stage_merged(
        self, merge_date: date, existing_df: DataFrame, merged_df: DataFrame
    ) -> StagedWrite:
        """Stage ``merged_df`` to replace ``existing_df``, the merge date's :meth:`open_rows`."""
        visible_dates = self._shown_days()
        # A partition at or before the latest visible date would be exposed before publishing.
        if all(partition_date < merge_date for partition_date in visible_dates):
            closed_df = merged_df.limit(0).unionByName(
                existing_df, allowMissingColumns=True
            )
            closed_df = with_cursor_days(closed_df.filter(is_closed_before(merge_date)))
            self.closed.replace_partitions(
                closed_df.withColumn(SETTLED_ON, lit(merge_date))
            )
            merged_df, visible_dates = (
                merged_df.filter(~is_true(is_closed_before(merge_date))),
                self._closed_days(),
            )
        base_table = self.stage_replace(merged_df).base
        cutoff_date = max(
            (
                partition_date
                for partition_date in visible_dates
                if partition_date <= merge_date
            ),
            default=date.min,
        )
        columns = self.spark.table(base_table).columns
        closed_projection = ", ".join(
            "false" if name == "is_current" else quote_identifier(name)
            for name in columns
        )
        return StagedWrite(
            self,
            base_table,
            f"SELECT *, CAST(NULL AS DATE) AS {SETTLED_ON} FROM {base_table} UNION ALL "
            f"SELECT {closed_projection}, {SETTLED_ON} FROM {self.closed.name} "
            f"WHERE {SETTLED_ON} <= DATE '{cutoff_date}'",
        )

    def drop(self) -> None:
        """Drop the view and both tables from the catalog."""
        super().drop()
        self.closed.drop()

    def _closed_days(self) -> list[date]:
        partitions = self.closed.partitions() if self.closed.exists() else []
        return sorted(
            date.fromisoformat(partition[SETTLED_ON]) for partition in partitions
        )

    def _shown_days(self) -> list[date]:
        """Return the dates of visible closed partitions, dropping any from unpublished merges."""
        df = self.read()
        if SETTLED_ON not in df.columns:
            self.closed.drop()
            return []
        dates = self._closed_days()
        while dates and df.filter(col(SETTLED_ON) == dates[-1]).isEmpty():
            dates.pop()
        self.closed.drop_partitions(
            SETTLED_ON, lambda value: date.fromisoformat(value) not in dates
        )
        return dates
