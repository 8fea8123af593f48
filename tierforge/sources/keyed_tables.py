"""Upserts via partition overwrite, with cost proportional to the partitions a batch affects.

The partition is derived from the key, so a key never moves and all its rows change together.
Upserts are not atomic across partitions, so an interrupted job must rerun its upsert.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tierforge.operators.joins import null_safe_join, replace_by_key
from tierforge.sources.partitioned_tables import PartitionedTable, Partitioning
from tierforge.sources.scratch import materialized
from tierforge.sources.storage import Storage
from tierforge.sources.tables import StagedWrite, Table

# Ratio of shuffle tasks to the tasks that write files for a given table partition.
_TASKS_PER_WRITER = 128


class KeyedTable(Table):
    """A partitioned table that supports full overwrite, partition overwrite and upsert by key."""

    def __init__(
        self, storage: Storage, name: str, keys: Sequence[str], by: Partitioning
    ):
        super().__init__(storage, name)
        self.keys = list(keys)
        self.by = by

    def read(self) -> DataFrame:
        """Read the published rows, including partitions changed by a stream since the last read."""
        return self._partitioned(self.base() or self.name).read().drop(self.by.column)

    def partitions_of(self, keys_df: DataFrame) -> list[int]:
        """Return the distinct partition values for the keys in ``keys_df``."""
        return [
            row[0]
            for row in self.by.apply(keys_df)
            .select(self.by.column)
            .distinct()
            .collect()
        ]

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return published rows whose key is in ``keys_df``, scanning only their partitions."""
        return null_safe_join(
            self._rows_in(self.partitions_of(keys_df)), keys_df, self.keys, "left_semi"
        )

    def adopt(self, path: str) -> None:
        """Overwrite the table with a copy of a Parquet dataset, using this table's partitioning."""
        self.replace(self.spark.read.parquet(path))

    def stage_replace(self, df: DataFrame) -> StagedWrite:
        """Stage a full overwrite of the table with ``df``."""
        base_table = self._new_base()
        self._partitioned(base_table).replace_partitions(self._gathered(df))
        return StagedWrite(
            self, base_table, f"SELECT * EXCEPT ({self.by.column}) FROM {base_table}"
        )

    def replace_partitions(self, df: DataFrame, partitions: Sequence[int]) -> None:
        """Overwrite ``partitions`` with ``df``, dropping any of them that receive no rows."""
        self._partitioned(self.base()).replace_partitions(
            self._gathered(df), partitions
        )

    def upsert(self, df: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Upsert ``df``, replacing all existing rows for its keys, and return the updated table.

        Existing rows for keys in ``cleared`` are deleted even if ``df`` has no replacements.
        """
        if not self.exists():
            return self.replace(df).read()
        with materialized(df) as updates_df:
            keys_df = updates_df.select(*self.keys)
            keys_df = (
                keys_df
                if cleared is None
                else keys_df.union(cleared.select(*self.keys))
            )
            affected_partitions = self.partitions_of(keys_df)
            self.replace_partitions(
                replace_by_key(self._rows_in(affected_partitions), keys_df, updates_df),
                affected_partitions,
            )
        return self.read()

    def retire(self, base_table: str) -> None:
        """Drop a base table and release its partition directories."""
        self._partitioned(base_table).drop()

    def _rows_in(self, partitions: Sequence[int]) -> DataFrame:
        existing_df = self._partitioned(self.base()).read()
        return existing_df.filter(col(self.by.column).isin(partitions)).drop(
            self.by.column
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Repartition with a salt, so partitions are written in parallel by a few tasks each.

        Input that already has the partition column is assumed to be distributed as intended.
        """
        if self.by.column in df.columns:
            return df
        num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        salt = pmod(F.hash(*df.columns), lit(max(1, num_tasks // _TASKS_PER_WRITER)))
        return self.by.apply(df).repartition(num_tasks, self.by.column, salt)

    def _partitioned(self, base_table: str) -> PartitionedTable:
        return PartitionedTable(self.storage, base_table, self.by)
