"""Partitioned catalog tables with partition-level overwrite and expiration.

Each write goes to a new folder, and partitions are registered in the catalog only after their files
are complete, so a failed job never exposes partial files. Writes do not shuffle: loads arrive in
time order, so each task writes to only a few partitions.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tierforge.functions.times import EPOCH, utc_now
from tierforge.sources.catalog import describe, align_and_evolve_schema, read_table
from tierforge.sources.literals import create_literal_df
from tierforge.sources.storage import Storage

BATCH_ID = "batch_id"

_MAX_CONCURRENT_CATALOG_CALLS = 8
_OPEN_FILES_PER_TASK = 16


@dataclass(frozen=True)
class Partitioning:
    """A date, integer or simple string partition column, with optional SQL to derive it."""

    column: str
    expression: str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df`` if it is missing."""
        if self.column in df.columns:
            return df
        return df.withColumn(self.column, expr(self.expression))


class PartitionedTable:
    """A table with dynamic partition overwrite semantics.

    ``prepare`` is applied before every write and may add helper columns.
    """

    def __init__(
        self,
        storage: Storage,
        name: str,
        by: Partitioning | None,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = storage.spark
        self.storage = storage
        self.name = name
        self.by = by
        self._prepare = prepare

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table. Filter on a partition column to prune partitions before file listing."""
        return read_table(self.spark, self.name)

    def read_or_empty(self, like: DataFrame) -> DataFrame:
        """Read the table if it exists, or return an empty DataFrame with the schema of ``like``."""
        return self.read() if self.exists() else like.limit(0)

    def partitions(self, **filters: int) -> list[dict[str, str]]:
        """List the matching catalog partitions as mappings of column name to string value."""
        rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {_partition_clause(filters)}"
        ).collect()
        return [
            dict(part.split("=") for part in row.partition.split("/")) for row in rows
        ]

    def replace_partitions(self, df: DataFrame, drop_if_empty: Iterable = ()) -> None:
        """Overwrite the partitions present in ``df``, matching columns by name and adding new ones.

        Partitions whose values are in ``drop_if_empty`` are dropped if ``df`` has no rows for them.
        """
        values = set(map(str, drop_if_empty))
        self._replace(df, {}, lambda partition: partition[self.by.column] in values)

    def drop_partitions(
        self, column: str, should_drop: Callable[[str], bool]
    ) -> list[str]:
        """Drop partitions by ``column`` value without a data scan and return the dropped values."""
        to_drop = [spec for spec in self.partitions() if should_drop(spec[column])]
        self._drop(to_drop)
        return sorted({spec[column] for spec in to_drop})

    def drop(self) -> None:
        """Drop the table from the catalog and release its folders."""
        if self.exists():
            folders = _map_concurrently(self._folder_of, self.partitions())
            self.spark.sql(f"DROP TABLE {self.name}")
            for folder in folders:
                self.storage.give_up(folder)

    def _replace(
        self,
        df: DataFrame,
        static_spec: Mapping[str, int],
        is_emptied: Callable[[dict], bool],
    ) -> None:
        """Overwrite partitions. ``static_spec`` adds partition columns with constant values."""
        written = {
            _partition_clause(spec): folder
            for spec, folder in self._write(df, static_spec)
        }
        existing = {
            _partition_clause(spec): spec for spec in self.partitions(**static_spec)
        }

        def swap_location(clause: str) -> str:
            old_folder = self._folder_of(existing[clause])
            self._alter(f"{clause} SET LOCATION {written[clause]!r}")
            return old_folder

        for old_folder in _map_concurrently(
            swap_location, written.keys() & existing.keys()
        ):
            self.storage.give_up(old_folder)
        if to_add := [
            f"{clause} LOCATION {written[clause]!r}"
            for clause in written
            if clause not in existing
        ]:
            self._alter(f"ADD {' '.join(to_add)}")
        unwritten = (spec for clause, spec in existing.items() if clause not in written)
        self._drop(list(filter(is_emptied, unwritten)))

    def _drop(self, partitions: list[dict[str, str]]) -> None:
        folders = _map_concurrently(self._folder_of, partitions)
        if partitions:
            self._alter(f"DROP {', '.join(map(_partition_clause, partitions))}")
        for folder in folders:
            self.storage.give_up(folder)

    def _write(
        self, df: DataFrame, static_spec: Mapping[str, int]
    ) -> list[tuple[dict, str]]:
        """Write ``df`` to a new folder and return each partition's spec and location."""
        folder = self.storage.new_folder(self.name)
        partition_cols = [self.by.column] if self.by else []
        df = self._prepare(self.by.apply(df) if self.by else df)
        column_defs = [
            df.schema.toNullable().toDDL(),
            *(f"{name} BIGINT" for name in static_spec),
        ]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(column_defs)}) USING parquet "
            f"PARTITIONED BY ({', '.join([*partition_cols, *static_spec])}) "
            f"LOCATION {self.storage.home(self.name)!r}"
        )
        align_and_evolve_schema(self.spark, self.name, df).write.parquet(
            folder, "append", partition_cols
        )
        static_values = {name: str(value) for name, value in static_spec.items()}
        if not self.by:
            return [(static_values, folder)]
        return [
            ({self.by.column: subfolder.rpartition("=")[2], **static_values}, subfolder)
            for subfolder in self.storage.subfolders(folder)
            if subfolder.startswith(f"{folder}/{self.by.column}=")
        ]

    def _folder_of(self, values: Mapping[str, str]) -> str:
        return describe(self.spark, f"{self.name} {_partition_clause(values)}")[
            "location"
        ]

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


class AppendOnlyTable(PartitionedTable):
    """An append-only table that stores each batch in separate partitions."""

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``df`` as one batch and return the stored rows.

        For idempotent retries, pass a fixed ``batch_id``: the previous attempt is fully replaced.
        """
        batch_id = batch_id_at(utc_now()) if batch_id is None else batch_id
        self._replace(
            df.drop(BATCH_ID), {BATCH_ID: batch_id}, is_emptied=lambda _: True
        )
        helper_cols = set(self._prepare(df).columns) - set(df.columns)
        stored_df = self.spark.table(self.name).filter(col(BATCH_ID) == batch_id)
        return stored_df.drop(BATCH_ID, *helper_cols)

    def append_values(
        self, values: Iterable[Sequence], schema: str, batch_id: int | None = None
    ) -> DataFrame:
        """Like :meth:`append`, for a few log rows given as Python values. Writes a single file."""
        return self.append(
            create_literal_df(self.spark, values, schema).coalesce(1), batch_id
        )

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[dict[str, str]]:
        """Stage ``df`` in one pass so :meth:`append_staged` can commit one partition at a time.

        Yields a mapping of partition value to folder. Uncommitted partitions are deleted on exit.
        """
        with _use_concurrent_writers(self.spark):
            written = self._write(df.drop(BATCH_ID), {BATCH_ID: 0})
        staged_folders = {spec[self.by.column]: folder for spec, folder in written}
        try:
            yield staged_folders
        finally:
            for folder in staged_folders.values():
                self.storage.give_up(folder)

    def append_staged(
        self, staged_folders: dict[str, str], value: date | int | str, batch_id: int
    ) -> None:
        """Like :meth:`append`, for the staged partition with ``value``. Does not scan any data."""
        partition = {self.by.column: str(value), BATCH_ID: str(batch_id)}
        existing = self.partitions(**{BATCH_ID: batch_id})
        folder = staged_folders.pop(str(value), None)
        if folder and partition in existing:
            existing.remove(partition)
            old_folder = self._folder_of(partition)
            self._alter(f"{_partition_clause(partition)} SET LOCATION {folder!r}")
            self.storage.give_up(old_folder)
        elif folder:
            self._alter(f"ADD {_partition_clause(partition)} LOCATION {folder!r}")
        self._drop(existing)

    def batch_ids(self) -> list[int]:
        """Return the table's batch IDs, oldest first."""
        return sorted({int(spec[BATCH_ID]) for spec in self.partitions()})

    def read_as_of(self, batch_id: int) -> DataFrame:
        """Read all batches up to and including ``batch_id``."""
        return self.read().filter(col(BATCH_ID) <= batch_id)


def batch_id_at(timestamp: datetime | date) -> int:
    """Convert a UTC time to epoch microseconds, so jobs can pick batch IDs without coordinating."""
    if not isinstance(timestamp, datetime):
        timestamp = datetime.combine(timestamp, time())
    return (timestamp - EPOCH) // timedelta(microseconds=1)


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so tasks avoid buffering and sorting rows.

    A task with more partitions than the open file limit falls back to sorting its remaining rows.
    """
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, int(original_value) or _OPEN_FILES_PER_TASK)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


def _map_concurrently(func: Callable, partitions: Iterable) -> list:
    """Apply ``func`` to each partition in a thread pool, since catalog calls are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CATALOG_CALLS) as pool:
        return list(pool.map(func, partitions))


def _partition_clause(values: Mapping[str, str | int]) -> str:
    spec_sql = ", ".join(f"{name} = '{value}'" for name, value in values.items())
    return f"PARTITION ({spec_sql})" if values else ""
