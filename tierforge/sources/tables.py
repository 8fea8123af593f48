"""Tables that follow the write-audit-publish pattern.

A Parquet table cannot be safely overwritten while it is being read, so readers query a view. Each
write creates a new base table, and a single ALTER VIEW switches to it. If a job stops or fails
validation before then, the previous version stays readable. Concurrent writers are not supported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierforge.sources.catalog import describe, publish_view, find_tables
from tierforge.sources.formats import PARQUET, FileFormat
from tierforge.sources.storage import Storage, unique_label


@dataclass(frozen=True)
class StagedWrite:
    """A completed but unpublished write: its base table and the view query that will expose it."""

    table: Table
    base: str
    query: str

    def read(self) -> DataFrame:
        """Read the full table as it will appear once this write is published."""
        return self.table.spark.sql(self.query)

    def publish(self) -> StagedWrite:
        """Point the view at the staged data.

        The previous version is retained until the next publish so running queries can finish.
        """
        base_tables = self.table.bases()
        retained_tables = {self.base, self.table.shown_among(base_tables)}
        publish_view(self.table.spark, self.table.name, self.query)
        for base_table in set(base_tables) - retained_tables:
            self.table.retire(base_table)
        return self

    def discard(self) -> None:
        """Discard an unpublished write."""
        self.table.retire(self.base)


class Table:
    """A table whose contents are replaced atomically."""

    def __init__(self, storage: Storage, name: str, file_format: FileFormat = PARQUET):
        self.spark = storage.spark
        self.storage = storage
        self.name = name
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether a version of the table has been published."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the published version."""
        return self.spark.table(self.name)

    def read_or_empty(self, like: DataFrame) -> DataFrame:
        """Read the table if it exists, or return an empty DataFrame with the schema of ``like``."""
        return self.read() if self.exists() else like.limit(0)

    def base(self) -> str:
        """Return the name of the view's current base table."""
        return self.shown_among(self.bases())

    def folder(self) -> str:
        """Return the location of the published files, for readers that bypass the catalog."""
        return describe(self.spark, self.base())["location"]

    def adopt(self, path: str) -> None:
        """Register and publish an existing Parquet dataset in place, without modifying it."""
        base_table = self._new_base()
        # Qualify the path, since the catalog resolves relative paths against the namespace.
        PARQUET.register(self.spark, base_table, Storage(self.spark, path).root)
        StagedWrite(self, base_table, f"SELECT * FROM {base_table}").publish()

    def stage_replace(self, df: DataFrame) -> StagedWrite:
        """Stage ``df`` as the table's new data and schema. It may be derived from this table."""
        base_table = self._new_base()
        folder = self.storage.new_folder(self.name)
        self.file_format.write(df, folder)
        self.file_format.register(
            self.spark, base_table, folder, df.schema.toNullable()
        )
        return StagedWrite(self, base_table, f"SELECT * FROM {base_table}")

    def replace(self, df: DataFrame) -> StagedWrite:
        """Overwrite the table by staging ``df`` and publishing it immediately."""
        return self.stage_replace(df).publish()

    def drop(self) -> None:
        """Drop the view and its base tables, and release their folders."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name}")
        for base_table in self.bases():
            self.retire(base_table)

    def bases(self) -> list[str]:
        """List the base tables holding current, previous or staged versions."""
        return find_tables(self.spark, f"{self.name}__*")

    def shown_among(self, base_tables: list[str]) -> str | None:
        """Return the table in ``base_tables`` that the view references, if any."""
        query = (
            describe(self.spark, self.name).get("view_text", "")
            if self.exists()
            else ""
        )
        return next(
            (base_table for base_table in base_tables if base_table in query), None
        )

    def retire(self, base_table: str) -> None:
        """Drop an unused base table and release its folder. External datasets are left intact."""
        folder = describe(self.spark, base_table)["location"]
        self.spark.sql(f"DROP TABLE {base_table}")
        if folder.startswith(f"{self.storage.home(self.name)}/"):
            self.storage.give_up(folder)

    def _new_base(self) -> str:
        return f"{self.name.lower()}__{unique_label()}"
