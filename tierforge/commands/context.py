"""The run context passed to every command."""

import json
import logging
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tierforge.plans.inputs import SCHEMAS, Inputs
from tierforge.plans.warehouse import Warehouse
from tierforge.sources.databases import Database
from tierforge.sources.landing import read_landing_zone, read_sender_folder

log = logging.getLogger(__name__)

RUN_LOG = "audit.load_runs"


@dataclass(frozen=True)
class Run:
    """Context for one command run: the warehouse, the input folder and a fixed run timestamp."""

    warehouse: Warehouse
    input_folder: str | None
    now: datetime

    @property
    def spark(self) -> SparkSession:
        """The Spark session for this run."""
        return self.warehouse.spark

    @property
    def inputs(self) -> Inputs:
        """The input datasets."""
        if not self.input_folder:
            raise ValueError(
                "This command reads input datasets; name their folder with --inputs."
            )
        return Inputs(self.spark, self.input_folder)

    def __getitem__(self, dataset: str) -> DataFrame:
        """Read a warehouse table if the name is ``layer.table``, otherwise an input dataset."""
        if dataset == RUN_LOG:
            return self.warehouse.runs.read()
        if "." in dataset:
            return self.warehouse.read(dataset)
        return (
            self.inputs[dataset]
            if dataset in SCHEMAS
            else self.inputs.as_stored(dataset)
        )

    def delivered_lines(
        self, folder: str, sender: str | None, crlf: bool, stream: bool = False
    ) -> DataFrame:
        """Read raw lines from ``sender``'s folder, or from a landing zone if no sender is given."""
        line_separator = "\r\n" if crlf else "\n"
        if sender:
            return read_sender_folder(
                self.spark, folder, sender, stream, line_separator
            )
        return read_landing_zone(self.spark, folder, stream, line_separator)

    def database(self, settings_file: str) -> Database:
        """Configure a database from a JSON file, which keeps credentials off the command line."""
        return Database(
            self.spark, **json.loads(Path(settings_file).read_text(encoding="utf-8"))
        )

    def log_retired_folders(self) -> None:
        """List in audit.retired_folders what earlier runs wrote and no table uses any more."""
        retired_rows = [(folder, self.now) for folder in self.warehouse.storage.retired]
        if retired_rows:
            audit_table = self.warehouse.append_only("audit.retired_folders")
            audit_table.append_values(
                retired_rows, "folder string, retired_at timestamp_ntz"
            )
            log.info(
                "Listed %d unused folders in audit.retired_folders.", len(retired_rows)
            )


def short_name(dataset: str) -> str:
    """Return the dataset name without its layer prefix."""
    return dataset.rpartition(".")[2]
