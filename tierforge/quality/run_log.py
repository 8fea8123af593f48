"""Shared run log, written by jobs and read by quality gates, alerts and the dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierforge.quality.gates import SuiteResult
from tierforge.sources.literals import create_literal_df
from tierforge.sources.partitioned_tables import BATCH_ID, AppendOnlyTable, batch_id_at

# run_date is the business date of a gated load. Other runs are attributed to their end date.
_SCHEMA = (
    "run_id long, table_name string, cadence string, scheduled_at timestamp_ntz, "
    "metric_date timestamp_ntz, total_rows long, null_pct double, load_duration_minutes double, "
    "validation_passed boolean, run_date date, baseline_rows long"
)


@dataclass(frozen=True)
class GatedLoad:
    """A layer's ``volume`` and ``null_values`` check results, baseline row count and duration."""

    verdict: SuiteResult
    baseline_rows: int | None
    seconds: float


@dataclass(frozen=True)
class RunLog:
    """Load history with one row per run and table."""

    table: AppendOnlyTable

    def read(self) -> DataFrame:
        """Return all runs, or an empty DataFrame if the log does not exist yet."""
        return self.table.read() if self.table.exists() else self._no_runs()

    def append(self, runs_df: DataFrame) -> DataFrame:
        """Append runs, filling missing log columns with null, and return them as stored."""
        return self.table.append(
            self._no_runs().unionByName(runs_df, allowMissingColumns=True)
        )

    def record_day(self, loads: Sequence[GatedLoad], now: datetime) -> None:
        """Log all layers for one business date as a single batch, replacing any earlier attempt.

        All rows share the timestamp ``now``. Run IDs are ordered by business date.
        """
        batch_id = batch_id_at(loads[0].verdict.day)
        rows = []
        for index, load in enumerate(loads):
            result = load.verdict
            null_check = load.verdict["null_values"]
            run_metadata = batch_id + index, result.table_name, "daily", now
            null_ratio = (
                null_check.violations / null_check.checked
                if null_check.checked
                else None
            )
            metrics = (
                result["volume"].checked,
                null_ratio,
                load.seconds / 60,
                result.passed,
            )
            rows.append((*run_metadata, now, *metrics, result.day, load.baseline_rows))
        self.table.append_values(rows, _SCHEMA, batch_id)

    def withdraw_days_after(self, cutoff_date: date) -> None:
        """Delete entries for business dates after ``cutoff_date`` so they count as not loaded."""
        later_dates_df = (
            self.read()
            .filter(col("run_date") > cutoff_date)
            .select("run_date")
            .distinct()
        )
        if batch_ids := {batch_id_at(row.run_date) for row in later_dates_df.collect()}:
            self.table.drop_partitions(
                BATCH_ID, lambda batch_id: int(batch_id) in batch_ids
            )

    def _no_runs(self) -> DataFrame:
        return create_literal_df(self.table.spark, [], _SCHEMA)
