"""Quality gates that log check results, raise alerts and block publication of failing data."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Row

from tierforge.quality.checks import Check, run_checks
from tierforge.sources.partitioned_tables import AppendOnlyTable
from tierforge.sources.tables import StagedWrite

_RESULT_SCHEMA = (
    "table_name string, business_day date, checked_at timestamp_ntz, check_name string, "
    "checked long, violations long, threshold double, passed boolean"
)
_ALERT_SCHEMA = "table_name string, business_day date, raised_at timestamp_ntz, severity string, message string"


@dataclass(frozen=True)
class SuiteResult:
    """The results of a check suite for one table and business day."""

    table_name: str
    day: date
    results: Sequence[Row]

    @property
    def failures(self) -> list[Row]:
        """The failed check results, sorted by check name."""
        return sorted(result for result in self.results if not result.passed)

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failures

    def __getitem__(self, check_name: str) -> Row:
        return {result.check_name: result for result in self.results}[check_name]

    def __str__(self) -> str:
        if self.passed:
            return f"{self.table_name} passed all {len(self.results)} checks for {self.day}"
        failure_summary = ", ".join(map(_format_check_result, self.failures))
        return f"{self.table_name} failed for {self.day}: {failure_summary}"

    def raise_if_failed(self) -> None:
        """Raise :class:`QualityError` listing the failed checks, if there are any."""
        if not self.passed:
            raise QualityError(str(self))


class QualityError(RuntimeError):
    """Raised when data fails a quality gate."""


@dataclass(frozen=True)
class AuditLog:
    """The audit tables that store all check results and alerts."""

    results: AppendOnlyTable
    alerts: AppendOnlyTable

    def record(self, suite_results: Sequence[SuiteResult], now: datetime) -> None:
        """Append all check results, and one critical alert per failed suite."""
        results = [
            (suite_result.table_name, suite_result.day, now, *result)
            for suite_result in suite_results
            for result in suite_result.results
        ]
        self.results.append_values(results, _RESULT_SCHEMA)
        alerts = [
            (
                suite_result.table_name,
                suite_result.day,
                now,
                "critical",
                str(suite_result),
            )
            for suite_result in suite_results
            if not suite_result.passed
        ]
        if alerts:
            self.alerts.append_values(alerts, _ALERT_SCHEMA)


def run_suite(
    df: DataFrame, checks: Sequence[Check], table_name: str, day: date
) -> SuiteResult:
    """Run a suite eagerly, collecting only one result row per check to the driver."""
    return SuiteResult(table_name, day, run_checks(df, checks).collect())


def run_suite_by_day(
    df: DataFrame,
    checks: Sequence[Check],
    table_name: str,
    date_column: str,
    expected: Collection[date] = (),
) -> dict[date, SuiteResult]:
    """Run a suite separately for each day in a single query.

    Days in ``expected`` that have no rows are evaluated against an empty DataFrame.
    """
    results_by_day: dict[date, list[Row]] = {}
    for row in run_checks(df, checks, by=[date_column]).collect():
        result = row.asDict()
        results_by_day.setdefault(result.pop(date_column), []).append(Row(**result))
    if missing_days := set(expected) - set(results_by_day):
        results_by_day |= dict.fromkeys(
            missing_days, run_checks(df.limit(0), checks).collect()
        )
    return {
        day: SuiteResult(table_name, day, results)
        for day, results in sorted(results_by_day.items())
    }


def publish_or_discard(
    staged_write: StagedWrite,
    suite_result: SuiteResult,
    audit_log: AuditLog,
    now: datetime,
) -> SuiteResult:
    """Log the suite result, then publish the staged write if it passed or discard it otherwise."""
    audit_log.record([suite_result], now)
    if suite_result.passed:
        staged_write.publish()
    else:
        staged_write.discard()
    return suite_result


def _format_check_result(result: Row) -> str:
    metrics = {name: result[name] for name in ("violations", "checked", "threshold")}
    details = ", ".join(
        f"{name}: {value}" for name, value in metrics.items() if value is not None
    )
    return f"{result.check_name} ({details})"
