"""Load metrics collection, volume checks and alerting.

A run log has one row per run: run_id, table_name, cadence, scheduled_at, metric_date (when the run
ended), total_rows, null_pct, load_duration_minutes and validation_passed.
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Observation, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    inline,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from tierforge.functions.logic import all_of
from tierforge.functions.numbers import finite_or_null, multiply_by_fraction
from tierforge.functions.times import timestamp, utc_now
from tierforge.operators.ordering import sort_within_keys
from tierforge.quality.timeliness import interval_for_cadence
from tierforge.sources.tables import Table


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds for load runs."""

    min_row_share: float = 0.8
    max_null_share: float = 0.02
    slowdown: int = 2
    baseline_runs: int = 7
    # Maximum time from scheduled start to completion, by cadence.
    run_times: dict[str, timedelta] = field(
        default_factory=lambda: {
            "hourly": timedelta(minutes=30),
            "daily": timedelta(hours=1),
            "monthly": timedelta(days=3),
        }
    )


def load_with_metrics(
    df: DataFrame, target: Table, columns: Sequence[str], max_null_ratio: float = 0.02
) -> DataFrame:
    """Overwrite ``target`` with ``df`` and return a single row of load metrics.

    Counts are observed during the write, so they need no extra scan.
    """
    observation = Observation()
    null_counts = [count_if(isnull(name)).alias(name) for name in columns]
    start_time = time.monotonic()
    target.replace(
        df.observe(observation, F.count("*").alias("total_rows"), *null_counts)
    )
    duration_minutes = (time.monotonic() - start_time) / 60

    counts = {name: lit(count).cast("long") for name, count in observation.get.items()}
    total_rows = counts["total_rows"]
    null_ratios = {name: try_divide(counts[name], total_rows) for name in columns}
    within_limit = all_of(
        counts[name] <= multiply_by_fraction(total_rows, max_null_ratio)
        for name in columns
    )
    return df.sparkSession.range(1, numPartitions=1).select(
        total_rows.alias("total_rows"),
        *(ratio.alias(f"{name}_null_pct") for name, ratio in null_ratios.items()),
        (reduce(add, null_ratios.values()) / len(columns)).alias("null_pct"),
        ((total_rows > 0) & within_limit).alias("validation_passed"),
        lit(duration_minutes).alias("load_duration_minutes"),
        timestamp(utc_now()).alias("metric_date"),
    )


def get_baseline_counts(
    runs_df: DataFrame, table_names: Sequence[str], load_date: date
) -> dict[str, int | None]:
    """Return the previous day's logged row count per table, omitting tables with no runs."""
    baselines_df = _select_baselines(runs_df, table_names).filter(
        col("load_date") == load_date
    )
    return dict(baselines_df.select("table_name", "baseline_rows").collect())


def baseline_rows(runs_df: DataFrame, table_name: str, load_date: date) -> int | None:
    """Return a table's row count for the day before ``load_date``, or None if none was logged."""
    return get_baseline_counts(runs_df, [table_name], load_date).get(table_name)


def daily_volumes(
    df: DataFrame,
    runs_df: DataFrame,
    table_name: str,
    start_date: date,
    end_date: date,
    min_ratio: float = 0.8,
) -> DataFrame:
    """Compare each load_date's row count, even if 0, with the previous day's logged count."""
    calendar_df = df.sparkSession.range(1).select(
        explode(sequence(lit(start_date), lit(end_date))).alias("load_date")
    )
    loaded_df = df.select("load_date", lit(True).alias("loaded"))
    for input_df in (loaded_df, _select_baselines(runs_df, [table_name])):
        calendar_df = calendar_df.unionByName(input_df, allowMissingColumns=True)
    row_count = F.count("loaded")
    baseline = F.sum("baseline_rows")
    outcome = when(
        row_count >= multiply_by_fraction(baseline, min_ratio), "passed"
    ).otherwise("failed")
    return (
        calendar_df.filter(col("load_date").between(start_date, end_date))
        .groupBy("load_date")
        .agg(
            row_count.alias("row_count"),
            baseline.alias("baseline_rows"),
            when(baseline > 0, row_count / baseline).alias("ratio"),
            when(baseline > 0, outcome).otherwise("skipped").alias("outcome"),
        )
    )


def _select_baselines(runs_df: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Compute daily baselines, preferring a gated load's full-day row count over other runs."""
    run_date = col("run_date") if "run_date" in runs_df.columns else lit(None)
    next_day = date_add(coalesce(run_date, to_date("metric_date")), 1)
    gated_row_count = F.sum(when(run_date.isNotNull(), col("total_rows")))
    return (
        runs_df.filter(col("table_name").isin(*table_names))
        .groupBy("table_name", next_day.alias("load_date"))
        .agg(coalesce(gated_row_count, F.sum("total_rows")).alias("baseline_rows"))
    )


def run_alerts(runs_df: DataFrame, rules: AlertRules) -> DataFrame:
    """Return one row per run and triggered alert. Rules that evaluate to null do not trigger."""

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-rules.baseline_runs, -1)
        return {
            "previous_rows": lag("total_rows").over(window),
            "baseline_seconds": F.sum("seconds").over(baseline_window),
            "baseline_runs": F.count("seconds").over(baseline_window),
        }

    durations_df = runs_df.withColumn(
        "seconds", F.round(finite_or_null(col("load_duration_minutes")) * 60)
    )
    runs_with_baselines = sort_within_keys(
        durations_df, ["table_name"], ["metric_date", "run_id"]
    ).with_lookback(rules.baseline_runs, build_lookback_columns)
    alerts = [
        struct(
            lit(name).alias("alert_name"),
            lit(severity).alias("severity"),
            condition.alias("raised"),
        )
        for name, severity, condition in _alert_conditions(rules)
    ]
    return (
        runs_with_baselines.rows()
        .select("run_id", "table_name", "metric_date", inline(array(*alerts)))
        .filter("raised")
        .select("run_id", "alert_name", "table_name", "metric_date", "severity")
    )


def _alert_conditions(rules: AlertRules) -> list[tuple[str, str, Column]]:
    previous_rows = col("previous_rows")
    baseline_seconds = col("baseline_seconds")
    has_row_drop = (previous_rows > 0) & (
        col("total_rows") < multiply_by_fraction(previous_rows, rules.min_row_share)
    )
    deadline = col("scheduled_at") + interval_for_cadence(
        col("cadence"), rules.run_times
    )
    # Cross-multiply to avoid rounding the baseline mean.
    is_slow = col("seconds") * col("baseline_runs") >= rules.slowdown * baseline_seconds
    return [
        ("row_drop", "critical", has_row_drop),
        ("late_load", "critical", col("metric_date") > deadline),
        (
            "null_share",
            "warning",
            finite_or_null(col("null_pct")) > rules.max_null_share,
        ),
        ("slow_load", "warning", (baseline_seconds > 0) & is_slow),
    ]
