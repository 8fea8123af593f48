"""Timeliness checks: table freshness, load deadlines, schedule gaps and late-arriving data."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    isnotnull,
    lead,
    lit,
    months_between,
    to_date,
    when,
)

from tierforge.functions.numbers import multiply_by_fraction
from tierforge.functions.times import (
    interval,
    seconds_between,
    start_of_day,
    start_of_hour,
    start_of_month,
    timestamp,
)
from tierforge.operators.joins import lookup, drop_null_keys
from tierforge.operators.ordering import sort_within_keys

# Completion deadlines, measured from the start of the period in which the load is scheduled.
LOAD_DEADLINES = {
    "hourly": timedelta(minutes=30),
    "daily": timedelta(hours=4),
    "monthly": timedelta(days=3),
}


def period_start(cadence: Column, ts: Column) -> Column:
    """Truncate ``ts`` to the hour, day or month by cadence. Return null for any other cadence."""
    return (
        when(cadence == "hourly", start_of_hour(ts))
        .when(cadence == "daily", start_of_day(ts))
        .when(cadence == "monthly", start_of_day(start_of_month(to_date(ts))))
    )


def interval_for_cadence(cadence: Column, durations: dict[str, timedelta]) -> Column:
    """Return the interval for ``cadence``, or null if it is not in ``durations``."""
    return coalesce(
        *(
            when(cadence == name, interval(duration))
            for name, duration in durations.items()
        )
    )


def freshness(
    df: DataFrame, timestamp_col: str, now: datetime, max_age: timedelta
) -> DataFrame:
    """Return one row with the latest timestamp, its age in minutes and a ``max_age`` check."""
    age_seconds = seconds_between(F.max(timestamp_col), timestamp(now))
    return df.agg(
        F.max(timestamp_col).alias("last_update"),
        (age_seconds.cast("double") / 60).alias("minutes_since"),
        coalesce(F.max(timestamp_col) >= timestamp(now - max_age), lit(False)).alias(
            "passed"
        ),
    )


def deadline_report(runs_df: DataFrame) -> DataFrame:
    """Report scheduled and late run counts and the maximum delay per table and cadence."""
    cadence = col("cadence")
    deadline = period_start(cadence, col("scheduled_at")) + interval_for_cadence(
        cadence, LOAD_DEADLINES
    )
    delay = col("delay")
    return (
        runs_df.filter(cadence.isin(*LOAD_DEADLINES) & isnotnull("scheduled_at"))
        .withColumn("delay", seconds_between(deadline, col("metric_date")))
        .groupBy("table_name", "cadence")
        .agg(
            count("*").alias("run_count"),
            count_if(delay > 0).alias("late_runs"),
            floor(greatest(F.max(delay), lit(0)))
            .cast("long")
            .alias("worst_delay_seconds"),
            (F.max(delay) <= 0).alias("passed"),
        )
    )


def schedule_gaps(runs_df: DataFrame, now: datetime) -> DataFrame:
    """Find each gap of missed hourly, daily or monthly slots following a scheduled run.

    A stopped job has a null next_slot, and only slots past their deadline count as missed. Runs
    are deduplicated by slot first, so the calendar bounds the size of each window partition.
    """
    cadence = col("cadence")
    last_slot = col("last_slot")
    next_slot = col("next_slot")
    slot = period_start(cadence, col("scheduled_at")).alias("last_slot")
    slots_df = (
        runs_df.select("table_name", "cadence", slot)
        .filter(last_slot.isNotNull())
        .distinct()
    )
    next_slot_expr = lead(last_slot).over(
        Window.partitionBy("table_name", "cadence").orderBy(last_slot)
    )
    last_due_slot = period_start(
        cadence, timestamp(now) - interval_for_cadence(cadence, LOAD_DEADLINES)
    )

    def count_periods_until(end: Column) -> Column:
        return (
            when(cadence == "hourly", seconds_between(last_slot, end) / 3600)
            .when(cadence == "daily", datediff(end, last_slot))
            .otherwise(months_between(to_date(end), to_date(last_slot)))
        )

    missed_slots = coalesce(
        count_periods_until(next_slot) - 1, count_periods_until(last_due_slot)
    ).cast("long")
    gaps_df = slots_df.withColumn("next_slot", next_slot_expr).withColumn(
        "missed_slots", missed_slots
    )
    return gaps_df.filter("missed_slots > 0")


def exact_percentile(
    df: DataFrame, group_cols: Sequence[str], value_col: str, quantile: float
) -> DataFrame:
    """Return ``count``, ``max`` and the nearest-rank ``percentile`` at ``quantile`` per group.

    Spark's exact percentile collects a group's values in one task. This computes cumulative
    value counts in slices instead, so it scales to groups of any size.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(count("*").alias("copies"))
    ranked = sort_within_keys(counts_df, group_cols, [value_col]).with_sum_before(
        "smaller", col("copies")
    )
    group_sizes_df = ranked.sliced.groupBy(*group_cols).agg(
        F.sum("copies").alias("count")
    )
    reaches_quantile = col("smaller") + col("copies") >= multiply_by_fraction(
        col("count"), quantile
    )
    return (
        lookup(ranked.rows(), group_sizes_df, group_cols)
        .groupBy(*group_cols, "count")
        .agg(
            F.max(value_col).alias("max"),
            F.min(when(reaches_quantile, col(value_col))).alias("percentile"),
        )
    )


def late_arrivals(
    df: DataFrame,
    keys: Sequence[str],
    changed_at_col: str,
    loaded_at_col: str,
    graces: Sequence[int],
) -> DataFrame:
    """Count changes per load_date that arrived at or behind the high-water mark of earlier loads.

    late_count is the number a strict watermark would miss. missed_<n>h is the number still missed
    with an n-hour grace period.
    """
    valid_df = drop_null_keys(df, [*keys, changed_at_col])
    changes_df = valid_df.groupBy(*keys, changed_at_col).agg(
        F.min(loaded_at_col).alias(loaded_at_col)
    )
    # Redelivered changes cannot advance the watermark, so the loads need no deduplication.
    loads_df = valid_df.groupBy(loaded_at_col).agg(
        F.max(changed_at_col).alias("newest")
    )
    watermarks_df = (
        sort_within_keys(loads_df, [], [loaded_at_col])
        .with_max_before("mark", col("newest"))
        .rows()
    )

    def count_late_changes(hours: int) -> Column:
        return count_if(
            col(changed_at_col) <= col("mark") - interval(timedelta(hours=hours))
        )

    return (
        lookup(changes_df, watermarks_df, [loaded_at_col])
        .groupBy(to_date(loaded_at_col).alias("load_date"))
        .agg(
            count("*").alias("change_count"),
            count_late_changes(0).alias("late_count"),
            *(count_late_changes(hours).alias(f"missed_{hours}h") for hours in graces),
        )
    )
