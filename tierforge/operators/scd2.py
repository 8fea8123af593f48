"""SCD Type 2: a change closes the current version and opens a new one.

A version is valid from effective_date to end_date inclusive; the current version has no end date.
Changes arrive at *daily* grain, one row per non-null key and effective_date. This bounds every
window partition by the number of days, regardless of how often a key changes.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    date_add,
    date_sub,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tierforge.functions.logic import is_true
from tierforge.functions.times import timestamp
from tierforge.operators.joins import null_safe_join

VALIDITY_COLUMNS = ("effective_date", "end_date", "is_current")

# Rollback metadata: the dates of the merges that opened and closed a row, and the row's end date
# before it was closed.
OPENED_ON, CLOSED_ON, END_BEFORE = _UNDO_COLUMNS = (
    "_opened_on",
    "_closed_on",
    "_end_before",
)


def build_history(
    daily_df: DataFrame, keys: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Build a version for each key's first row and for every change in the ``tracked`` columns."""
    window = _effective_date_window(keys)
    tracked_values = struct(*tracked)
    flagged_df = daily_df.withColumn(
        "_changed", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
    )
    next_start = lead("effective_date").over(window)
    validity_exprs = {
        "end_date": date_sub(next_start, 1),
        "is_current": next_start.isNull(),
    }
    return flagged_df.filter("_changed").withColumns(validity_exprs).drop("_changed")


def initialize_history(
    daily_df: DataFrame, keys: Sequence[str], tracked: Sequence[str], now: datetime
) -> DataFrame:
    """Apply :func:`build_history` and add the audit and rollback columns of a history table."""
    return _with_audit_columns(build_history(daily_df, keys, tracked), now)


def roll_back(history_df: DataFrame, day: Column) -> DataFrame:
    """Roll back all merges for ``day`` and later."""
    retained_df = _with_rollback_columns(history_df).filter(
        ~is_true(col(OPENED_ON) >= day)
    )
    reopen_updates = {
        "end_date": col(END_BEFORE),
        "is_current": lit(True),
        CLOSED_ON: lit(None),
        END_BEFORE: lit(None),
    }
    return _update_where(retained_df, col(CLOSED_ON) >= day, reopen_updates)


def roll_back_keys(history_df: DataFrame, keys_df: DataFrame, day: date) -> DataFrame:
    """Apply :func:`roll_back` only to the keys in ``keys_df``."""
    rollback_keys_df = keys_df.distinct().withColumn("_back_to", lit(day))
    joined_df = null_safe_join(history_df, rollback_keys_df, keys_df.columns, "left")
    return roll_back(joined_df, col("_back_to")).drop("_back_to")


def get_last_merged_day(history_df: DataFrame, since: date) -> date | None:
    """Return the latest date on or after ``since`` for which a merge opened or closed a row."""
    if OPENED_ON not in history_df.columns:
        return None
    modified_df = history_df.filter(
        (col(OPENED_ON) >= since) | (col(CLOSED_ON) >= since)
    )
    return modified_df.agg(F.max(greatest(OPENED_ON, CLOSED_ON))).first()[0]


def is_closed_before(day: date) -> Column:
    """Return whether a row is closed and would stay closed if rolled back to before ``day``."""
    return ~col("is_current") & (isnull(CLOSED_ON) | (col(CLOSED_ON) < day))


def restore_as_of(history_df: DataFrame, day: date) -> DataFrame:
    """Restore ``history_df`` to its state at the end of ``day``.

    This relies only on the validity columns, so it works on histories merged by any tool. Later
    versions are dropped, and closed versions ending on or after ``day`` are reopened. Their
    updated_at is reset to created_at so that a high watermark derived from it also moves back.
    Invalid rows are not repaired.
    """
    reopen_updates = {"end_date": lit(None), "is_current": lit(True)}
    reopen_updates |= {
        name: lit(None)
        for name in (CLOSED_ON, END_BEFORE)
        if name in history_df.columns
    }
    if {"created_at", "updated_at"} <= set(history_df.columns):
        reopen_updates["updated_at"] = col("created_at")
    should_reopen = ~col("is_current") & (col("end_date") >= day)
    return _update_where(
        history_df.filter(col("effective_date") <= day), should_reopen, reopen_updates
    )


def plan_merge(
    history_df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Return the incoming versions of keys whose history would change, for :func:`apply_merge`.

    Only a key's first incoming version is compared with existing rows. If it matches a current row,
    that row is reused; all later versions are inserted unchanged. This merges any number of days in
    one pass, with the same result as merging them sequentially. Previously merged days are rolled
    back first, so reloading a day replaces its earlier load.
    """
    versions_df = build_history(daily_df, keys, tracked).withColumn(
        "_first", row_number().over(_effective_date_window(keys)) == 1
    )
    existing_df = history_df.withColumn("_was_current", col("is_current"))
    is_match = _matches_incoming(tracked)
    match_flags_df = (
        _join_incoming_versions(existing_df, versions_df, keys, tracked, "inner")
        .filter("is_current")
        .groupBy(*keys)
        .agg(
            bool_or(is_match).alias("_continued"),
            bool_and(is_match & col("_was_current")).alias("_undisturbed"),
        )
    )
    is_new_version = ~(col("_first") & is_true("_continued"))
    return (
        versions_df.join(match_flags_df, list(keys), "left")
        .filter(is_new_version | ~col("_undisturbed") | ~col("is_current"))
        .select(*versions_df.columns, is_new_version.alias("_opens"))
    )


def apply_merge(
    history_df: DataFrame,
    plan_df: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    now: datetime,
) -> DataFrame:
    """Apply a merge plan and return the updated history.

    created_at and updated_at are maintained if present. Existing rows that do not need to be closed
    pass through, even if they are duplicated or invalid.
    """
    incoming = col("_offer")
    new_end_date = when(_matches_incoming(tracked), incoming.end_date).otherwise(
        date_sub(incoming.day, 1)
    )
    close_updates = {
        "end_date": new_end_date,
        "is_current": lit(False),
        CLOSED_ON: date_add(new_end_date, 1),
        END_BEFORE: col("end_date"),
    }
    if "updated_at" in history_df.columns:
        close_updates["updated_at"] = timestamp(now)
    joined_df = _join_incoming_versions(history_df, plan_df, keys, tracked, "left")
    updated_df = _update_where(
        joined_df, col("is_current") & new_end_date.isNotNull(), close_updates
    )
    merged_df = updated_df.unionByName(
        _with_audit_columns(plan_df.filter("_opens"), now), allowMissingColumns=True
    )
    return merged_df.select(*joined_df.drop("_offer").columns)


def merge(
    history_df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    now: datetime,
) -> DataFrame:
    """Merge ``daily_df`` into ``history_df`` and return the full history."""
    return apply_merge(
        history_df, plan_merge(history_df, daily_df, keys, tracked), keys, tracked, now
    )


def _join_incoming_versions(
    history_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    how: str,
) -> DataFrame:
    """Join history rows to their key's first incoming version and roll back to before its date."""
    incoming = struct(
        col("effective_date").alias("day"), "end_date", struct(*tracked).alias("state")
    )
    incoming_df = versions_df.filter("_first").select(*keys, incoming.alias("_offer"))
    return roll_back(
        null_safe_join(history_df, incoming_df, keys, how), col("_offer.day")
    )


def _with_audit_columns(versions_df: DataFrame, now: datetime) -> DataFrame:
    return versions_df.withColumns(
        {
            "created_at": timestamp(now),
            "updated_at": timestamp(now),
            OPENED_ON: col("effective_date"),
            CLOSED_ON: date_add("end_date", 1),
            END_BEFORE: lit(None).cast("date"),
        }
    )


def _matches_incoming(tracked: Sequence[str]) -> Column:
    return struct(*tracked) == col("_offer.state")


def _with_rollback_columns(history_df: DataFrame) -> DataFrame:
    if OPENED_ON in history_df.columns:
        return history_df
    return history_df.withColumns(dict.fromkeys(_UNDO_COLUMNS, lit(None).cast("date")))


def _update_where(
    df: DataFrame, condition: Column, updates: dict[str, Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def _effective_date_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("effective_date")
