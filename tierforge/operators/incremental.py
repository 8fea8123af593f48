"""Change detection for incremental loads, by watermark on a cursor column or by row content."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tierforge.functions.hashing import fingerprint
from tierforge.functions.logic import is_true
from tierforge.functions.times import timestamp
from tierforge.operators.joins import null_safe_join, drop_null_keys

Watermark = datetime | date | int

# Spark can skip Parquet row groups using statistics on DATE columns, but not on TIMESTAMP_NTZ.
# Stored tables therefore include a date column for each cursor, and the filters here use both.
CURSOR_DATE_COLUMNS = {"updated_at": "_updated_on", "loaded_at": "_loaded_on"}


def with_cursor_days(rows: DataFrame) -> DataFrame:
    """Add a date column for each cursor column. Call this before writing ``rows``."""
    date_columns = {
        name: to_date(cursor)
        for cursor, name in CURSOR_DATE_COLUMNS.items()
        if cursor in rows.columns
    }
    return rows.withColumns(date_columns)


def get_high_watermark(
    rows: DataFrame,
    cursor: str,
    default: Watermark | None = None,
    likely_above: Watermark | None = None,
) -> Watermark | None:
    """Return the maximum of ``cursor`` as a Python value, so that filters on it are pushed down.

    Values above ``likely_above`` are scanned first, so that Parquet statistics can be used to skip
    older data. This hint affects only performance.
    """
    watermark = (
        filter_after_watermark(rows, cursor, likely_above).agg(F.max(cursor)).first()[0]
    )
    if watermark is None and likely_above is not None:
        return get_high_watermark(rows, cursor, default)
    return default if watermark is None else watermark


def filter_after_watermark(
    rows: DataFrame, cursor: str, watermark: Watermark | None
) -> DataFrame:
    """Return the rows strictly after ``watermark``, or all rows if there is no watermark yet."""
    if watermark is None:
        return rows
    return _prune_by_watermark_date(rows, cursor, watermark).filter(
        col(cursor) > watermark_literal(watermark)
    )


def filter_from_watermark(
    rows: DataFrame, cursor: str, watermark: Watermark
) -> DataFrame:
    """Return the rows at or after ``watermark``."""
    return _prune_by_watermark_date(rows, cursor, watermark).filter(
        col(cursor) >= watermark_literal(watermark)
    )


def filter_interval(
    rows: DataFrame, cursor: str, start: Watermark, end: Watermark
) -> DataFrame:
    """Return the rows in the half-open interval [start, end), so adjacent ones never overlap."""
    return filter_from_watermark(rows, cursor, start).filter(
        col(cursor) < watermark_literal(end)
    )


def get_new_versions(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    cursor: str,
    since: Watermark,
) -> DataFrame:
    """Return the source rows after ``since`` whose key and cursor value are not yet in the target.

    Only target rows after ``since`` are read.
    """
    join_keys = [*keys, cursor]
    existing = (
        drop_null_keys(filter_after_watermark(target, cursor, since), keys)
        .select(*join_keys)
        .distinct()
    )
    return null_safe_join(
        filter_after_watermark(source, cursor, since), existing, join_keys, "left_anti"
    )


def get_recent_if_source_newer(
    source: DataFrame,
    source_cursor: str,
    target: DataFrame,
    target_cursor: str,
    now: datetime,
    lookback: timedelta,
) -> DataFrame:
    """Return source rows within ``lookback``, or no rows unless the source is ahead of target."""
    start = now - lookback
    recent = filter_from_watermark(source, source_cursor, start)
    # Older rows in either table cannot affect the result, so table scans can skip them.
    source_watermark = recent.agg(F.max(source_cursor)).scalar()
    target_watermark = (
        filter_from_watermark(target, target_cursor, start)
        .agg(F.max(target_cursor))
        .scalar()
    )
    return recent.filter(~is_true(source_watermark <= target_watermark))


def diff_by_hash(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows that are new or changed relative to the target, with ``change_type``.

    ``source`` must have one row per key. Only the target's keys and row hashes are shuffled,
    regardless of its row width.
    """
    row_hash = fingerprint([name for name in source.columns if name not in keys])
    target_hashes = target.select(*keys, row_hash.alias("_stored"))
    source_hashes = source.select(*keys, row_hash.alias("_offered"))
    comparison = (
        null_safe_join(target_hashes, source_hashes, keys, "inner")
        .groupBy(*keys)
        .agg(bool_or(col("_stored") == col("_offered")).alias("_unchanged"))
    )
    change_type = when(isnull("_unchanged"), "new").otherwise("changed")
    changes = source.join(comparison, list(keys), "left").filter(~is_true("_unchanged"))
    return changes.select(*source.columns, change_type.alias("change_type"))


def diff_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], now: datetime
) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots.

    Both must have unique, non-null keys. Deletes carry the old values; inserts and updates carry
    the new values. ``row_id`` is stable across runs.
    """
    value_columns = [name for name in new.columns if name not in keys]
    before, after = col("_before"), col("_after")
    joined = old.select(*keys, struct(*value_columns).alias("_before")).join(
        new.select(*keys, struct(*value_columns).alias("_after")), list(keys), "full"
    )
    action = (
        when(before.isNull(), "INSERT")
        .when(after.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        *keys,
        action.alias("change_action"),
        (action == "UPDATE").alias("is_update"),
        fingerprint(keys).alias("row_id"),
        timestamp(now).alias("changed_at"),
        *(coalesce(after, before)[name].alias(name) for name in value_columns),
    )


def watermark_literal(watermark: Watermark) -> Column:
    """Convert a watermark to a literal of its cursor column's type."""
    return timestamp(watermark) if isinstance(watermark, datetime) else lit(watermark)


def _prune_by_watermark_date(
    rows: DataFrame, cursor: str, watermark: Watermark
) -> DataFrame:
    if CURSOR_DATE_COLUMNS.get(cursor) not in rows.columns:
        return rows
    return rows.filter(
        col(CURSOR_DATE_COLUMNS[cursor]) >= watermark_literal(watermark).cast("date")
    )
